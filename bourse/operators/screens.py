"""Screens over feature snapshots: ranked lists of universe tickers per date.

Every screen filters snapshot rows, orders them by its metric with ties
broken by ticker ascending, numbers them from 1 and keeps the first ``k``
(or all). Ranking is a ``row_number`` per date, so one call serves a single
snapshot or a stack of daily snapshots; with a limit Spark plans a per-date
group limit that trims each partition before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Screen:
    name: str
    order: tuple[Column, ...]
    columns: tuple[str, ...]
    where: Column | None = None
    limit: int | None = None
    params: dict = field(default_factory=dict)


def _screens(top: int = 10, rsi_max: float = 35.0) -> dict[str, Screen]:
    c = F.col
    movers = ("close", "ret_1", "volume_z")
    flows = ("foreign_net", "foreign_streak")
    return {
        s.name: s
        for s in [
            Screen("top_gainers", (c("ret_1").desc_nulls_last(),), movers, limit=5),
            Screen("top_losers", (c("ret_1").asc_nulls_last(),), movers, limit=5),
            Screen("volume_anomalies", (c("volume_z").desc(),), movers, where=c("volume_z") > 2),
            Screen("near_52w_high", (c("range_pos").desc(),), ("close", "range_pos"), where=c("range_pos") >= 0.98),
            Screen("near_52w_low", (c("range_pos").asc(),), ("close", "range_pos"), where=c("range_pos") <= 0.02),
            Screen("top_foreign_buys", (c("foreign_net").desc(),), flows, where=c("foreign_net").isNotNull(), limit=5),
            Screen("top_foreign_sells", (c("foreign_net").asc(),), flows, where=c("foreign_net").isNotNull(), limit=5),
            Screen(
                "both_bought",
                (c("foreign_net").desc(),),
                ("foreign_net", "trust_net"),
                where=(c("foreign_net") > 0) & (c("trust_net") > 0),
                limit=8,
            ),
            Screen(
                "active_streaks",
                (c("foreign_streak").desc(),),
                ("foreign_streak", "trust_streak"),
                where=(F.abs(c("foreign_streak")) >= 3) | (F.abs(c("trust_streak")) >= 3),
            ),
            Screen(
                "momentum_ranking",
                (c("momentum_score").desc(),),
                ("close", "ret_20", "ret_60", "momentum_score", "rsi14"),
                where=c("momentum_score").isNotNull(),
                limit=top,
            ),
            Screen(
                "mean_reversion_candidates",
                (c("mean_reversion_score").desc(),),
                ("close", "rsi14", "dist_sma20", "mean_reversion_score"),
                where=(c("rsi14") < rsi_max)
                & (c("above_sma20") == F.lit(False))
                & c("mean_reversion_score").isNotNull(),
                limit=top,
            ),
        ]
    }


# Screens in report order.
SCREEN_NAMES = [
    "top_gainers", "top_losers", "volume_anomalies", "near_52w_high", "near_52w_low",
    "top_foreign_buys", "top_foreign_sells", "both_bought", "active_streaks",
    "momentum_ranking", "mean_reversion_candidates",
]


def screen_spec(name: str, **params) -> Screen:
    try:
        return _screens(**params)[name]
    except KeyError:
        raise KeyError(f"unknown screen {name!r}") from None


def run_screen(snapshot: DataFrame, name: str, *, keep_date: bool = False, **params) -> DataFrame:
    """Rows of screen ``name`` per snapshot date: ``rank, ticker`` and its columns."""
    spec = screen_spec(name, **params)
    rows = snapshot if spec.where is None else snapshot.filter(spec.where)
    w = Window.partitionBy("date").orderBy(*spec.order, F.col("ticker").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    if spec.limit is not None:
        ranked = ranked.filter(F.col("rank") <= spec.limit)
    lead = ["date"] if keep_date else []
    return ranked.select(*lead, "rank", "ticker", *spec.columns)


def metrics_text(columns: tuple[str, ...]) -> Column:
    """A screen's metric columns as ``name=value`` pairs in column order."""
    pairs = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in columns]
    return F.concat_ws(", ", *pairs)


# Metric that orders each screen.
SCREEN_METRIC = {
    "top_gainers": "ret_1", "top_losers": "ret_1", "volume_anomalies": "volume_z",
    "near_52w_high": "range_pos", "near_52w_low": "range_pos", "top_foreign_buys": "foreign_net",
    "top_foreign_sells": "foreign_net", "both_bought": "foreign_net", "active_streaks": "foreign_streak",
    "momentum_ranking": "momentum_score", "mean_reversion_candidates": "mean_reversion_score",
}


def _sort_key(name: str) -> tuple[Column, Column]:
    """(nulls-last flag, ascending key) that sorts like the screen's own order."""
    x = F.col(SCREEN_METRIC[name]).cast("double")
    return x.isNull(), (-x if name in DESCENDING else x)


# Screens ranked from the largest metric down.
DESCENDING = {
    "top_gainers", "volume_anomalies", "near_52w_high", "top_foreign_buys", "both_bought",
    "active_streaks", "momentum_ranking", "mean_reversion_candidates",
}


def _ranked(snapshot: DataFrame, screens: list[Screen], with_metrics: bool) -> DataFrame:
    """``date, section, rank, ticker`` of some screens: one pass turns each row into an entry per screen it meets."""
    entries = []
    for screen in screens:
        nulls_last, key = _sort_key(screen.name)
        value = F.col(SCREEN_METRIC[screen.name]).cast("double").alias("value")
        metrics = [metrics_text(screen.columns).alias("metrics"), value] if with_metrics else []
        limit = F.lit(screen.limit).cast("int").alias("limit")
        entry = F.struct(F.lit(screen.name).alias("section"), nulls_last.alias("nulls"), key.alias("key"), limit, *metrics)
        entries.append(entry if screen.where is None else F.when(screen.where, entry))
    met = snapshot.select("date", "ticker", F.explode(F.array_compact(F.array(*entries))).alias("entry")).select("date", "ticker", "entry.*")
    w = Window.partitionBy("date", "section").orderBy("nulls", "key", "ticker")
    return met.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "date", "section", "rank", "ticker", *(["metrics", "value"] if with_metrics else []), "limit"
    )


def all_screens(snapshot: DataFrame, *, with_metrics: bool = False, **params) -> DataFrame:
    """Every screen over the snapshot rows as ``date, section, rank, ticker``.

    The snapshot is read twice: for screens that list all they find, and for
    those with a limit, whose highest limit is a literal so that Spark trims
    each partition before the shuffle. With ``with_metrics`` a ``metrics``
    text column holds the screen's other columns as ``name=value`` pairs, and
    ``value`` the one that orders it.
    """
    screens = [screen_spec(name, **params) for name in SCREEN_NAMES]
    limited = [s for s in screens if s.limit is not None]
    unlimited = [s for s in screens if s.limit is None]
    top = _ranked(snapshot, limited, with_metrics).where(F.col("rank") <= max(s.limit for s in limited))
    return top.where("rank <= limit").unionByName(_ranked(snapshot, unlimited, with_metrics)).drop("limit")
