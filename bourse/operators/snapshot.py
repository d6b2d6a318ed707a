"""Point-in-time feature snapshots: one row per ticker trading on an as-of date.

A snapshot at ``t`` is computed from the panel rows with
``t - lookback_days <= date <= t`` (the *cut*), so it never sees later rows
and its indicators restart at the cut: the RSI averages are seeded at 0 on the
cut's first bar, the drawdown peak and the flow streaks only look back to it,
and a rolling value needs its whole window inside the cut. Each feature is
``L(x)``, the ticker's last non-null value of that series in the cut, taken
separately per column; derived scores are built from those values.

:func:`feature_snapshots` produces the snapshots of many as-of dates in one
pass over the history, without copying the history once per date: every
series is computed once on the full history, and each as-of row corrects it
for its own cut. A rolling value is kept only if its window starts inside the
cut; the RSI averages subtract the decayed state at the cut's first bar
(``G_cut(t) = G(t) - b**(t - s) * G(s)``, exact because the recurrence is
linear); streak lengths are capped at the bars in the cut; the drawdown peak
is a maximum over the cut, kept with constant work per bar. For one as-of date,
:func:`feature_snapshot` first trims the panel to the cut, which pushes the
date filter into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.windows import add_last_days, add_rolling, bars, linear_recurrence, running, with_sql
from bourse.operators.indicators import INVESTOR_KINDS, flow_sign, gain_loss_terms, net_shares, price_delta, rsi_from_averages

LOOKBACK_DAYS = 420
RSI_WINDOW = 14

# Snapshot columns, in order.
SNAPSHOT_COLUMNS = [
    "ticker", "date", "close", "adj_close", "volume",
    "ret_1", "ret_20", "ret_60", "ret_120",
    "sma20", "sma60", "dist_sma20", "rsi14",
    "vol_ratio", "volume_z", "range_pos", "drawdown",
    "foreign_net", "trust_net", "dealer_net",
    "foreign_streak", "trust_streak", "dealer_streak",
    "foreign_sum_5", "trust_sum_5", "inst_flow_strength",
    "momentum_score", "mean_reversion_score",
    "above_sma20", "above_sma60",
]

# Relative tolerance of the strict "close above its average" test, so that a
# flat series whose mean carries rounding error is not counted as above it.
TREND_TOLERANCE = 1e-9

# Rolling inputs of the snapshot: (column, statistic, input, bars).
ROLLING = [
    ("__r_sma20", "mean", "close", 20),
    ("__r_sma60", "mean", "close", 60),
    ("__r_vol_mean_20", "mean", "volume", 20),
    ("__r_vol_sum_5", "sum", "volume", 5),
    ("__r_vol_mean_60", "mean", "volume", 60),
    ("__r_vol_std_60", "std", "volume", 60),
    ("__r_close_lo_252", "min", "close", 252),
    ("__r_close_hi_252", "max", "close", 252),
    ("__r_foreign_sum_5", "sum", "foreign_net_shares", 5),
    ("__r_trust_sum_5", "sum", "trust_net_shares", 5),
]


#: Per-bar series of the snapshot as SQL over the panel and :data:`ROLLING`, and how many bars before its own each one needs.
SERIES = {
    "close": ("cast(close AS double)", 0),
    "adj_close": ("cast(adj_close AS double)", 0),
    "volume": ("cast(volume AS bigint)", 0),
    **{
        f"ret_{n}": (f"try_divide(cast(adj_close AS double), cast(lag(adj_close, {n}) OVER (PARTITION BY ticker ORDER BY date) AS double)) - 1", n)
        for n in (1, 20, 60, 120)
    },
    "sma20": ("__r_sma20", 19),
    "sma60": ("__r_sma60", 59),
    "vol_mean_20": ("__r_vol_mean_20", 19),
    "vol_sum_5": ("__r_vol_sum_5", 4),
    "volume_z": ("try_divide(cast(volume AS double) - __r_vol_mean_60, __r_vol_std_60)", 59),
    "range_pos": (
        "CASE WHEN __r_close_hi_252 > __r_close_lo_252"
        " THEN (close - __r_close_lo_252) / cast(__r_close_hi_252 - __r_close_lo_252 AS double) END",
        251,
    ),
    **{f"{inv}_net": (f"cast({net_shares(inv)} AS bigint)", 0) for inv in INVESTOR_KINDS},
    "foreign_sum_5": ("__r_foreign_sum_5", 4),
    "trust_sum_5": ("__r_trust_sum_5", 4),
}


def _streak_columns(df: DataFrame) -> DataFrame:
    """Full-history signed run length of each investor's flow sign (``__st_*``)."""
    df = df.withColumns({f"__sign_{inv}": flow_sign(F.col(c)) for inv, c in zip(INVESTOR_KINDS, map(net_shares, INVESTOR_KINDS))})
    starts = {}
    for inv in INVESTOR_KINDS:
        s = F.col(f"__sign_{inv}")
        prev = F.lag(s, 1).over(bars())
        starts[f"__runstart_{inv}"] = F.when(prev.isNull() | (prev != s), F.col("__rn"))
    df = df.withColumns(starts)
    df = df.withColumns({c: F.max(c).over(running()) for c in starts})
    return df.withColumns(
        {
            f"__st_{inv}": F.col(f"__sign_{inv}") * (F.col("__rn") - F.col(f"__runstart_{inv}") + 1)
            for inv in INVESTOR_KINDS
        }
    ).drop(*starts, *[f"__sign_{inv}" for inv in INVESTOR_KINDS])


def feature_snapshots(
    panel: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    *,
    single_cut: bool = False,
) -> DataFrame:
    """Snapshots for every bar dated ``start <= date <= end`` (bounds optional).

    ``panel`` holds bars joined to flows (``ticker, date, close, adj_close,
    volume`` and the three net flow columns). Rows after ``end`` are ignored,
    and each output row at ``t`` uses only the rows of its own cut.
    ``single_cut`` states that the panel already is the cut of the one as-of
    date ``end``: the last values then come from one aggregate per ticker
    instead of running frames, and a ticker appears once.
    """
    if end is not None:
        panel = panel.filter(F.col("date") <= F.lit(end))
    b = 1.0 - 1.0 / RSI_WINDOW
    df = panel.withColumns(
        {"__rn": (F.row_number().over(bars()) - 1).cast("long"), "__delta": price_delta("close")}
    )
    df = linear_recurrence(df, gain_loss_terms("__delta", RSI_WINDOW), F.lit(True), b)
    df = _streak_columns(df)
    df = add_rolling(df, ROLLING)
    if single_cut:
        last = _last_values_of_cut(df, end)
    else:
        last = _last_values_per_bar(df, b, lookback_days)
        if start is not None:
            last = last.filter(F.col("date") >= F.lit(start))
    return _features(last)


def _last_values_of_cut(df: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per ticker of a single cut: last non-null values and end-of-cut state."""
    df = with_sql(df, {f"__x_{name}": value for name, (value, _) in SERIES.items()})
    latest = {
        **{f"__L_{name}": f"max_by(__x_{name}, CASE WHEN __x_{name} IS NOT NULL THEN __rn END)" for name in SERIES},
        **{f"__streak_{inv}": f"max_by(__st_{inv}, __rn)" for inv in INVESTOR_KINDS},
        "__g": "max_by(__gain, __rn)",
        "__l": "max_by(__loss, __rn)",
        "__pos": "max(__rn)",
        "__peak": "max(cast(adj_close AS double))",
    }
    last = df.groupBy("ticker").agg(F.max("date").alias("date"), *(F.expr(f"{value} AS {name}") for name, value in latest.items()))
    last = last.filter(F.col("date") == F.lit(as_of))
    rsi14 = F.when(F.col("__pos") >= RSI_WINDOW - 1, rsi_from_averages(F.col("__g"), F.col("__l")))
    return last.withColumn("__rsi14", rsi14)


def _last_values_per_bar(df: DataFrame, b: float, lookback_days: int) -> DataFrame:
    """Per bar ``t``: the last values and state of the cut ``[t - lookback_days, t]``."""
    rn = F.col("__rn")
    # Each series with the first bar its value depends on, carried forward as
    # the last non-null (value, first bar) pair.
    df = with_sql(df, {f"__v_{name}": value for name, (value, _) in SERIES.items()})
    carried = running()
    so_far = "OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING)"
    pair = "CASE WHEN __v_{0} IS NOT NULL THEN named_struct('v', __v_{0}, 's', __rn - {1}) END"
    df = with_sql(
        df, {f"__C_{name}": f"last({pair.format(name, bars_before)}, true) {so_far}" for name, (_, bars_before) in SERIES.items()}
    ).drop(*[f"__v_{n}" for n in SERIES], *[r[0] for r in ROLLING])
    # Running counts of up and down moves, so a cut's counts are differences.
    df = df.withColumns(
        {
            "__ups": F.sum(F.when(F.col("__delta") > 0, 1).otherwise(0)).over(carried),
            "__downs": F.sum(F.when(F.col("__delta") < 0, 1).otherwise(0)).over(carried),
        }
    )
    # The cut's peak, and the state at its first bar.
    df = add_last_days(df, lookback_days, F.col("adj_close").cast("double"), ["__rn", "__gain", "__loss", "__ups", "__downs"])
    first = F.col("__first.__rn")
    # RSI of the cut: remove the state carried in from before its first bar.
    decay_in = F.pow(F.lit(b), (rn - first).cast("double"))
    ups = F.col("__ups") - F.col("__first.__ups")
    downs = F.col("__downs") - F.col("__first.__downs")
    gain = F.when(ups > 0, F.greatest(F.col("__gain") - decay_in * F.col("__first.__gain"), F.lit(0.0))).otherwise(0.0)
    loss = F.when(downs > 0, F.greatest(F.col("__loss") - decay_in * F.col("__first.__loss"), F.lit(0.0))).otherwise(0.0)
    bars_in_cut = rn - first + 1

    def streak(inv: str) -> Column:
        st = F.col(f"__st_{inv}")
        return (F.signum(st) * F.least(F.abs(st), bars_in_cut)).cast("long")

    return df.select(
        "ticker",
        "date",
        *[F.expr(f"CASE WHEN __C_{n}.s >= __first.__rn THEN __C_{n}.v END AS __L_{n}") for n in SERIES],
        *[streak(inv).alias(f"__streak_{inv}") for inv in INVESTOR_KINDS],
        F.when(rn - first >= RSI_WINDOW - 1, rsi_from_averages(gain, loss)).alias("__rsi14"),
        "__peak",
    )


def _features(last: DataFrame) -> DataFrame:
    """The 30 snapshot columns from last values (``__L_*``) and cut state."""
    returns = ["__L_ret_20", "__L_ret_60", "__L_ret_120"]
    total = " + ".join(f"coalesce({x}, 0D)" for x in returns)
    known = " + ".join(f"if({x} IS NULL, 0, 1)" for x in returns)

    def where_usable(average: str, value: str) -> str:
        """``value`` where neither the close nor the average is null or zero."""
        return f"CASE WHEN __L_close != 0 AND {average} != 0 THEN {value} END"

    def above(average: str) -> str:
        return where_usable(average, f"__L_close - {average} > {TREND_TOLERANCE!r}D * abs({average})")

    derived = {
        "dist_sma20": where_usable("__L_sma20", "__L_close / __L_sma20 - 1"),
        "rsi14": "__rsi14",
        "vol_ratio": "try_divide(cast(nullif(__L_volume, 0) AS double), nullif(__L_vol_mean_20, 0))",
        "drawdown": "try_divide(__L_adj_close, __peak) - 1",
        **{f"{inv}_streak": f"cast(__streak_{inv} AS bigint)" for inv in INVESTOR_KINDS},
        "inst_flow_strength": "try_divide(cast(coalesce(__L_foreign_sum_5, 0) + coalesce(__L_trust_sum_5, 0) AS double), cast(__L_vol_sum_5 AS double))",
        "momentum_score": f"try_divide({total}, cast({known} AS double))",
        "mean_reversion_score": where_usable("__L_sma20", "__L_sma20 / __L_close - 1"),
        "above_sma20": above("__L_sma20"),
        "above_sma60": above("__L_sma60"),
    }
    columns = {"ticker": "ticker", "date": "date", **{name: f"__L_{name}" for name in SERIES}, **derived}
    return last.selectExpr(*(f"{columns[name]} AS {name}" for name in SNAPSHOT_COLUMNS))


def cut_start(as_of: dt.date, lookback_days: int = LOOKBACK_DAYS) -> dt.date:
    return as_of - dt.timedelta(days=lookback_days)


def feature_snapshot(panel: DataFrame, as_of: dt.date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The snapshot at ``as_of``: one row per ticker with a bar on that date."""
    cut = panel.filter(
        (F.col("date") >= F.lit(cut_start(as_of, lookback_days))) & (F.col("date") <= F.lit(as_of))
    )
    return feature_snapshots(cut, as_of, as_of, lookback_days, single_cut=True)
