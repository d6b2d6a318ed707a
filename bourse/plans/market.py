"""Market analytics jobs over the curated store of one data folder.

Every function takes a ``SparkSession`` and the folder holding the stored
tables, reads what it needs and returns a DataFrame; parameters default to
the values the daily report uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import calendar as cal
from bourse.operators import indicators as ind
from bourse.operators.panel import attach_flows, price_flow_panel, restrict_to_universe, ticker_set, tracked_tickers
from bourse.operators.portfolio import holdings_value_history, mark_to_market, portfolio_totals, watchlist_view
from bourse.operators.regime import market_regime
from bourse.operators.screens import all_screens, run_screen
from bourse.operators.snapshot import LOOKBACK_DAYS, SNAPSHOT_COLUMNS, feature_snapshot, feature_snapshots
from bourse.sources.tables import read_table, run_folder, written


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_bars")


def _flows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_flows")


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return attach_flows(_bars(spark, root), _flows(spark, root))


def _set(spark: SparkSession, root: str, name: str) -> DataFrame:
    return ticker_set(read_table(spark, root, "ticker_sets"), name)


def _as_of(spark: SparkSession, root: str, requested: dt.date | None = None) -> dt.date:
    as_of = cal.resolve_as_of(_bars(spark, root), requested)
    if as_of is None:
        raise ValueError(f"no stored bar on or before {requested}")
    return as_of


# ------------------------------------------------------------------ calendar


def trading_days(spark: SparkSession, root: str, start=dt.date(2024, 1, 1), end=dt.date(2025, 12, 31)) -> DataFrame:
    return cal.trading_days(_bars(spark, root), start, end)


def last_trading_day(spark: SparkSession, root: str, bound: dt.date | None = None) -> DataFrame:
    return cal.last_trading_day(_bars(spark, root), bound)


def previous_trading_day(spark: SparkSession, root: str) -> DataFrame:
    return cal.previous_trading_day(_bars(spark, root))


def is_trading_day(spark: SparkSession, root: str, start=dt.date(2025, 1, 1), end=dt.date(2025, 12, 31)) -> DataFrame:
    return cal.is_trading_day(_bars(spark, root), start, end)


def calendar_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return cal.calendar_gaps(_bars(spark, root), _flows(spark, root))


# ------------------------------------------------------------------ panel


def price_flow_panel_job(spark: SparkSession, root: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Universe bars of the last ``lookback_days`` calendar days with their flows."""
    end = _as_of(spark, root)
    start = end - dt.timedelta(days=lookback_days)
    return price_flow_panel(_bars(spark, root), _flows(spark, root), _set(spark, root, "universe"), start, end)


def restrict_to_universe_job(spark: SparkSession, root: str) -> DataFrame:
    kept = restrict_to_universe(_bars(spark, root), _set(spark, root, "universe"))
    return kept.select("ticker", "date", "close", "adj_close", "volume")


def tracked_tickers_job(spark: SparkSession, root: str) -> DataFrame:
    return tracked_tickers(read_table(spark, root, "ticker_sets"), read_table(spark, root, "holdings"))


# ------------------------------------------------------------------ indicators


def _indicator(spark: SparkSession, root: str, requests, columns, with_flows: bool = False) -> DataFrame:
    panel = _panel(spark, root) if with_flows else _bars(spark, root)
    return ind.apply_indicators(panel, requests).select("ticker", "date", *columns)


def sma(spark: SparkSession, root: str, window: int = 20) -> DataFrame:
    return _indicator(spark, root, [("sma", {"window": window})], [f"sma_{window}"])


def ema(spark: SparkSession, root: str, window: int = 20) -> DataFrame:
    return _indicator(spark, root, [("ema", {"window": window})], [f"ema_{window}"])


def rsi(spark: SparkSession, root: str, window: int = 14) -> DataFrame:
    return _indicator(spark, root, [("rsi", {"window": window})], [f"rsi_{window}"])


def returns(spark: SparkSession, root: str, window: int = 20) -> DataFrame:
    return _indicator(spark, root, [("returns", {"window": window})], [f"ret_{window}"])


def volume_zscore(spark: SparkSession, root: str, window: int = 60) -> DataFrame:
    return _indicator(spark, root, [("volume_zscore", {"window": window})], ["volume_z"])


def high_low_52w(spark: SparkSession, root: str, window: int = 252) -> DataFrame:
    return _indicator(spark, root, [("high_low_52w", {"window": window})], ["range_pos"])


def drawdown_from_peak(spark: SparkSession, root: str) -> DataFrame:
    return _indicator(spark, root, [("drawdown_from_peak", {})], ["drawdown"])


def flow_sum(spark: SparkSession, root: str, investor: str = "foreign", window: int = 5) -> DataFrame:
    req = [("flow_sum", {"investor": investor, "window": window})]
    return _indicator(spark, root, req, [f"{investor}_sum_{window}"], with_flows=True)


def flow_streak(spark: SparkSession, root: str) -> DataFrame:
    req = [("flow_streak", {"investor": i}) for i in ("foreign", "trust", "dealer")]
    return _indicator(spark, root, req, ["foreign_streak", "trust_streak", "dealer_streak"], with_flows=True)


def flow_vs_volume(spark: SparkSession, root: str, investor: str = "foreign") -> DataFrame:
    req = [("flow_vs_volume", {"investor": investor})]
    return _indicator(spark, root, req, [f"{investor}_vs_vol"], with_flows=True)


# Requested by the example indicator job: two averages, RSI, one-bar return, trust streak.
EXAMPLE_REQUEST = [
    ("sma", {"window": 20}),
    ("sma", {"window": 60}),
    ("rsi", {"window": 14}),
    ("returns", {"window": 1}),
    ("flow_streak", {"investor": "trust"}),
]


def apply_indicators_job(spark: SparkSession, root: str, requests=None) -> DataFrame:
    requests = EXAMPLE_REQUEST if requests is None else requests
    panel = _panel(spark, root)
    out = ind.apply_indicators(panel, requests)
    added = [c for c in out.columns if c not in panel.columns]
    return out.select("ticker", "date", *added)


INDICATOR_PANEL_COLUMNS = [
    "sma_20", "ema_20", "rsi_14", "ret_1", "ret_20", "volume_z", "range_pos", "drawdown",
    "foreign_sum_5", "trust_sum_5", "foreign_streak", "trust_streak", "foreign_vs_vol",
]


def indicator_panel(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """All indicators at their defaults over every ticker's whole history.

    The panel is written as Parquet partitioned by year (``out_path`` or a
    fresh folder under the store root) and read back.
    """
    panel = ind.apply_indicators(_panel(spark, root), ind.DEFAULT_PANEL)
    out = panel.select("ticker", "date", *INDICATOR_PANEL_COLUMNS)
    path = out_path or run_folder(spark, "indicator_panel")
    return written(out.withColumn("year", F.year("date")), path, "year").drop("year")


# ------------------------------------------------------------------ snapshots


def snapshot(spark: SparkSession, root: str, as_of: dt.date | None = None, universe_only: bool = False) -> DataFrame:
    """Feature snapshot at ``as_of`` (default: the latest bar date)."""
    as_of = _as_of(spark, root, as_of)
    bars, flows = _bars(spark, root), _flows(spark, root)
    if universe_only:
        universe = _set(spark, root, "universe")
        bars = restrict_to_universe(bars, universe)
        flows = restrict_to_universe(flows, universe)
    return feature_snapshot(attach_flows(bars, flows), as_of)


def feature_snapshot_job(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return snapshot(spark, root, as_of)


def momentum_score(spark: SparkSession, root: str) -> DataFrame:
    return snapshot(spark, root).select("ticker", "ret_20", "ret_60", "ret_120", "momentum_score")


def sma_distance(spark: SparkSession, root: str) -> DataFrame:
    return snapshot(spark, root).select("ticker", "dist_sma20", "mean_reversion_score")


def trend_flags(spark: SparkSession, root: str) -> DataFrame:
    return snapshot(spark, root).select("ticker", "above_sma20", "above_sma60")


def volume_ratio(spark: SparkSession, root: str) -> DataFrame:
    return snapshot(spark, root).select("ticker", "vol_ratio")


def inst_flow_strength(spark: SparkSession, root: str) -> DataFrame:
    return snapshot(spark, root).select("ticker", "inst_flow_strength")


def ticker_features(spark: SparkSession, root: str, date: dt.date | None = None) -> DataFrame:
    """Watched tickers' snapshot features on the last trading day on or before ``date``, one row per feature."""
    as_of = _as_of(spark, root, date)
    watch = _set(spark, root, "watchlist")
    bars = restrict_to_universe(_bars(spark, root), watch)
    flows = restrict_to_universe(_flows(spark, root), watch)
    snap = feature_snapshot(attach_flows(bars, flows), as_of)
    features = [c for c in SNAPSHOT_COLUMNS if c not in ("ticker", "date")]
    as_double = snap.select("ticker", *[F.col(c).cast("double").alias(c) for c in features])
    return as_double.unpivot("ticker", features, "feature", "value")


# ------------------------------------------------------------------ screens


def screen(spark: SparkSession, root: str, name: str, **params) -> DataFrame:
    return run_screen(snapshot(spark, root, universe_only=True), name, **params)


def _screen_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return screen(spark, root, name)

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} screen on the latest snapshot of the universe."
    return job


top_gainers = _screen_job("top_gainers")
top_losers = _screen_job("top_losers")
volume_anomalies = _screen_job("volume_anomalies")
near_52w_high = _screen_job("near_52w_high")
near_52w_low = _screen_job("near_52w_low")
top_foreign_buys = _screen_job("top_foreign_buys")
top_foreign_sells = _screen_job("top_foreign_sells")
both_bought = _screen_job("both_bought")
active_streaks = _screen_job("active_streaks")
momentum_ranking = _screen_job("momentum_ranking")
mean_reversion_candidates = _screen_job("mean_reversion_candidates")



def market_regime_job(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = _as_of(spark, root, as_of)
    snap = snapshot(spark, root, as_of, universe_only=True)
    one_day = spark.range(1).select(F.lit(as_of).alias("date"))
    return market_regime(snap, one_day)


# ------------------------------------------------------------------ portfolio


def mark_to_market_job(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Holdings at their latest close; only held tickers are read on."""
    as_of = _as_of(spark, root, as_of)
    holdings = read_table(spark, root, "holdings")
    bars, flows = (restrict_to_universe(t, holdings) for t in (_bars(spark, root), _flows(spark, root)))
    return mark_to_market(holdings, bars, feature_snapshot(attach_flows(bars, flows), as_of), as_of)


def portfolio_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return portfolio_totals(mark_to_market_job(spark, root))


def watchlist_view_job(spark: SparkSession, root: str) -> DataFrame:
    return watchlist_view(snapshot(spark, root), _set(spark, root, "watchlist"))


def holdings_value_history_job(
    spark: SparkSession, root: str, start: dt.date = dt.date(2025, 1, 2), end: dt.date | None = None
) -> DataFrame:
    end = end or _as_of(spark, root)
    return holdings_value_history(read_table(spark, root, "holdings"), _bars(spark, root), start, end)


# ------------------------------------------------------------------ histories


def _history(spark: SparkSession, root: str, start: dt.date, end: dt.date | None, universe_only: bool) -> DataFrame:
    end = end or _as_of(spark, root)
    bars, flows = _bars(spark, root), _flows(spark, root)
    if universe_only:
        universe = _set(spark, root, "universe")
        bars = restrict_to_universe(bars, universe)
        flows = restrict_to_universe(flows, universe)
    lo = start - dt.timedelta(days=LOOKBACK_DAYS)
    bars = bars.filter((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(end)))
    flows = flows.filter((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(end)))
    return feature_snapshots(attach_flows(bars, flows), start, end)


def snapshot_history(
    spark: SparkSession, root: str, start: dt.date = dt.date(2025, 1, 2), end: dt.date | None = None,
    out_path: str | None = None,
) -> DataFrame:
    """Daily snapshots of every trading day in range, written partitioned by date."""
    snaps = _history(spark, root, start, end, universe_only=False)
    path = out_path or run_folder(spark, "snapshot_history")
    return written(snaps, path, "date").select(
        "ticker", "date", "close", "ret_20", "rsi14", "volume_z",
        "range_pos", "foreign_streak", "momentum_score", "above_sma20",
    )


def regime_history(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 1, 2), end: dt.date | None = None) -> DataFrame:
    end = end or _as_of(spark, root)
    days = cal.trading_days(_bars(spark, root), start, end)
    return market_regime(_history(spark, root, start, end, universe_only=True), days)


def screen_history(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 7, 1), end: dt.date | None = None) -> DataFrame:
    """Every screen on every trading day in range.

    The daily snapshots are written once and all eleven screens read the
    stored table, instead of each screen recomputing the history.
    """
    path = run_folder(spark, "screen_history_snapshots")
    return all_screens(written(_history(spark, root, start, end, universe_only=True), path))
