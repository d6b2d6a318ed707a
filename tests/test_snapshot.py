"""Feature snapshots: history against single dates, no look-ahead, shaped series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.functions.windows import add_last_days
from bourse.operators.panel import attach_flows
from bourse.operators.regime import market_regime
from bourse.operators.screens import run_screen
from bourse.operators.snapshot import SNAPSHOT_COLUMNS, feature_snapshot, feature_snapshots
from bourse.sources.tables import read_table


def rows_by_ticker(df):
    return {r["ticker"]: r.asDict() for r in df.collect()}


def same(a: dict, b: dict):
    assert a.keys() == b.keys()
    for t in a:
        for c in SNAPSHOT_COLUMNS:
            x, y = a[t][c], b[t][c]
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (t, c, x, y)
            else:
                assert x == y, (t, c, x, y)


@pytest.fixture(scope="module")
def panel(spark, sf001):
    return attach_flows(read_table(spark, sf001, "daily_bars"), read_table(spark, sf001, "daily_flows"))


def test_history_equals_single_snapshots(spark, panel):
    days = [r.date for r in panel.select("date").distinct().orderBy("date").collect()]
    picks = [days[-1], days[-37], days[-250], days[len(days) // 2]]
    hist = feature_snapshots(panel, min(picks), max(picks))
    for d in picks:
        same(rows_by_ticker(feature_snapshot(panel, d)), rows_by_ticker(hist.filter(F.col("date") == d)))


def test_no_look_ahead(spark, panel):
    days = [r.date for r in panel.select("date").distinct().orderBy("date").collect()]
    d = days[-120]
    past_only = panel.filter(F.col("date") <= d)
    same(rows_by_ticker(feature_snapshot(panel, d)), rows_by_ticker(feature_snapshot(past_only, d)))


def test_tickers_do_not_affect_each_other(spark, panel):
    d = panel.agg(F.max("date")).first()[0]
    full = rows_by_ticker(feature_snapshot(panel, d))
    one = next(iter(full))
    alone = rows_by_ticker(feature_snapshot(panel.filter(F.col("ticker") == one), d))
    same({one: full[one]}, alone)


MARKET = (
    "ticker string, date date, open double, high double, low double, close double, adj_close double, "
    "volume bigint, foreign_net_shares bigint, trust_net_shares bigint, dealer_net_shares bigint"
)


def market(spark, closes: dict[str, list[float]], net: dict[str, int] | None = None):
    """Bars on consecutive days from made-up closes, all ending on 2022-12-30; volume is 500, net buying as given."""
    end, rows = dt.date(2022, 12, 30), []
    for ticker, own in closes.items():
        bought = (net or {}).get(ticker, 0)
        for i, close in enumerate(own):
            day = end - dt.timedelta(days=len(own) - 1 - i)
            rows.append((ticker, day, close, close, close, close, close, 500, bought, -bought, 0))
    return spark.createDataFrame(rows, MARKET), end


def test_features_by_hand(spark):
    # 64 on all days but the last, which closes at 80.
    panel, end = market(spark, {"1101": [64.0] * 69 + [80.0]}, {"1101": -25})
    row = feature_snapshot(panel, end).first()
    assert row["ret_20"] == pytest.approx(0.25) and row["ret_60"] == pytest.approx(0.25)
    assert row["momentum_score"] == pytest.approx(0.25)
    assert row["above_sma20"] and row["above_sma60"] and row["rsi14"] == 100
    assert row["foreign_streak"] == -70


def test_a_close_at_its_average_is_not_above_it(spark):
    panel, end = market(spark, {"1102": [0.1] * 65})
    row = feature_snapshot(panel, end).first()
    assert row["above_sma20"] is False and row["above_sma60"] is False and row["rsi14"] is None


def test_rankings_follow_the_slope(spark):
    slopes = {"1201": 0.2, "1203": 0.9, "1210": 0.5}
    panel, end = market(spark, {t: [50 + k * i for i in range(80)] for t, k in slopes.items()})
    ranked = run_screen(feature_snapshot(panel, end), "momentum_ranking").orderBy("rank").collect()
    assert [r["ticker"] for r in ranked] == ["1203", "1210", "1201"]


def test_screens_of_volume_and_lows(spark):
    # A hundred quiet days; then one ticker trades forty times as much and one closes at its low.
    panel, end = market(spark, {"1301": [30.0, 31.0] * 140, "1303": [90 - i / 8 for i in range(280)]})
    burst = (F.col("ticker") == "1301") & (F.col("date") == F.lit(end))
    wobble = F.lit(500) + F.dayofmonth("date") % 3
    panel = panel.withColumn("volume", F.when(burst, 20_000).otherwise(wobble).cast("long"))
    snap = feature_snapshot(panel, end)
    assert [r["ticker"] for r in run_screen(snap, "volume_anomalies").collect()] == ["1301"]
    assert [r["ticker"] for r in run_screen(snap, "near_52w_low").collect()] == ["1303"]


@pytest.mark.parametrize("slope, regime", [(0.4, "Bull"), (-0.4, "Bear")])
def test_regime_of_a_market_that_moves_together(spark, slope, regime):
    panel, end = market(spark, {str(1400 + k): [70 + slope * i + k for i in range(90)] for k in range(5)})
    assert market_regime(feature_snapshot(panel, end)).first()["regime"] == regime


def test_regime_of_new_listings_is_neutral(spark):
    panel, end = market(spark, {"1501": [9.0, 9.5, 9.9]})
    row = market_regime(feature_snapshot(panel, end)).first()
    assert (row["regime"], row["breadth_n"]) == ("Neutral", 0)


def test_all_screens_match_each_screen(spark, panel):
    from bourse.operators.screens import SCREEN_NAMES, all_screens

    days = [r.date for r in panel.select("date").distinct().orderBy("date").collect()]
    snaps = feature_snapshots(panel, days[-30], days[-1])
    together = {tuple(r) for r in all_screens(snaps).collect()}
    one_by_one = set()
    for name in SCREEN_NAMES:
        for r in run_screen(snaps, name, keep_date=True).collect():
            one_by_one.add((r["date"], name, r["rank"], r["ticker"]))
    assert together == one_by_one and len(together) > 30


def test_last_days_of_every_bar(spark):
    # Gaps shorter and longer than the period, and missing values.
    random = np.random.default_rng(8)
    series = {t: np.cumsum(random.choice([1, 1, 2, 9, 40], 120)).tolist() for t in ("a", "b")} | {"c": [5]}
    bars = [(t, dt.date(2012, 1, 1) + dt.timedelta(days=d), i, None if i % 4 == 3 else float(random.integers(100)))
            for t, days in series.items() for i, d in enumerate(days)]
    found = add_last_days(spark.createDataFrame(bars, "ticker string, date date, n int, x double"), 30, F.col("x"), ["n"])
    assert found.columns == ["ticker", "date", "n", "x", "__first", "__peak"] and found.count() == len(bars)
    for r in found.collect():
        cut = [b for b in bars if b[0] == r["ticker"] and r["date"] - dt.timedelta(days=30) <= b[1] <= r["date"]]
        assert r["__first"]["n"] == cut[0][2] and r["__peak"] == max((b[3] for b in cut if b[3] is not None), default=None)
