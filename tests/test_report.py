"""The daily digest and the per-feature view against the single-purpose jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from bourse.operators.screens import SCREEN_NAMES
from bourse.plans import market, report
from bourse.plans.report import build_digest
from bourse.sources.tables import read_table


def test_digest_matches_screens_and_side_outputs(spark, sf001):
    tables = [read_table(spark, sf001, n) for n in ("daily_bars", "daily_flows", "load_log", "holdings", "ticker_sets")]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/digest"
    digest = build_digest(spark, *tables, out)
    screens = {(r.section, r.rank, r.ticker) for r in digest.read("screens").collect()}
    expected = set()
    for name in SCREEN_NAMES:
        for r in market.screen(spark, sf001, name).collect():
            expected.add((name, r["rank"], r["ticker"]))
    assert screens == expected and screens
    regime = digest.read("regime").drop("date").first().asDict()
    want = market.market_regime_job(spark, sf001).drop("date").first().asDict()
    assert regime == want
    assert digest.read("holdings").count() == read_table(spark, sf001, "holdings").count()
    assert digest.read("totals").count() == 1
    row = digest.read("screens").filter(F.col("section") == "top_gainers").orderBy("rank").first()
    assert row.metrics.startswith("close=") and ", ret_1=" in row.metrics and ", volume_z=" in row.metrics


def test_daily_digest_job_returns_screen_table(spark, sf001):
    df = report.daily_digest(spark, sf001)
    assert df.columns == ["date", "section", "rank", "ticker", "metrics"]
    assert df.select("date").distinct().count() == 1


def test_ticker_features_are_snapshot_values(spark, sf001):
    long = {(r.ticker, r.feature): r.value for r in market.ticker_features(spark, sf001).collect()}
    snap = market.feature_snapshot_job(spark, sf001).collect()
    watch = {r.ticker for r in read_table(spark, sf001, "ticker_sets").filter("set_name = 'watchlist'").collect()}
    seen = 0
    for r in snap:
        if r.ticker not in watch:
            continue
        seen += 1
        for col in ("close", "rsi14", "above_sma20", "foreign_streak"):
            v = r[col]
            want = None if v is None else float(v)
            assert long[(r.ticker, col)] == want
    assert seen > 0
    assert len({f for _, f in long}) == 28
