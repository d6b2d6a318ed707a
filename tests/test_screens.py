"""Screens over a small made-up snapshot."""

from __future__ import annotations

from bourse.operators.screens import all_screens, run_screen

SNAPSHOT = """
    SELECT DATE'2016-05-04' AS date, ticker, 10.0 AS close, 0.0 AS ret_1, volume_z, range_pos, foreign_net, 1L AS trust_net,
        streak AS foreign_streak, 0L AS trust_streak, 0.0 AS ret_20, 0.0 AS ret_60, CAST(NULL AS DOUBLE) AS momentum_score,
        50.0 AS rsi14, 0.0 AS dist_sma20, 0.0 AS mean_reversion_score, true AS above_sma20
    FROM VALUES ('1210', 2.5D, 0.01D, 7L, 3L), ('1215', 2.0D, 0.0D, -7L, -4L), ('1216', 3.5D, 0.02D, NULL, 2L), ('1217', NULL, 0.99D, 7L, 0L)
        AS t(ticker, volume_z, range_pos, foreign_net, streak)
"""
EXPECTED = {
    "volume_anomalies": ["1216", "1210"],
    "near_52w_low": ["1215", "1210", "1216"],
    "near_52w_high": ["1217"],
    "both_bought": ["1210", "1217"],
    "active_streaks": ["1210", "1215"],
    "top_foreign_sells": ["1215", "1210", "1217"],
    "momentum_ranking": [],
}


def test_screens_list_what_they_look_for(spark):
    snapshot = spark.sql(SNAPSHOT)
    together = all_screens(snapshot).orderBy("section", "rank").collect()
    for name, tickers in EXPECTED.items():
        assert [r["ticker"] for r in run_screen(snapshot, name).orderBy("rank").collect()] == tickers
        assert [r["ticker"] for r in together if r["section"] == name] == tickers
