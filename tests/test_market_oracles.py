"""Market jobs against independent DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from bourse.plans import market, market_sql
from tests.oracle import assert_same

CASES = [
    ("trading_days", market.trading_days, market_sql.TRADING_DAYS_SQL),
    ("last_trading_day", market.last_trading_day, market_sql.LAST_TRADING_DAY_SQL),
    ("previous_trading_day", market.previous_trading_day, market_sql.PREVIOUS_TRADING_DAY_SQL),
    ("is_trading_day", market.is_trading_day, market_sql.IS_TRADING_DAY_SQL),
    ("calendar_gap_report", market.calendar_gap_report, market_sql.CALENDAR_GAP_REPORT_SQL),
    ("price_flow_panel", market.price_flow_panel_job, market_sql.PRICE_FLOW_PANEL_SQL),
    ("restrict_to_universe", market.restrict_to_universe_job, market_sql.RESTRICT_TO_UNIVERSE_SQL),
    ("tracked_tickers", market.tracked_tickers_job, market_sql.TRACKED_TICKERS_SQL),
    ("sma", market.sma, market_sql.SMA_SQL),
    ("ema", market.ema, market_sql.EMA_SQL),
    ("rsi", market.rsi, market_sql.RSI_SQL),
    ("returns", market.returns, market_sql.RETURNS_SQL),
    ("volume_zscore", market.volume_zscore, market_sql.VOLUME_ZSCORE_SQL),
    ("high_low_52w", market.high_low_52w, market_sql.HIGH_LOW_52W_SQL),
    ("drawdown_from_peak", market.drawdown_from_peak, market_sql.DRAWDOWN_FROM_PEAK_SQL),
    ("flow_sum", market.flow_sum, market_sql.FLOW_SUM_SQL),
    ("flow_streak", market.flow_streak, market_sql.FLOW_STREAK_SQL),
    ("flow_vs_volume", market.flow_vs_volume, market_sql.FLOW_VS_VOLUME_SQL),
    ("feature_snapshot", market.feature_snapshot_job, market_sql.FEATURE_SNAPSHOT_SQL),
    ("momentum_score", market.momentum_score, market_sql.MOMENTUM_SCORE_SQL),
    ("sma_distance", market.sma_distance, market_sql.SMA_DISTANCE_SQL),
    ("trend_flags", market.trend_flags, market_sql.TREND_FLAGS_SQL),
    ("volume_ratio", market.volume_ratio, market_sql.VOLUME_RATIO_SQL),
    ("inst_flow_strength", market.inst_flow_strength, market_sql.INST_FLOW_STRENGTH_SQL),
    ("top_gainers", market.top_gainers, market_sql.TOP_GAINERS_SQL),
    ("top_losers", market.top_losers, market_sql.TOP_LOSERS_SQL),
    ("volume_anomalies", market.volume_anomalies, market_sql.VOLUME_ANOMALIES_SQL),
    ("near_52w_high", market.near_52w_high, market_sql.NEAR_52W_HIGH_SQL),
    ("near_52w_low", market.near_52w_low, market_sql.NEAR_52W_LOW_SQL),
    ("top_foreign_buys", market.top_foreign_buys, market_sql.TOP_FOREIGN_BUYS_SQL),
    ("top_foreign_sells", market.top_foreign_sells, market_sql.TOP_FOREIGN_SELLS_SQL),
    ("both_bought", market.both_bought, market_sql.BOTH_BOUGHT_SQL),
    ("active_streaks", market.active_streaks, market_sql.ACTIVE_STREAKS_SQL),
    ("momentum_ranking", market.momentum_ranking, market_sql.MOMENTUM_RANKING_SQL),
    ("mean_reversion_candidates", market.mean_reversion_candidates, market_sql.MEAN_REVERSION_CANDIDATES_SQL),
    ("market_regime", market.market_regime_job, market_sql.MARKET_REGIME_SQL),
    ("mark_to_market", market.mark_to_market_job, market_sql.MARK_TO_MARKET_SQL),
    ("portfolio_totals", market.portfolio_totals_job, market_sql.PORTFOLIO_TOTALS_SQL),
    ("watchlist_view", market.watchlist_view_job, market_sql.WATCHLIST_VIEW_SQL),
    ("holdings_value_history", market.holdings_value_history_job, market_sql.HOLDINGS_VALUE_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql, rel=1e-8, abs_=1e-9)


MORE = [
    ("apply_indicators", market.apply_indicators_job, market_sql.APPLY_INDICATORS_SQL),
    ("indicator_panel", market.indicator_panel, market_sql.INDICATOR_PANEL_SQL),
    ("ticker_features", market.ticker_features, market_sql.TICKER_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_composed_jobs_match_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql, rel=1e-8, abs_=1e-9)
