"""Research jobs over the stored tables of one folder: signals, price limits, factor tests and backtests."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import account, backtest, dividends, factors, limits, outcomes, peers, signals, tuning
from bourse.operators.panel import attach_flows, restrict_to_universe, ticker_set
from bourse.operators.screens import all_screens
from bourse.operators.snapshot import feature_snapshots
from bourse.sources.tables import read_table, run_folder, written


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return attach_flows(read_table(spark, root, "daily_bars"), read_table(spark, root, "daily_flows"))


def limit_move_flags(spark: SparkSession, root: str) -> DataFrame:
    """Which bars closed at their daily price limit, where an order may not fill."""
    moves = limits.limit_moves(read_table(spark, root, "daily_bars"))
    return moves.select("ticker", "date", "close", "prev_close", "limit_up", "limit_down", "move")


def indicator_cross_signals(spark: SparkSession, root: str) -> DataFrame:
    """Crossovers of the 20- and 60-bar averages and three-day signals of each kind of investor."""
    found = signals.cross_signals(_panel(spark, root))
    return found.select("ticker", "date", "sma_cross", "foreign_signal", "trust_signal", "dealer_signal")


def dividend_adjusted_close(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted closes from raw closes and payouts, without a vendor's own."""
    return dividends.dividend_adjusted_close(read_table(spark, root, "daily_bars"), read_table(spark, root, "dividend_events"))


def factor_quintile_returns(spark: SparkSession, root: str) -> DataFrame:
    """Next-month return of each quintile of the momentum and mean-reversion scores."""
    return factors.quintile_returns(_panel(spark, root), read_table(spark, root, "daily_bars"))


def strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every position that the trust-momentum strategy would have taken."""
    return backtest.backtest(_panel(spark, root)).drop("entry_value", "exit_value")


def backtest_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Growth, risk and win rate of the backtested book; its trades and daily equity are written to ``out``."""
    out = out or run_folder(spark, "backtest")
    trades = written(backtest.backtest(_panel(spark, root)), f"{out}/trades")
    equity = written(backtest.daily_equity(trades, read_table(spark, root, "daily_bars")), f"{out}/equity")
    return backtest.book_metrics(equity, trades)


def portfolio_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cash and equity of one account that follows the strategy, day by day.

    Its trades and its growth, risk, turnover and costs are written to ``out``.
    """
    out = out or run_folder(spark, "portfolio_backtest")
    ledger = written(account.account_ledger(backtest.possible_trades(_panel(spark, root)), read_table(spark, root, "daily_bars")), f"{out}/ledger")
    days = ledger.where("date IS NOT NULL").select("date", "positions", "cash", "equity", "traded", "costs")
    trades = written(ledger.where("ticker IS NOT NULL").select("ticker", "shares", "entry_date", "exit_date", "net_return"), f"{out}/trades")
    written(account.account_metrics(days, trades), f"{out}/metrics")
    return days


def walk_forward_test(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What the settings with the best three past years gained in the next, against the usual ones.

    The sum of each setting is written to ``out`` as a table of runs.
    """
    out = out or run_folder(spark, "walk_forward")
    settings = [backtest.Settings(*values) for values in product((10, 20), (60, 120), (1, 3), (8, 12))]
    trades = written(backtest.backtests(_panel(spark, root), settings), f"{out}/trades")
    tried = spark.createDataFrame([(s.fast, s.slow, s.days, s.stop) for s in settings], "fast int, slow int, days int, stop int")
    written(tried.join(tuning.runs(trades), tuning.SETTINGS, "left").fillna(0), f"{out}/runs")
    years = read_table(spark, root, "daily_bars").select(F.year("date").alias("year")).distinct()
    return tuning.walk_forward(trades, years)


def screen_outcomes(spark: SparkSession, root: str, horizons: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """How the picks of every screen on every trading day did against the universe."""
    bars, universe = read_table(spark, root, "daily_bars"), ticker_set(read_table(spark, root, "ticker_sets"), "universe")
    snapshots = written(feature_snapshots(restrict_to_universe(_panel(spark, root), universe)), run_folder(spark, "screen_outcomes"))
    returns = written(outcomes.later_returns(snapshots, bars, horizons), run_folder(spark, "later_returns"))
    return outcomes.screen_outcomes(all_screens(snapshots), returns)


def closest_peers(spark: SparkSession, root: str) -> DataFrame:
    """For every ticker the five others that moved most like it over the last year."""
    return peers.closest_peers(read_table(spark, root, "daily_bars"))
