"""Holdings marked to market, portfolio totals and the watchlist view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.exprs import safe_div
from bourse.operators.panel import date_range


def _usable_close(c: F.Column) -> F.Column:
    return c.isNotNull() & (c != 0)


def last_bars(bars: DataFrame, tickers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per ticker of ``tickers``: its last bar on or before ``as_of`` with the close before it.

    ``close`` is that bar's raw close (possibly null) and ``prev`` the raw
    close of the bar before; one aggregate per ticker over that ticker's bars.
    """
    held = bars.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    held = date_range(held, None, as_of).withColumn(
        "prev", F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    )
    return held.groupBy("ticker").agg(
        F.max_by(F.struct("date", "close", "prev"), "date").alias("last")
    ).select("ticker", F.col("last.date").alias("bar_date"), "last.close", "last.prev")


def mark_to_market(holdings: DataFrame, bars: DataFrame, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Value each holding at its latest close, with day move and unrealised profit.

    A null or zero close nulls the four derived numbers; a zero average cost
    nulls ``unrealized_pct``. ``rsi14``, ``above_sma20`` and ``foreign_streak``
    come from the snapshot only (null when the ticker is not in it).
    """
    marks = last_bars(bars, holdings, as_of)
    snap = snapshot.select("ticker", "rsi14", "above_sma20", "foreign_streak")
    close = F.col("close")
    ok = _usable_close(close)
    qty = F.col("qty").cast("double")
    value = qty * close
    return (
        holdings.join(marks, "ticker", "left")
        .join(snap, "ticker", "left")
        .select(
            "ticker",
            "qty",
            "avg_cost",
            close.alias("close"),
            F.when(ok, safe_div(close, F.col("prev")) - 1.0).alias("day_move"),
            F.when(ok, value).alias("market_value"),
            F.when(ok, value - qty * F.col("avg_cost")).alias("unrealized_pnl"),
            F.when(ok, safe_div(close, F.col("avg_cost")) - 1.0).alias("unrealized_pct"),
            "rsi14",
            "above_sma20",
            "foreign_streak",
        )
    )


def portfolio_totals(marks: DataFrame) -> DataFrame:
    """One row: total market value and unrealised profit, nulls counted as 0."""
    return marks.agg(
        F.sum(F.coalesce(F.col("market_value"), F.lit(0.0))).alias("market_value"),
        F.sum(F.coalesce(F.col("unrealized_pnl"), F.lit(0.0))).alias("unrealized_pnl"),
    ).select(
        F.coalesce("market_value", F.lit(0.0)).alias("market_value"),
        F.coalesce("unrealized_pnl", F.lit(0.0)).alias("unrealized_pnl"),
    )


def watchlist_view(snapshot: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Snapshot rows of watched tickers (not restricted to the universe)."""
    keys = watchlist.select("ticker").distinct()
    return snapshot.join(keys, "ticker", "left_semi").select(
        "ticker", "close", "ret_1", "ret_20", "rsi14", "above_sma20", "momentum_score", "foreign_streak"
    )


def holdings_value_history(holdings: DataFrame, bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Market value and unrealised profit of the holdings on each trading day.

    For trading day ``t`` a holding is marked at the raw close of its
    ticker's last bar on or before ``t``. Each holding is expanded to the
    calendar days of the range and equi-joined to the trading calendar
    (broadcast, one row per day at most); the as-of close then comes from one
    running window per ticker over its bars and its probe dates together.
    """
    days = date_range(bars, start, end).select("date").distinct()
    probes = (
        holdings.select(
            "ticker", "qty", "avg_cost",
            F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date"),
        )
        .join(F.broadcast(days), "date")
        .withColumn("__probe", F.lit(1))
    )
    held = bars.join(holdings.select("ticker").distinct(), "ticker", "left_semi")
    held = date_range(held, None, end).select(
        "ticker", "date", F.struct(F.col("close")).alias("__bar"), F.lit(0).alias("__probe")
    )
    both = probes.unionByName(held, allowMissingColumns=True)
    w = Window.partitionBy("ticker").orderBy("date", "__probe").rowsBetween(Window.unboundedPreceding, 0)
    marked = both.withColumn("__last", F.last("__bar", ignorenulls=True).over(w)).filter(F.col("__probe") == 1)
    close = F.col("__last.close")
    ok = _usable_close(close)
    qty = F.col("qty").cast("double")
    return marked.select(
        "date",
        "ticker",
        close.alias("close"),
        F.when(ok, qty * close).alias("market_value"),
        F.when(ok, qty * close - qty * F.col("avg_cost")).alias("unrealized_pnl"),
    )
