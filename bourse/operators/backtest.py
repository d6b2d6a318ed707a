"""Backtest of the trust-momentum strategy and the growth of a book that follows it.

Each ticker trades alone with one position at a time. Orders are placed at a
close and filled at a later open, at raw prices; returns use adjusted prices
and include commission, tax and slippage.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from bourse.functions.windows import bars, running
from bourse.operators.limits import limit_moves
from bourse.operators.signals import cross_signals, crossing, trade_run

#: What a buyer pays and a seller gets per unit of price, after costs.
BUY_COST, SELL_YIELD = 1.0012125, 0.9957875
#: A position is sold this far below its peak, or after so many bars.
TRAILING_STOP, HOLDING_BARS = 0.12, 60
BARS_PER_YEAR = 252
#: The signal at a close that orders a buy.
BUY = "sma_cross = 1 AND trust_signal = 1"

TRADES = (
    "ticker string, entry_date date, entry_price double, exit_date date, exit_price double, "
    "exit_reason string, net_return double, entry_value double, exit_value double"
)


@dataclass(frozen=True)
class Settings:
    """Bars of the two averages and of the run of trust buying, and the trailing stop in percent."""

    fast: int = 20
    slow: int = 60
    days: int = 3
    stop: int = 12


def _ticker_trades(history: pd.DataFrame, buy: str = "buy", stop: float = TRAILING_STOP, every: bool = False) -> pd.DataFrame:
    """The positions of one ticker, from its bars with ``buy``, ``can_buy`` and ``can_sell``.

    With ``every``, also those that begin while another is held, each with its ``marks``: the
    adjusted closes from the entry to the bar before the exit, and their ``mark_dates``.
    """
    history = history.sort_values("date", ignore_index=True)
    opens, adjusted = history["open"].to_numpy(float), history["adj_close"].to_numpy(float)
    values = opens * history["factor"].to_numpy(float)
    dates = history["date"]
    entries = np.flatnonzero(history[buy].shift(fill_value=False) & history["can_buy"])
    sellable = np.flatnonzero(history["can_sell"])
    rows, marks, free_from = [], [], 0
    for entry in entries:
        if entry < free_from and not every:
            continue
        held = adjusted[entry : entry + HOLDING_BARS]
        stopped = np.flatnonzero(held <= (1 - stop) * np.fmax.accumulate(held) * (1 + 1e-12))
        ordered = entry + (stopped[0] if len(stopped) else HOLDING_BARS - 1)
        fill = np.searchsorted(sellable, ordered, side="right")
        bought = (history["ticker"][0], dates[entry], opens[entry])
        end = sellable[fill] if fill < len(sellable) else len(history)
        marks.append((dates[entry:end].to_list(), adjusted[entry:end]))
        if fill == len(sellable):
            rows.append((*bought, None, None, "open", None, values[entry], None))
            free_from = end
            continue
        gain = SELL_YIELD * values[end] / (BUY_COST * values[entry]) - 1
        reason = "trailing_stop" if len(stopped) else "holding_days"
        rows.append((*bought, dates[end], opens[end], reason, gain, values[entry], values[end]))
        free_from = end + 1
    found = pd.DataFrame(rows, columns=[field.split()[0] for field in TRADES.split(", ")])
    lists = (pd.Series([m[i] for m in marks], dtype=object) for i in (0, 1))
    return found.assign(**dict(zip(("mark_dates", "marks"), lists))) if every else found


def _histories(panel: DataFrame, buys: dict[str, Column]) -> GroupedData:
    """The bars of each ticker with what may be bought or sold at their open, and the signals ``buys`` at their close."""
    signals = limit_moves(panel)
    trades = F.lit(True)
    for column in ("open", "close", "adj_close", "volume"):
        trades = trades & F.coalesce(F.col(column) != 0, F.lit(False))
    history = signals.select(
        "ticker", "date", "open", "adj_close",
        F.try_divide("adj_close", "close").alias("factor"),
        *(F.coalesce(buy, F.lit(False)).alias(name) for name, buy in buys.items()),
        (trades & ~F.coalesce(F.col("open") >= F.col("limit_up"), F.lit(False))).alias("can_buy"),
        (trades & ~F.coalesce(F.col("open") <= F.col("limit_down"), F.lit(False))).alias("can_sell"),
    )
    return history.groupBy("ticker")


def backtest(panel: DataFrame) -> DataFrame:
    """Every filled buy of the strategy, with its sale if there is one.

    A close with ``sma_cross`` 1 and ``trust_signal`` 1 orders a buy for the
    next open only; a sale waits for the first open that can fill. Nothing
    fills without trade or price, a buy not at the upper limit and a sale not
    at the lower one. ``entry_value`` and ``exit_value`` are the adjusted fills.

    Positions of a ticker depend on each other, so its bars (one a day) are
    walked through in one group, on the partitioning that the windows use.
    """
    return _histories(cross_signals(panel), {"buy": F.expr(BUY)}).applyInPandas(lambda h: _ticker_trades(h), TRADES)


def possible_trades(panel: DataFrame) -> DataFrame:
    """Every buy that could fill, also those that a position held at the time rules out, with ``marks`` (see the trades of a ticker)."""
    every = lambda history: _ticker_trades(history, every=True)
    return _histories(cross_signals(panel), {"buy": F.expr(BUY)}).applyInPandas(every, f"{TRADES}, mark_dates array<date>, marks array<double>")


def backtests(panel: DataFrame, settings: list[Settings]) -> DataFrame:
    """The trades of :func:`backtest` for each of several settings (``fast, slow, days, stop``), in one pass over the bars."""
    for fast, slow in sorted({(s.fast, s.slow) for s in settings}):
        panel = crossing(panel, fast, slow, f"cross_{fast}_{slow}")
    panel = panel.withColumns({f"trust_{days}": trade_run("trust", days) for days in {s.days for s in settings}})
    name = lambda s: f"buy_{s.fast}_{s.slow}_{s.days}"
    buys = {name(s): (F.col(f"cross_{s.fast}_{s.slow}") == 1) & (F.col(f"trust_{s.days}") == 1) for s in settings}

    def trades(history: pd.DataFrame) -> pd.DataFrame:
        found = [_ticker_trades(history, name(s), s.stop / 100).assign(**asdict(s)).astype(object) for s in settings]
        return pd.concat(found, ignore_index=True)

    return _histories(panel, buys).applyInPandas(trades, f"{TRADES}, fast int, slow int, days int, stop int")


def daily_equity(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """``date, book_return, equity`` from the first entry to the last bar of the market.

    The book holds all open positions at equal weight; a day without any
    returns 0. The calendar has one row per trading day and is the only thing
    that a single task puts in order.
    """
    bought = trades.select("ticker", F.col("entry_date").alias("date"), F.struct("entry_date", "exit_date", "entry_value", "exit_value").alias("bought"))
    position = F.last("position", ignorenulls=True).over(running())
    before = F.last("adj_close", ignorenulls=True).over(bars().rowsBetween(Window.unboundedPreceding, -1))
    held = (
        prices.select("ticker", "date", "adj_close")
        .join(bought.withColumnRenamed("bought", "position"), ["ticker", "date"], "left")
        .withColumns({"position": position, "before": before})
        .where("position IS NOT NULL AND (position.exit_date IS NULL OR date <= position.exit_date)")
    )
    start = F.when(F.col("date") == F.col("position.entry_date"), BUY_COST * F.col("position.entry_value")).otherwise(F.col("before"))
    end = F.when(F.col("date") == F.col("position.exit_date"), SELL_YIELD * F.col("position.exit_value")).otherwise(F.coalesce("adj_close", start))
    returns = held.groupBy("date").agg(F.avg(F.try_divide(end, start) - 1).alias("book_return"))
    first = trades.agg(F.min("entry_date")).first()[0]
    days = prices.where(F.col("date") >= F.lit(first).cast("date")).select("date").distinct()
    book = days.join(returns, "date", "left").select("date", F.coalesce("book_return", F.lit(0.0)).alias("book_return"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return book.withColumn("equity", F.product(1 + F.col("book_return")).over(so_far))


def book_metrics(equity: DataFrame, trades: DataFrame) -> DataFrame:
    """One row: ``days, trades, win_rate, cagr, sharpe, max_drawdown``; what is undefined is null."""
    peak = F.greatest(F.lit(1.0), F.max("equity").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)))
    sold = trades.where("exit_date IS NOT NULL").select((F.col("net_return") > 0).cast("double").alias("won"))
    both = equity.withColumn("drawdown", F.col("equity") / peak - 1).unionByName(sold, allowMissingColumns=True)
    days = F.count("equity")
    return both.agg(
        days.alias("days"),
        F.count("won").alias("trades"),
        F.avg("won").alias("win_rate"),
        (F.pow(F.max_by("equity", "date"), F.try_divide(F.lit(BARS_PER_YEAR), days)) - 1).alias("cagr"),
        (F.sqrt(F.lit(BARS_PER_YEAR)) * F.try_divide(F.avg("book_return"), F.stddev_samp("book_return"))).alias("sharpe"),
        F.min("drawdown").alias("max_drawdown"),
    )
