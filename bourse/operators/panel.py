"""The daily panel: bars with their flows, restricted to ticker sets and dates."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FLOW_COLUMNS = ["foreign_net_shares", "trust_net_shares", "dealer_net_shares"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
#: A task that follows tickers through their history sorts about this many rows, however large the table is.
TASK_ROWS = 150_000

# Joins against key sets (universe, watchlist, holdings, envelope lists) carry
# no broadcast hint: Spark broadcasts a side only when its measured size is
# under spark.sql.autoBroadcastJoinThreshold (at run time under adaptive
# execution) and falls back to a shuffle join otherwise, so nothing is
# broadcast without a size check and no extra counting job is needed.


def ticker_set(ticker_sets: DataFrame, name: str) -> DataFrame:
    """Distinct ticker texts of one named set, exactly as written."""
    return ticker_sets.filter(F.col("set_name") == name).select("ticker").distinct()


def restrict_to_universe(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep rows whose ticker is in ``universe`` (exact text; repeats do not multiply)."""
    keys = universe.select("ticker").distinct()
    return df.join(keys, on="ticker", how="left_semi")


def by_ticker(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by ticker, for windows over each ticker's history.

    These widen every row many times over, so Spark's own choice of partitions, by the bytes
    that it shuffles, would let a task's memory grow far beyond them. The rows are counted first.
    """
    partitions = max(math.ceil(rows.count() / TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(partitions, "ticker")


def date_range(df: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows with ``start <= date <= end``; either bound may be open.

    Literal bounds push down into the Parquet scan.
    """
    if start is not None:
        df = df.filter(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.filter(F.col("date") <= F.lit(end))
    return df


def attach_flows(bars: DataFrame, flows: DataFrame) -> DataFrame:
    """Left-join each bar to the flow row of its ticker and date.

    Written as a union of both tables on one partitioning by ticker plus a
    same-day window, instead of a join on ``(ticker, date)``: the later
    per-ticker windows then reuse that single exchange, where a join would
    shuffle both tables on the pair and the windows once more on the ticker.
    Every bar row is kept once; a missing flow row leaves nulls; flow rows
    without a bar vanish; repeated flow copies do not multiply bars.
    """
    bar_cols = ["ticker", "date", *[c for c in PRICE_COLUMNS if c in bars.columns]]
    tagged_bars = bars.select(*bar_cols, F.lit(True).alias("__is_bar"))
    tagged_flows = flows.select("ticker", "date", *FLOW_COLUMNS, F.lit(False).alias("__is_bar"))
    both = by_ticker(tagged_bars.unionByName(tagged_flows, allowMissingColumns=True))
    same_day = Window.partitionBy("ticker", "date")
    filled = both.select(
        *bar_cols,
        "__is_bar",
        *[F.max(F.when(~F.col("__is_bar"), F.col(c))).over(same_day).alias(c) for c in FLOW_COLUMNS],
    )
    return filled.filter(F.col("__is_bar")).drop("__is_bar")


def price_flow_panel(
    bars: DataFrame,
    flows: DataFrame,
    tickers: DataFrame | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Stored prices with their flows for a ticker set and inclusive date range."""
    bars = date_range(bars, start, end)
    flows = date_range(flows, start, end)
    if tickers is not None:
        bars = restrict_to_universe(bars, tickers)
        flows = restrict_to_universe(flows, tickers)
    return attach_flows(bars, flows)


def tracked_tickers(ticker_sets: DataFrame, holdings: DataFrame) -> DataFrame:
    """Distinct union of every ticker-set entry and every held ticker."""
    return ticker_sets.select("ticker").unionByName(holdings.select("ticker")).distinct()
