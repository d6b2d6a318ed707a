"""Which tickers move alike."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.windows import bars

#: Tickers whose returns one task compares with as many others at once.
BLOCK = 500


def daily_returns(prices: DataFrame) -> DataFrame:
    """Return of each bar over the ticker's bar before, from adjusted closes; null if either is null or 0."""
    before = F.lag("adj_close").over(bars())
    usable = (F.col("adj_close") != 0) & (before != 0)
    return prices.select("ticker", "date", F.when(usable, F.col("adj_close") / before - 1).alias("return"))


def _correlations(own: np.ndarray, other: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson coefficients of the rows of two tables (NaN: no return), each over the days that both have, and their number."""
    sides = []
    for returns in (own, other):
        there = ~np.isnan(returns)
        raw = np.where(there, returns, 0.0)
        mean = raw.sum(axis=1, keepdims=True) / np.maximum(there.sum(axis=1, keepdims=True), 1)
        sides.append((there.astype(float), np.where(there, raw - mean, 0.0), raw**2))
    (a, x, x_raw), (b, y, y_raw) = sides
    days = a @ b.T
    n = np.maximum(days, 1)
    spread_x, spread_y = x**2 @ b.T - (x @ b.T) ** 2 / n, a @ (y**2).T - (a @ y.T) ** 2 / n
    # What is left of equal returns by rounding is no spread.
    varied = (days >= least_days) & (spread_x > 1e-12 * (x_raw @ b.T)) & (spread_y > 1e-12 * (a @ y_raw.T))
    shared = x @ y.T - (x @ b.T) * (a @ y.T) / n
    return np.where(varied, shared / np.sqrt(np.where(varied, spread_x * spread_y, 1.0)), np.nan), days


def closest_peers(prices: DataFrame, last_days: int = 250, least_days: int = 120, top: int = 5) -> DataFrame:
    """``ticker, rank, peer, correlation, days``: the ``top`` tickers with the most similar returns.

    Returns of the market's last ``last_days`` trading days count; two tickers
    need ``least_days`` of them in common, with returns that are not all equal.

    Every two tickers have to be compared, so they are dealt into blocks of
    about :data:`BLOCK`. A task multiplies the returns of two blocks and keeps the
    ``top`` of each ticker; what a ticker has kept in all blocks is then ranked.
    """
    first = prices.select("date").distinct().orderBy(F.desc("date")).limit(last_days).agg(F.min("date")).first()[0]
    recent = daily_returns(prices).where((F.col("date") >= F.lit(first).cast("date")) & F.col("return").isNotNull())
    series = recent.groupBy("ticker").agg(F.collect_list("date").alias("dates"), F.collect_list("return").alias("returns"))
    blocks = math.ceil(prices.select("ticker").distinct().count() / BLOCK) or 1
    series = series.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    def compare(both: pd.DataFrame) -> pd.DataFrame:
        own, other = both[both["asks"]], both[~both["asks"]]
        calendar = np.unique(np.concatenate(both["dates"].to_numpy()))

        def table(side: pd.DataFrame) -> np.ndarray:
            returns = np.full((len(side), len(calendar)), np.nan)
            for row, dates, values in zip(returns, side["dates"], side["returns"]):
                row[np.searchsorted(calendar, dates)] = values
            return returns

        found, peers = [], other["ticker"].to_numpy()
        if len(own) and len(other):
            for ticker, row, days in zip(own["ticker"], *_correlations(table(own), table(other), least_days)):
                known = np.flatnonzero(~np.isnan(row) & (peers != ticker))
                best = known[np.lexsort((peers[known].astype(str), -row[known].round(9)))[:top]]
                found += [(ticker, peers[i], row[i], int(days[i])) for i in best]
        return pd.DataFrame(found, columns=["ticker", "peer", "correlation", "days"])

    asking = series.select(F.col("block").alias("own"), every.alias("other"), F.lit(True).alias("asks"), "ticker", "dates", "returns")
    asked = series.select(every.alias("own"), F.col("block").alias("other"), F.lit(False), "ticker", "dates", "returns")
    kept = asking.union(asked).groupBy("own", "other").applyInPandas(compare, "ticker string, peer string, correlation double, days long")
    order = Window.partitionBy("ticker").orderBy(F.round("correlation", 9).desc(), "peer")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("ticker", "rank", "peer", "correlation", "days")
