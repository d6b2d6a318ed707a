"""How the picks of screens did afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.panel import by_ticker


def later_returns(snapshots: DataFrame, prices: DataFrame, horizons: tuple[int, ...]) -> DataFrame:
    """``date, ticker, horizon, return``: from each snapshot (``ticker, date, adj_close``) over so many trading days.

    The market's trading days count, not the ticker's bars. A delisted ticker keeps its
    last price. Days with fewer than ``horizon`` after them are left out.
    """
    # One row per trading day, which a single task can number.
    days = prices.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date")))
    numbered = by_ticker(prices.select("ticker", "date", "adj_close")).join(F.broadcast(days), "date")
    by_day = Window.partitionBy("ticker").orderBy("day")
    until = lambda h: F.last("adj_close", ignorenulls=True).over(by_day.rangeBetween(Window.unboundedPreceding, h))
    later = numbered.select("ticker", "date", "day", F.array(*(F.struct(F.lit(h).alias("horizon"), until(h).alias("later")) for h in horizons)).alias("all"))
    last = days.agg(F.max("day")).first()[0] or 0
    return (
        snapshots.select("ticker", "date", "adj_close").where("adj_close != 0")
        .join(later.select("ticker", "date", "day", F.inline("all")), ["ticker", "date"])
        .where(F.col("day") + F.col("horizon") <= last)
        .select("date", "ticker", "horizon", (F.col("later") / F.col("adj_close") - 1).alias("return"))
    )


def screen_outcomes(picks: DataFrame, returns: DataFrame) -> DataFrame:
    """``section, horizon, picks, mean_return, mean_excess, beat_rate`` of ``picks`` (``date, section, ticker``).

    ``returns`` are those of the whole universe; a pick's excess is over their mean of the day.
    """
    market = returns.groupBy("date", "horizon").agg(F.avg("return").alias("market"))
    picked = picks.join(returns, ["date", "ticker"]).join(market, ["date", "horizon"])
    excess = F.col("return") - F.col("market")
    return picked.groupBy("section", "horizon").agg(
        F.count("*").alias("picks"), F.avg("return").alias("mean_return"), F.avg(excess).alias("mean_excess"),
        F.avg((excess > 1e-9).cast("double")).alias("beat_rate"),
    )
