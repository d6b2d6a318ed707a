"""Closes adjusted for dividends, rebuilt from raw closes and payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dividend_adjusted_close(prices: DataFrame, events: DataFrame) -> DataFrame:
    """``ticker, date, close, factor, adj_close`` of every bar.

    A payout of ``cash`` money and ``stock`` new shares per share scales all
    closes before its ``ex_date`` by ``(base - cash) / (base * (1 + stock))``,
    ``base`` being the last close before that day. Equal events count once,
    others of one day add up. An event without a base or a later bar, or with
    a ratio that is not a finite number above 0, changes nothing.

    Bars and events share one shuffle by ticker and running windows in either
    direction, so the work per row is constant.
    """
    nothing = F.lit(0.0)
    paid = (
        events.select("ticker", "ex_date", F.coalesce("cash", nothing).alias("cash"), F.coalesce("stock", nothing).alias("stock"))
        .distinct()
        .groupBy("ticker", F.col("ex_date").alias("date"))
        .agg(F.sum("cash").alias("cash"), F.sum("stock").alias("stock"))
    )
    # An event sorts before the bar of its day: that bar is already without the payout.
    both = (
        prices.select("ticker", "date", "close", F.lit(1).alias("bar"))
        .unionByName(paid.withColumn("bar", F.lit(0)), allowMissingColumns=True)
        .repartition("ticker")
    )
    earlier = Window.partitionBy("ticker").orderBy("date", "bar").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("ticker").orderBy(F.desc("date"), F.desc("bar")).rowsBetween(Window.unboundedPreceding, 0)
    base = F.last("close", ignorenulls=True).over(earlier)
    ratio = F.try_divide(base - F.col("cash"), base * (1 + F.col("stock")))
    sound = (F.col("bar") == 0) & (F.col("ratio") > 0) & (F.col("ratio") < float("inf")) & (F.max("bar").over(later) == 1)
    scaled = both.withColumn("ratio", ratio).withColumn("ratio", F.when(sound, F.col("ratio")))
    factor = F.coalesce(F.product("ratio").over(later), F.lit(1.0))
    return scaled.withColumn("factor", factor).where("bar = 1").select(
        "ticker", "date", "close", "factor", (F.col("close") * F.col("factor")).alias("adj_close")
    )
