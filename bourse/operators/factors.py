"""Whether a score predicts returns: what its quintiles earned in the month after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.snapshot import feature_snapshots

SCORES = ["momentum_score", "mean_reversion_score"]


def month_ends(prices: DataFrame) -> DataFrame:
    """``as_of`` and ``next_as_of``: the last trading days of consecutive months; the last month only ends its predecessor."""
    ends = prices.groupBy(F.trunc("date", "month").alias("month")).agg(F.max("date").alias("as_of"))
    return ends.withColumn("next_as_of", F.lead("as_of").over(Window.orderBy("as_of"))).where("next_as_of IS NOT NULL").drop("month")


def quintile_returns(panel: DataFrame, prices: DataFrame) -> DataFrame:
    """``as_of, factor, quintile, tickers, mean_return``; quintile 1 has the highest scores.

    Scores come from the snapshot of the day. A ticker earns its last
    ``adj_close`` up to the next month end over the one in the snapshot, so one
    that is delisted in between stays in at its last price.
    """
    ends = F.broadcast(month_ends(prices))  # one row per month
    snapshots = feature_snapshots(panel).select("ticker", F.col("date").alias("as_of"), "adj_close", *SCORES).join(ends, "as_of")
    in_month = prices.where("adj_close IS NOT NULL").groupBy("ticker", F.trunc("date", "month").alias("month"))
    later = in_month.agg(F.max_by("adj_close", "date").alias("later"))
    earned = (
        snapshots.where("adj_close != 0")
        .withColumn("month", F.trunc("next_as_of", "month"))
        .join(later, ["ticker", "month"], "left")
        .withColumn("earned", F.coalesce("later", "adj_close") / F.col("adj_close") - 1)
    )
    scored = earned.unpivot(["as_of", "ticker", "earned"], SCORES, "factor", "score").where("score IS NOT NULL")
    group = Window.partitionBy("as_of", "factor")
    rank = F.row_number().over(group.orderBy(F.round("score", 9).desc(), "ticker"))
    ranked = scored.withColumns({"rank": rank, "n": F.count("*").over(group)})
    quintile = (F.floor(5 * (F.col("rank") - 1) / F.col("n")) + 1).cast("int")
    return ranked.groupBy("as_of", "factor", quintile.alias("quintile")).agg(
        F.count("*").alias("tickers"), F.avg("earned").alias("mean_return")
    )
