"""Market regime: breadth above moving averages and a bull, neutral or bear vote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vote thresholds: a share of tickers above an average at or past BULL_SHARE
# (or at or below BEAR_SHARE), and the sign of the median 20-bar return.
BULL_SHARE = 0.60
BEAR_SHARE = 0.40
VOTES_TO_DECIDE = 2


def market_regime(snapshot: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """One regime row per snapshot date (or per row of ``dates`` when given).

    ``breadth_n`` counts rows with both trend flags non-null; the two shares
    are over those rows; ``median_ret_20`` is the exact median of non-null
    ``ret_20`` over all rows (0.0 if none). Each share at or above 0.60 and a
    positive median is a bull vote; each share at or below 0.40 and a
    negative median a bear vote; two votes of one side decide, otherwise
    Neutral. With nothing scored every number is 0.
    """
    scored = F.col("above_sma20").isNotNull() & F.col("above_sma60").isNotNull()
    agg = snapshot.groupBy("date").agg(
        F.count_if(scored).alias("breadth_n"),
        F.count_if(scored & F.col("above_sma20")).alias("n20"),
        F.count_if(scored & F.col("above_sma60")).alias("n60"),
        F.median("ret_20").alias("median_ret_20"),
    )
    if dates is not None:
        agg = dates.select("date").join(agg, "date", "left")
    n = F.coalesce(F.col("breadth_n"), F.lit(0)).cast("long")
    p20 = F.try_divide(F.col("n20").cast("double"), n.cast("double"))
    p60 = F.try_divide(F.col("n60").cast("double"), n.cast("double"))
    med = F.coalesce(F.col("median_ret_20"), F.lit(0.0))

    def votes(*conds) -> F.Column:
        return sum((F.when(c, 1).otherwise(0) for c in conds), F.lit(0)).cast("int")

    bull = votes(p20 >= BULL_SHARE, p60 >= BULL_SHARE, med > 0)
    bear = votes(p20 <= BEAR_SHARE, p60 <= BEAR_SHARE, med < 0)
    scored_any = n > 0
    zero_d, zero_i = F.lit(0.0), F.lit(0).cast("int")
    return agg.select(
        "date",
        F.when(scored_any & (bull >= VOTES_TO_DECIDE), F.lit("Bull"))
        .when(scored_any & (bear >= VOTES_TO_DECIDE), F.lit("Bear"))
        .otherwise(F.lit("Neutral"))
        .alias("regime"),
        n.alias("breadth_n"),
        F.when(scored_any, p20).otherwise(zero_d).alias("pct_above_sma20"),
        F.when(scored_any, p60).otherwise(zero_d).alias("pct_above_sma60"),
        F.when(scored_any, med).otherwise(zero_d).alias("median_ret_20"),
        F.when(scored_any, bull).otherwise(zero_i).alias("bull_votes"),
        F.when(scored_any, bear).otherwise(zero_i).alias("bear_votes"),
    )
