"""Holes in stored prices and flows, and what fills them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators.calendar import listed_days
from bourse.schemas import FLOWS, PRICES

KEYS = ["ticker", "date"]


def filled_prices(bars: DataFrame, vendor: DataFrame, exchange: DataFrame) -> DataFrame:
    """Days within a ticker's span that have no close, with the price row that fills each.

    The ``vendor`` row counts if it has a close, else the quote of the
    ``exchange`` (``close``, ``volume``), whose close then is the adjusted one too.
    ``filled_from`` says which, or ``none``.
    """
    holes = listed_days(bars).join(bars.where("close IS NOT NULL").select(*KEYS), KEYS, "left_anti")
    quote = F.struct(*(F.col(c) if c in ("close", "volume") else F.lit(None).alias(c) for c in PRICES.names[2:])).alias("quote")
    found = holes.join(vendor.where("close IS NOT NULL").select(*KEYS, F.struct(*PRICES.names[2:]).alias("row")), KEYS, "left")
    found = found.join(exchange.select(*KEYS, quote), KEYS, "left")
    source = F.when(F.col("row").isNotNull(), "vendor").when(F.col("quote").isNotNull(), "exchange").otherwise("none")

    def value(name: str) -> F.Column:
        quoted = F.col("quote")["close" if name == "adj_close" else name]
        return F.when(F.col("row").isNotNull(), F.col("row")[name]).otherwise(quoted).cast(PRICES[name].dataType).alias(name)

    return found.select(*KEYS, source.alias("filled_from"), *map(value, PRICES.names[2:]))


def filled_flows(bars: DataFrame, flows: DataFrame, vendor: DataFrame) -> DataFrame:
    """Days on which a ticker has a bar and no flows, with the ``vendor`` row that fills each."""
    holes = bars.select(*KEYS).distinct().join(flows.select(*KEYS), KEYS, "left_anti")
    found = holes.join(vendor.withColumn("there", F.lit("vendor")), KEYS, "left")
    return found.select(*KEYS, F.coalesce("there", F.lit("none")).alias("filled_from"), *FLOWS.names[2:])
