"""The trading calendar: a date is a trading day when some stored bar has it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.panel import date_range


def trading_days(bars: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Distinct bar dates with ``start <= date <= end``, sorted.

    The range filter pushes into the scan; partial aggregation leaves at most
    one row per date and input partition before the shuffle.
    """
    return date_range(bars, start, end).select("date").distinct().orderBy("date")


def last_trading_day(bars: DataFrame, bound: dt.date | None = None) -> DataFrame:
    """One row: the latest bar date on or before ``bound`` (null if none)."""
    return date_range(bars, None, bound).agg(F.max("date").alias("date"))


def resolve_as_of(bars: DataFrame, requested: dt.date | None = None) -> dt.date | None:
    """The last trading day on or before ``requested`` as a driver-side literal.

    One small aggregate; using its result as a literal lets later date filters
    push down into the scans.
    """
    return last_trading_day(bars, requested).first()["date"]


def previous_trading_day(bars: DataFrame) -> DataFrame:
    """For each distinct bar date, the latest distinct date strictly before it.

    Dates are ordered within their year (one small window per year); the
    first date of a year takes the last date of the latest earlier year, from
    a per-year summary of a few dozen rows.
    """
    days = bars.select("date").distinct().withColumn("year", F.year("date"))
    within = days.withColumn("previous", F.lag("date").over(Window.partitionBy("year").orderBy("date")))
    year_last = days.groupBy("year").agg(F.max("date").alias("year_last"))
    carried = year_last.select(
        "year",
        F.max("year_last")
        .over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1))
        .alias("prior_year_last"),
    )
    return (
        within.join(F.broadcast(carried), "year", "left")
        .select("date", F.coalesce("previous", "prior_year_last").alias("previous"))
        .orderBy("date")
    )


def is_trading_day(bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar day of ``[start, end]`` with whether any bar has it."""
    spark = bars.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )
    traded = date_range(bars, start, end).select("date").distinct().withColumn("trading", F.lit(True))
    return (
        days.join(traded, "date", "left")
        .select("date", F.coalesce("trading", F.lit(False)).alias("trading"))
        .orderBy("date")
    )


def listed_days(bars: DataFrame) -> DataFrame:
    """``ticker, date`` of every trading day from a ticker's first bar to its last.

    Each span is expanded to its calendar days and equi-joined to the trading
    calendar, which is broadcast: it holds at most one row per calendar day.
    """
    days = bars.select("date").distinct()
    spans = bars.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    every = F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("date")
    return spans.select("ticker", every).join(F.broadcast(days), "date").select("ticker", "date")


def calendar_gaps(bars: DataFrame, flows: DataFrame) -> DataFrame:
    """Trading days inside each ticker's listed span with no bar or no flow row.

    The span of a ticker runs from its first to its last bar. A missing bar
    is reported as dataset ``prices``; a bar without a flow row as ``flows``.
    """
    have_bar = bars.select("ticker", "date")
    missing_bar = listed_days(bars).join(have_bar, ["ticker", "date"], "left_anti").withColumn("dataset", F.lit("prices"))
    have_flow = flows.select("ticker", "date")
    missing_flow = (
        have_bar.distinct().join(have_flow, ["ticker", "date"], "left_anti").withColumn("dataset", F.lit("flows"))
    )
    return missing_bar.select("ticker", "date", "dataset").unionByName(missing_flow.select("ticker", "date", "dataset"))
