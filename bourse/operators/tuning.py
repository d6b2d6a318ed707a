"""Whether settings chosen on past years do well in the next."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.backtest import Settings

SETTINGS = ["fast", "slow", "days", "stop"]


def runs(trades: DataFrame) -> DataFrame:
    """One row per setting: its sold ``trades`` and their ``gain``, the sum of their returns."""
    return trades.groupBy(*SETTINGS).agg(F.count("net_return").alias("trades"), F.coalesce(F.sum("net_return"), F.lit(0.0)).alias("gain"))


def walk_forward(trades: DataFrame, years: DataFrame, default: Settings = Settings(), past_years: int = 3) -> DataFrame:
    """For each of ``years``, the setting that gained most in the years before, and what it gained in the year itself.

    ``trades`` are those of several settings. Past trades count by the year of their
    exit, so nothing from the year itself has a part in the choice; the
    others by that of their entry. Of equal gains (to 9 decimals) the lowest setting is taken.
    """
    sold = trades.where("exit_date IS NOT NULL")
    exit_year = F.year("exit_date")
    later = F.explode(F.sequence(exit_year + 1, exit_year + past_years)).alias("year")
    past = sold.select(later, "net_return", *SETTINGS).join(F.broadcast(years), "year").groupBy("year", *SETTINGS)
    past = past.agg(F.count("*").alias("past_trades"), F.sum("net_return").alias("past_gain"))
    best = Window.partitionBy("year").orderBy(F.round("past_gain", 9).desc(), *SETTINGS)
    chosen = past.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place")
    tests = sold.groupBy(F.year("entry_date").alias("year"), *SETTINGS).agg(F.count("*").alias("test_trades"), F.sum("net_return").alias("test_gain"))
    usual = tests.where(" AND ".join(f"{name} = {value}" for name, value in asdict(default).items()))
    joined = chosen.join(tests, ["year", *SETTINGS], "left").join(usual.select("year", F.col("test_gain").alias("default_gain")), "year", "left")
    return joined.select("year", *SETTINGS, "past_trades", "past_gain", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("test_trades", "test_gain", "default_gain")))
