"""Cross-source checks: stored closes against the exchange, and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators.cleanse import latest_per_key
from bourse.sources import exchange as ex

# Largest absolute gap between two closes that still counts as a match.
CLOSE_TOLERANCE = 1e-6
# Smallest change of a stored value that counts as a restatement.
RESTATE_TOLERANCE = 1e-9


def latest_bars(bars: DataFrame) -> DataFrame:
    """Per ticker: the date and close of its latest bar."""
    return latest_per_key(bars, ["ticker"], F.col("date"), ["date", "close"])


def sample_latest_closes(bars: DataFrame, n: int = 5, seed: str = "check") -> DataFrame:
    """A deterministic sample of ``n`` tickers (by ``md5(seed || ticker)``) with their latest bar.

    The sample is a top-``n`` over distinct tickers, so only ``n`` rows per
    partition reach the final ordering.
    """
    chosen = (
        bars.select("ticker").distinct()
        .withColumn("__h", F.md5(F.concat(F.lit(seed), F.col("ticker"))))
        .orderBy("__h")
        .limit(n)
        .select("ticker")
    )
    return latest_bars(bars.join(F.broadcast(chosen), "ticker", "left_semi")).select("ticker", "date", "close")


def latest_quotes(batches: DataFrame, months: DataFrame) -> DataFrame:
    """The exchange's ``close`` and ``volume`` per ticker and date, the latest landed of several."""
    landed = batches.where("source = 'exchange'").select("batch_id", "landed_at")
    quotes = ex.normalize_exchange_quotes(batches, months).join(landed, "batch_id")
    return latest_per_key(quotes, ["ticker", "date"], F.struct("landed_at", "batch_id", "pos"), ["close", "volume"])


def exchange_closes(bars: DataFrame, batches: DataFrame, months: DataFrame) -> DataFrame:
    """``ticker, date, primary, secondary, fetched`` of each ticker's latest bar.

    ``secondary`` is the exchange's close of that day, the latest landed of
    several; ``fetched`` tells whether any payload of the month was accepted.
    """
    landed = batches.where("source = 'exchange'").select("batch_id", "ticker")
    month = F.try_to_date("date", "yyyyMMdd").alias("month")
    fetched = months.where(ex.accepted()).select("batch_id", month).join(landed, "batch_id").select("ticker", "month").distinct()
    secondary = latest_quotes(batches, months).drop("volume")
    return (
        latest_bars(bars).withColumnRenamed("close", "primary").withColumn("month", F.trunc("date", "month"))
        .join(fetched.withColumn("fetched", F.lit(True)), ["ticker", "month"], "left")
        .join(secondary.withColumnRenamed("close", "secondary"), ["ticker", "date"], "left")
        .select("ticker", "date", "primary", "secondary", F.coalesce("fetched", F.lit(False)).alias("fetched"))
    )


def mismatch() -> F.Column:
    """``missing`` without an exchange close, ``gap`` if it differs by more than 1e-6, else null."""
    gap = F.abs(F.col("primary") - F.col("secondary"))
    return F.when(F.col("secondary").isNull(), "missing").when(gap > CLOSE_TOLERANCE, "gap")


def reconcile_closes(bars: DataFrame, batches: DataFrame, months: DataFrame) -> DataFrame:
    """Latest closes that the exchange lacks or differs from, with the number of closes ``checked``.

    Tickers whose exchange month has no accepted payload are failed fetches:
    neither checked nor listed.
    """
    checked = exchange_closes(bars, batches, months).where("fetched").withColumn("note", mismatch())
    row = F.when(F.col("note").isNotNull(), F.struct("ticker", "date", "primary", "secondary", "note"))
    # One pass finds both: there is at most one row per listed ticker.
    found = checked.agg(F.count("*").alias("checked"), F.collect_list(row).alias("rows"))
    return found.select(F.inline("rows"), "checked")


def checked_closes(bars: DataFrame, batches: DataFrame, months: DataFrame) -> DataFrame:
    """Every ticker's latest close with the outcome of its check: ``match``, ``gap``, ``missing`` or ``unchecked``."""
    unchecked = F.col("primary").isNull() | ~F.col("fetched")
    status = F.when(unchecked, "unchecked").otherwise(F.coalesce(mismatch(), F.lit("match")))
    checks = exchange_closes(bars, batches, months).withColumn("status", status)
    secondary = F.when(F.col("status").isin("gap", "match"), F.col("secondary")).alias("secondary")
    return checks.select("ticker", "date", "primary", secondary, "status")


def restated_bars(bars: DataFrame, canonical: DataFrame) -> DataFrame:
    """Stored bars whose close or adjusted close a later vendor row would change."""

    def differs(a: F.Column, b: F.Column) -> F.Column:
        return (a.isNull() != b.isNull()) | (F.abs(a - b) > RESTATE_TOLERANCE)

    old = bars.select(
        "ticker", "date", F.col("close").alias("old_close"), F.col("adj_close").alias("old_adj")
    )
    new = canonical.select(
        "ticker", "date", F.col("close").alias("new_close"), F.col("adj_close").alias("new_adj")
    )
    joined = old.join(new, ["ticker", "date"])
    cond = F.coalesce(differs(F.col("old_close"), F.col("new_close")), F.lit(False)) | F.coalesce(
        differs(F.col("old_adj"), F.col("new_adj")), F.lit(False)
    )
    return joined.filter(cond).select("ticker", "date", "old_close", "new_close", "old_adj", "new_adj")
