"""The load log: what was requested, what arrived, and what is still missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.exprs import valid_ticker
from bourse.operators.cleanse import latest_per_key
from bourse.operators.store import upsert_by_key
from bourse.schemas import LOAD_LOG
from bourse.sources import vendor as vd

LOG_KEY = ["source", "dataset", "ticker", "start_date", "end_date"]

# Vendor dataset that carries each curated dataset's rows, and the curated name.
MAIN_ENVELOPE = {"prices": "price", "flows": "flows"}


def load_checkpoints(log: DataFrame) -> DataFrame:
    """Latest ``end_date`` of an ``ok`` load per source, dataset and ticker."""
    return (
        log.filter(F.col("status") == "ok")
        .groupBy("source", "dataset", "ticker")
        .agg(F.max("end_date").alias("checkpoint"))
    )


def load_coverage(log: DataFrame) -> DataFrame:
    """Span and total rows of ``ok`` loads per source, dataset and ticker (reloads double-count)."""
    return (
        log.filter(F.col("status") == "ok")
        .groupBy("source", "dataset", "ticker")
        .agg(
            F.min("start_date").alias("first"),
            F.max("end_date").alias("last"),
            F.sum("rows").cast("long").alias("rows"),
        )
    )


def data_health(log: DataFrame, as_of: dt.date) -> DataFrame:
    """Per dataset: last loaded day, rows, and calendar days of staleness at ``as_of``."""
    return (
        log.filter(F.col("status") == "ok")
        .groupBy("dataset")
        .agg(F.max("end_date").alias("last"), F.sum("rows").cast("long").alias("rows"))
        .withColumn("stale_days", F.datediff(F.lit(as_of), F.col("last")).cast("int"))
        .withColumn("stale", F.col("stale_days") > 0)
    )


def requested_tickers(batches: DataFrame) -> DataFrame:
    """Distinct valid tickers requested from the vendor."""
    return vd.envelopes(batches, good_only=False).filter(valid_ticker("ticker")).select("ticker").distinct()


def plan_load_ranges(
    log: DataFrame,
    tickers: DataFrame,
    start: dt.date,
    end: dt.date,
    force: bool = False,
    source: str = "vendor",
) -> DataFrame:
    """Per ticker and dataset: skip, or the range to load, from the checkpoints.

    Skip when not forced and the checkpoint reaches ``end``; otherwise load
    from ``start`` (forced or no checkpoint) or the day after the checkpoint,
    whichever is later, to ``end``.
    """
    units = tickers.select("ticker", F.explode(F.array(*[F.lit(d) for d in MAIN_ENVELOPE])).alias("dataset"))
    cps = load_checkpoints(log.filter(F.col("source") == source)).select("dataset", "ticker", "checkpoint")
    planned = units.join(cps, ["dataset", "ticker"], "left")
    cp = F.col("checkpoint")
    skip = F.lit(not force) & cp.isNotNull() & (cp >= F.lit(end))
    if force:
        load_start = F.lit(start)
    else:
        load_start = F.when(cp.isNull(), F.lit(start)).otherwise(F.greatest(F.lit(start), F.date_add(cp, 1)))
    return planned.select(
        "ticker",
        "dataset",
        "checkpoint",
        skip.alias("skip"),
        F.when(~skip, load_start).alias("load_start"),
        F.when(~skip, F.lit(end)).alias("load_end"),
    )


def request_log_rows(batches: DataFrame, record_batches: DataFrame) -> DataFrame:
    """One log row per vendor request with a valid ticker.

    Price requests are grouped by ``request_id`` with the ``price`` envelope
    as the main one; flow requests are single envelopes. ``rows`` counts the
    main envelope's records; the status is ``ok`` when it is good, and the
    message is empty then, else the envelope's msg. A request whose main envelope never
    landed has no message. ``record_batches`` holds the ``batch_id`` of every delivered
    record. The last column, ``batch_id``, is that of the envelope logged.
    """
    env = vd.envelopes(batches, good_only=False).filter(valid_ticker("ticker"))
    counts = record_batches.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    env = env.join(counts, "batch_id", "left").withColumn("good", vd.good_envelope())
    requests = env.withColumn("main", F.col("dataset").isin(*MAIN_ENVELOPE.values())).withColumn(
        "request", F.when(F.col("dataset") == "flows", F.col("batch_id")).otherwise(F.col("request_id"))
    ).withColumn("kind", F.when(F.col("dataset") == "flows", "flows").otherwise("prices"))
    # Prefer the main envelope of each request; a request whose main envelope
    # never landed is logged from what did land, as an error.
    main = latest_per_key(
        requests,
        ["kind", "request"],
        F.struct("main", "landed_at", "batch_id"),
        ["source", "ticker", "start_date", "end_date", "landed_at", "good", "n", "msg", "main", "batch_id"],
    )
    ok = F.col("main") & F.col("good")
    return main.select(
        "source",
        F.col("kind").alias("dataset"),
        "ticker",
        "start_date",
        "end_date",
        F.when(ok, F.coalesce("n", F.lit(0))).otherwise(0).cast("int").alias("rows"),
        F.when(ok, "ok").otherwise("error").alias("status"),
        F.when(ok, "").when(F.col("main"), F.col("msg")).alias("message"),
        F.col("landed_at").alias("fetched_at"),
        "batch_id",
    )


def record_load_log(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new log rows into the log; a new row replaces the one with its key.

    When several new rows share a key the latest landed wins, of several landed at
    once that of the highest ``batch_id``, if they have one.
    """
    landed = F.struct("fetched_at", *(c for c in ("batch_id",) if c in new_rows.columns))
    latest = latest_per_key(new_rows, LOG_KEY, landed, ["rows", "status", "message", "fetched_at"]).select(*LOAD_LOG.fieldNames())
    return upsert_by_key(log.select(*LOAD_LOG.fieldNames()), latest, LOG_KEY)
