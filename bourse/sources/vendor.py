"""Landed vendor payloads: envelopes (``fetch_batches``) and their records.

A vendor request lands as one envelope per dataset (``price``,
``price_adj``, ``flows``) plus the records it delivered, each record keyed by
``(batch_id, seq)`` with ``seq`` its position in the payload. These readers
classify envelopes, map records to the price and flow contracts, and never
trust the vendor's own ``stock_id``: the ticker is the one requested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.exprs import iso_date

# Investor names of the flows feed, by bucket. Matching is exact (case and spaces count).
FOREIGN_NAMES = ["Foreign_Investor", "Foreign_Dealer_Self"]
TRUST_NAMES = ["Investment_Trust"]
DEALER_NAMES = ["Dealer_self", "Dealer_Hedging"]
KNOWN_NAMES = FOREIGN_NAMES + TRUST_NAMES + DEALER_NAMES


def good_envelope(status: str | Column = "status", msg: str | Column = "msg") -> Column:
    """An envelope is bad only if its status is neither "200" nor null and its msg is not "success"."""
    status = F.col(status) if isinstance(status, str) else status
    msg = F.col(msg) if isinstance(msg, str) else msg
    bad = status.isNotNull() & (status != "200") & (msg.isNull() | (msg != "success"))
    return ~bad


def envelopes(batches: DataFrame, dataset: str | None = None, good_only: bool = True) -> DataFrame:
    """Vendor envelopes, optionally of one dataset and only the good ones."""
    env = batches.filter(F.col("source") == "vendor")
    if dataset is not None:
        env = env.filter(F.col("dataset") == dataset)
    if good_only:
        env = env.filter(good_envelope())
    return env


def scan_vendor_payloads(
    batches: DataFrame, price_rows: DataFrame, adj_rows: DataFrame, flow_rows: DataFrame
) -> DataFrame:
    """Classify every vendor envelope and count the records of the good ones.

    Records are counted per ``batch_id`` first (partial aggregation keeps the
    shuffle at one row per batch and partition), then joined to envelopes.
    """
    counts = (
        price_rows.select("batch_id", F.lit("price").alias("dataset"))
        .unionByName(adj_rows.select("batch_id", F.lit("price_adj").alias("dataset")))
        .unionByName(flow_rows.select("batch_id", F.lit("flows").alias("dataset")))
        .groupBy("batch_id", "dataset")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    env = envelopes(batches, good_only=False).select(
        "batch_id", "dataset", "ticker", good_envelope().alias("good")
    )
    return env.join(counts, ["batch_id", "dataset"], "left").select(
        "batch_id",
        "dataset",
        "ticker",
        "good",
        F.when(F.col("good"), F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("records"),
    )


def vendor_rejects(batches: DataFrame) -> DataFrame:
    """Bad vendor envelopes with their status and message."""
    return envelopes(batches, good_only=False).filter(~good_envelope()).select(
        "batch_id", "request_id", "dataset", "ticker", "status", "msg", "landed_at"
    )


def _with_envelope(records: DataFrame, env: DataFrame, cols: list[str]) -> DataFrame:
    """Attach envelope columns to records (broadcast only when the envelope set is small)."""
    return records.join(env.select("batch_id", *cols), "batch_id")


def landed_prices(batches: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Records of good ``price`` envelopes in the price contract's names and types.

    The ticker is the requested one, the ISO date text becomes a date (null
    when it does not parse); nothing is removed or deduplicated. ``request_id``
    and ``landed_at`` tell where each record comes from.
    """
    env = envelopes(batches, "price")
    rows = _with_envelope(price_rows, env, ["ticker", "request_id", "landed_at"])
    return rows.select(
        F.col("batch_id"),
        F.col("seq"),
        F.col("ticker"),
        iso_date("date").alias("date"),
        F.col("open").cast("double"),
        F.col("max").cast("double").alias("high"),
        F.col("min").cast("double").alias("low"),
        F.col("close").cast("double"),
        F.col("Trading_Volume").cast("long").alias("volume"),
        "request_id",
        "landed_at",
    )


def normalize_prices(batches: DataFrame, price_rows: DataFrame) -> DataFrame:
    """:func:`landed_prices` in the price contract alone."""
    return landed_prices(batches, price_rows).drop("request_id", "landed_at")


def adjusted_closes(batches: DataFrame, adj_rows: DataFrame) -> DataFrame:
    """Per request and date, the adjusted close of the highest-``seq`` good record."""
    env = envelopes(batches, "price_adj")
    rows = _with_envelope(adj_rows, env, ["request_id"]).withColumn("date", iso_date("date"))
    return (
        rows.filter(F.col("date").isNotNull())
        .groupBy("request_id", "date")
        .agg(F.max_by(F.col("close").cast("double"), F.col("seq")).alias("adj"))
    )


def attach_adjusted_close(batches: DataFrame, price_rows: DataFrame, adj_rows: DataFrame) -> DataFrame:
    """Normalized raw price records with ``adj_close`` from the same request.

    Falls back to the raw close when the adjusted record, its envelope or its
    close is missing; null only when both are null.
    """
    raw = landed_prices(batches, price_rows)
    adj = adjusted_closes(batches, adj_rows)
    return raw.join(adj, ["request_id", "date"], "left").withColumn(
        "adj_close", F.coalesce(F.col("adj"), F.col("close"))
    ).drop("adj")


def landed_net_flows(batches: DataFrame, flow_rows: DataFrame) -> DataFrame:
    """Signed net shares per good ``flows`` envelope and day, by investor bucket.

    ``buy - sell`` is summed over each bucket's names; other names add 0, an
    absent bucket is 0, and a record with a null side adds 0. Records whose
    date does not parse are left out (the quarantine reports them).
    ``landed_at`` tells when the envelope came.
    """
    env = envelopes(batches, "flows")
    rows = _with_envelope(flow_rows, env, ["ticker", "landed_at"]).withColumn("date", iso_date("date"))
    net = F.coalesce(F.col("buy") - F.col("sell"), F.lit(0))

    def bucket(names: list[str]) -> Column:
        return F.coalesce(F.sum(F.when(F.col("name").isin(*names), net).otherwise(F.lit(0))), F.lit(0)).cast("long")

    return (
        rows.filter(F.col("date").isNotNull())
        .groupBy("batch_id", "ticker", "landed_at", "date")
        .agg(
            bucket(FOREIGN_NAMES).alias("foreign_net_shares"),
            bucket(TRUST_NAMES).alias("trust_net_shares"),
            bucket(DEALER_NAMES).alias("dealer_net_shares"),
        )
    )


def net_flows_by_investor(batches: DataFrame, flow_rows: DataFrame) -> DataFrame:
    """:func:`landed_net_flows` without the time of landing."""
    return landed_net_flows(batches, flow_rows).drop("landed_at")
