"""Landed vendor envelopes as a stream, merged into the curated prices or flows.

Envelope files (``fetch_batches`` rows) arriving in a landing folder are read
with Structured Streaming; each micro-batch is handled by ``foreachBatch``:

* bad envelopes go to the rejects table and every request to the log
  (both keyed by the micro-batch, so a replayed batch overwrites itself);
* arrived envelopes are appended to an envelope table (again per batch);
* the requests touched by the batch are rebuilt from *all* arrived
  envelopes, so a price row gets its adjusted close even when the
  ``price_adj`` envelope lands in a later batch;
* the rows go to the store that loads and reports use as well: to its raw
  layer, and into its curated table, which keeps for each ``(ticker, date)``
  the row of the latest arrival; rows that were there before any load or
  stream rank lowest.

The merge keeps a maximum, so it is idempotent and does not depend on the
order of micro-batches: a restart from the checkpoint that replays a batch,
or a late envelope, yields the same table as one batch job over everything.
The stream's own files lie in the store's folder ``streams/<dataset>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from bourse.functions.exprs import valid_ticker
from bourse.operators.loadlog import request_log_rows
from bourse.operators.store import Store
from bourse.schemas import FETCH_BATCHES, FLOWS, PRICES
from bourse.sources import vendor as vd
from bourse.sources.tables import read_if_any, written

# Envelope rows as stored by the stream: the landed columns and the micro-batch.
ENVELOPE_LOG = StructType(
    list(FETCH_BATCHES.fields) + [StructField("epoch", LongType()), StructField("bucket", IntegerType())]
)

# Buckets of the envelope table: a micro-batch re-reads only the buckets of
# the requests it touches, not every envelope that ever arrived.
ENVELOPE_BUCKETS = 64

DATASETS = {
    "prices": {"envelopes": ["price", "price_adj"], "main": "price"},
    "flows": {"envelopes": ["flows"], "main": "flows"},
}


def of_envelopes(records: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Records in the range of the envelopes' numbers, so that the scan skips all others."""
    first, last = envelopes.agg(F.min("batch_id"), F.max("batch_id")).first()
    return records.where(F.col("batch_id").between(F.lit(first).cast("long"), F.lit(last).cast("long")))


def request_bucket(dataset: str) -> Column:
    """Bucket of an envelope's request: price and adjusted envelopes share it."""
    key = "request_id" if dataset == "prices" else "batch_id"
    return F.pmod(F.xxhash64(F.col(key)), F.lit(ENVELOPE_BUCKETS)).cast("int")


def _rows_for_requests(dataset: str, env: DataFrame, records: dict[str, DataFrame]) -> DataFrame:
    """Canonical candidate rows of the given envelopes, each with its arrival key.

    Envelopes of invalid tickers are left out; they never reach the curated store.
    """
    env = env.filter(valid_ticker("ticker"))
    if dataset == "prices":
        rows = vd.attach_adjusted_close(env, records["price"], records["price_adj"])
        return rows.filter(F.col("date").isNotNull()).select(
            *PRICES.fieldNames(), "landed_at", "batch_id", "seq"
        )
    return vd.landed_net_flows(env, records["flows"]).select(
        *FLOWS.fieldNames(), "landed_at", "batch_id", F.lit(None).cast("int").alias("seq")
    )


def _process(store: Store, dataset: str, records: dict[str, DataFrame], batch: DataFrame, epoch: int) -> None:
    spec, folder = DATASETS[dataset], stream_folder(store, dataset)
    env = batch.filter((F.col("source") == "vendor") & F.col("dataset").isin(*spec["envelopes"]))
    env = env.withColumn("bucket", request_bucket(dataset))
    env.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("bucket", "epoch").parquet(f"{folder}/envelopes")
    written(vd.vendor_rejects(env.drop("bucket")), f"{folder}/rejects/epoch={epoch}")
    main = env.filter(F.col("dataset") == spec["main"]).drop("bucket")
    written(request_log_rows(main, of_envelopes(records[spec["main"]], main).select("batch_id")), f"{folder}/log/epoch={epoch}")

    # Requests touched by this batch, rebuilt from every envelope arrived so far.
    # The bucket numbers are at most ENVELOPE_BUCKETS small integers.
    buckets = [r.bucket for r in env.select("bucket").distinct().collect()]
    arrived = read_if_any(store.spark, f"{folder}/envelopes", ENVELOPE_LOG).where(F.col("bucket").isin(buckets)).drop("epoch", "bucket")
    key = "request_id" if dataset == "prices" else "batch_id"
    touched = env.select(key).distinct()
    scope = arrived.join(touched, key, "left_semi")
    rows = _rows_for_requests(dataset, scope, {name: of_envelopes(r, scope) for name, r in records.items()})
    arrival = F.struct("landed_at", "batch_id", "seq").alias("arrival")
    run = store.new_run()
    store.load(dataset, rows.select("*", arrival, F.lit("vendor").alias("source")), run)
    store.commit(run)


def stream_folder(store: Store, dataset: str) -> str:
    """Where the stream of a dataset keeps its envelopes, rejects, request log and progress."""
    return f"{store.path}/streams/{dataset}"


def run_stream(
    spark: SparkSession,
    landing: str,
    store: Store,
    dataset: str,
    records: dict[str, DataFrame],
    *,
    files_per_trigger: int | None = None,
) -> None:
    """Bring the prices or flows of ``store`` up to date with every envelope file in ``landing``, and stop.

    Progress is kept in the store: running again resumes after the last
    committed micro-batch, and a batch that was cut short is replayed with
    the same result.
    """
    reader = spark.readStream.schema(FETCH_BATCHES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda df, epoch: _process(store, dataset, records, df, epoch))
        .option("checkpointLocation", f"{stream_folder(store, dataset)}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
