"""Ingest-side jobs over one data folder: payload scans, cleansing, loads, checks.

Each function takes a ``SparkSession`` and the folder holding the landed and
stored tables and returns a DataFrame. Jobs that load take the path of a
lasting store, which starts from the folder's curated tables without copying
them, and which all analysis jobs can read in place of a folder; without a path they use a fresh folder
under the session's shared store root (see :func:`bourse.sources.tables.run_folder`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.exprs import valid_ticker
from bourse.operators import cleanse, loadlog, reconcile, repair
from bourse.operators.calendar import resolve_as_of
from bourse.operators.store import Store, replace_positions
from bourse.plans import ingest
from bourse.schemas import FLOWS, PRICES
from bourse.sources import exchange as ex
from bourse.sources import vendor as vd
from bourse.sources.tables import read_table, read_table_if_any, run_folder, table_path, written
from bourse.streaming import ingest as streaming

# Default load window of the incremental loader.
LOAD_START = dt.date(2000, 1, 3)
LOAD_END = dt.date(2025, 12, 31)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _landed(spark: SparkSession, root: str) -> ingest.Landed:
    return ingest.Landed.read(spark, root)


def _store(spark: SparkSession, root: str, path: str | None, job: str) -> Store:
    """The lasting store at ``path`` (default: a fresh one), started on the folder's curated tables."""
    return Store(spark, path or run_folder(spark, job), root)


# ------------------------------------------------------------------ payloads


def scan_vendor_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every vendor envelope classified good or bad, with its record count; bad ones are also written as rejects."""
    landed = _landed(spark, root)
    vd.vendor_rejects(landed.batches).write.mode("overwrite").parquet(run_folder(spark, "vendor_rejects"))
    return vd.scan_vendor_payloads(landed.batches, landed.price_rows, landed.adj_rows, landed.flow_rows)


def scan_exchange_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ex.scan_exchange_payloads(_t(spark, root, "fetch_batches"), _t(spark, root, "exchange_months"))


def normalize_prices(spark: SparkSession, root: str) -> DataFrame:
    return vd.normalize_prices(_t(spark, root, "fetch_batches"), _t(spark, root, "vendor_price_rows"))


def attach_adjusted_close(spark: SparkSession, root: str) -> DataFrame:
    landed = _landed(spark, root)
    rows = vd.attach_adjusted_close(landed.batches, landed.price_rows, landed.adj_rows)
    return rows.select("batch_id", "seq", "ticker", "date", "close", "adj_close")


def net_flows_by_investor(spark: SparkSession, root: str) -> DataFrame:
    return vd.net_flows_by_investor(_t(spark, root, "fetch_batches"), _t(spark, root, "vendor_flow_rows"))


def normalize_exchange_quotes(spark: SparkSession, root: str) -> DataFrame:
    return ex.normalize_exchange_quotes(_t(spark, root, "fetch_batches"), _t(spark, root, "exchange_months"))


def convert_roc_dates(spark: SparkSession, root: str) -> DataFrame:
    return ex.convert_roc_dates(_t(spark, root, "exchange_months"))


def clean_numeric_text(spark: SparkSession, root: str) -> DataFrame:
    return ex.clean_numeric_text(_t(spark, root, "exchange_months"))


def lots_to_shares(spark: SparkSession, root: str) -> DataFrame:
    return ex.lots_to_shares(_t(spark, root, "exchange_months"))


def closes_in_range(
    spark: SparkSession, root: str, start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2025, 10, 31)
) -> DataFrame:
    return ex.closes_in_range(_t(spark, root, "fetch_batches"), _t(spark, root, "exchange_months"), start, end)


def expand_months(spark: SparkSession, root: str) -> DataFrame:
    return ex.expand_months(_t(spark, root, "fetch_batches"))


def check_tickers(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.check_tickers(
        _t(spark, root, "fetch_batches"), _t(spark, root, "ticker_sets"), _t(spark, root, "holdings")
    )


def canonicalize(spark: SparkSession, root: str) -> DataFrame:
    return _landed(spark, root).canonical("prices")


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected item with its reason, written as the rejects table and read back."""
    rejects = cleanse.quarantine_bad_records(
        _t(spark, root, "fetch_batches"), _t(spark, root, "vendor_price_rows"),
        _t(spark, root, "vendor_flow_rows"), _t(spark, root, "exchange_months"),
    )
    return written(rejects, run_folder(spark, "rejects"))


# ------------------------------------------------------------------ raw layer and store


def scan_raw_dataset(spark: SparkSession, root: str, dataset: str = "prices", source: str = "vendor") -> DataFrame:
    """One dataset of one source's landed data; tables without files count as empty."""
    names = ("fetch_batches", "vendor_price_rows", "vendor_adj_rows", "vendor_flow_rows")
    batches, *records = (read_table_if_any(spark, root, n) for n in names)
    return ingest.scan_raw_dataset(ingest.Landed(batches.where(F.col("source") == source), *records), dataset)


def raw_inventory(spark: SparkSession, root: str) -> DataFrame:
    return ingest.raw_inventory(_t(spark, root, "fetch_batches"))


def _valid_rows_loaded(store: Store, landed: ingest.Landed, dataset: str, source: str) -> None:
    """Merge all landed rows of valid tickers into a curated table, and note their number."""
    run = store.new_run()
    rows = landed.canonical(dataset, with_arrival=True).where(valid_ticker("ticker"))
    loaded = store.load(dataset, rows.withColumn("source", F.lit(source)), run)
    store.add("loaded_rows", loaded.agg(F.lit(dataset).alias("dataset"), F.count("*").alias("rows")), run)
    store.commit(run)


def merge_raw_partitions(spark: SparkSession, root: str, source: str = "vendor", store: str | None = None) -> DataFrame:
    """The stored bars merged with the canonical vendor prices of valid tickers; only touched years are written."""
    tables = _store(spark, root, store, "raw_prices")
    _valid_rows_loaded(tables, _landed(spark, root), "prices", source)
    return tables.read("prices").select(
        "ticker", "date", F.year("date").alias("year"), "open", "high", "low", "close", "adj_close", "volume"
    )


def upsert_by_key(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored flows upserted with the landed flows of valid tickers."""
    tables = _store(spark, root, store, "flows")
    _valid_rows_loaded(tables, _landed(spark, root), "flows", "vendor")
    return tables.read("flows")


def rebuild_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rows per curated table that a replay of all landed data writes."""
    return ingest.rebuild_tables(_store(spark, root, store, "rebuild"), {"vendor": _landed(spark, root)})


def restore_store(spark: SparkSession, store: str) -> DataFrame:
    """Make the lost price and flow tables of a store anew from its raw layer, and return them side by side."""
    tables = Store(spark, store)
    tables.restore()
    prices, flows = (tables.read(t).withColumn(f"in_{t}", F.lit(True)) for t in ("prices", "flows"))
    both = prices.join(flows, ["ticker", "date"], "full")
    return both.select(
        "ticker", "date", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("in_prices", "in_flows")),
        *PRICES.names[2:], *FLOWS.names[2:],
    )


def repair_gaps(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Find the days that stored prices and flows lack, whatever the load log says, and fill them from what has landed."""
    tables, landed = _store(spark, root, store, "repair_gaps"), _landed(spark, root)
    run = tables.new_run()
    stored = tables.read("prices")
    quotes = reconcile.latest_quotes(landed.batches, _t(spark, root, "exchange_months"))
    prices = tables.add("filled_prices", repair.filled_prices(stored, landed.canonical("prices"), quotes), run)
    listed = stored.select("ticker", "date").union(prices.where("filled_from != 'none'").select("ticker", "date"))
    flows = tables.add("filled_flows", repair.filled_flows(listed, tables.read("flows"), landed.canonical("flows")), run)
    # A repair is the latest arrival, until something lands after it.
    now = F.struct(F.current_timestamp().alias("landed_at"), F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("int").alias("seq"))
    for table, filled in (("prices", prices), ("flows", flows)):
        rows = filled.where("filled_from != 'none'").withColumn("arrival", now)
        tables.load(table, rows.withColumnRenamed("filled_from", "source"), run)
    tables.commit(run)
    both = prices.withColumn("dataset", F.lit("prices")).unionByName(flows.withColumn("dataset", F.lit("flows")), allowMissingColumns=True)
    return both.select("ticker", "date", "dataset", "filled_from", "close", "adj_close", "volume", *FLOWS.names[2:])


def replace_positions_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The positions table of folder ``store`` (default: a fresh one) after replacing it with the holdings.

    Empty holdings leave it as it was.
    """
    store = store or run_folder(spark, "positions")
    replace_positions(_t(spark, root, "holdings"), table_path(store, "positions"))
    return read_table_if_any(spark, store, "positions")


def record_load_log(spark: SparkSession, root: str) -> DataFrame:
    """The load log with one merged row per landed vendor request, written and read back."""
    landed = _landed(spark, root)
    delivered = landed.price_rows.select("batch_id").unionByName(landed.flow_rows.select("batch_id"))
    new_rows = loadlog.request_log_rows(landed.batches, delivered)
    merged = loadlog.record_load_log(_t(spark, root, "load_log"), new_rows)
    return written(merged, f"{run_folder(spark, 'load_log')}/load_log")


def incremental_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The curated prices after loading what the store lacks."""
    tables = _store(spark, root, store, "incremental_load")
    ingest.incremental_load(tables, _landed(spark, root), LOAD_START, LOAD_END)
    return tables.read("prices")


def load_summary(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """What one load did: rows loaded, units skipped, units in error."""
    result = ingest.incremental_load(_store(spark, root, store, "load_summary"), _landed(spark, root), LOAD_START, LOAD_END)
    return ingest.load_summary(result.units)


def load_and_validate(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load what the store lacks, then check every ticker's latest close with the exchange; mismatches fail nothing."""
    loaded = incremental_load(spark, root, store)
    return reconcile.checked_closes(loaded, _t(spark, root, "fetch_batches"), _t(spark, root, "exchange_months"))


def plan_load_ranges(spark: SparkSession, root: str, start: dt.date = LOAD_START, end: dt.date = LOAD_END, force: bool = False) -> DataFrame:
    tickers = loadlog.requested_tickers(_t(spark, root, "fetch_batches"))
    return loadlog.plan_load_ranges(_t(spark, root, "load_log"), tickers, start, end, force)


def load_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.load_checkpoints(_t(spark, root, "load_log"))


def load_coverage(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.load_coverage(_t(spark, root, "load_log"))


def data_health(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or resolve_as_of(_t(spark, root, "daily_bars"))
    return loadlog.data_health(_t(spark, root, "load_log"), as_of)


# ------------------------------------------------------------------ checks


def reconcile_closes(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.reconcile_closes(
        _t(spark, root, "daily_bars"), _t(spark, root, "fetch_batches"), _t(spark, root, "exchange_months")
    )


def sample_latest_closes(spark: SparkSession, root: str, n: int = 5, seed: str = "check") -> DataFrame:
    return reconcile.sample_latest_closes(_t(spark, root, "daily_bars"), n, seed)


def restated_bars(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.restated_bars(_t(spark, root, "daily_bars"), _landed(spark, root).canonical("prices"))


# ------------------------------------------------------------------ streams


def _stream(spark: SparkSession, root: str, dataset: str, path: str | None) -> DataFrame:
    """Stream the folder's landed envelopes into the lasting store at ``path``."""
    store = _store(spark, root, path, f"stream_{dataset}")
    records = {
        "price": _t(spark, root, "vendor_price_rows"),
        "price_adj": _t(spark, root, "vendor_adj_rows"),
        "flows": _t(spark, root, "vendor_flow_rows"),
    }
    # The pattern also matches a table that is a single file, which streams do not take by its name.
    streaming.run_stream(spark, table_path(root, "fetch_batches") + "*", store, dataset, records)
    return store.read(dataset)


def stream_ingest_prices(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Curated prices kept current by streaming the landed price envelopes."""
    return _stream(spark, root, "prices", store)


def stream_ingest_flows(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Curated flows kept current by streaming the landed flow envelopes."""
    return _stream(spark, root, "flows", store)
