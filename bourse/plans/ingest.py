"""Loading landed vendor data into the raw layer and the curated store.

A load writes new versions of the calendar years that it touches, the raw
layer, the quarantine (``rejects``) and, last, the load log; all of it becomes
current together. A load that stops half way changes nothing and is done again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.exprs import valid_ticker
from bourse.operators.cleanse import canonical_flows, canonical_prices, latest_per_key
from bourse.operators.loadlog import MAIN_ENVELOPE, plan_load_ranges, record_load_log, requested_tickers
from bourse.operators.store import CURATED, KEYS, Store
from bourse.sources import vendor as vd
from bourse.sources.tables import read_table


@dataclass(frozen=True)
class Landed:
    """Landed vendor payloads: envelopes and the records of each dataset."""

    batches: DataFrame
    price_rows: DataFrame
    adj_rows: DataFrame
    flow_rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Landed:
        return cls(
            read_table(spark, root, "fetch_batches"),
            read_table(spark, root, "vendor_price_rows"),
            read_table(spark, root, "vendor_adj_rows"),
            read_table(spark, root, "vendor_flow_rows"),
        )

    def canonical(self, dataset: str, with_arrival: bool = False) -> DataFrame:
        """Deduplicated rows of one curated dataset, latest arrival winning each key."""
        if dataset == "prices":
            return canonical_prices(self.batches, self.price_rows, self.adj_rows, with_arrival)
        if dataset == "flows":
            return canonical_flows(self.batches, self.flow_rows, with_arrival)
        raise KeyError(f"unknown dataset {dataset!r}")


@dataclass
class LoadResult:
    units: DataFrame
    prices: DataFrame
    flows: DataFrame


def unit_status(batches: DataFrame, plan: DataFrame) -> DataFrame:
    """Per planned unit: its envelopes overlapping the range, and whether all are bad."""
    env = vd.envelopes(batches, good_only=False).filter(F.col("dataset").isin(*MAIN_ENVELOPE.values()))
    env = env.withColumn(
        "dataset", F.when(F.col("dataset") == "price", F.lit("prices")).otherwise(F.lit("flows"))
    ).withColumn("good", vd.good_envelope())
    todo = plan.filter(~F.col("skip"))
    hits = env.join(todo.select("ticker", "dataset", "load_start", "load_end"), ["ticker", "dataset"]).filter(
        (F.col("start_date") <= F.col("load_end")) & (F.col("end_date") >= F.col("load_start"))
    )
    return hits.groupBy("ticker", "dataset").agg(
        F.count(F.lit(1)).alias("envelopes"), F.count_if("good").alias("good_envelopes"),
        F.first("msg", ignorenulls=True).alias("msg"),
    )


def incremental_load(
    store: Store,
    landed: Landed,
    start: dt.date,
    end: dt.date,
    *,
    force: bool = False,
    universe: DataFrame | None = None,
    source: str = "vendor",
) -> LoadResult:
    """Load the missing ranges of landed vendor data, then log each attempt.

    1. Plan per ticker and dataset from the log's checkpoints.
    2. Take the canonical rows of each planned range (latest arrival wins).
    3. Quarantine bad envelopes, merge the rows into the raw layer by source
       and year, then upsert them into the curated prices and flows.
    4. Write one log row per planned range: ``error`` when every envelope of
       the unit is bad, otherwise ``ok`` with the rows loaded (0 included).
    """
    tickers = requested_tickers(landed.batches)
    if universe is not None:
        tickers = tickers.join(universe.filter(valid_ticker("ticker")).select("ticker").distinct(), "ticker", "left_semi")
    run = store.new_run()
    plan = store.add("plans", plan_load_ranges(store.read("load_log"), tickers, start, end, force, source), run)
    todo = plan.filter(~F.col("skip")).select("ticker", "dataset", "load_start", "load_end")

    store.add("rejects", vd.vendor_rejects(landed.batches), run)

    loaded = {}
    counts = []
    for dataset in CURATED:
        rows = (
            landed.canonical(dataset, with_arrival=True)
            .join(todo.filter(F.col("dataset") == dataset), "ticker")
            .filter(F.col("date").between(F.col("load_start"), F.col("load_end")))
        )
        loaded[dataset] = store.load(dataset, rows.withColumn("source", F.lit(source)), run)
        counts.append(loaded[dataset].groupBy("ticker").agg(F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit(dataset)))

    status = unit_status(landed.batches, plan)
    per_unit = counts[0].unionByName(counts[1])
    units = (
        plan.join(status, ["ticker", "dataset"], "left")
        .join(per_unit, ["ticker", "dataset"], "left")
        .withColumn(
            "status",
            F.when(F.col("skip"), F.lit(None))
            .when((F.coalesce("envelopes", F.lit(0)) > 0) & (F.coalesce("good_envelopes", F.lit(0)) == 0), F.lit("error"))
            .otherwise(F.lit("ok")),
        )
        .withColumn("rows", F.when(F.col("skip"), F.lit(None)).otherwise(F.coalesce("rows", F.lit(0))).cast("long"))
    )
    units = store.add("units", units, run)

    log_rows = units.filter(~F.col("skip")).select(
        F.lit(source).alias("source"),
        "dataset",
        "ticker",
        F.col("load_start").alias("start_date"),
        F.col("load_end").alias("end_date"),
        F.col("rows").cast("int").alias("rows"),
        "status",
        F.when(F.col("status") == "ok", F.lit("")).otherwise(F.coalesce("msg", F.lit("all envelopes bad"))).alias("message"),
        F.current_timestamp().alias("fetched_at"),
    )
    store.replace_log(record_load_log(store.read("load_log"), log_rows), run)
    store.commit(run)
    return LoadResult(units, loaded["prices"], loaded["flows"])


def load_summary(units: DataFrame) -> DataFrame:
    """One row summarising a load: rows loaded, units skipped, units in error."""
    unit_name = F.concat(F.col("ticker"), F.lit("/"), F.col("dataset"))
    return units.agg(
        F.sum(F.when(F.col("dataset") == "prices", F.col("rows")).otherwise(0)).cast("long").alias("price_rows"),
        F.sum(F.when(F.col("dataset") == "flows", F.col("rows")).otherwise(0)).cast("long").alias("flow_rows"),
        F.count_if("skip").cast("long").alias("skipped"),
        F.count_if(F.col("status") == "error").cast("long").alias("errors"),
        F.array_sort(F.collect_list(F.when(F.col("status") == "error", unit_name))).alias("error_units"),
    ).select(
        F.coalesce("price_rows", F.lit(0).cast("long")).alias("price_rows"),
        F.coalesce("flow_rows", F.lit(0).cast("long")).alias("flow_rows"),
        "skipped",
        "errors",
        "error_units",
    )


def rebuild_tables(store: Store, raw_by_source: Mapping[str, Landed]) -> DataFrame:
    """Replay the raw layer into the curated tables; rows replayed per table.

    Sources are replayed in sorted order so the alphabetically last one wins
    a key. Curated tables are not cleared and the load log is left as is.
    """
    run, counts = store.new_run(), []
    for dataset in CURATED:
        per_source = (landed.canonical(dataset, with_arrival=True).withColumn("source", F.lit(source)) for source, landed in raw_by_source.items())
        replayed = store.add(f"replayed_{dataset}", reduce(DataFrame.unionByName, per_source), run)
        store.load(dataset, latest_per_key(replayed, KEYS, F.col("source"), [c for c in replayed.columns if c not in KEYS]), run)
        counts.append(replayed.agg(F.lit(dataset).alias("table"), F.count("*").alias("rows")))
    store.commit(run)
    return reduce(DataFrame.unionByName, counts)


def scan_raw_dataset(landed: Landed, dataset: str = "prices") -> DataFrame:
    """One dataset of the landed raw data as one deduplicated frame.

    With no records the result is an empty frame with the contract's columns.
    """
    return landed.canonical(dataset)


def raw_inventory(batches: DataFrame) -> DataFrame:
    """Distinct ``(source, dataset)`` pairs with at least one good envelope."""
    return batches.filter(vd.good_envelope()).select("source", "dataset").distinct()
