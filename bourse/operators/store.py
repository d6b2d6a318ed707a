"""Writes to the curated store: keyed upserts, versions of years, positions."""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bourse.operators.cleanse import latest_per_key
from bourse.schemas import ARRIVAL, POSITIONS, TABLES
from bourse.sources.tables import KEPT, MANIFEST, Manifest, current_table, read_if_any, read_manifest, written

KEYS = ["ticker", "date"]
CURATED = ("prices", "flows")
_NAMES = {table: name for name, table in KEPT.items()}


def upsert_by_key(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Insert or replace ``incoming`` rows into ``stored`` on ``keys``.

    Stored rows whose key is incoming are dropped (an anti join), then every
    incoming row is added, so applying the same batch twice gives the same
    table and an empty batch changes nothing. ``incoming`` must hold one row
    per key.
    """
    kept = stored.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def latest_arrivals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Of each ticker and date the row that arrived last, in whatever order the two were stored."""
    values = [c for c in stored.columns if c not in KEYS]
    return latest_per_key(stored.unionByName(incoming), KEYS, F.col("arrival"), values)


class Store:
    """A lasting folder with the curated ``prices`` and ``flows``, the load log and the raw layer.

    It is started on a folder ``base`` whose curated tables it only reads
    (None: on nothing). A run writes new versions of the calendar years that
    it changes and touches no other files. :meth:`commit` then makes them current all
    at once, with a manifest that names the version of every year; a run that
    stops half way leaves nothing to see and is simply done again. One run may
    write at a time. Readers keep the versions with which they began, as
    replaced ones stay until the owner removes them (see :meth:`replaced`).
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.manifest = read_manifest(spark, self.path)
        if not self.manifest.runs:
            self.manifest = Manifest(base=base)
        self.changed: dict[tuple[str, int | None], str] = {}

    def new_run(self) -> int:
        """Begin a run; its number is above those of all earlier ones."""
        self.manifest, self.changed = replace(read_manifest(self.spark, self.path), base=self.manifest.base), {}
        return max(time.time_ns(), max(self.manifest.runs, default=0) + 1)

    def commit(self, run: int) -> None:
        """Make everything that the run has written current."""
        folders = {**self.manifest.folders, **self.changed}
        rows = [("", None, self.manifest.base), *((table, year, folder) for (table, year), folder in folders.items())]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(f"{self.path}/manifests/run={run}")
        self.manifest, self.changed = Manifest((*self.manifest.runs, run), folders, self.manifest.base), {}

    def replaced(self) -> list[str]:
        """Folders of versions that no longer count; remove them once no reader uses them any more.

        A version is listed as soon as a later run has replaced it, never one of an unfinished run.
        """
        earlier = self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifests").where("table != ''").distinct().collect()
        versions = {(r["table"], r["year"], r["folder"]) for r in earlier}
        current = {(table, year, folder) for (table, year), folder in self.manifest.folders.items()}
        return sorted(f"{self.path}/{folder}" + (f"/year={year}" if year else "") for _, year, folder in versions - current)

    def add(self, name: str, rows: DataFrame, run: int, *partition_by: str) -> DataFrame:
        """Write rows of a run and return them as written."""
        return written(rows, f"{self.path}/{name}/run={run}", *partition_by)

    def read(self, table: str) -> DataFrame:
        """The prices, flows or load log as they are now."""
        return current_table(self.spark, self.path, self.manifest, _NAMES[table])

    def load(self, table: str, rows: DataFrame, run: int) -> DataFrame:
        """Write rows to the raw layer and merge them into a curated table, the latest arrival winning.

        Beside the table's columns they have their ``source`` and ``arrival``.
        Returns them as written. Only years with new rows get a new version.
        """
        arrival = F.struct(*(F.col(f"arrival.{c}") for c in ARRIVAL.names[:-1]), F.lit(run).alias("run")).cast(ARRIVAL)
        rows = rows.select(*TABLES[_NAMES[table]].names, arrival.alias("arrival"), "source", F.year("date").alias("year"))
        raw = self.add(f"raw_{table}", rows, run, "source", "year")
        self._merge(table, raw, run, self.manifest)
        return raw

    def _merge(self, table: str, rows: DataFrame, run: int, before: Manifest) -> None:
        years = [r[0] for r in rows.select(F.year("date")).distinct().collect()]  # one number per calendar year
        if years:
            first = F.struct(*(F.lit(None) for _ in ARRIVAL)).cast(ARRIVAL).alias("arrival")  # below any arrival
            stored = current_table(self.spark, self.path, before, _NAMES[table], years, [first])
            merged = latest_arrivals(stored, rows.select(*stored.columns))
            self.add(table, merged.withColumn("year", F.year("date")), run, "year")
            self.changed |= {(table, year): f"{table}/run={run}" for year in years}

    def replace_log(self, log: DataFrame, run: int) -> None:
        self.add("load_log", log, run)
        self.changed["load_log", None] = f"load_log/run={run}"

    def restore(self) -> None:
        """Make the prices and flows anew from the raw layer, as if their versions were lost.

        The raw layer has every row that finished loads and streams have stored;
        of several with one ticker and date the latest arrival counts. The load
        log stays as it is.
        """
        run = self.new_run()
        lost = replace(self.manifest, folders={})
        for table in CURATED:
            self._merge(table, self.finished_rows(table), run, lost)
        self.commit(run)

    def finished_rows(self, table: str) -> DataFrame:
        """The raw rows of finished runs.

        The runs, one number each, go to every task: shuffled by its run, a large load would be a single task's.
        """
        finished = self.spark.createDataFrame([(r,) for r in self.manifest.runs], "finished long")
        schema = StructType([*TABLES[_NAMES[table]], StructField("arrival", ARRIVAL)])
        raw = read_if_any(self.spark, f"{self.path}/raw_{table}", schema)
        return raw.join(F.broadcast(finished), F.col("arrival.run") == F.col("finished"), "left_semi")


def positions_from_holdings(holdings: DataFrame) -> DataFrame:
    """Holdings as open positions: same ticker, quantity and cost, both dates null."""
    return holdings.select(
        "ticker",
        "qty",
        "avg_cost",
        F.lit(None).cast("date").alias("opened_at"),
        F.lit(None).cast("date").alias("closed_at"),
    ).select([F.col(f.name).cast(f.dataType) for f in POSITIONS.fields])


def replace_positions(holdings: DataFrame, path: str) -> int:
    """Overwrite the positions table at ``path`` with the holdings; returns their count.

    Empty holdings leave the table untouched.
    """
    n = holdings.count()
    if n:
        positions_from_holdings(holdings).write.mode("overwrite").parquet(path)
    return n
