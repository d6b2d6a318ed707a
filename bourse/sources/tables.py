"""Reading the tables of a data folder or a lasting store with fixed schemas.

A store holds each calendar year of a table in versions. The newest file under
its ``manifests`` folder names the current ones, so reading costs the same
however often the store was changed.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from bourse.schemas import TABLES

#: Tables that a store keeps itself, by the name under which jobs read them.
KEPT = {"daily_bars": "prices", "daily_flows": "flows", "load_log": "load_log"}
#: The folder (below the store) with the current version of a table's year, or of a table without years.
MANIFEST = StructType([StructField("table", StringType()), StructField("year", IntegerType()), StructField("folder", StringType())])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of folder ``root``, which may be a lasting store.

    Known tables are read with their contract schema, so types never depend on
    what a file happens to hold and tickers stay strings. Tables that a store
    does not keep are those of the folder that it was started on.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(table_path(root, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or not (manifest := read_manifest(spark, root)).runs:
            raise
        if name in KEPT:
            return current_table(spark, root, manifest, name)
        return read_table(spark, manifest.base, name)


def read_if_any(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet files under ``path``; empty, with the columns of ``schema``, if there are none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table_if_any(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A known table of folder ``root``; empty, with its columns, if the folder has no such files."""
    return read_if_any(spark, table_path(root, name), TABLES[name])


def in_years(years: Iterable[int]) -> Column:
    """Whether ``date`` lies in one of the years, as ranges that reach the scan."""
    ranges = (F.col("date").between(F.lit(dt.date(y, 1, 1)), F.lit(dt.date(y, 12, 31))) for y in sorted(years))
    return reduce(Column.__or__, ranges, F.lit(False))


@dataclass(frozen=True)
class Manifest:
    """What a store holds: finished ``runs``, current ``folders`` by table and year, and the folder it was started on."""

    runs: tuple[int, ...] = ()
    folders: dict[tuple[str, int | None], str] = field(default_factory=dict)
    base: str | None = None


def read_manifest(spark: SparkSession, store: str) -> Manifest:
    """The newest manifest of a store: its files are listed, and one of them is read."""
    files = read_if_any(spark, f"{store}/manifests", MANIFEST).inputFiles()
    runs = tuple(sorted({int(m[1]) for f in files if (m := re.search(r"/run(?:=|%3D)(\d+)/", f))}))
    if not runs:
        return Manifest()
    # One row per table and calendar year.
    rows = spark.read.schema(MANIFEST).parquet(f"{store}/manifests/run={runs[-1]}").collect()
    folders = {(r["table"], r["year"]): r["folder"] for r in rows}
    return Manifest(runs, folders, folders.pop(("", None), None))


def current_table(
    spark: SparkSession, store: str, manifest: Manifest, name: str, years: Iterable[int] | None = None, extra: Iterable[Column] = ()
) -> DataFrame:
    """A table that a store keeps (all of it, or some years), each year from its current version.

    Years that no run has touched come from the folder that the store was
    started on. ``extra`` gives the values that their rows have for further columns of the store.
    """
    original = read_table_if_any(spark, manifest.base, name) if manifest.base else spark.createDataFrame([], TABLES[name])
    original = original.select("*", *extra)
    table = KEPT[name]
    if whole := manifest.folders.get((table, None)):
        return spark.read.schema(original.schema).parquet(f"{store}/{whole}")
    folders = {year: folder for (t, year), folder in manifest.folders.items() if t == table}
    if years is not None:
        original, folders = original.where(in_years(years)), {y: folders[y] for y in years if y in folders}
    if not folders:
        return original
    paths = (f"{store}/{folder}/year={year}" for year, folder in sorted(folders.items()))
    return original.where(~in_years(folders)).unionByName(spark.read.schema(original.schema).parquet(*paths))


def written(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """``df`` written to ``path`` and read back with its own schema, so that no rows are no error.

    Rows of a partition are brought together first, in files of even size:
    the number of files then follows the data and not the number of tasks.
    """
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def store_root(spark: SparkSession) -> str:
    """Shared folder where jobs write their tables.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir``). Only a
    local session, whose tasks all see the same disk, may leave it unset; its
    tables then go to the SQL warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the store root."""
    return f"{store_root(spark)}/bourse/{job}/{uuid.uuid4().hex}"
