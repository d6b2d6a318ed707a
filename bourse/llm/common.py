"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.sources.tables import run_folder, table_path

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Options of :func:`stored` for rows of megabytes. A task that reads them back has a whole row group
#: in memory, which Parquet otherwise lets grow to a hundred rows or more.
LARGE_ROWS = {"parquet.block.row.count.limit": "8"}


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read the same rows however often they run, also after an
    executor is lost, and need not repeat the work behind them. The files stay
    in the session's checkpoint folder, whose owner clears it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sampled(rows: DataFrame, share: Column | float) -> DataFrame:
    """About a ``share`` (0 to 1) of the rows, copies of a row each by themselves.

    Rows with a ``doc_id`` are chosen by it and their text, which Spark can do before it
    joins them with others; those without by their position, which is the
    same each time that a stored table is read.
    """
    if "doc_id" in rows.columns and "text" in rows.columns:
        return rows.where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) < F.lit(share) * 1_000_000)
    at = unused_name(rows, "at")
    rows = rows.withColumn(at, F.xxhash64(F.monotonically_increasing_id()))
    return rows.where(F.pmod(at, F.lit(1_000_000)) < F.lit(share) * 1_000_000).drop(at)


def running_total(
    rows: DataFrame, groups: list[str], spread: str, value: Column, name: str, ties: list[str] | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows of a group are ordered by ``spread``, an evenly spread bigint such as
    a hash, then by ``ties``. Leading bits of ``spread`` cut each group into
    about sqrt(rows) blocks: totals of the blocks are added up first, then the
    rows within each block, so no task holds a whole group however large it
    is. ``groups`` columns must not be null. ``rows`` is read three times and
    should be a stored table.
    """
    bits = math.ceil(math.log2(max(rows.count(), 2)) / 2)
    block, before = unused_name(rows, "block"), unused_name(rows, "before_block")
    # Flipping the sign bit makes the order of the blocks that of the signed values.
    rows = rows.withColumn(
        block, F.shiftrightunsigned(F.col(spread).bitwiseXOR(F.lit(-(2**63))), 64 - bits)
    )
    totals = rows.groupBy(*groups, block).agg(F.sum(value).alias(before))
    earlier = Window.partitionBy(*groups or [F.lit(0)]).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    within = (
        Window.partitionBy(*groups, block)
        .orderBy(spread, *(ties or []))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.join(totals, [*groups, block])
        .withColumn(name, F.col(before) + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop(block, before)
    )
