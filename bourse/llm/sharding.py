"""Sharding by vector bin packing over bytes, tokens and rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.common import WORD, read_documents, running_total, stored, unused_name

#: Items per shard, about, that are packed one by one.
ITEMS = 256
ROW_BYTES = 16


def pack_vectors(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every item, each a vector of sizes.

    Largest first, an item goes where its dot product with what is left of
    the shard's capacity is highest: where there is most room for what it
    has most of.
    """
    items = items / np.maximum(items.sum(axis=0), 1) * shards
    room, placed = np.ones((shards, items.shape[1])), np.zeros(len(items), np.int64)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        placed[i] = np.argmax(room @ items[i])
        room[placed[i]] -= items[i]
    return placed


def shard_documents(docs: DataFrame, shards: int, row: str | None = None) -> DataFrame:
    """Deal out ``docs`` (``doc_id``, ``text``) so that all shards have about the same bytes, tokens and rows.

    Equal texts are a group, which stays together unless it would fill over an
    eighth of a shard; such a group is dealt out in even parts. Large groups
    are packed by themselves and small ones in bundles, by their hash, so the
    number of items depends on the number of shards alone and they can be
    packed in one place.

    Returns one row per input row: ``row``, ``doc_id``, ``size`` (UTF-8 bytes
    and 16 for the row; null text: empty), ``tokens`` (words), ``text_crc32``,
    ``shard`` from 0 and ``slot``, its place there.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    rows = stored(rows, "shard_rows").withColumn("spread", F.xxhash64("doc_id", "row"))
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("words"), F.count("*").alias("rows")]
    whole = rows.agg(*sums).first()
    share = F.greatest(*(F.col(c) / F.lit(float(whole[c] or 1)) for c in ("bytes", "words", "rows"))) * shards
    large = rows.groupBy("group").agg(*sums).select("group", share.alias("share")).where(F.col("share") >= 1 / ITEMS)
    # At most three large groups (one for each kind of size) for every 1/ITEMS of a shard.
    parts = F.when(F.col("share") > 1 / 8, F.ceil(F.col("share") * ITEMS / 4)).otherwise(1).cast("int")
    large = stored(large.select("group", parts.alias("parts")), "shard_groups")
    items = rows.join(F.broadcast(large), "group", "left").withColumns(
        {
            "item": F.when(F.col("parts").isNull(), F.pmod("group", F.lit(shards * ITEMS))).otherwise(F.col("group")),
            "part": F.coalesce(F.pmod("spread", F.col("parts")), F.lit(-1)),
        }
    )
    packed = items.groupBy("item", "part").agg(*sums).toPandas().sort_values(["item", "part"])
    packed["shard"] = pack_vectors(packed[["bytes", "words", "rows"]].to_numpy(float), shards)
    places = rows.sparkSession.createDataFrame(
        packed[["item", "part", "shard"]].values.tolist(), "item long, part long, shard int"
    )
    placed = stored(items.join(F.broadcast(places), ["item", "part"]).drop("item", "part", "parts", "group"), "shard_places")
    return running_total(placed, ["shard"], "spread", F.lit(1), "slot", ["row"]).select(
        "row", "doc_id", "size", "tokens", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write all columns of ``docs`` to ``path``, in one folder ``shard=N`` per shard.

    ``docs`` should be a stored table. A column of its own named ``shard`` is left out.
    """
    row = unused_name(docs, "row")
    numbered = docs.drop("shard").withColumn(row, F.monotonically_increasing_id())
    places = shard_documents(numbered, shards, row=row).select(F.col("row").alias(row), "shard")
    numbered.join(places, row).drop(row).write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document of a folder, with shards of equal size."""
    placed = shard_documents(read_documents(spark, root), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
