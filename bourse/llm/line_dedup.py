"""Reversible line deduplication with sharded cuckoo filters and exact reference counts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.common import read_documents, stored
from bourse.llm.cuckoo import CuckooFilter

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
#: Rows of one line are dealt among this many tasks.
SALTS = 16
_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """What makes lines of UTF-8 equal, hashed: ASCII white space around them and the case of A-Z do not count.

    None for lines of fewer than ``least_chars`` characters.
    """
    line = line.strip(_SPACE).lower()
    if len(line) < least_chars or (len(line) < 4 * least_chars and len(line.decode()) < least_chars):
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


@dataclass(frozen=True)
class LineIndex:
    """Which documents have which lines.

    ``references`` holds a row (``key``, ``doc_id``, ``added``) for each line
    key and document, ``added`` being 1, or -1 for a document taken out again.
    ``repeated`` has the keys that ``least_documents`` documents have now, with
    the largest doc_id as ``holder``. ``filters`` has a cuckoo filter of these
    keys for each ``shard``, a range of hashes.
    """

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int
    least_chars: int = LEAST_CHARS
    least_documents: int = LEAST_DOCUMENTS

    @classmethod
    def empty(cls, spark: SparkSession, shards: int = 64, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> LineIndex:
        # With limit(0) Spark knows that there are no rows and leaves out joins with them.
        none = lambda schema: spark.createDataFrame([], schema).limit(0)
        return cls(
            none("key binary, doc_id long, added int"), none("key binary, holder long"), none("shard int, tables array<binary>"), shards, least_chars, least_documents
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with ``docs`` (``doc_id``, ``text``) added."""
        return self._changed(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """The index without ``docs``, which must have been inserted with the same texts."""
        return self._changed(docs, -1)

    def _changed(self, docs: DataFrame, added: int) -> LineIndex:
        changes = stored(self._keys(docs).withColumn("added", F.lit(added)), "line_references")
        keys = changes.select("key").distinct()
        # Only lines of these documents are counted again; all others stay as they are.
        touched = self.references.join(keys, "key", "left_semi").union(changes)
        # Copies of a document with one doc_id count as one document.
        of_document = touched.groupBy("key", "doc_id").agg(F.sum("added").alias("times")).where("times > 0")
        counts = of_document.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("holder"))
        counted = counts.where(F.col("documents") >= self.least_documents).select("key", "holder")
        repeated = stored(self.repeated.join(keys, "key", "left_anti").union(counted), "repeated_lines")
        new = repeated.join(self.repeated, "key", "left_anti").select("key", F.lit(True).alias("new"))
        gone = self.repeated.join(repeated, "key", "left_anti").select("key", F.lit(False).alias("new"))
        return replace(self, references=self.references.union(changes), repeated=repeated, filters=self._filters(new.union(gone)))

    def _keys(self, docs: DataFrame) -> DataFrame:
        least_chars = self.least_chars

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (key, doc_id)
                    for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                    for key in dict.fromkeys(line_key(line, least_chars) for line in text.split(b"\n"))
                    if key
                ]
                found, ids = zip(*rows) if rows else ([], [])
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(ids, pa.int64())], ["key", "doc_id"])

        return _texts(docs).select("doc_id", "text").mapInArrow(keys, "key binary, doc_id long")

    def _filters(self, changes: DataFrame) -> DataFrame:
        """The filters after keys have become repeated (``new``) or ceased to be."""
        def change(shard: tuple, old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
            kept = CuckooFilter(list(old["tables"].iloc[0]) if len(old) else None)
            for key, new in zip(_hashes(keys["key"]).tolist(), keys["new"]):
                (kept.add if new else kept.remove)(key)
            return pd.DataFrame({"shard": [shard[0]], "tables": [kept.to_bytes()]})

        shard = F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int")
        changes = changes.withColumn("shard", shard).groupBy("shard")
        filters = self.filters.groupBy("shard").cogroup(changes).applyInPandas(change, "shard int, tables array<binary>")
        return stored(filters, "line_filters")

    def maybe_repeated(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` (``key``, ``doc_id``) whose ``key`` the filters hold: all repeated ones, and a few others.

        Keys meet the filter of their own shard, so that no task holds more than one. Each
        filter goes to ``SALTS`` places, among which the rows of a frequent line are dealt.
        """
        salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
        none = lambda kind: F.lit(None).cast(kind)
        sent = self.filters.select("shard", salts, "tables", none("binary").alias("key"), none("long").alias("doc_id"))
        shard = F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int")
        salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
        asked = keys.select(shard, salt, none("array<binary>"), "key", "doc_id")

        def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            place, current = None, None
            for batch in batches:
                places = np.stack([batch["shard"].to_numpy(), batch["salt"].to_numpy()])
                cuts = np.flatnonzero(np.any(places[:, 1:] != places[:, :-1], axis=0)) + 1
                for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                    part = batch.slice(start, end - start)
                    if (now := tuple(places[:, start])) != place:
                        place, current = now, None
                    if (tables := part["tables"][0].as_py()) is not None:
                        current, part = CuckooFilter(tables), part.slice(1)
                    if current is not None and part.num_rows:
                        found = pa.array(current.contains(_hashes(part["key"].to_pylist())))
                        yield part.select(["key", "doc_id"]).filter(found)

        dealt = sent.union(asked).repartition("shard", "salt").sortWithinPartitions("shard", "salt", F.col("tables").isNull())
        return dealt.mapInArrow(held, "key binary, doc_id long")

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` (inserted before) without the repeated lines that another document holds.

        Returns a row for every row: ``doc_id``, ``text``, ``n_lines`` (before)
        and ``n_dropped``. A null text counts as one empty line.
        """
        own = self.references.where("added > 0").select("key", "doc_id")
        dropped = (
            self.maybe_repeated(own)
            .join(self.repeated, "key")
            .where("not doc_id <=> holder")
            .groupBy("doc_id")
            .agg(F.collect_set("key").alias("drop"))
        )
        least_chars = self.least_chars

        @F.arrow_udf("text string, n_lines long, n_dropped long")
        def cut(texts: pa.Array, drops: pa.Array) -> pa.Array:
            kept, counts = [], []
            for text, drop in zip(texts.to_pylist(), drops.to_pylist()):
                lines = text.split(b"\n")
                drop = set(drop or ())
                left = [x for x in lines if line_key(x, least_chars) not in drop] if drop else lines
                kept.append(b"\n".join(left).decode() if drop else text.decode())
                counts.append((len(lines), len(lines) - len(left)))
            before, gone = np.array(counts, np.int64).reshape(-1, 2).T
            return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(before), pa.array(gone)], ["text", "n_lines", "n_dropped"])

        docs = _texts(docs)
        joined = docs.join(dropped.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        return joined.select("doc_id", cut("text", "drop").alias("cut")).select("doc_id", "cut.*")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _hashes(keys: list[bytes] | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(k)[:8] for k in keys), "<u8")


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """What every document of a folder keeps when lines of five documents or more stay in one of them."""
    docs = read_documents(spark, root)
    cleaned = LineIndex.empty(spark).insert(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
