"""Exact deduplication by Grace hashing on complete contents."""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.common import read_documents, stored

#: Distinct contents that one table may hold, in bytes.
TABLE_BYTES = 64 << 20
SPILL_FILES = 16


class ContentTable:
    """Open-addressing hash table of distinct contents, with what each group has gathered.

    ``members`` and ``entries`` list every record and the group it belongs to.
    """

    def __init__(self) -> None:
        self.slots = array("q", [-1]) * 1024
        self.digests: list[int] = []
        self.contents: list[bytes] = []
        self.best: list[tuple[int | None, int]] = []
        self.copies: list[int] = []
        self.bytes = 0
        self.members, self.ids, self.entries = array("q"), [], array("q")

    def find(self, content: bytes, digest: int) -> int:
        """The entry with this content, or the complement of the free slot where it belongs."""
        mask = len(self.slots) - 1
        slot = digest & mask
        while (entry := self.slots[slot]) >= 0:
            if self.digests[entry] == digest and self.contents[entry] == content:
                return entry
            slot = (slot + 1) & mask
        return ~slot

    def add(self, slot: int, content: bytes, digest: int) -> int:
        entry = len(self.contents)
        self.slots[slot] = entry
        self.digests.append(digest)
        self.contents.append(content)
        self.best.append((None, -1))
        self.copies.append(0)
        self.bytes += len(content)
        if 2 * len(self.contents) > len(self.slots):
            self.slots = array("q", [-1]) * (2 * len(self.slots))
            mask = len(self.slots) - 1
            for i, d in enumerate(self.digests):
                at = d & mask
                while self.slots[at] >= 0:
                    at = (at + 1) & mask
                self.slots[at] = i
        return entry

    def count(self, entry: int, member: int, doc_id: int | None, row: int, copies: int) -> None:
        """The row with the largest id leads the group; null is below any id, the first row wins ties."""
        led_by, leader = self.best[entry]
        rank = lambda d, r: (d is not None, d or 0, -r)
        if leader < 0 or rank(doc_id, row) > rank(led_by, leader):
            self.best[entry] = (doc_id, row)
        self.copies[entry] += copies
        self.members.append(member)
        self.ids.append(doc_id)
        self.entries.append(entry)


def grace_tables(records: Iterable[tuple], table_bytes: int, level: int = 0) -> Iterator[ContentTable]:
    """Group ``(content, member, doc_id, row, copies)`` records by complete content.

    Once a table is full, records with contents it does not hold go to spill
    files by their hash, and each file is grouped in the same way with another
    hash. Copies never fill a table, so one content with any number of copies
    takes no room, and every level takes a table's worth off what is left.
    """
    table, spill = ContentTable(), None
    for record in records:
        content = record[0]
        digest = xxhash.xxh3_64_intdigest(content, level)
        entry = table.find(content, digest)
        if entry < 0:
            if spill is None and table.contents and table.bytes + len(content) > table_bytes:
                spill = [tempfile.TemporaryFile() for _ in range(SPILL_FILES)]
            if spill is not None:
                pickle.dump(record, spill[digest >> 60], pickle.HIGHEST_PROTOCOL)
                continue
            entry = table.add(~entry, content, digest)
        table.count(entry, *record[1:])
    yield table
    del table
    for file in spill or []:
        with file:
            if file.tell():
                file.seek(0)
                yield from grace_tables(_read_spill(file), table_bytes, level + 1)


def _read_spill(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*chunk), schema)], schema=schema
        )


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


_LOCAL = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("leader", pa.int64()), ("copies", pa.int64()), ("content", pa.binary())]
)
_GROUPS = pa.schema(
    [("leader", pa.int64()), ("keep_id", pa.int64()), ("keep_row", pa.int64()), ("group_size", pa.int64()), ("text_sha256", pa.string())]
)


def exact_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES, row: str | None = None) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (``doc_id`` bigint, ``text`` string).

    Returns one row per input row: ``row``, ``doc_id``, ``keep_id`` (the
    group's largest doc_id), ``group_size``, ``kept`` and ``text_sha256``.
    Exactly one row of a group is kept, also when ids repeat or are null. A
    null text counts as empty. Other columns are ignored; no rows give no rows.
    ``row`` may name a bigint column that identifies rows; else they are numbered.

    Copies within an input partition are grouped before the shuffle, so a
    text sends one record per partition however many copies it has, and each
    record learns its group through the leader of its own partition.
    """
    records = docs.select(
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("content"),
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
    )

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((content, row, doc_id, row, 1) for content, row, doc_id in _records(batches))

        def grouped() -> Iterator[tuple]:
            for t in grace_tables(rows, table_bytes):
                for member, doc_id, entry in zip(t.members, t.ids, t.entries):
                    leader = t.best[entry][1]
                    leads = leader == member
                    yield member, doc_id, leader, t.copies[entry] if leads else None, t.contents[entry] if leads else None

        yield from _batches(grouped(), _LOCAL)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((content, leader, doc_id, leader, copies) for content, leader, doc_id, copies in _records(batches))

        def grouped() -> Iterator[tuple]:
            for t in grace_tables(rows, table_bytes):
                digests = [hashlib.sha256(c).hexdigest() for c in t.contents]
                for leader, entry in zip(t.members, t.entries):
                    yield leader, *t.best[entry], t.copies[entry], digests[entry]

        yield from _batches(grouped(), _GROUPS)

    members = stored(
        records.mapInArrow(local, "row long, doc_id long, leader long, copies long, content binary"), "exact_groups"
    )
    groups = (
        members.where("content is not null")
        .select("content", "leader", "doc_id", "copies")
        .repartition(F.xxhash64("content"))
        .mapInArrow(across, "leader long, keep_id long, keep_row long, group_size long, text_sha256 string")
    )
    return members.select("row", "doc_id", "leader").join(groups, "leader").select(
        "row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Which documents of a folder are exact copies, and which copy of each stays."""
    groups = exact_groups(read_documents(spark, root))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
