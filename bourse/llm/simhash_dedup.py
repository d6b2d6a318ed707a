"""Near-duplicate detection by SimHash fingerprints and a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.common import read_documents, stored
from bourse.llm.components import connected_components

BITS = 64
#: Bits that each level of the index adds to the pattern of the level above.
LEVEL_BITS = 8
#: Fingerprints that share a key beyond this number are dealt out by longer keys.
KEY_ROWS = 50_000
#: Pairs of index nodes compared at a time.
PAIRS = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text over word shingles; 0 if it has no words.

    A bit is set if it is set in over half of the shingles' XXH64 values.
    A-Z count as lower case. A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle_words = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
    total, ones = 0, np.zeros(BITS, np.int64)
    while part := [xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, 1 << 16)]:
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with the SimHash of ``text`` (null: no words) in the bigint column ``simhash``, which it replaces."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return docs.withColumn("simhash", simhash(F.coalesce(F.col("text"), F.lit("")).cast("binary")))


def split_bits(bits: list[int], parts: int) -> list[int]:
    """Masks of ``parts`` nearly equal runs of the given bit positions."""
    return [sum(1 << int(b) for b in run) for run in np.array_split(bits, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def index_keys(codes: DataFrame, max_distance: int, key_rows: int = KEY_ROWS) -> DataFrame:
    """Send every fingerprint to each ``mask`` and ``pattern`` (its bits under the mask) where near ones meet.

    Of max_distance + 1 runs of bits, two fingerprints within the distance
    agree in one at least. Where too many share a pattern, the same holds for
    the bits outside the mask, so those fingerprints move to longer masks.
    """
    masks = split_bits(list(range(BITS)), max_distance + 1)
    keyed = codes.select("simhash", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    keyed = keyed.withColumn("pattern", F.col("simhash").bitwiseAND(F.col("mask")))
    while masks:
        longer = {}
        for mask in masks:
            free = [b for b in range(BITS) if not mask >> b & 1]
            if len(free) > 2 * (max_distance + 1):
                longer[mask] = [mask | run for run in split_bits(free, max_distance + 1)]
        hot = keyed.where(F.col("mask").isin([_signed(m) for m in longer])).groupBy("mask", "pattern").count()
        hot = hot.where(F.col("count") > key_rows).select("mask", "pattern", F.lit(True).alias("hot"))
        if not longer or hot.isEmpty():
            break
        table = F.create_map(
            *(x for m, own in longer.items() for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(o)) for o in own))))
        )
        keyed = keyed.join(hot, ["mask", "pattern"], "left").select(
            "simhash", F.explode(F.when(F.col("hot"), table[F.col("mask")]).otherwise(F.array("mask"))).alias("mask")
        )
        keyed = stored(keyed.withColumn("pattern", F.col("simhash").bitwiseAND(F.col("mask"))), "index_keys")
        masks = [m for own in longer.values() for m in own]
    return keyed


class GrayIndex:
    """Hierarchical index of the distinct fingerprints of one mask, in the order of their Gray rank.

    Bits under the mask are the same throughout a root. Each level below adds
    ``LEVEL_BITS`` bits, and fingerprints that agree so far share its node:
    in Gray order they stand together.
    """

    def __init__(self, codes: np.ndarray, mask: int) -> None:
        free = [b for b in range(BITS) if not mask >> b & 1]
        rest = np.zeros(len(codes), np.uint64)
        for start in [b for b in free if b - 1 not in free]:
            length = next(n for n in range(1, BITS + 1) if start + n not in free)
            run = codes >> np.uint64(start) & np.uint64((1 << length) - 1)
            rest = rest << np.uint64(length) | run
        rank = rest.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        order = np.lexsort((rank, codes & np.uint64(mask)))
        self.codes, rest = codes[order], rest[order]
        root = self.codes & np.uint64(mask)
        new = np.r_[True, root[1:] != root[:-1]]
        # first[l]: where the nodes of level l begin; pattern[l]: the bits that the level adds.
        self.first, self.pattern = [np.flatnonzero(new)], [None]
        for left in range(len(free) - LEVEL_BITS, -LEVEL_BITS, -LEVEL_BITS):
            prefix = rest >> np.uint64(max(left, 0))
            new = new | np.r_[True, prefix[1:] != prefix[:-1]]
            first = np.flatnonzero(new)
            self.first.append(first)
            self.pattern.append(prefix[first] & np.uint64((1 << min(LEVEL_BITS, LEVEL_BITS + left)) - 1))
        self.children = [
            np.searchsorted(below, np.r_[above, len(codes)]) for above, below in zip(self.first, self.first[1:])
        ]

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``codes`` of all pairs within the distance, in parts.

        Goes down from pairs of a root with itself. The differences of two
        nodes count for all fingerprints below both, so a pair of groups is
        left out as soon as its sum is over the distance.
        """
        roots = np.arange(len(self.first[0]))
        todo = [(0, roots, roots, np.zeros(len(roots), np.uint8))]
        while todo:
            level, a, b, apart = todo.pop()
            if level == len(self.children):
                yield a[a != b], b[a != b]
                continue
            child = self.children[level]
            wide = child[b + 1] - child[b]
            pairs = (child[a + 1] - child[a]) * wide
            ends = np.cumsum(pairs)
            if ends[-1] > PAIRS and len(a) > 1:
                cut = min(max(1, int(np.searchsorted(ends, ends[-1] // 2))), len(a) - 1)
                todo += [(level, a[s], b[s], apart[s]) for s in (slice(cut), slice(cut, None))]
                continue
            own = np.repeat(np.arange(len(a)), pairs)
            i, j = np.divmod(np.arange(ends[-1]) - np.repeat(ends - pairs, pairs), wide[own])
            i, j = i + child[a[own]], j + child[b[own]]
            pattern = self.pattern[level + 1]
            sums = apart[own] + np.bitwise_count(pattern[i] ^ pattern[j])
            near = (sums <= max_distance) & ((a[own] != b[own]) | (i <= j))
            if near.any():
                todo.append((level + 1, i[near], j[near], sums[near]))

    def links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """One link for each fingerprint but the first of each group that near pairs connect."""
        root = np.arange(len(self.codes))
        for a, b in self.near_pairs(max_distance):
            while len(a):
                a, b = root[a], root[b]
                apart = a != b
                a, b = a[apart], b[apart]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (up := root[root]).tobytes() != root.tobytes():
                    root = up
        linked = root != np.arange(len(root))
        return self.codes[linked], self.codes[root[linked]]


def near_links(codes: DataFrame, max_distance: int, key_rows: int = KEY_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_distance`` bits.

    Fingerprints that share a key are linked as a tree, not pair by pair.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pydict({"mask": pa.array([], "int64"), "simhash": pa.array([], "int64")})])
        masks, codes = (table[c].to_numpy().view(np.uint64) for c in ("mask", "simhash"))
        for mask in np.unique(masks):
            a, b = GrayIndex(codes[masks == mask], int(mask)).links(max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

    keyed = index_keys(codes, max_distance, key_rows)
    return keyed.repartition("mask", "pattern").select("mask", "simhash").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, row: str | None = None) -> DataFrame:
    """The group of near-duplicates of every row of ``docs`` (``doc_id`` bigint, ``text`` string).

    Rows are linked if their SimHash fingerprints differ in ``max_distance``
    bits at most; a group is all that links reach. Returns one row per input
    row: ``row``, ``doc_id``, ``simhash``, ``group`` (its smallest fingerprint) and
    ``component_id``, its smallest doc_id (null if all its ids are). Null texts and texts without
    words have fingerprint 0. Other columns are ignored. ``row`` may name a
    bigint column that identifies rows; else they are numbered.
    """
    docs = docs.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"), F.col("doc_id").cast("long"), "text"
    )
    docs = stored(fingerprints(docs, shingle_words).drop("text"), "simhash")
    codes = stored(docs.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash_codes")
    nodes = connected_components(near_links(codes, max_distance))
    groups = codes.join(nodes, codes.simhash == nodes.node, "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    least = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(least, "component").select("simhash", F.col("component").alias("group"), "component_id")
    return docs.join(named, "simhash").select("row", "doc_id", "simhash", "group", "component_id")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of a folder."""
    groups = near_duplicates(read_documents(spark, root))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
