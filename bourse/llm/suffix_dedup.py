"""Removal of passages that occur before, anywhere in a corpus, by sorting suffixes.

Sorting every suffix of a corpus would take many times its size. Equal windows
of :data:`LENGTH` bytes have the same least substring of :data:`GRAM` bytes,
their *anchor*, and so only windows around anchors that occur again can be
repeated. These few stretches of text are brought together by anchor, and the
suffixes in them sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.common import LARGE_ROWS, read_documents, stored

#: Passages of this many bytes or more are removed where they occur again.
LENGTH = 100
GRAM = 32
#: Documents are stored in blocks of about this many bytes.
BLOCK_BYTES = 2 << 20
#: Text whose suffixes are sorted at once, in bytes. Sorting takes up to some 300 times as much memory.
SORT_BYTES = 1 << 20
#: Hashes that are compared at once, in bytes.
HASH_BYTES = 4 << 20
#: Frequent substrings are looked for in about this many documents. They are avoided as anchors, so
#: that the edges of a frequent passage do not all meet; what is removed does not depend on them.
SAMPLE = 2000
FREQUENT = 10
_BUCKETS = 1 << 22
_CHUNK = 1 << 18
_PLACE = 40
_LAST_ID = 2**63 - 1


# ------------------------------------------------------------------ hashes


@cache
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd base modulo 2**64, and their inverses."""
    power = lambda b: np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)].cumprod(dtype=np.uint64)
    return power(base), power(pow(base, -1, 2**64))


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``data`` (bytes), which give those of any substring."""

    def __init__(self, data: np.ndarray, base: int = 0x9E3779B97F4A7C15) -> None:
        powers, self.inverse = _powers(1 << max(len(data), _CHUNK).bit_length(), base)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def of_all(self, length: int) -> np.ndarray:
        """The mixed hash of the substring at every position."""
        hashes = (self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xC2B2AE3D27D4EB4F)
        hashes ^= hashes >> np.uint64(29)
        return hashes


def anchored(data: np.ndarray, ends: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: its hash, the first window and the one after the last.

    ``ends`` are the ends of the documents in ``data``, which no window
    crosses. Anchors whose hash is ``frequent`` are only taken for want of others.
    """
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    grams = LENGTH - GRAM + 1
    for start in range(0, len(data) - LENGTH + 1, _CHUNK):
        part = data[start : start + _CHUNK + LENGTH - 1]
        hashes = PrefixHashes(part).of_all(GRAM)
        at = np.arange(len(hashes), dtype=np.uint64)
        least = hashes >> np.uint64(21) << np.uint64(20) | at
        least |= frequent[hashes & np.uint64(_BUCKETS - 1)].astype(np.uint64) << np.uint64(63)
        width = 1
        while width < grams:
            step = min(width, grams - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        anchor = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        inside = np.ones(len(anchor) + 2, bool)
        inside[[0, -1]] = False
        # No window starts in the last bytes of a document.
        near = ends[np.searchsorted(ends, start) : np.searchsorted(ends, start + len(part), "right")] - start
        for back in range(1, LENGTH):
            cut = near - back
            inside[cut[(cut >= 0) & (cut < len(anchor))] + 1] = False
        new = np.r_[True, anchor[1:] != anchor[:-1], True]
        first = np.flatnonzero(inside[1:-1] & (new[:-1] | ~inside[:-2]))
        after = np.flatnonzero(inside[1:-1] & (new[1:] | ~inside[2:])) + 1
        found.append((hashes[anchor[first]], first + start, after + start))
    return tuple(np.concatenate(c) for c in zip(*found))


# ------------------------------------------------------------------ suffix sort


def _compared(data: np.ndarray, hashes: PrefixHashes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """-1, 0 or 1 as the window at ``a`` comes before that at ``b``: their common beginning is found by halving."""
    common = np.zeros(len(a), np.int64)
    step = 1 << (LENGTH.bit_length() - 1)
    while step:
        fits = np.flatnonzero(common + step <= LENGTH)
        same = fits[hashes.of(a[fits] + common[fits], step) == hashes.of(b[fits] + common[fits], step)]
        common[same] += step
        step //= 2
    differ = common < LENGTH
    common = np.minimum(common, LENGTH - 1)
    return np.where(differ, np.sign(data[a + common].astype(np.int64) - data[b + common]), 0)


def _merge_sorted(data: np.ndarray, hashes: PrefixHashes, at: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Sort the windows ``at`` within runs of equal ``group``, merging sorted runs of twice the width each time.

    All windows look up at once how many of the neighbouring run come before them.
    """
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[first, len(at)])
    start, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
    rank, width = np.arange(len(at)) - start, 1
    while (left := np.flatnonzero(size > width)).size:
        run = rank[left] // width
        low = np.minimum((run ^ 1) * width, size[left])
        high, begin = np.minimum(low + width, size[left]), low.copy()
        later = run % 2
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            order = _compared(data, hashes, at[start[left[open_]] + middle], at[left[open_]])
            before = order < later[open_]  # equal windows of the earlier run stay in front
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        target = start[left] + (run - later) * width + rank[left] % width + low - begin
        moved = at.copy()
        moved[target] = at[left]
        at, width = moved, 2 * width
    return at


def sorted_windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows of :data:`LENGTH` bytes that start ``at`` these positions, sorted, and which equal the one before.

    Hashes decide the order only of windows that begin with the same eight
    bytes. The result is then checked byte by byte; if hashes of different
    texts were equal, it is sorted again with others.
    """
    padded = np.r_[data, np.zeros(8, np.uint8)]
    words = np.ndarray((len(data),), ">u8", buffer=padded, strides=(1,))
    key = words[at].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    same = np.r_[False, key[1:] == key[:-1]]
    tied = np.flatnonzero(same | np.r_[same[1:], False])
    unsorted, base = at[tied], 0x9E3779B97F4A7C15
    while True:
        at[tied] = _merge_sorted(data, PrefixHashes(data, base), unsorted, key[tied])
        there = np.zeros(len(data), bool)
        there[at] = True
        equal, right = np.ones(max(len(at) - 1, 0), bool), np.count_nonzero(there) == len(at)
        for offset in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
            left = np.flatnonzero(equal)
            a, b = words[at[left] + offset], words[at[left + 1] + offset]
            right &= bool((a <= b).all())
            equal[left] = a == b
        if right:
            return at, np.r_[False, equal]
        base += 2


def repeated_windows(data: np.ndarray, at: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Those of the windows ``at`` that equal one of lower ``age``."""
    order, equal = sorted_windows(data, np.sort(at))
    age = age[np.argsort(at)][np.searchsorted(np.sort(at), order)]
    text = np.cumsum(~equal)
    by_age = np.lexsort((age, text))
    return np.sort(order[by_age[np.r_[False, np.diff(text[by_age]) == 0]]])


# ------------------------------------------------------------------ blocks of documents


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, size)):
        yield _batch(chunk, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


_LONGS = pa.list_(pa.int64())
_BLOCKS = pa.schema(
    [("block", pa.int64()), ("ids", _LONGS), ("sizes", _LONGS), ("digests", pa.list_(pa.binary())), ("sample", pa.list_(pa.binary())), ("text", pa.binary())]
)


def _text_blocks(docs: DataFrame) -> DataFrame:
    """Documents in compressed blocks. A block's number is that of its first row; the rows in it follow on."""
    share = SAMPLE / max(docs.count(), 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[tuple]) -> pa.RecordBatch:
            ids, texts, spread = zip(*(r[1:] for r in rows))
            digests = [hashlib.blake2b(t, digest_size=16).digest() for t in texts]
            # Only the earliest of equal texts in a block is compared with other blocks.
            earliest = {digests[i]: i for i in sorted(range(len(ids)), key=lambda i: (ids[i], i), reverse=True)}
            digests = [d if earliest[d] == i else None for i, d in enumerate(digests)]
            sample = [t for t, s in zip(texts, spread) if s < share]
            packed = zstandard.compress(b"".join(texts))
            return _batch([(rows[0][0], ids, [len(t) for t in texts], digests, sample, packed)], _BLOCKS)

        rows, size = [], 0
        for row in _rows(batches):
            rows.append(row)
            size += len(row[2])
            if size >= BLOCK_BYTES:
                yield block(rows)
                rows, size = [], 0
        if rows:
            yield block(rows)

    row = F.monotonically_increasing_id()
    numbered = docs.select(
        row.alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
        (F.pmod(F.xxhash64(row), F.lit(1 << 20)) / (1 << 20)).alias("spread"),
    )
    schema = "block long, ids array<long>, sizes array<long>, digests array<binary>, sample array<binary>, text binary"
    return stored(numbered.mapInArrow(pack, schema), "text_blocks", **LARGE_ROWS)


def _unpacked(text: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(text), np.uint8)


def _frequent(blocks: DataFrame) -> bytes:
    """Which buckets of hashes have substrings that at least ``FREQUENT`` sampled documents contain."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS, np.uint16)
        for (text,) in _rows(batches):
            data = np.frombuffer(text, np.uint8)
            own = [np.empty(0, np.int64)]
            for start in range(0, len(data) - GRAM + 1, _CHUNK):
                hashes = PrefixHashes(data[start : start + _CHUNK + GRAM - 1]).of_all(GRAM)
                own.append(np.unique((hashes & np.uint64(_BUCKETS - 1)).astype(np.int64)))
            counts[np.unique(np.concatenate(own))] += 1
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(counts >= FREQUENT).tobytes()])], ["bits"])

    texts = blocks.select(F.explode("sample").alias("text")).coalesce(1)
    found = texts.mapInArrow(count, "bits binary").first()
    return bytes(found[0]) if found else bytes(_BUCKETS // 8)


@cache
def _flags(bits: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)


# ------------------------------------------------------------------ the steps


def _shared_anchors(blocks: DataFrame, frequent: bytes) -> DataFrame:
    """For each block (``block``) the ``hashes`` of its anchors that other blocks have as well."""
    total = blocks.select(F.aggregate("sizes", F.lit(0).cast("long"), lambda n, s: n + s).alias("n")).agg(F.sum("n")).first()[0]
    # An anchor of eight bytes about every 35 bytes.
    bits = max(math.ceil(math.log2(max((total or 0) * 8 / 35 / HASH_BYTES, 1))), 0)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, sizes, text in _rows(batches):
            hashes = np.unique(anchored(_unpacked(text), np.cumsum(sizes), _flags(frequent))[0])
            shard = (hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
            first = np.flatnonzero(np.diff(shard, prepend=-1))
            parts = [h.tobytes() for h in np.split(hashes, first[1:])] if len(first) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[first]), pa.array([block] * len(parts), pa.int64()), pa.array(parts, pa.binary())], ["shard", "block", "hashes"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shared(parts: list[tuple]) -> pa.RecordBatch:
            hashes = np.frombuffer(b"".join(h for _, h in parts), np.uint64)
            _, index, times = np.unique(hashes, return_inverse=True, return_counts=True)
            again = times[index] > 1
            ends = np.cumsum([len(h) // 8 for _, h in parts])[:-1]
            left = [h[a].tobytes() for h, a in zip(np.split(hashes, ends), np.split(again, ends))]
            return pa.RecordBatch.from_arrays([pa.array([b for b, _ in parts], pa.int64()), pa.array(left, pa.binary())], ["block", "hashes"])

        parts, current = [], None
        for shard, block, hashes in _rows(batches):
            if shard != current and parts:
                yield shared(parts)
                parts = []
            current = shard
            parts.append((block, hashes))
        if parts:
            yield shared(parts)

    dealt = blocks.select("block", "sizes", "text").mapInArrow(deal, "shard long, block long, hashes binary")
    return dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(compare, "block long, hashes binary")


def _copies(blocks: DataFrame) -> DataFrame:
    """Where (``block``, ``copy``) whole texts stand of which there is an earlier document."""
    docs = blocks.select("block", F.posexplode(F.arrays_zip("ids", "digests")).alias("copy", "doc")).select(
        "block", "copy", F.struct("doc.ids", "block", "copy").alias("place"), F.col("doc.digests").alias("digest")
    )
    firsts = docs.where("digest is not null").groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    others = docs.join(firsts, "digest").where("place != first").select("block", "copy")
    return others.union(docs.where("digest is null").select("block", "copy"))


_STRETCHES = pa.schema(
    [("anchor", pa.int64()), ("doc_id", pa.int64()), ("block", pa.int64()), ("place", pa.int64()), ("again", _LONGS), ("text", pa.binary())]
)
_SPANS = pa.schema([("block", pa.int64()), ("place", pa.int64()), ("length", pa.int64())])


def _stretches(blocks: DataFrame, known: DataFrame, frequent: bytes) -> DataFrame:
    """The text of all windows around each anchor that occurs again: a row for each different one of a block.

    ``place`` is a document's index in the block and the position there, of
    the earliest; ``again`` has the places of the others.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for block, ids, sizes, text, hashes, copies in _rows(batches):
                data, ends = _unpacked(text), np.cumsum(sizes)
                own, first, after = anchored(data, ends, _flags(frequent))
                doc = np.searchsorted(ends, first, "right")
                left = ~np.isin(doc, copies or [])
                own, first, after, doc = own[left], first[left], after[left], doc[left]
                values, index, times = np.unique(own, return_inverse=True, return_counts=True)
                shared = np.isin(values, np.frombuffer(b"".join(hashes or []), np.uint64))
                left = np.flatnonzero((shared | (times > 1))[index])
                left = left[np.lexsort((first[left], doc[left], np.array(ids)[doc[left]]))]
                place = doc[left] << _PLACE | first[left] - np.r_[0, ends][doc[left]]
                seen: dict[bytes, tuple] = {}
                whole = data.tobytes()
                for a, s, e, d, p in zip(*(c.tolist() for c in (own.view(np.int64)[left], first[left], after[left], doc[left], place))):
                    stretch = whole[s : e + LENGTH - 1]
                    row = seen.setdefault(stretch, (a, ids[d], block, p, [], stretch))
                    if row[3] != p:
                        row[4].append(p)
                yield from seen.values()

        yield from _batches(rows(), _STRETCHES)

    joined = blocks.select("block", "ids", "sizes", "text").join(known, "block", "left")
    return joined.mapInArrow(cut, "anchor long, doc_id long, block long, place long, again array<long>, text binary")


def _repeats(stretches: DataFrame) -> DataFrame:
    """Spans (``block``, ``place``, ``length``) of the stretches that windows before them repeat.

    Sorted by text, copies of a stretch follow its earliest and need no more
    than a comparison. Only different stretches around one anchor have their suffixes sorted.
    """

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(rows: list[tuple]) -> Iterator[tuple]:
            data = np.frombuffer(b"".join(r[5] for r in rows), np.uint8)
            sizes = np.array([len(r[5]) for r in rows])
            starts = np.cumsum(sizes) - sizes
            _, doc_id, block, place = np.array([r[:4] for r in rows], np.int64).T
            windows = sizes - LENGTH + 1
            of = np.repeat(np.arange(len(rows)), windows)
            offset = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
            age = np.empty(len(of), np.int64)
            age[np.lexsort((place[of] + offset, block[of], doc_id[of]))] = np.arange(len(of))
            found = repeated_windows(data, starts[of] + offset, age)
            cut = np.flatnonzero(np.diff(found, prepend=-2) != 1)
            first, last = found[cut], found[np.r_[cut[1:], len(found)] - 1] if len(cut) else found
            row = np.searchsorted(starts, first, "right") - 1
            yield from zip(block[row].tolist(), (place[row] + first - starts[row]).tolist(), (last - first + LENGTH).tolist())

        def spans() -> Iterator[tuple]:
            waiting, size, group = [], 0, []
            for row in _rows(batches):
                anchor, _, block, place, again, text = row
                if group and group[0][0] != anchor:
                    if len(group) > 1:
                        waiting += group
                        size += sum(len(r[5]) for r in group)
                    group = []
                    if size > SORT_BYTES:
                        yield from compared(waiting)
                        waiting, size = [], 0
                if group and group[-1][5] == text:
                    yield block, place, len(text)
                else:
                    group.append(row)
                for other in again:
                    yield block, other, len(text)
            waiting += group if len(group) > 1 else []
            if waiting:
                yield from compared(waiting)

        yield from _batches(spans(), _SPANS)

    dealt = stretches.repartition("anchor").sortWithinPartitions("anchor", "text", "doc_id", "block", "place")
    return dealt.mapInArrow(sort, "block long, place long, length long")


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Take out of ``docs`` (``doc_id``, ``text``) every passage of 100 bytes or more that also starts earlier.

    Texts count as UTF-8 bytes, a null text as empty. Earlier is in a document
    of smaller doc_id (null last, then by row), or further to the front of the
    same one. All occurrences are judged on the texts as given, and passages do
    not go on from one document to the next. Other columns are ignored.

    Returns one row per row: ``doc_id``, ``n_bytes``, ``n_removed`` bytes in
    ``n_spans`` runs, and the bytes ``kept``, which may begin within a character.
    """
    blocks = _text_blocks(docs)
    frequent = _frequent(blocks)
    copies = stored(_copies(blocks), "text_copies")
    none = lambda kind: F.lit(None).cast(kind)
    known = _shared_anchors(blocks, frequent).select("block", "hashes", none("int").alias("copy")).union(copies.select("block", none("binary"), "copy"))
    known = known.groupBy("block").agg(F.collect_list("hashes").alias("hashes"), F.collect_list("copy").alias("copies"))
    spans = _repeats(_stretches(blocks, known, frequent)).withColumn("copy", none("int"))
    spans = spans.union(copies.select("block", none("long"), none("long"), "copy")).groupBy("block")
    spans = spans.agg(F.collect_list("place").alias("places"), F.collect_list("length").alias("lengths"), F.collect_list("copy").alias("copies"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for ids, sizes, text, places, lengths, copies in _rows(batches):
                data, sizes = _unpacked(text), np.array(sizes)
                ends = np.cumsum(sizes)
                starts = ends - sizes
                places, copies = np.array(places or [], np.int64), np.array(copies or [], np.int64)
                copies = copies[sizes[copies] >= LENGTH]
                first = np.r_[starts[places >> _PLACE] + (places & (1 << _PLACE) - 1), starts[copies]]
                change = np.bincount(first, minlength=len(data) + 1)
                change -= np.bincount(first + np.r_[np.array(lengths or [], np.int64), sizes[copies]], minlength=len(data) + 1)
                gone = change.cumsum() > 0
                for doc_id, start, end in zip(ids, starts.tolist(), ends.tolist()):
                    own = gone[start:end]
                    spans = np.count_nonzero(own[1:] & ~own[:-1]) + bool(len(own) and own[0])
                    yield doc_id if doc_id != _LAST_ID else None, len(own), np.count_nonzero(own), spans, data[start:end][~own].tobytes()

        yield from _batches(rows(), _KEPT, 1000)

    joined = blocks.select("block", "ids", "sizes", "text").join(spans, "block", "left").drop("block")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document of a folder repeats earlier text, and what is left."""
    cleaned = without_repeats(read_documents(spark, root))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
