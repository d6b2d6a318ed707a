"""Document fingerprints from closed syncmers."""

from __future__ import annotations

import base64
import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.common import read_documents

#: Characters of an anchor, and of the inner substrings of which the least must lie at its edge.
ANCHOR, INNER = 10, 4
#: Anchors that a fingerprint keeps at least, if the text has so many: those with the least hashes.
KEEP = 64
#: It keeps every anchor with a hash below this, an eighth of all, so that passages of long texts
#: keep as many as those of short ones: about one in 28 characters.
DENSE = 1 << 29
_SLICE = 1 << 20
_ENTRY = np.dtype([("hash", "<u4"), ("position", "<u4")])


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ hashes >> np.uint64(29)


def syncmers(codes: np.ndarray, anchor: int = ANCHOR, inner: int = INNER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) and positions of the closed syncmers of an array of code points.

    A substring of ``anchor`` characters is one if the least of its inner
    substrings is its first or its last. That depends on nothing around it,
    so an edit changes only the anchors that it touches.
    """
    window = anchor - inner + 1
    if len(codes) < anchor:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    hashes = np.zeros(len(codes) - inner + 1, np.uint64)
    for i in range(inner):
        hashes = hashes * np.uint64(0x100000001B3) + codes[i : i + len(hashes)]
    hashes = _mixed(hashes)
    least, width = hashes, 1
    while width < window:
        step = min(width, window - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    at = np.flatnonzero((hashes[: len(least)] == least) | (hashes[window - 1 :] == least))
    whole = np.zeros(len(at), np.uint64)
    for offset in [*range(0, window - 1, inner), window - 1]:
        whole = whole * np.uint64(0x100000001B3) + hashes[at + offset]
    return (_mixed(whole) >> np.uint64(32)).astype(np.uint32), at


def _least(found: np.ndarray, keep: int) -> np.ndarray:
    hashes, first = np.unique(found["hash"], return_index=True)
    return found[first[: max(keep, np.searchsorted(hashes, DENSE))]]


def fingerprint(text: str, keep: int = KEEP) -> np.ndarray:
    """The anchors with hashes below ``DENSE``, and at least the ``keep`` least, each with its first position.

    They are in the order of their hashes. The whole text counts, however long. A text without anchors has itself as
    the only one; an empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    parts = [np.empty(0, _ENTRY)]
    for start in range(0, len(codes), _SLICE):
        hashes, at = syncmers(codes[start : start + _SLICE + ANCHOR - 1].astype(np.uint64))
        part = np.empty(len(hashes), _ENTRY)
        part["hash"], part["position"] = hashes, at + start
        parts.append(_least(part, keep))
    found = _least(np.concatenate(parts), keep)
    if len(codes) and not len(found):
        digest = hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=4).digest()
        found = np.array([(int.from_bytes(digest, "little"), 0)], _ENTRY)
    return found


def encoded(print_: np.ndarray) -> str:
    """A fingerprint as text: base64 of hash and position (unsigned, 32 bits, little-endian) of each anchor."""
    return base64.b64encode(print_.tobytes()).decode()


def decoded(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), _ENTRY)


def likeness(a: np.ndarray, b: np.ndarray, keep: int = KEEP) -> float:
    """Estimated share of anchors that two texts have in common in the same order, from 0 to 1.

    Of the hashes up to which both fingerprints, made with ``keep``, are
    complete, counts those that both have and whose positions rise in both.
    Two empty texts are alike.
    """
    # One with fewer than keep anchors has all of its text.
    complete = min((max(int(p["hash"][-1]), DENSE - 1) for p in (a, b) if len(p) >= keep), default=2**32 - 1)
    union = np.union1d(a["hash"], b["hash"])
    union = union[union <= complete]
    if not len(union):
        return 1.0
    common, i, j = np.intersect1d(a["hash"], b["hash"], assume_unique=True, return_indices=True)
    i, j = i[common <= union[-1]], j[common <= union[-1]]
    rising: list[int] = []
    for position in b["position"][j][np.argsort(a["position"][i])].tolist():
        at = bisect_left(rising, position)
        rising[at : at + 1] = [position]
    return len(rising) / len(union)


def dealt_in_order(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in ranges of doc_id, each followed by the first row of the next range.

    Rows come sorted within partitions: all of a ``part`` stand together in
    the order of doc_id (null first) and text, and after them, marked
    ``after``, what follows its last row; the first row of all follows the
    last. About sqrt(rows) parts keep both the parts and the list of them small.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = math.ceil(math.sqrt(docs.count()))
    cuts = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 1 / max(10_000, 10 * parts)) if parts > 1 else []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.arrow_udf("int")
    def part(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(0).to_numpy(zero_copy_only=False)
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, np.searchsorted(cuts, known, "right")), "int32")

    docs = docs.withColumn("part", part("doc_id"))
    heads = docs.groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")).alias("head"))
    rows = sorted((r["part"], r["head"]["doc_id"]) for r in heads.collect())
    before = docs.sparkSession.createDataFrame(
        [(p, head, rows[i - 1][0]) for i, (p, head) in enumerate(rows)], "head_part int, head long, before int"
    )
    copies = docs.join(F.broadcast(before), (F.col("part") == F.col("head_part")) & F.col("doc_id").eqNullSafe(F.col("head")))
    return (
        docs.withColumn("after", F.lit(False))
        .union(copies.select("doc_id", "text", F.col("before").alias("part"), F.lit(True)))
        .repartition("part")
        .sortWithinPartitions("part", "after", "doc_id", "text")
    )


_REPORT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def edit_report(spark: SparkSession, root: str) -> DataFrame:
    """How well fingerprints of a folder's documents recognise an edited text.

    The last quarter of each text is replaced by the beginning of the next
    document. Its fingerprint should stay near that of the edited text and
    far from that of the next document. A null text counts as empty; two empty
    ones are alike. Documents follow each other by doc_id, null first, then by text; the
    first follows the last.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for doc_id, text, part, after in zip(*(c.to_pylist() for c in batch.columns)):
                if last and last[0] == part:
                    own = fingerprint(text)
                    out.append(_compared(*last[1:], text, own))
                elif not after:
                    own = fingerprint(text)
                last = None if after else (part, doc_id, text, own)
            columns = zip(*out) if out else [[]] * 7
            kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _REPORT.split()[::2])

    return dealt_in_order(read_documents(spark, root)).mapInArrow(compare, _REPORT)


def _compared(doc_id: int | None, text: str, own: np.ndarray, following: str, next_print: np.ndarray) -> tuple:
    edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
    changed = fingerprint(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, encoded(own), encoded(changed), likeness(own, changed), likeness(own, next_print)
