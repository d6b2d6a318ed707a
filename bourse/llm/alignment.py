"""Alignment of the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.common import LARGE_ROWS, read_documents, stored
from bourse.llm.packing import SPLIT, _encodings

#: Documents are handled in blocks of about this many characters.
BLOCK_CHARS = 2 << 20


@dataclass
class Tokenizers:
    """A byte-level BPE, given by its ranks, and a sentencepiece model."""

    ranks: bytes
    model: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> Tokenizers:
        """Those of a folder, by default that of ``TOKENIZER_DIR``."""
        folder = Path(folder or os.environ["TOKENIZER_DIR"])
        return cls((folder / "byte_bpe_50k.tiktoken").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes())

    def load(self) -> _Loaded:
        return _loaded(self.ranks, self.model)


class _Loaded:
    def __init__(self, ranks: bytes, model: bytes) -> None:
        self.usual, self.single = _encodings(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        a = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a_bytes = [a.get(i, b"") for i in range(max(a) + 1)]
        self.b_bytes = [self._piece(i) for i in range(len(self.pieces))]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in table], np.int64) for table in (self.a_bytes, self.b_bytes))
        # The numbers of both tokenizers as text, followed by what stands between tokens and after a group.
        numbers = lambda table, ends: [f"{i}{end}" for end in ends for i in range(len(table))]
        self.written = numbers(self.a_bytes, ",|") + numbers(self.b_bytes, ",;")

    def _piece(self, i: int) -> bytes:
        if self.pieces.is_byte(i):
            return bytes([int(self.pieces.id_to_piece(i)[1:-1], 16)])
        return self.pieces.id_to_piece(i).replace("▁", " ").encode()

    def byte_level(self, text: str) -> np.ndarray:
        """Ids by the byte-level BPE; names of special tokens are ordinary text."""
        try:
            return self.usual.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # the encoding's own matcher gives up on very long runs of white space
            return np.array([i for cut in regex.findall(SPLIT, text) for i in self.single.encode_ordinary(cut)], np.uint32)


@cache
def _loaded(ranks: bytes, model: bytes) -> _Loaded:
    return _Loaded(ranks, model)


def _galloped(values: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each of the rising ``values`` a last index of ``long`` whose offset is below it, or 0.

    Each gallops from where its rank would put it, in steps that double. All do so at once.
    """
    last = len(long) - 1
    low = np.arange(len(values)) * last // len(values)
    step, left = 1, np.flatnonzero(long[low] >= values)
    while len(left):
        low[left] = np.maximum(low[left] - step, 0)
        step, left = 2 * step, left[(long[low[left]] >= values[left]) & (low[left] > 0)]
    high = np.minimum(low + 1, last)
    step, left = 1, np.flatnonzero(long[high] < values)
    while len(left):
        low[left] = high[left]
        high[left] = np.minimum(high[left] + step, last)
        step, left = 2 * step, left[(long[high[left]] < values[left]) & (high[left] < last)]
    return _halved(values, long, low, high)


def _halved(values: np.ndarray, long: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The last index from ``low`` and before ``high`` whose offset is below each value, or ``low``."""
    for _ in range(int((high - low).max(initial=1) - 1).bit_length()):
        middle = (low + high) >> 1
        before = long[middle] < values
        low, high = np.where(before, middle, low), np.where(before, high, middle)
    return low


def common_ends(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two rising lists of offsets have the same ones: their indices in both.

    The shorter list drives. Every sixteenth of its offsets gallops through the longer
    one; those between are looked for by halving what lies between these finds.
    """
    if not len(short):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    known = _galloped(short[::16], long)
    low = np.repeat(known, 16)[: len(short)]
    high = np.repeat(np.minimum(np.r_[known[1:], len(long) - 1] + 1, len(long) - 1), 16)[: len(short)]
    low = _halved(short, long, low, high)
    at = np.where(long[low] == short, low, np.minimum(low + 1, len(long) - 1))
    found = np.flatnonzero(long[at] == short)
    return found, at[found]


@dataclass
class Alignment:
    """Token ids of texts by both tokenizers, one text after the other, cut into groups.

    A group is the least run of tokens of both that covers the same bytes;
    ``a_last`` and ``b_last`` are the indices of its last tokens. Each text
    begins at an index of ``a_start``, ``b_start`` and ``group_start``, which have one more for the end.
    """

    a: np.ndarray
    b: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray
    a_start: np.ndarray
    b_start: np.ndarray
    group_start: np.ndarray

    def written(self, loaded: _Loaded) -> Iterator[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        # Tokens of one tokenizer come after all those that the other has in the groups before (or up to this one).
        order = np.empty(len(self.a) + len(self.b), np.int64)
        sizes = lambda last: np.diff(last, prepend=-1)
        a_ids, b_ids = self.a.copy(), self.b + 2 * len(loaded.a_bytes)
        a_ids[self.a_last] += len(loaded.a_bytes)
        b_ids[self.b_last] += len(loaded.b_bytes)
        order[np.arange(len(self.a)) + np.repeat(np.r_[0, self.b_last + 1][:-1], sizes(self.a_last))] = a_ids
        order[np.arange(len(self.b)) + np.repeat(self.a_last + 1, sizes(self.b_last))] = b_ids
        start = (self.a_start + self.b_start).tolist()
        for i, end in zip(start, start[1:]):
            yield "".join(map(loaded.written.__getitem__, order[i:end].tolist()))[:-1]


def align(texts: list[str | None], loaded: _Loaded) -> Alignment:
    """Align the tokens of whole texts, each with a space in front.

    A text that is null or empty, or that a tokenizer changes, has no tokens.
    """
    none = np.empty(0, np.int64)
    tokens = [(none, none)]
    for text, b in zip(texts, loaded.pieces.encode([t or "" for t in texts], num_threads=1)):
        spaced = " " + (text or "")
        if text and b"".join(map(loaded.b_bytes.__getitem__, b)) == spaced.encode():
            tokens.append((loaded.byte_level(spaced), np.array(b, np.int64)))
        else:
            tokens.append((none, none))
    # Byte-level tokens are cut from the text itself and always give it back.
    a, b = (np.concatenate(ids).astype(np.int64) for ids in zip(*tokens))
    a_start, b_start = (np.cumsum([len(ids) for ids in own]) for own in zip(*tokens))
    # The offsets go on from text to text, so that none is the same in two.
    ends = loaded.a_lengths[a].cumsum(), loaded.b_lengths[b].cumsum()
    if len(a) <= len(b):
        a_last, b_last = common_ends(*ends)
    else:
        b_last, a_last = common_ends(*ends[::-1])
    return Alignment(a, b, a_last, b_last, a_start, b_start, np.searchsorted(a_last, a_start))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows (number, doc_id, text) in blocks of about ``BLOCK_CHARS`` characters."""
    block, chars = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            block.append(row)
            chars += len(row[2] or "")
            if chars >= BLOCK_CHARS:
                yield block
                block, chars = [], 0
    if block:
        yield block


def token_groups(docs: DataFrame, tokenizers: Tokenizers | None = None) -> DataFrame:
    """Token ids of every text (``doc_id``, ``text``) by both tokenizers, cut where both end a token.

    Returns one row per document: ``doc_id``, the ids ``a`` and ``b``, and the
    index of each group's last token, ``a_last`` and ``b_last``. All are empty
    for null and empty texts and those that a tokenizer does not give back
    byte by byte. Other columns are ignored.
    """
    tokenizers = tokenizers or Tokenizers.read()

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            x = align([r[2] for r in block], tokenizers.load())
            lists = (
                (x.a, x.a_start), (x.b, x.b_start),
                (x.a_last - np.repeat(x.a_start[:-1], np.diff(x.group_start)), x.group_start),
                (x.b_last - np.repeat(x.b_start[:-1], np.diff(x.group_start)), x.group_start),
            )
            columns = [pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(values)) for values, start in lists]
            yield pa.RecordBatch.from_arrays([pa.array([r[1] for r in block], pa.int64()), *columns], ["doc_id", "a", "b", "a_last", "b_last"])

    lists = ", ".join(f"{c} array<long>" for c in ("a", "b", "a_last", "b_last"))
    return _numbered(docs).mapInArrow(groups, f"doc_id long, {lists}")


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")


_DOCS = pa.struct(
    [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string())]
)
_BLOCK = {"block": pa.int64(), "docs": pa.list_(_DOCS), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64()), "links": pa.binary()}
_BLOCK_SCHEMA = (
    "block long, docs array<struct<doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string>>, "
    "pairs array<long>, times array<long>, links binary"
)
_LINKED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def linked_tokens(docs: DataFrame, tokenizers: Tokenizers | None = None) -> DataFrame:
    """How often the tokens that end together in a text do so in the whole corpus.

    A link is a token of each tokenizer that end at the same byte. The count
    of two ids is that of their links in all of ``docs``. Texts are those of
    :func:`token_groups`.

    Returns one row per row of ``docs``: ``doc_id``, the tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links with the highest
    count that their second id has), ``count_sum`` over all links, and the
    ``groups_sha256`` of the groups as text, empty without tokens.

    Each block of documents is stored with its different pairs of ids, so only
    one row per block and pair is counted and joined, however frequent a pair is.
    """
    tokenizers = tokenizers or Tokenizers.read()

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = tokenizers.load()
        for block in _blocks(batches):
            x = align([r[2] for r in block], loaded)
            digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in x.written(loaded)]
            counts = (np.diff(start).tolist() for start in (x.a_start, x.b_start, x.group_start))
            rows = [dict(zip(_DOCS.names, row)) for row in zip([r[1] for r in block], *counts, digests)]
            links = x.b[x.b_last] << 32 | x.a[x.a_last]
            pairs, index, times = np.unique(links, return_inverse=True, return_counts=True)
            values = block[0][0], rows, pairs, times, index.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, _BLOCK.values())], list(_BLOCK))

    blocks = stored(_numbered(docs).mapInArrow(linked, _BLOCK_SCHEMA), "token_links", **LARGE_ROWS)
    own = blocks.select("block", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    of_second = Window.partitionBy(F.shiftright("pair", 32))
    counts = own.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("best", F.col("count") == F.max("count").over(of_second))
    known = own.join(counts, "pair").select(F.col("block").alias("of"), "pair", "count", "best")

    def summed(block: pa.Table, counts: pa.Table) -> pa.Table:
        pair, count, best = (counts[c].to_numpy() for c in ("pair", "count", "best"))
        order = np.argsort(pair)
        index = order[np.frombuffer(block["links"][0].as_py(), "<u4")]
        doc_id, n_a, n_b, groups, digest = block["docs"][0].values.flatten()
        ends = np.r_[0, groups.to_numpy().cumsum()]
        per_text = lambda values: pa.array(np.diff(np.r_[0, values[index].astype(np.int64).cumsum()][ends]))
        columns = [doc_id, n_a, n_b, groups, groups, per_text(best), per_text(count), digest]
        return pa.Table.from_arrays(columns, _LINKED.replace(",", "").split()[::2])

    # A task has one block and its pairs in memory at a time, however many it is dealt.
    return blocks.select("block", "docs", "links").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(summed, _LINKED)


def alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a folder's documents by two tokenizers correspond."""
    return linked_tokens(read_documents(spark, root))
