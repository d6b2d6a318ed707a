"""Packing tokenised documents into sequences, shortest pack first over the histogram of lengths."""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.common import read_documents, running_total, stored

#: How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SEPARATOR = 0


@cache
def _encodings(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """One encoding that cuts texts as usual, and one that takes a text as a single cut."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    special = {END_OF_TEXT: len(merges)}
    usual, single = (
        tiktoken.Encoding("byte_bpe", pat_str=p, mergeable_ranks=merges, special_tokens=special) for p in (SPLIT, r"[\s\S]+")
    )
    return usual, single


def token_ids(text: str, ranks: bytes) -> np.ndarray:
    """Token ids of a whole text; the end-of-text string counts as that token."""
    usual, single = _encodings(ranks)
    try:
        return usual.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # the encoding's own matcher gives up on very long runs of white space
        ids: list[int] = []
        for i, part in enumerate(text.split(END_OF_TEXT)):
            ids += [usual.eot_token] * (i > 0)
            for cut in regex.findall(SPLIT, part):
                ids += single.encode_ordinary(cut)
        return np.array(ids, np.uint32)


def pack_lengths(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Packing patterns (number of packs, lengths in a pack) for ``counts`` pieces of each length.

    Longest first, all pieces of a length go to the pattern with the shortest
    packs if they fit, else into new packs. Only patterns are updated, never
    single packs, so the work depends on ``size`` and not on the pieces.
    """
    by_used: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            used = min(by_used, default=size)
            if used + length > size:
                each = min(size // length, left)
                packs, pattern = left // each, []
            else:
                each = 1
                packs, pattern = by_used[used].pop()
                if packs > left:
                    by_used[used].append((packs - left, pattern))
                    packs = left
                if not by_used[used]:
                    del by_used[used]
            by_used[sum(pattern) + each * length].append((packs, pattern + [length] * each))
            left -= packs * each
    return [packs for same in by_used.values() for packs in same]


def tokenised(docs: DataFrame, ranks: bytes, size: int, row: str | None = None) -> DataFrame:
    """Pieces of up to ``size`` tokens of every row of ``docs``, each document followed by a separator."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for number, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.r_[token_ids(text, ranks), SEPARATOR].astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    out.append((number, doc_id, start, len(piece), piece.tobytes(), zlib.crc32(piece), len(ids)))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            names = ["row", "doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return docs.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).mapInArrow(cut, "row long, doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long")


def packed_sequences(docs: DataFrame, size: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``; null text: empty) into sequences of at most ``size`` tokens.

    ``tokenizer`` is a file of byte-level BPE ranks (default: that of
    ``TOKENIZER_DIR``). A document is its token ids and a separator. It is cut
    every ``size`` tokens; its pieces then lie whole in sequences.

    Returns one row per piece: ``row``, ``doc_id``, ``start`` and ``length`` in
    the document, ``ids`` (unsigned 32 bits each, little-endian),
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` there. A row
    that occurs twice is packed twice.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(tokenised(docs, Path(tokenizer).read_bytes(), size), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    # Pieces of a length take the places for it in turn: from rank `first` on, one in each pack of a pattern.
    places, taken, sequence = [], defaultdict(int), 0
    for packs, pattern in pack_lengths(counts, size):
        offset = 0
        for length in pattern:
            places.append((length, taken[length], sequence, offset))
            taken[length] += packs
            offset += length
        sequence += packs
    lengths, first, sequences, offsets = np.array(sorted(places), np.int64).reshape(-1, 4).T
    start_of = np.searchsorted(lengths, np.arange(size + 2))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.empty(len(length), np.int64)
        for n in np.unique(length):
            own = length == n
            at[own] = start_of[n] + np.searchsorted(first[start_of[n] : start_of[n + 1]], rank[own], "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + rank - first[at]), pa.array(offsets[at])], ["sequence_id", "offset"])

    ranked = running_total(pieces.withColumn("spread", F.xxhash64("row", "start")), ["length"], "spread", F.lit(1), "rank", ["row", "start"])
    return ranked.withColumn("place", place("length", F.col("rank").cast("long"))).select(*pieces.columns, "place.*")


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of a folder's documents lies in sequences of 1,024 tokens."""
    return packed_sequences(read_documents(spark, root)).drop("row", "ids")
