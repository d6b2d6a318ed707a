"""Removal of repeated passages against a dictionary of all windows, on texts made up for the test."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from bourse.llm import suffix_dedup
from bourse.llm.suffix_dedup import LENGTH, repeated_windows, without_repeats

SCHEMA = "doc_id long, text string, kept string, block long"


def made_up(seed: int) -> list[tuple]:
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeäö", k=pick.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    common, passages = prose(60), [prose(40) for _ in range(5)]
    texts: list[str | None] = [prose(200) + (common if i % 2 else "") + prose(30) for i in range(60)]
    for i in range(60):
        # Copies with a few changes, and passages at any place.
        at = pick.randrange(1000)
        texts.append(texts[i % 20][:at] + pick.choice(passages) + texts[i % 20][at + 3 :])
    texts += [common, common, "short", "short", None, "", " " * 500, "x" + " " * 700, "ab" * 300, texts[0], texts[0], passages[0][:LENGTH - 1]]
    ids = [*range(len(texts))]
    pick.shuffle(ids)
    return [(i, t, "x", 1) for i, t in zip(ids, texts)]


def plain(rows: list[tuple]) -> dict:
    seen, found = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - LENGTH + 1):
            window = data[i : i + LENGTH]
            if window in seen:
                gone[i : i + LENGTH] = [True] * LENGTH
            seen.add(window)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        found[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return found


@pytest.mark.parametrize("block_bytes", [2 << 20, 3000])
def test_repeats_equal_those_of_all_windows(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(suffix_dedup, "HASH_BYTES", block_bytes)
    monkeypatch.setattr(suffix_dedup, "SORT_BYTES", block_bytes)
    rows = made_up(block_bytes)
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    found = without_repeats(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == plain(rows)


def test_null_and_repeated_ids(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text, "x", 1), (None, text, "x", 1), (7, text, "x", 1), (7, text, "x", 1)]
    found = sorted((r["doc_id"] or 0, r["n_removed"] == 0) for r in without_repeats(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect())
    assert found == [(0, False), (0, False), (7, False), (7, True)]
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_order_is_checked_when_hashes_collide(monkeypatch):
    random = np.random.default_rng(2)
    data = np.tile(random.integers(97, 99, 400, dtype=np.uint8), 3)
    data[500] = 120
    at = np.arange(len(data) - LENGTH + 1)
    windows = [data[i : i + LENGTH].tobytes() for i in at]
    expected = [i for i, w in enumerate(windows) if w in windows[:i]]
    assert repeated_windows(data, at, at).tolist() == expected
    # The first hashes are all equal.
    real = suffix_dedup.PrefixHashes.of
    calls = []

    def broken(self, start, length):
        calls.append(length)
        return np.zeros(len(start), np.uint64) if len(calls) < 30 else real(self, start, length)

    monkeypatch.setattr(suffix_dedup.PrefixHashes, "of", broken)
    assert repeated_windows(data, at, at).tolist() == expected


def test_a_full_sort_stays_small():
    data = np.random.default_rng(5).integers(0, 256, suffix_dedup.SORT_BYTES, np.uint8)
    at = np.arange(len(data) - LENGTH + 1)
    tracemalloc.start()
    try:
        assert not len(repeated_windows(data, at, at))
        assert tracemalloc.get_traced_memory()[1] < 300 << 20
    finally:
        tracemalloc.stop()
