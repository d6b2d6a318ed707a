"""Token alignment against plain Python over the tokenizers' own files."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bourse.llm.alignment import common_ends, linked_tokens, token_groups
from bourse.llm.common import LARGE_ROWS, stored

TEXTS = [
    "The ships of the north were sailing.", "Schiffe segelten nach Größe 42!\n\n\tEnde  ", None, "", " ", "a▁b", "<|endoftext|> and <s> stay",
    "日本語 \U0001f600 é", "x\x00y", " " * 30_000 + "z", "The ships of the north were sailing.", "word" * 2000, "def f(x):\n    return x\r\n",
]


def plain(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # The printable characters that stand for bytes in byte-level vocabularies.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    groups = []
    for text in texts:
        groups.append([])
        whole = (" " + text).encode() if text else b""
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        a = [(i, bytes(byte_of[c] for c in token)) for i, token in zip(a.ids, a.tokens)] if text else []
        b = second.encode(text) if text else []
        b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(b, map(second.id_to_piece, b))]
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            continue
        offsets = [np.cumsum([len(t) for _, t in tokens]).tolist() for tokens in (a, b)]
        common = {*offsets[0]} & {*offsets[1]}
        parts = []
        for tokens, own in zip((a, b), offsets):
            cut = [[]]
            for (i, _), end in zip(tokens, own):
                cut[-1].append(i)
                if end in common:
                    cut.append([])
            parts.append(cut[:-1])
        groups[-1] = list(zip(*parts))
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    rows = []
    for own in groups:
        links = [(a[-1], b[-1]) for a, b in own]
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in own)
        rows.append((
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links),
            sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(written.encode()).hexdigest() if own else "",
        ))
    return rows


def test_links_equal_plain_python(spark, tmp_path):
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, links long").repartition(3)
    frame.write.parquet(str(tmp_path / "docs"))
    frame = spark.read.parquet(str(tmp_path / "docs"))
    found = {r["doc_id"]: tuple(r)[1:] for r in linked_tokens(frame).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain(TEXTS)
    assert found[2] == found[3] == found[5] == (0, 0, 0, 0, 0, 0, "")
    assert linked_tokens(frame.limit(0)).count() == 0
    groups = {r["doc_id"]: r for r in token_groups(frame).collect()}
    assert all(len(groups[i]["a_last"]) == found[i][2] and len(groups[i]["a"]) == found[i][0] for i in found)


@pytest.mark.parametrize("seed", range(20))
def test_common_ends(seed):
    random = np.random.default_rng(seed)
    n, m = sorted(random.integers(0, 200, 2))
    a, b = (np.unique(random.integers(0, 300 if seed % 2 else 3000, k)) for k in (n, m))
    a, b = sorted((a, np.r_[b, 4000]), key=len)
    i, j = common_ends(a, b)
    assert a[i].tolist() == b[j].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_few_large_rows_are_read_at_once(spark):
    large = spark.range(0, 60, 1, 1).select("id", F.expr("repeat('text', 100000)").alias("text"))
    (file,) = stored(large, "large_rows", **LARGE_ROWS).inputFiles()
    found = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert found.num_rows == 60
    assert max(found.row_group(i).num_rows for i in range(found.num_row_groups)) <= 8
