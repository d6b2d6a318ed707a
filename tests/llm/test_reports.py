"""The reports over a folder of documents, against plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from bourse.llm.exact_dedup import duplicate_report
from bourse.llm.language_id import language_report
from bourse.llm.line_dedup import line_report
from bourse.llm.mixing import mixture_report
from bourse.llm.packing import packing_report
from bourse.llm.quality import quality_report
from bourse.llm.sharding import shard_report
from bourse.llm.simhash_dedup import near_duplicate_report
from bourse.llm.syncmers import edit_report, encoded, fingerprint, likeness

SPACE = " \t\n\x0b\x0c\r"
VOCABULARY = {
    "en": "the ship north sails through morning fog with lantern burning and old harbour waits for every captain".split(),
    "de": "das schiff norden segelt durch morgen nebel mit laterne brennt und alter hafen wartet auf jeden kapitän".split(),
}
NOTICE = "\tThis notice stands below a good many of the TEXTS here. \x0b"


def made_up() -> list[tuple]:
    """Sentences of random words, some with a shared line, some repeated or changed a little, and odd texts."""
    random = np.random.default_rng(11)
    rows = []
    for i in range(240):
        lang = ("en", "de")[i % 2]
        good = i % 3 > 0
        text = " ".join(random.choice(VOCABULARY[lang], 30 + i % 50)) + ("." if good else " !!! $$$ BUY >>> " * 6)
        if i % 7 == 0:
            text += "\n" + (NOTICE if i % 2 else NOTICE.lower())
        rows.append([text, lang, f"source {i % 4}" if i % 9 else None, int(good)])
    for i in range(40):
        text, *rest = rows[i * 5]
        rows.append([text + " ende" if i % 2 else text, *rest])
    odd = [None, "", "  \n\x0b", "12 34", "one", "é 日本語 \U0001f600  x", "\n".join(["a"] * 5), " ".join(map(str, range(9000))), "", None]
    rows += [[t, None, "source 1", None] for t in odd]
    return [(3 * i + 1, t, lang, source, len(t or ""), good) for i, (t, lang, source, good) in enumerate(rows)]


ROWS = made_up()
TEXTS = {r[0]: r[1] or "" for r in ROWS}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("folder")
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long, good int")
    docs.drop("good").repartition(4).write.parquet(str(root / "documents.parquet"))
    docs.where("good is not null").selectExpr("doc_id", "good as quality").write.parquet(str(root / "labels.parquet"))
    return str(root)


def by_id(report) -> dict:
    rows = {r["doc_id"]: r for r in report.collect()}
    assert rows.keys() == TEXTS.keys()
    return rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_copies(spark, folder):
    groups = defaultdict(list)
    for doc_id, text in TEXTS.items():
        groups[text].append(doc_id)
    for doc_id, r in by_id(duplicate_report(spark, folder)).items():
        own = groups[TEXTS[doc_id]]
        assert tuple(r) == (doc_id, max(own), len(own), doc_id == max(own), sha256(TEXTS[doc_id]))


def test_near_copies(spark, folder):
    def simhash(text: str) -> int:
        w = words(text)
        shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    # Only A-Z become small letters.
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    codes = {doc_id: simhash(text.translate(lower)) for doc_id, text in TEXTS.items()}
    component = {}
    for start in sorted(codes):
        reached = [] if start in component else [start]
        while reached:
            at = reached.pop()
            component[at] = start
            reached += [d for d, c in codes.items() if d not in component and d not in reached and (c ^ codes[at]).bit_count() <= 3]
    found = by_id(near_duplicate_report(spark, folder))
    assert {d: (r["fingerprint"], r["component_id"]) for d, r in found.items()} == {d: (f"{codes[d]:016x}", component[d]) for d in codes}
    assert len(set(component.values())) < len(set(TEXTS.values()))


def test_repeated_lines(spark, folder):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(SPACE).translate(lower)
    holders = defaultdict(set)
    for doc_id, text in TEXTS.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    repeated = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    assert repeated
    for doc_id, r in by_id(line_report(spark, folder)).items():
        lines = TEXTS[doc_id].split("\n")
        kept = [x for x in lines if repeated.get(key(x), doc_id) == doc_id]
        assert tuple(r) == (doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept)))


def test_mix(spark, folder):
    found = by_id(mixture_report(spark, folder))
    sizes, taken, longest = Counter(), Counter(), Counter()
    for doc_id, text, _, source, *_ in ROWS:
        r, size = found[doc_id], len(words(text or ""))
        assert r["size"] == size and r["taken"] <= 3 * size and (r["taken"] % size == 0 if size else r["taken"] == 0)
        sizes[source] += size
        taken[source] += r["taken"]
        longest[source] = max(longest[source], size)
    # Sources in order, null last; what exceeds three times a source goes to the others by weight.
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / free for s in order}
        over = {s for s in order if target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for doc_id, _, _, source, *_ in ROWS:
        assert found[doc_id]["source_size"] == sizes[source] and found[doc_id]["target"] == pytest.approx(target[source])
    assert all(abs(taken[s] - target[s]) <= max(longest.values()) for s in order)


def test_packing(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {d: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for d, t in TEXTS.items()}
    starts, sequences = defaultdict(list), defaultdict(list)
    for p in packing_report(spark, folder).collect():
        own = ids[p["doc_id"]]
        assert p["doc_tokens"] == len(own)
        assert p["ids_crc32"] == zlib.crc32(own[p["start"] : p["start"] + p["length"]].tobytes())
        starts[p["doc_id"]].append((p["start"], p["length"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    gapless = lambda parts: all(a + n == b for (a, n), (b, _) in zip([(0, 0), *sorted(parts)], sorted(parts)))
    ends = lambda parts: sum(n for _, n in parts)
    assert all(gapless(starts[d]) and ends(starts[d]) == len(own) for d, own in ids.items())
    assert all(gapless(parts) and ends(parts) <= 1024 for parts in sequences.values())
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / 1024 + 1


def test_edited_texts(spark, folder):
    order = sorted(TEXTS)
    found = by_id(edit_report(spark, folder))
    for doc_id, after in zip(order, order[1:] + order[:1]):
        text, following = TEXTS[doc_id], TEXTS[after]
        n = len(text) // 4
        edited = text[: len(text) - n] + following[:n]
        prints = [fingerprint(t) for t in (text, edited, following)]
        assert tuple(found[doc_id]) == (
            doc_id, len(text), sha256(edited), encoded(prints[0]), encoded(prints[1]), likeness(*prints[:2]), likeness(prints[0], prints[2])
        )


def test_shards(spark, folder, tmp_path):
    found = by_id(shard_report(spark, folder, 4))
    slots = defaultdict(list)
    for doc_id, r in found.items():
        data = TEXTS[doc_id].encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == [0, 1, 2, 3] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    # The longest text has over a quarter of all bytes and words, but one row. Without it, shards can be even in all three.
    spark.read.parquet(f"{folder}/documents.parquet").where("n_chars < 10000").write.parquet(str(tmp_path / "documents.parquet"))
    sizes = Counter()
    for r in shard_report(spark, str(tmp_path), 4).collect():
        sizes[r["shard"]] += r["size"]
    assert len(sizes) == 4 and max(sizes.values()) <= 1.05 * sum(sizes.values()) / 4


def test_languages_of_unseen_texts(spark, folder):
    found = by_id(language_report(spark, folder))
    for doc_id, text, lang, *_ in ROWS:
        r = found[doc_id]
        assert r["held_out"] == (crc32(doc_id) % 4 == 2) and 0 <= r["score"] <= 1
        if lang:
            assert r["lang_pred"] == lang
        elif not any(c.isalpha() for c in text or ""):
            assert (r["lang_pred"], r["score"]) == ("und", 0)


def test_quality_of_unseen_texts(spark, folder):
    found = by_id(quality_report(spark, folder))
    right = []
    for doc_id, *_, good in ROWS:
        r = found[doc_id]
        assert r["held_out"] == (crc32(doc_id) % 5 == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)
        if r["held_out"] and good is not None:
            right.append(r["predicted"] == good)
    assert len(right) > 30 and np.mean(right) > 0.9
