"""Corpus operators on small made-up documents: nulls, empty texts, repeated rows, clashing names, empty tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bourse.llm.common import sampled
from bourse.llm.components import connected_components
from bourse.llm.cuckoo import CuckooFilter
from bourse.llm.exact_dedup import exact_groups
from bourse.llm.language_id import identified, learn_languages
from bourse.llm.line_dedup import LineIndex
from bourse.llm.mixing import mixture
from bourse.llm.packing import pack_lengths, packed_sequences
from bourse.llm.quality import fit_quality, quality
from bourse.llm.secret_scan import candidates, scan
from bourse.llm.sharding import shard_documents, write_shards
from bourse.llm.simhash_dedup import near_duplicates, near_links
from bourse.llm.syncmers import ANCHOR, DENSE, dealt_in_order, decoded, encoded, fingerprint, likeness

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, block int, copies int"
ENGLISH = "the ships of the north were sailing through another morning fog with their lanterns still burning"
GERMAN = "die schiffe des nordens segelten durch einen weiteren nebligen morgen und ihre laternen brannten noch"


def rows() -> list[tuple]:
    texts = [(ENGLISH, "en"), (GERMAN, "de"), (ENGLISH + " again", "en"), (GERMAN + " heute", "de"), ("", None), (None, None), ("7 7 7", None)]
    out = [(i, t, lang, f"s{i % 3}" if i % 5 else None, len(t or ""), "x", 1, 2) for i, (t, lang) in enumerate(texts * 4)]
    long = " ".join(f"word{i % 977}" for i in range(30_000))
    return [*out, out[0], (None, ENGLISH, "en", "s1", 1, None, None, None), (90, long, "en", "s1", None, "x", 1, 2)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(rows(), SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def none(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "none")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("table_bytes", [1, 1 << 20])
def test_exact_groups_with_and_without_spilling(docs, none, table_bytes):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows():
        groups[text or ""].append(doc_id)
    found = exact_groups(docs, table_bytes).collect()
    assert len(found) == len(rows())
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_hash[r["text_sha256"]]
        assert r["group_size"] == len(ids) and r["keep_id"] == max(i for i in ids if i is not None)
    assert sum(r["kept"] for r in found) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])
    assert exact_groups(none).count() == 0


def test_near_links_connect_what_brute_force_connects(spark):
    random = np.random.default_rng(3)
    base = random.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << random.choice(64, n, False).astype(np.uint64)) for n in (1, 2, 3, 4, 9) * 8]
    codes = np.unique(np.r_[base, base ^ np.array(flips, np.uint64), base[:1]])
    parent = {int(c): int(c) for c in codes}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in codes:
        for b in codes[np.bitwise_count(codes ^ a) <= 3]:
            parent[top(int(a))] = top(int(b))
    expected = sorted(n for n in Counter(top(int(c)) for c in codes).values() if n > 1)
    frame = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "simhash long")
    for key_rows in (50_000, 2):
        nodes = connected_components(near_links(frame, 3, key_rows))
        assert sorted(r["count"] for r in nodes.groupBy("component").count().collect()) == expected


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_near_duplicates_of_odd_rows(docs, none):
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows())
    least = {r["doc_id"]: r["component_id"] for r in found}
    assert least[4] == 4 and least[5] == 4 and least[7] == 0 and least[None] == 0
    assert near_duplicates(none).count() == 0


def test_languages(docs, none):
    filters = learn_languages(docs)
    assert filters.languages == ["de", "en"]
    found = docs.select("text", "lang", identified(F.col("text"), filters).alias("found")).collect()
    assert all(r["found"]["lang"] == (r["lang"] or "und") for r in found)
    assert all(0 <= r["found"]["score"] <= 1 for r in found)
    assert learn_languages(none).identify("some words") == ("und", 0.0)


def test_quality_learns_from_structure_on_held_out_rows(spark, docs, none):
    good = [(f"{ENGLISH} number {i}.", 1) for i in range(60)]
    bad = [(f"BUY!! NOW!! {i} ||| " * 12, 0) for i in range(60)]
    labelled = spark.createDataFrame([(t, g, len(t)) for t, g in good + bad], "text string, good int, n_chars long")
    model = fit_quality(labelled, ["n_chars"])
    assert model.score(ENGLISH.title(), [90.0]) > 0.5 > model.score("SALE!! HERE!! ||| " * 12, [200.0])
    scores = [r[0] for r in docs.select(quality(F.col("text"), [F.col("n_chars")], model)).collect()]
    assert len(scores) == len(rows()) and all(0 <= s <= 1 for s in scores)
    assert fit_quality(none.select("text", "n_chars", F.lit(1).alias("good")), ["n_chars"]) is None


def test_mixture_comes_near_its_targets(spark, docs, none):
    many = [(i, "w " * (1 + i % 7), "a" if i % 3 else None) for i in range(3000)]
    mix = mixture(spark.createDataFrame(many, "doc_id long, text string, source string"), [1, 3]).collect()
    taken, targets = Counter(), {}
    for r in mix:
        taken[r["source_size"]] += r["copies"] * r["size"]
        targets[r["source_size"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    assert len(targets) == 2 and sum(targets.values()) == pytest.approx(sum(targets))
    assert all(abs(taken[s] - t) <= 7 for s, t in targets.items())
    assert mixture(docs, [5, 2, 1]).count() == len(rows())
    assert mixture(none, [5, 2, 1]).count() == 0


def test_packs_hold_every_length_once():
    counts = {1000: 3, 600: 5, 424: 4, 100: 1000, 1: 77}
    packs = pack_lengths(counts, 1024)
    back = Counter()
    for n, pattern in packs:
        assert n > 0 and sum(pattern) <= 1024
        for length in pattern:
            back[length] += n
    assert back == counts
    assert sum(n for n, _ in packs) <= 1.02 * sum(k * v for k, v in counts.items()) / 1024 + 2


def test_packed_sequences_round_trip(docs, none):
    pieces = packed_sequences(docs, size=64).collect()
    places, texts = defaultdict(list), defaultdict(int)
    for p in pieces:
        assert zlib.crc32(p["ids"]) == p["ids_crc32"] and len(p["ids"]) == 4 * p["length"]
        places[p["sequence_id"]].append((p["offset"], p["length"]))
        texts[p["row"]] += p["length"]
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert len(texts) == len(rows()) and all(texts[p["row"]] == p["doc_tokens"] for p in pieces)
    assert packed_sequences(none).count() == 0


def test_repeated_lines_come_back_when_documents_go(spark, none):
    line = "This very line stands in more than a few documents."
    texts = [(i, f"own words of document {i}\n {line.upper() if i % 2 else line}\t") for i in range(6)]
    docs = spark.createDataFrame([*texts, (6, None)], "doc_id long, text string")
    index = LineIndex.empty(spark, shards=4).insert(docs)
    dropped = {r["doc_id"]: r["n_dropped"] for r in index.clean(docs).collect()}
    assert dropped == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: 0, 6: 0}
    fewer = index.delete(docs.where("doc_id >= 5"))
    assert {r["n_dropped"]: r["count"] for r in fewer.clean(docs.where("doc_id < 5")).groupBy("n_dropped").count().collect()} == {1: 4, 0: 1}
    fewest = fewer.delete(docs.where("doc_id = 4"))
    rest = docs.where("doc_id < 4")
    assert {r["doc_id"]: r["text"] for r in fewest.clean(rest).collect()} == dict(texts[:4])
    assert fewest.insert(docs.where("doc_id = 4")).clean(rest).agg(F.sum("n_dropped")).first()[0] == 4
    assert index.insert(none).clean(none).count() == 0


def test_changed_line_index_equals_a_new_one(spark):
    # Documents share lines in several ways; one is inserted twice and deleted once.
    texts = [(i, "\n".join(f"line that documents share, number {n} of them all" for n in range(1, 8) if i % n == 0)) for i in range(24)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    changed = LineIndex.empty(spark, shards=4).insert(docs.where("doc_id < 15"))
    changed = changed.insert(docs.where("doc_id >= 14")).delete(docs.where("doc_id in (12, 14, 23)"))
    rest = docs.where("doc_id not in (12, 23)")
    new = LineIndex.empty(spark, shards=4).insert(rest)
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(changed.repeated) == rows(new.repeated) != []
    assert rows(changed.clean(rest)) == rows(new.clean(rest))


def test_cuckoo_filter_never_misses():
    hashes = np.random.default_rng(1).integers(0, 2**63, 6000, dtype=np.uint64)
    kept = CuckooFilter(buckets=64)
    for h in hashes[:4000].tolist():
        kept.add(h)
    for h in hashes[:2000].tolist():
        kept.remove(h)
    kept = CuckooFilter(kept.to_bytes())
    assert kept.contains(hashes[2000:4000]).all()
    assert kept.contains(np.r_[hashes[:2000], hashes[4000:]]).mean() < 0.01


def test_syncmers():
    text = " ".join(str(i * i) for i in range(500))
    moved = "something new in front " + text
    own = fingerprint(text)
    assert likeness(own, own) == 1 and likeness(own, fingerprint(moved)) > 0.9
    assert likeness(own, fingerprint(ENGLISH)) < 0.1
    assert (decoded(encoded(own)) == own).all()
    assert likeness(fingerprint(""), fingerprint("")) == 1 and likeness(fingerprint(""), own) == 0
    assert likeness(fingerprint("ab"), fingerprint("ab")) == 1


def test_passages_of_long_texts_keep_their_anchors():
    random = np.random.default_rng(5)
    made_up = lambda n: "".join(map(chr, random.integers(97, 123, n)))
    passage, front = made_up(400), made_up(1_100_000)
    own, whole = fingerprint(passage), fingerprint(front + passage + made_up(100_000))
    inside = whole[(whole["position"] >= len(front)) & (whole["position"] <= len(front) + len(passage) - ANCHOR)]
    assert len(inside) >= 5 and set(inside["hash"]) == set(own["hash"][own["hash"] < DENSE])
    assert (np.diff(whole["hash"].astype(np.int64)) > 0).all()
    # Half of the longer text is the shorter one.
    half = made_up(50_000)
    assert abs(likeness(fingerprint(half), fingerprint(half + made_up(50_000))) - 0.5) < 0.03


def test_every_document_is_followed_by_the_next(docs, none):
    # A row's follower is the next row of its part, also if that is a copy from the next part.
    dealt = [tuple(r) for r in dealt_in_order(docs).collect()]
    follower = {}
    for (a, _, part, after), (b, _, next_part, _) in zip(dealt, dealt[1:]):
        if not after and part == next_part:
            follower.setdefault(a, set()).add(b)
    ids = sorted({r[0] for r in rows() if r[0] is not None})
    assert all(b in follower[a] for a, b in zip(ids, ids[1:]))
    assert follower[90] == {None} and follower[None] == {0}
    assert dealt_in_order(none).count() == 0


def test_shards_are_even(spark, docs, none, tmp_path):
    many = spark.createDataFrame([(i, "same" if i % 3 else f"text {i} " * (i % 9)) for i in range(3000)], "doc_id long, text string")
    placed = shard_documents(many, 5).toPandas()
    sizes, counts = placed.groupby("shard")["size"].sum(), placed.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert len(sizes) == 5 and sizes.max() < 1.03 * sizes.mean() and counts["count"].max() < 1.03 * counts["count"].mean()
    assert (counts["max"] + 1 == counts["count"]).all() and (counts["nunique"] == counts["count"]).all()
    write_shards(docs, str(tmp_path / "shards"), 3)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows())
    assert shard_documents(none, 5).count() == 0


def test_secret_scan_drops_false_positives(spark, none):
    # Made-up credentials and numbers.
    text = lambda i: f"note {i} token = \"{hashlib.md5(str(i).encode()).hexdigest()}\" and order 12345678{i:08d} shipped"
    docs = spark.createDataFrame([(i, text(i), "src/app.py") for i in range(80)] + [(99, None, None)], "doc_id long, text string, path string")
    assert candidates(docs).count() == 160
    label = F.when(F.col("doc_id") < 60, F.col("prefix").endswith('"'))
    found = scan(docs, label).where("doc_id >= 60").collect()
    assert len(found) == 40 and all(r["secret"] == (len(r["candidate"]) == 32) for r in found)
    assert scan(none.withColumn("path", F.col("source")), F.lit(True)).count() == 0


def test_secret_candidates_are_whole_named_values(spark):
    # Made-up credentials.
    cases = [
        ('password = "correct-horse-battery"', "correct-horse-battery", 2, '"', ""),
        ("set pwd=Hunter2! now", "Hunter2!", 1, "pwd=", "now"),
        ("password: Tr0ub4dor&3", "Tr0ub4dor&3", 1, "", ""),
        ('db_password="s3cr3t!pass#word"', "s3cr3t!pass#word", 0, 'db_password="', ""),
        ("  API_KEY :=\n'one  two\nthree' end", "one  two\nthree", 3, "'", "end"),
        (r'\ue000 {\"user\":1,\"Secret\": \"a\"}'.replace(r"\ue000", "\ue000"), "a", 2, '\\"', ""),
        (r'passphrase="say \"x\" twice";', r"say \"x\" twice", 0, 'passphrase="', ""),
        ('curl -H "X-Token: ab/c=" url', "ab/c=", 3, "", "url"),
        ('token="open', "open", 0, 'token="', ""),
        ("token=" + "x!" * 50_000, "x!" * 50_000, 0, "token=", ""),
        ('secret="' + "x! " * 50_000 + '" z', "x! " * 50_000, 0, 'secret="', "z"),
    ]
    docs = spark.createDataFrame([(i, c[0], None) for i, c in enumerate(cases)], "doc_id long, text string, path string")
    found = {r["doc_id"]: (r["candidate"], r["word_number"], r["prefix"], r["after"]) for r in candidates(docs).collect()}
    assert found == {i: c[1:] for i, c in enumerate(cases)}
    several = [(0, 'a_key=x,y {"token":"p;q","pwd":"","api":"r s"} key: none', None)]
    found = candidates(spark.createDataFrame(several, docs.schema)).collect()
    assert [(r["word_number"], r["candidate"], r["prefix"]) for r in found] == [
        (0, "x,y", "a_key="), (1, "p;q", '{"token":"'), (1, "r s", '{"token":"p;q","pwd":"","api":"'), (4, "none", ""),
    ]


def test_secret_scan_judges_short_named_values(spark):
    # Made-up passwords without digits, and ordinary values.
    text = lambda i: f'user {i} password = "{"xkqzvw"[i % 6]}!{"#&%$"[i % 4]}x" and keyboard: {["german", "english"][i % 2]}'
    docs = spark.createDataFrame([(i, text(i), "src/app.py") for i in range(80)], "doc_id long, text string, path string")
    found = scan(docs, F.when(F.col("doc_id") < 60, F.col("prefix").endswith('"'))).where("doc_id >= 60").collect()
    assert len(found) == 40 and all(r["secret"] == (len(r["candidate"]) == 4) for r in found)


@pytest.mark.parametrize("which", ["docs", "none"])
def test_pipeline_stages(request, spark, which, tmp_path):
    start = frame = request.getfixturevalue(which)
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, frame, "").write.parquet(str(tmp_path / name))
        frame = spark.read.parquet(str(tmp_path / name))
        counts.append(frame.count())
        if name != "packing":
            assert frame.columns == start.columns
    # The long text of numbered words is in no language of the others.
    assert counts[:3] == ([18, 4, 4] if which == "docs" else [0, 0, 0])


def test_samples_of_one_repeated_text_keep_their_size(spark, tmp_path):
    rows = [(ENGLISH, "en", i % 2, 9.0) for i in range(4000)]
    spark.createDataFrame(rows, "text string, lang string, good int, n_chars double").write.parquet(str(tmp_path / "rows"))
    copies = spark.read.parquet(str(tmp_path / "rows"))
    assert 300 < sampled(copies, 0.1).count() < 500
    assert sampled(copies, 1.0).count() == 4000
    assert fit_quality(copies, ["n_chars"], sample=400) is not None
    assert learn_languages(copies, sample=400).identify(ENGLISH)[0] == "en"


def test_written_shards_keep_columns_of_any_name(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", i, -i) for i in range(20)], "doc_id long, text string, _row long, row_ long")
    docs.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    write_shards(docs, str(tmp_path / "shards"), 3)
    assert sorted(spark.read.parquet(str(tmp_path / "shards")).select(docs.columns).collect()) == sorted(docs.collect())
