"""Language identification with bit-sliced Bloom filters of character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.common import read_documents, sampled

GRAM = 5
FILTER_BITS = 20
HASHES = 3
#: Documents per language, about, from which filters are learned.
SAMPLE = 5_000
#: An n-gram belongs to a language if this share of its documents, and two at least, have it.
LEAST_SHARE = 0.01
UNKNOWN = "und"
_SLICE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(text: str, size: int = GRAM) -> Iterator[np.ndarray]:
    """Hashes of all n-grams of a text in lower case, in parts; anything between letters counts as one space.

    None if the text has no letter.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return
    codes = np.where(letter, codes, 32)[letter | np.r_[True, letter[:-1]]]
    codes = np.r_[32, codes, [32] * size].astype(np.uint64)
    for start in range(0, len(codes) - size, _SLICE):
        part = codes[start : start + _SLICE + size - 1]
        mixed = np.zeros(len(part) - size + 1, np.uint64)
        for i in range(size):
            mixed = mixed * np.uint64(0x100000001B3) + part[i : i + len(mixed)]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        yield mixed ^ mixed >> np.uint64(29)


def positions(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The bit positions of each n-gram in a filter."""
    for i in range(HASHES):
        yield (hashes >> np.uint64(i * FILTER_BITS)) & np.uint64((1 << FILTER_BITS) - 1)


@dataclass
class LanguageFilters:
    """One Bloom filter per language, sliced by position.

    ``slices[:, p]`` holds bit p of every filter, eight languages to a byte,
    so that one look-up per hash gives all languages at once.
    """

    languages: list[str]
    slices: np.ndarray

    def __post_init__(self) -> None:
        bits = np.unpackbits(self.slices, axis=0, bitorder="little")[: len(self.languages)]
        #: How often an n-gram that a filter does not hold seems to be there.
        self.false_positives = bits.mean(axis=1) ** HASHES

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language that holds the largest share of a text's n-grams, and that share."""
        total, hits = 0, np.zeros(8 * len(self.slices))
        for part in grams(text or ""):
            at = list(positions(part))
            for byte, slices in enumerate(self.slices):
                found = slices[at[0]]
                for p in at[1:]:
                    found &= slices[p]
                hits[8 * byte : 8 * byte + 8] += np.bincount(found, minlength=256) @ _BYTE_BITS
            total += len(part)
        if not total or not self.languages:
            return UNKNOWN, 0.0
        share = (hits[: len(self.languages)] / total - self.false_positives) / (1 - self.false_positives + 1e-12)
        best = int(share.argmax())
        return self.languages[best], float(min(max(share[best], 0.0), 1.0))


_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def learn_languages(docs: DataFrame, sample: int = SAMPLE, least_share: float = LEAST_SHARE) -> LanguageFilters:
    """Filters from the ``text`` of documents with a ``lang``.

    Uses all documents of a language that has up to ``sample`` of them, and
    about so many of a larger one, chosen row by row. The tasks
    count in how many documents each n-gram is; only filter positions, of
    which there are ``2 ** FILTER_BITS`` at most per eight languages, reach
    the driver. Rows without text or lang are left out; no rows give no languages.
    """
    docs = docs.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    slices = np.zeros((-(-len(languages) // 8) or 1, 1 << FILTER_BITS), np.uint8)
    if not languages:
        return LanguageFilters(languages, slices)
    plan = docs.sparkSession.createDataFrame(
        [(x, i, min(1.0, sample / sizes[x]), max(2.0, least_share * min(sizes[x], sample)) if sizes[x] > 1 else 1.0) for i, x in enumerate(languages)],
        "lang string, number int, part double, least double",
    )
    chosen = sampled(docs.join(F.broadcast(plan), "lang"), F.col("part"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1000):
                seen = defaultdict(list)
                for number, text in frame[["number", "text"]].iloc[start : start + 1000].itertuples(index=False):
                    seen[number] += [np.unique(part) for part in grams(text)]
                for number, parts in seen.items():
                    if parts:
                        gram, documents = np.unique(np.concatenate(parts), return_counts=True)
                        yield pd.DataFrame({"number": number, "gram": gram.view(np.int64), "documents": documents})

    counted = (
        chosen.select("number", "text")
        .mapInPandas(count, "number int, gram long, documents long")
        .groupBy("number", "gram")
        .agg(F.sum("documents").alias("documents"))
        .join(F.broadcast(plan.select("number", "least")), "number")
        .where("documents >= least")
    )
    bit = F.explode(F.array(*(F.shiftrightunsigned("gram", i * FILTER_BITS).bitwiseAND((1 << FILTER_BITS) - 1) for i in range(HASHES))))
    filled = (
        counted.select(F.expr("number div 8").alias("byte"), F.expr("shiftleft(1, number % 8)").alias("bit"), bit.alias("position"))
        .groupBy("byte", "position")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    slices[filled["byte"], filled["position"]] = filled["bits"]
    return LanguageFilters(languages, slices)


def identified(text: Column, filters: LanguageFilters) -> Column:
    """Struct of ``lang`` and ``score`` for each text; a text that is null or has no letter is ``und`` with score 0."""

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.identify(t) for t in texts], columns=["lang", "score"])

    return identify(text)


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document of a folder, learned from three quarters of them.

    The rest, ``held_out``, shows how well the filters do on texts they have not seen.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_documents(spark, root).select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = identified(F.col("text"), learn_languages(docs.where("not held_out")))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
