"""Document quality scores by a factorisation machine."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.common import read_documents, sampled
from bourse.sources.tables import table_path

#: Hash buckets of words; each statistic has a bucket for each of its ranges after them.
WORD_BUCKETS = 1 << 16
RANGES = 16
FACTORS = 8
#: Labelled documents, about, from which a model is fitted.
SAMPLE = 20_000
_BYTE_KINDS = ["alpha", "upper", "digit", "space", "line", "mark", "pipe"]


def _byte_kinds() -> np.ndarray:
    """For each byte of UTF-8, which kinds of character it counts for."""
    chars = [chr(b) if b < 128 else "" for b in range(256)]
    kinds = [str.isalpha, str.isupper, str.isdigit, str.isspace, "\n".__eq__, lambda c: bool(re.match(r"[!-/:-@\[-`{-~]", c)), "|".__eq__]
    return np.array([[k(c) for c in chars] for k in kinds], float).T


_KINDS = _byte_kinds()
STATISTICS = [*_BYTE_KINDS, "log_bytes", "word_bytes", "distinct_words", "commonest_word", "doubled_words", "words_per_line"]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets of a text with their weights (of length 1 together), and its ``STATISTICS``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.lower().split()
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    bucket, count = np.unique(hashes % WORD_BUCKETS, return_counts=True)
    weight = np.sqrt(count)
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KINDS
    n = max(len(words), 1)
    doubled = np.count_nonzero(hashes[1:] == hashes[:-1])
    shape = [np.log1p(len(data)), len(data) / n, len(bucket) / n, count.max(initial=0) / n, doubled / n, n / (kinds[4] + 1)]
    return bucket, weight / (np.sqrt(len(words)) or 1), np.r_[kinds / max(len(data), 1), shape]


@dataclass
class FactorisationMachine:
    """Log-odds of good quality: a bias, a weight per feature and a factor vector per feature.

    The products of the factor vectors stand for the interactions of all pairs
    of features. ``cuts`` are the bounds of the ranges of each statistic.
    """

    cuts: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def inputs(self, words: np.ndarray, weight: np.ndarray, statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices and values of all features: words, and the range that each statistic (not NaN) lies in."""
        known = np.flatnonzero(~np.isnan(statistics))
        ranges = (self.cuts[known] < statistics[known, None]).sum(axis=1)
        return np.r_[words, WORD_BUCKETS + known * RANGES + ranges], np.r_[weight, np.ones(len(known))]

    def score(self, text: str | None, metadata: list[float]) -> float:
        """Probability of good quality.

        All pairs cost no more than a pass over the features: the sum of their
        products is half of the square of the sum less the sum of the squares.
        """
        words, weight, statistics = features(text)
        at, x = self.inputs(words, weight, np.r_[statistics, metadata])
        scaled = self.factors[at] * x[:, None]
        pairs = (scaled.sum(axis=0) ** 2 - (scaled**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at] @ x + pairs, -30, 30))))


def _fit(rows: pd.DataFrame, epochs: int = 12, batch: int = 128, rate: float = 0.2) -> FactorisationMachine:
    """Adaptive gradient descent on the log loss over mini-batches, always in the same order."""
    rows = rows.sort_values(["order", "good"], ignore_index=True)
    statistics = np.array(rows["statistics"].tolist(), float)
    random = np.random.default_rng(7)
    size = WORD_BUCKETS + statistics.shape[1] * RANGES
    shares = np.arange(1, RANGES) / RANGES
    cuts = [np.quantile(c[~np.isnan(c)], shares) if not np.isnan(c).all() else np.zeros(RANGES - 1) for c in statistics.T]
    good = rows["good"].to_numpy(float)
    prior = np.clip(good.mean(), 0.01, 0.99)
    model = FactorisationMachine(
        np.array(cuts), float(np.log(prior / (1 - prior))), np.zeros(size), random.normal(0, 0.05, (size, FACTORS))
    )
    inputs = [
        model.inputs(np.array(w, np.int64), np.array(x, float), s) for w, x, s in zip(rows["words"], rows["weight"], statistics)
    ]
    seen_w, seen_f = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(epochs):
        order = random.permutation(len(inputs))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            at = np.concatenate([inputs[i][0] for i in chosen])
            x = np.concatenate([inputs[i][1] for i in chosen])[:, None]
            lengths = np.array([len(inputs[i][0]) for i in chosen])
            starts = np.cumsum(lengths) - lengths
            scaled = model.factors[at] * x
            sums = np.add.reduceat(scaled, starts)
            pairs = (sums**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1) / 2
            logit = model.bias + np.add.reduceat(model.weights[at] * x[:, 0], starts) + pairs
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - good[chosen]
            each = np.repeat(error, lengths)[:, None] * x
            used, own = np.unique(at, return_inverse=True)
            by_feature = np.argsort(own, kind="stable")
            first = np.searchsorted(own[by_feature], np.arange(len(used)))
            slopes = np.c_[each, each * (np.repeat(sums, lengths, axis=0) - scaled)][by_feature]
            slopes = np.add.reduceat(slopes, first) / len(chosen)
            seen_w[used] += slopes[:, 0] ** 2
            seen_f[used] += slopes[:, 1:] ** 2
            model.weights[used] -= rate * slopes[:, 0] / np.sqrt(seen_w[used])
            model.factors[used] -= rate / 4 * slopes[:, 1:] / np.sqrt(seen_f[used])
            model.bias -= rate * error.mean()
    return model


def fit_quality(labelled: DataFrame, metadata: list[str], sample: int = SAMPLE) -> FactorisationMachine | None:
    """Fit a model on ``text``, the numeric ``metadata`` columns and ``good`` (0 or 1).

    All rows are used up to ``sample`` of them, and about so many of a larger
    table, chosen row by row. The tasks turn texts into features,
    and one task fits the model on these. Rows without a label are left out;
    without any row there is no model.
    """
    labelled = labelled.where("good is not null")
    count = labelled.count()
    if not count:
        return None
    chosen = sampled(labelled, min(1.0, sample / count)).select(
        "text", F.xxhash64("text").alias("order"), F.col("good").cast("int"), F.array(*(F.col(c).cast("double") for c in metadata)).cast("array<double>").alias("metadata")
    )

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [features(t) for t in frame["text"]]
            yield pd.DataFrame(
                {
                    "order": frame["order"],
                    "good": frame["good"],
                    "words": [f[0].astype(np.int32) for f in found],
                    "weight": [f[1].astype(np.float32) for f in found],
                    "statistics": [np.r_[f[2], np.array(m, float)] for f, m in zip(found, frame["metadata"])],
                }
            )

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if rows := list(frames):
            model = _fit(pd.concat(rows))
            parts = (model.cuts, model.bias, model.weights, model.factors)
            yield pd.DataFrame({"shape": [np.shape(p) for p in parts], "data": [np.asarray(p, np.float32).tobytes() for p in parts]})

    kinds = "order long, good int, words array<int>, weight array<float>, statistics array<double>"
    parts = chosen.mapInPandas(extract, kinds).repartition(1).mapInPandas(fit, "shape array<int>, data binary").collect()
    if not parts:
        return None
    cuts, bias, weights, factors = (np.frombuffer(p["data"], np.float32).reshape(p["shape"]) for p in parts)
    return FactorisationMachine(cuts, float(bias), weights, factors)


def quality(text: Column, metadata: list[Column], model: FactorisationMachine | None) -> Column:
    """Probability, from 0 to 1, that a text (null: empty) is of good quality; 0.5 without a model."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series, metadata: pd.Series) -> pd.Series:
        fitted = shared.value
        return pd.Series([fitted.score(t, np.array(m, float)) if fitted else 0.5 for t, m in zip(texts, metadata)], dtype=float)

    return score(text, F.array(*(c.cast("double") for c in metadata)).cast("array<double>"))


def quality_report(spark: SparkSession, root: str, least_score: float = 0.3) -> DataFrame:
    """Quality score of every document of a folder, learned from four fifths of the labelled ones.

    The rest, ``held_out``, shows how well the model does on texts it has not
    seen. ``predicted`` is 1 from ``least_score`` on.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_documents(spark, root).select("doc_id", "text", "n_chars", held_out.alias("held_out"))
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", F.col("quality").alias("good"))
    model = fit_quality(docs.where("not held_out").join(labels, "doc_id"), ["n_chars"])
    scored = docs.select("doc_id", "held_out", quality(F.col("text"), [F.col("n_chars")], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))
