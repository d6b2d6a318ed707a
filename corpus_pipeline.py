"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the
last return documents with all their columns. A stage reads its input more
than once and pairs its decisions with the rows by their position, so the
input must be a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.common import read_documents, stored, unused_name
from bourse.llm.exact_dedup import exact_groups
from bourse.llm.language_id import UNKNOWN, identified, learn_languages
from bourse.llm.mixing import mixture
from bourse.llm.packing import packed_sequences
from bourse.llm.simhash_dedup import near_duplicates

#: A text of which no known language explains this share of n-grams is not in any of them.
LEAST_LANGUAGE_SCORE = 0.1


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    row = unused_name(docs, "row")
    return docs.withColumn(row, F.monotonically_increasing_id()), row


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names; null texts and texts without letters go."""
    filters = learn_languages(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = unused_name(docs, "found")
    identified_docs = docs.withColumn(found, identified(F.col("text"), filters))
    known = (F.col(found)["lang"] != UNKNOWN) & (F.col(found)["score"] >= LEAST_LANGUAGE_SCORE)
    return identified_docs.where(known).drop(found)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, that with the largest doc_id."""
    docs, row = _numbered(docs)
    kept = exact_groups(docs, row=row).where("kept").select(F.col("row").alias(row))
    return docs.join(kept, row, "left_semi").drop(row)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id (null last)."""
    docs, row = _numbered(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = near_duplicates(docs, row=row).groupBy("group").agg(first.alias(row)).select(row)
    return docs.join(kept, row, "left_semi").drop(row)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of each document, none to three, as the mix of sources takes."""
    docs, row = _numbered(docs)
    copies = unused_name(docs, "copies")
    taken = mixture(docs, [5, 2, 1], row=row).where("copies > 0").select(F.col("row").alias(row), F.col("copies").alias(copies))
    repeated = docs.join(taken, row).withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int"))))
    return repeated.drop(row, copies)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenised pieces of the documents, packed into sequences of 1,024 tokens."""
    return packed_sequences(docs).drop("row")


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_documents),
    ("mixing", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stage's result written to the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
