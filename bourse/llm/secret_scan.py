"""Secret scanning: candidates by form, false positives removed by a random forest.

Everything runs as DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.common import sampled, stored

#: Anywhere, a run of these characters with a digit in it is a candidate.
CANDIDATE = r"(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{12,}"
#: Words near a credential, and parts of its name.
TELLING = ["key", "token", "secret", "pass", "pwd", "auth", "cred", "api", "bearer", "private"]
_SPACE = r"\x20\x09-\x0D"
# Looking at the first letter alone passes over most of a text quickly.
_NAME = f"(?=[{''.join(sorted({word[0] for word in TELLING}))}])(?:{'|'.join(TELLING)})"
#: The whole value (group 2) after a credential's name and = or : is a candidate too. In quotes
#: (group 1, also escaped or tripled) it ends with them, else at white space or at a quote before it
#: that closes what stands around the assignment. The match itself ends where the value begins.
NAMED = (
    rf"(?is){_NAME}(?:(?!{_NAME})[a-z0-9_.-])*+[\\\"'`\])]*+[{_SPACE}]*+[=:]++>?[{_SPACE}]*+"
    r"""(\\*(?:\"{3}|'{3}|["'`])|)"""
    r"""(?=((?:(?!\1)(?:\\.|[^\\]))++(?=\1)"""
    rf"""|(?!["'`])[^{_SPACE}]+?(?=\\*["'`]+[,;.)\]}}>]*+(?:[{_SPACE}]|\z)|[{_SPACE}]|\z)))"""
)
#: Marks where values begin, in a copy of the text in which another character takes its place.
_MARK, _OTHER = "\ue000", "\ue001"
#: Parts of a path that suggest examples instead of live values.
EXAMPLES = "test|example|sample|mock|fixture|doc"
#: A letter sequence is a dictionary word if so many documents have it.
WORD_DOCUMENTS = 5
#: Labelled findings, about, from which a forest is grown.
SAMPLE = 50_000
FEATURES = [
    "length", "digits", "upper", "symbols", "transitions", "letter_digit", "case_changes", "doubled", "dictionary",
    "assigned", "quoted", "telling_before", "telling_prefix", "telling_after", "path_depth", "path_example",
]


def dictionary(docs: DataFrame, least_documents: int = WORD_DOCUMENTS) -> DataFrame:
    """Letter sequences (``word``, lower case) that ``least_documents`` of ``docs`` have."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("(?<![a-z0-9])[a-z]{3,20}(?![a-z0-9])"), 0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").count().where(F.col("count") >= least_documents).select("word")


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate in the whole ``text`` of ``docs`` (``doc_id``, ``text``, ``path``), with its surroundings.

    Candidates are long runs with a digit, wherever they stand, and whatever is
    assigned to the name of a credential, of any length and characters. Returns
    ``doc_id``, ``path``, ``word_number`` (from 0; where it begins),
    ``candidate``, ``prefix`` (what stands before it in its word), ``before``
    (the two words before) and ``after`` (the next word). Null texts have none.
    """
    return _runs(docs).unionByName(_named_values(docs))


def _words(text: Column | str) -> Column:
    return F.split(text, f"[{_SPACE}]+")


def _runs(docs: DataFrame) -> DataFrame:
    with_words = docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", "path", _words("text").alias("words"))
    numbers = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).rlike(CANDIDATE))
    at = F.col("word_number")
    found = with_words.select("*", F.explode(numbers).alias("word_number")).select(
        "doc_id",
        "path",
        "word_number",
        F.get("words", at).alias("word"),
        F.concat_ws(" ", F.get("words", at - 2), F.get("words", at - 1)).alias("before"),
        F.coalesce(F.get("words", at + 1), F.lit("")).alias("after"),
    )
    each = found.select("*", F.explode(F.array_distinct(F.regexp_extract_all("word", F.lit(CANDIDATE), 0))).alias("candidate"))
    return each.withColumn("prefix", F.expr("substring_index(word, candidate, 1)")).drop("word")


def _named_values(docs: DataFrame) -> DataFrame:
    """Values of named credentials, without those that are found as runs."""
    marked = _words(F.regexp_replace(F.translate("text", _MARK, _OTHER), NAMED, f"$0{_MARK}"))
    # For each mark of a word, the word's number and how many characters stand before the value.
    starts = lambda word, i: F.slice(
        F.transform(
            F.split(word, _MARK),
            lambda _, mark: F.struct(
                i.alias("word_number"),
                (F.length(F.call_function("substring_index", word, F.lit(_MARK), mark)) - mark + 1).alias("ahead"),
            ),
        ),
        2,
        F.length(word),
    )
    values = F.arrays_zip(
        F.regexp_extract_all("text", F.lit(NAMED), 2).alias("candidate"),
        F.flatten(F.transform(marked, starts)).alias("start"),
    )
    with_words = docs.where(F.col("text").rlike(NAMED)).select("doc_id", "path", "text", _words("text").alias("words"))
    # Within inline, not as a column: Spark would filter on that, and work it out for every text.
    found = with_words.select("doc_id", "path", "words", F.inline(values))
    at, value = F.col("start.word_number"), F.col("candidate")
    last = at + F.regexp_count(value, F.lit(f"[{_SPACE}]+"))
    return found.where(~value.rlike(rf"\A{CANDIDATE}\z")).select(
        "doc_id",
        "path",
        at.alias("word_number"),
        F.concat_ws(" ", F.get("words", at - 2), F.get("words", at - 1)).alias("before"),
        F.coalesce(F.get("words", last + 1), F.lit("")).alias("after"),
        value,
        F.substring(F.get("words", at), F.lit(1), F.col("start.ahead")).alias("prefix"),
    )


def described(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` candidates with the ``FEATURES`` of each."""
    text = F.col("candidate")
    length = F.length(text).cast("double")
    share = lambda pattern, of=text: F.regexp_count(of, F.lit(pattern)) / length
    telling = lambda name: F.lower(name).rlike("|".join(TELLING)).cast("double")
    # Each character's kind; a run of one kind is one place, so places less one are the changes.
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    found = found.withColumns(
        {
            "length": length,
            "digits": share("[0-9]"),
            "upper": share("[A-Z]"),
            "symbols": share("[^A-Za-z0-9]"),
            "transitions": (F.length(kinds) - 1) / length,
            "letter_digit": share("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"),
            "case_changes": share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
            "doubled": share(r"(.)(?=\1)"),
            "assigned": (F.col("prefix").rlike("[=:]") | F.col("before").rlike("[=:]$")).cast("double"),
            "quoted": F.col("prefix").rlike("[\"'`]$").cast("double"),
            "telling_before": telling("before"),
            "telling_prefix": telling("prefix"),
            "telling_after": telling("after"),
            "path_depth": F.coalesce(F.size(F.split("path", "/")), F.lit(0)).cast("double"),
            "path_example": F.coalesce(F.lower("path").rlike(EXAMPLES), F.lit(False)).cast("double"),
        }
    )
    # Words are looked up once for each distinct candidate.
    parts = found.select("candidate").distinct()
    parts = parts.select("candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), 0)).alias("word"))
    covered = parts.join(words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    return found.join(covered, "candidate", "left").withColumn("dictionary", F.coalesce("covered", F.lit(0)) / length).drop("covered")


def grow_forest(labelled: DataFrame, sample: int = SAMPLE, trees: int = 30, depth: int = 8) -> PipelineModel | None:
    """A forest from described findings with the label ``secret`` (boolean); null labels are left out.

    Of more than ``sample`` findings, about so many are used, chosen row by row.
    None without findings of both kinds.
    """
    labelled = labelled.where("secret is not null")
    kinds = {r["secret"]: r["count"] for r in labelled.groupBy("secret").count().collect()}
    if len(kinds) < 2:
        return None
    chosen = sampled(labelled, min(1.0, sample / sum(kinds.values()))).withColumn("label", F.col("secret").cast("double"))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(chosen)


def scan(docs: DataFrame, is_secret: Column, least_score: float = 0.5) -> DataFrame:
    """Secrets in ``docs`` (``doc_id``, ``text``, ``path``), with false positives marked.

    ``is_secret`` labels findings, over the columns of :func:`candidates`: true
    or false where a reviewer has judged, else null. Returns ``doc_id``,
    ``path``, ``word_number``, ``candidate``, ``score`` (0 to 1) and
    ``secret`` for every candidate. If the labels are all of one kind, nothing
    tells findings apart: each scores 1 and stays.
    """
    found = stored(candidates(docs), "secret_candidates")
    found = stored(described(found, dictionary(docs)).withColumn("secret", is_secret), "secret_features")
    forest = grow_forest(found)
    if forest is None:
        scored = found.withColumn("score", F.lit(1.0))
    else:
        scored = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "doc_id", "path", "word_number", "candidate", "score", (F.col("score") >= least_score).alias("secret")
    )
