"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.common import WORD, read_documents, running_total, stored


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_copies: int) -> DataFrame:
    """Share out the budget among sources (``source``, ``source_size``) by weight.

    Sources in the order of their names, null last, get ``weights`` in turn.
    The budget is ``share`` of all sizes. No source gets more than
    ``most_copies`` times its size; what it leaves goes to the others by weight.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    sizes = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
    sizes = sizes.withColumn("most", F.col("source_size") * float(most_copies))
    # As the level of words per weight rises, sources reach their most in this order. The first
    # that would not, if all before it have theirs, sets the level for itself and all after it.
    by_level = Window.partitionBy(F.lit(0)).orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(0))
    left = share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sizes = sizes.withColumn("level", left / F.sum("weight").over(after)).withColumn("rank", F.row_number().over(by_level))
    reached = F.when(F.col("most") >= F.col("level") * F.col("weight"), F.struct("rank", "level"))
    free = F.min(reached).over(everywhere)["level"]
    target = F.least("most", F.coalesce(free * F.col("weight"), F.col("most")))
    return sizes.select("source", "source_size", target.alias("target"))


def mixture(
    docs: DataFrame, weights: list[float], share: float = 1.0, most_copies: int = 3, row: str | None = None
) -> DataFrame:
    """How often a mix of the given weights takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Documents of a source queue in a shuffled order that depends on doc_id
    alone, again and again up to ``most_copies`` times. A document's virtual
    finish time is the number of words up to its end divided by its source's
    target. Over all sources, documents are taken by finish time until the
    budget is full, so each source comes within a document of its target.

    Returns one row per input row: ``row``, ``doc_id``, ``size`` (words; null
    text: 0), ``source_size``, ``target`` and ``copies``. A null source is a
    source. A source without words has target 0 and is not taken.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    queue = docs.select(
        number.alias("row"), "doc_id", F.col("source").cast("string").alias("source"), size.alias("size"), F.xxhash64("doc_id", F.lit("mix")).alias("order")
    )
    queue = stored(queue, "mix_queue")
    sizes = queue.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_copies)
    targets = stored(targets.withColumn("queue", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("source"))), "mix_targets")
    queue = queue.join(targets, queue.source.eqNullSafe(targets.source)).drop("source")
    queue = stored(running_total(queue, ["queue"], "order", F.col("size"), "ahead", ["row"]), "mix_queue")

    rounds = F.ceil(F.col("target") / F.col("source_size")).cast("int")
    turns = queue.where("target > 0").select("*", F.explode(F.sequence(F.lit(1), rounds)).alias("turn"))
    words = F.col("ahead") + F.col("size") + (F.col("turn") - 1) * F.col("source_size")
    finish = words / F.col("target")
    # Any finish time from 0 on, in order, as an evenly spread number.
    place = ((2 * finish / (1 + finish) - 1) * F.lit(2.0**62)).cast("long") * 2
    turns = stored(turns.select("row", "turn", "size", place.alias("finish")), "mix_turns")
    budget = share * F.sum("source_size")
    taken = running_total(turns, [], "finish", F.col("size"), "total", ["row", "turn"]).join(
        F.broadcast(targets.agg(budget.alias("budget")))
    )
    copies = taken.where(F.col("total") + F.col("size") <= F.col("budget")).groupBy("row").agg(F.count("*").alias("copies"))
    return queue.join(copies, "row", "left").select(
        "row", "doc_id", "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies")
    )


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """Words that an evenly sized mix takes of every document of a folder, its sources weighted 5, 2, 1 in turn."""
    mix = mixture(read_documents(spark, root), [5, 2, 1])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
