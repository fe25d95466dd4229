"""Mix sources of text to target weights by weighted sampling without replacement.

Every source gets a budget of words. Whole passes over a source come first; what is left of
its budget goes to a part of its documents. These are drawn by exponential keys: with a
random u per document and a quality weight w, the smallest values of -ln(u) / w make a
sample in which better documents are likelier. Running totals of the document sizes in the
order of these keys show where the budget ends. A source's running totals are taken in many
ranges of keys at once, so no task has to sort a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.sources.sinks import saved

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 50_000
#: Up to so many sources, their budgets are sent to all tasks, so large sources stay spread.
FEW_SOURCES = 100_000
#: How much likelier a document is drawn by its quality label (1, 0); others weigh 1.
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Share the words of all sources among them by weight: adds ``target`` to ``sizes``.

    ``sizes`` has one row per source: source and source_size. In the order of their names,
    a missing one last, sources take the ``weights`` in turn. No target exceeds ``most``
    times the source's size; the excess goes to the others by weight, until none does.

    All sources below their limit get the same number of words per unit of weight. Taking
    sources as full in the order of their room per unit of weight, this number rises as
    long as they are full indeed, and then falls; so it is the largest one on the way.
    """
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (by_name - 1) % len(weights))
    rows = sizes.withColumn("weight", weight).withColumn("room", (most * F.col("source_size")).cast("double"))
    order = Window.orderBy(F.col("room") / F.col("weight"), "source")
    full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    return rows.select("source", "source_size", F.least("room", F.max("level").over(everything) * F.col("weight")).alias("target"))


def within_budget(docs: DataFrame, ranges: int) -> DataFrame:
    """The documents of each source that fit in its budget ``left``, in the order of their keys."""
    docs = docs.select("of", "doc_id", "size", "key", "left", F.floor((1 - F.exp(-F.col("key"))) * ranges).alias("range"))
    before = docs.groupBy("of", "range").agg(F.sum("size").alias("sum")).select(
        F.col("of").alias("source"), F.col("range").alias("at"), F.coalesce(F.sum("sum").over(
            Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("of", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    return docs.withColumn("inside", inside).join(before, F.col("of").eqNullSafe(F.col("source")) & (F.col("range") == F.col("at"))) \
        .where("before + inside <= left").select("of", "doc_id", "size")


def mix_sources(docs: DataFrame, quality: Column | None = None, weights: Sequence[float] = (1, 2, 3), most: int = 3,
                seed: int = 17) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    ``docs`` has doc_id (unique), source and size (words); ``quality`` is a positive weight
    per document (null: 1). Weights of the same order of magnitude spread the work best.
    Returns doc_id, size, source_size, target (both of the source) and taken: the size times
    the passes that hold the document. Documents are taken whole. A long one that exceeds
    the rest of a budget is passed over once for shorter ones after it. At last the document
    that comes nearest to what is still left is added, if that brings the source nearer to
    its target. Empty documents take part with nothing; a missing source is a source of its
    own. The draw depends on ids, weights and ``seed``.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = F.lit(1.0) if quality is None else F.coalesce(quality.cast("double"), F.lit(1.0))
    drawn = saved(docs.select("doc_id", F.col("source").alias("of"), "size", (-F.log(uniform) / weight).alias("key")))
    targets = source_targets(drawn.groupBy(F.col("of").alias("source")).agg(F.sum("size").alias("source_size")), weights, most)
    passes = F.coalesce(F.floor(F.try_divide("target", F.col("source_size").cast("double"))), F.lit(0))
    targets = saved(targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    same_source = F.col("of").eqNullSafe(F.col("source"))
    per_source = F.broadcast if targets.count() <= FEW_SOURCES else lambda table: table

    ranges, taken = drawn.count() // RANGE_ROWS + 1, drawn.where("false").select("of", "doc_id", "size")
    for last in (False, False, True):
        spent = taken.groupBy(F.col("of").alias("in")).agg(F.sum("size").alias("spent"))
        left = targets.join(spent, F.col("source").eqNullSafe(F.col("in")), "left").select(
            "source", (F.col("rest") - F.coalesce("spent", F.lit(0))).alias("left"))
        others = drawn.join(taken.select("doc_id"), "doc_id", "left_anti").join(per_source(left), same_source).drop("source")
        if last:
            nearest = F.min_by(F.struct("doc_id", "size"), F.struct(F.abs(F.col("size") - F.col("left")), "key", "doc_id"))
            more = others.where("size < 2 * left").groupBy("of").agg(nearest.alias("x")).select("of", "x.*")
        else:
            more = within_budget(others.where("size <= left"), ranges)
        taken = saved(taken.union(more))
    return drawn.join(taken.select("doc_id", F.lit(1).alias("more")), "doc_id", "left").join(per_source(targets), same_source).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (F.col("passes") + F.coalesce("more", F.lit(0)))).cast("long").alias("taken"))


def source_mix_report(spark: SparkSession, location: str) -> DataFrame:
    """Words to take of every document for a mix of all sources, preferring those labelled good."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    labels = spark.read.parquet(f"{location}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    weight = F.get(F.array(F.lit(QUALITY_WEIGHTS[0]), F.lit(QUALITY_WEIGHTS[1])), F.col("quality"))
    return mix_sources(docs.join(labels, "doc_id", "left"), weight)
