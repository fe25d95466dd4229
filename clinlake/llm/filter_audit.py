"""How text filters interact: what each one removes in any order, and what only it finds.

A filter's yield depends on the filters before it. The audit notes for every document which
filters it fails, counts these sets, and replays all orders on the counts.

Copies of an earlier text are found with radix tries. Each task first files its texts by
batches, so a text with very many copies leaves it a few times only. The rest are dealt out
by prefix, in longer prefixes where many texts start alike. One task so gets all texts with
a prefix and files them whole in a compressed trie, whose ends hold the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
LARGEST_ID = 2 ** 63 - 1
#: Prefixes of 16, 64, 256, ... characters; the longest is longer than any text.
DEPTHS = [16 * 4 ** k for k in range(14)]
#: A prefix is split where it starts more than one in so many texts (and more than as many).
SHARE = 1000
LABEL, NEXT, LEAST = range(3)


def file_text(node: list, text: str) -> list:
    """The node of a compressed trie where ``text`` ends; adds the nodes that are missing.

    A node is a list of its label (the characters that lead to it), the nodes after it by
    their first character, and the smallest id of the texts that end there."""
    at = 0
    while at < len(text):
        child = node[NEXT].get(text[at])
        if child is None:
            child = node[NEXT][text[at]] = [text[at:], {}, LARGEST_ID]
        elif not text.startswith(label := child[LABEL], at):
            low, high = 1, len(label) - 1
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if text.startswith(label[:middle], at) else (low, middle - 1)
            child[LABEL] = label[low:]
            child = node[NEXT][text[at]] = [label[:low], {label[low]: child}, LARGEST_ID]
        at, node = at + len(child[LABEL]), child
    return node


def file_batch(root: list, batch: pa.RecordBatch) -> list[tuple[int, list | None]]:
    """File the texts of a batch: each row's id and the node where its text ends."""
    ends = []
    for id, text in zip(batch["doc_id"].fill_null(LARGEST_ID).to_pylist(), batch["text"]):
        end = file_text(root, text.as_py()) if text.is_valid else None
        if end:
            end[LEAST] = min(end[LEAST], id)
        ends.append((id, end))
    return ends


def copies(ends: list[tuple[int, list | None]]) -> pa.Array:
    """Whether a smaller id has the same text. Rows without a text are known copies."""
    return pa.array([end is None or id > end[LEAST] for id, end in ends], pa.bool_())


def clear_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clear the text of rows that are copies of another one in their batch."""
    for batch in batches:
        copied = copies(file_batch(["", {}, LARGEST_ID], batch))
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pc.if_else(copied, pa.scalar(None, batch["text"].type), batch["text"]))


def flag_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the texts of a task by whether each is a copy of another one there."""
    root, filed = ["", {}, LARGEST_ID], []
    for batch in batches:
        filed.append((batch.drop_columns(["text"]), file_batch(root, batch)))
    for rest, ends in filed:
        yield rest.append_column("copied", copies(ends))


def prefix_keys(docs: DataFrame) -> Column:
    """A key for each ``text`` of ``docs``, the same for all texts with the same prefix.

    Prefixes are as long as it takes to have few texts each. Those that must be longer are
    listed: no more than ``SHARE`` for each of the ``DEPTHS``."""
    depths, text = F.array(*map(F.lit, DEPTHS)), F.col("text")
    shorter = F.filter(depths, lambda depth: depth < F.length(text))
    name = lambda depth: F.xxhash64(depth, F.substring(text, F.lit(1), depth.cast("int")))
    many = max(SHARE, docs.count() // SHARE)
    common = [r.name for r in docs.select(F.explode(F.transform(shorter, name)).alias("name"))
              .groupBy("name").count().where(F.col("count") > many).select("name").collect()]
    split = F.size(F.filter(shorter, lambda depth: name(depth).isin(common))) if common else F.lit(0)
    return name(F.get(depths, split))


def mark_copied_texts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``copied``: whether a row with a smaller doc_id has the same text.

    All rows and other columns stay. Null and empty texts are equal. Of repeated rows with
    the smallest doc_id, none is a copy; a missing doc_id counts as the largest."""
    docs = docs.drop("copied", "_key").withColumn("text", F.coalesce("text", F.lit("")))
    schema = lambda frame: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema)
    keyed = docs.withColumn("_key", prefix_keys(docs.select("text")))
    first = keyed.mapInArrow(clear_copies, schema(keyed))
    # Known copies go anywhere, not all to one task.
    dealt = first.withColumn("_key", F.when(F.col("text").isNull(), F.xxhash64("doc_id")).otherwise(F.col("_key"))).repartition("_key")
    return dealt.mapInArrow(flag_copies, schema(keyed.drop("text")) + ", copied boolean").drop("_key")


def text_filters(text: Column) -> dict[str, Column]:
    """What documents fail: A too short, B too repetitive, C too many capitals, D markup."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    repetitive = F.exists(counts, lambda n: 100 * n["distinct"] < 80 * n["all"])
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.regexp_count(text, F.lit(WORD)) < 100, "B": repetitive, "C": 100 * capitals > 10 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def audit_orders(failures: DataFrame, filters: str) -> DataFrame:
    """Replay every order of the filters, named by one letter each, on what documents fail.

    ``failures`` has ``part`` (documents are counted by it), ``fails`` (an array of the
    filters that a document fails), ``good`` and ``toxic`` (booleans, null: unknown).
    Returns a row for each part, filter_order and step: documents kept after the step,
    removed by it, redundant (they fail its filter, but went before), unique_fails (they
    fail this filter alone), good_lost and toxic_lost (of those removed), and shapley: what
    the filter removes, summed over all orders. No documents, no rows."""
    counts = failures.groupBy("part", "fails", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    orders = F.array(*[F.array(*map(F.lit, order)) for order in permutations(filters)])
    steps = counts.withColumn("order", F.explode(orders)).select("*", F.posexplode("order").alias("before", "filter"))
    here = F.array_contains("fails", F.col("filter"))
    earlier = F.arrays_overlap(F.slice("order", F.lit(1), F.col("before")), F.col("fails"))
    total = lambda flag, value=F.col("n"): F.sum(F.when(flag, value).otherwise(0)).cast("long")
    # A filter removes a document in the orders where it stands before the others that do.
    removing = F.col("n") * (F.lit(factorial(len(filters))) / F.size("fails")).cast("long")
    return steps.groupBy("part", F.array_join("order", "").alias("filter_order"), (F.col("before") + 1).alias("step")).agg(
        total(~here & ~earlier).alias("kept"), total(here & ~earlier).alias("removed"), total(here & earlier).alias("redundant"),
        total(here & (F.size("fails") == 1)).alias("unique_fails"), total(here & ~earlier & F.col("good")).alias("good_lost"),
        total(here & ~earlier & F.col("toxic")).alias("toxic_lost"), total(here, removing).alias("shapley"))


def filter_order_report(spark: SparkSession, location: str) -> DataFrame:
    """What the text filters and the removal of copies (E) do to each language, in any order."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    found = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in text_filters(text).items()]))
    marked = mark_copied_texts(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), found.alias("fails"), "text"))
    labels = spark.read.parquet(f"{location}/labels.parquet").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    fails = F.when(F.col("copied"), F.array_append("fails", F.lit("E"))).otherwise(F.col("fails"))
    return audit_orders(marked.join(labels, "doc_id", "left").select("part", fails.alias("fails"), "good", "toxic"), "ABCDE")
