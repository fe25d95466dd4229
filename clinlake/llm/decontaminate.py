"""Find benchmark passages in training documents and take them out.

A window is ``n`` consecutive words of a benchmark item; an item of fewer words is
one window. All windows form a hash set that travels with the tasks, and one pass
over each document's own windows finds the hits. Nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.lookup import let, literal_table, text_between

LETTERS, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
SIGNS = "".join(chr(c) for c in range(128) if chr(c).lower() not in LETTERS + DIGITS)


def normalised_words(text: Column) -> Column:
    """Words of a text: A-Z in lower case, split at ASCII signs and white space; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), LETTERS.upper() + SIGNS, LETTERS + " " * len(SIGNS))
    return F.array_remove(F.split(plain, " "), "")


def benchmark_windows(benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Each distinct window with its number of words and the items that hold it.

    Returns ``window`` (words joined by a space), ``n_words`` and ``items`` (sorted
    texts). Items without a word or an id, or with null text, have no window.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), normalised_words(F.col("text")).alias("words"))
    start = F.sequence(F.lit(1), F.greatest(F.size("words") - (n - 1), F.lit(1)))
    windows = words.where("item IS NOT NULL AND size(words) > 0").select(
        "item", F.least(F.size("words"), F.lit(n)).alias("n_words"),
        F.explode(F.transform(start, lambda i: F.array_join(F.slice("words", i, n), " "))).alias("window"))
    return windows.groupBy("window", "n_words").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _hits(windows: list, k: int) -> Column:
    """Where ``words`` holds one of ``windows`` of ``k`` words each: starts and items.

    A window is filed under three of its words, so most windows of a document are ruled
    out by one look-up of three words; for the others all words are compared.
    """
    filed: dict[str, str] = {}
    for r in windows:
        w = r["window"].split(" ")
        key = f"{w[0]} {w[k // 2]} {w[-1]}"
        filed[key] = filed.get(key, "\n") + f"{r['window']}\t{','.join(r['items'])}\n"
    find = literal_table(filed.items())

    def items(i: Column) -> Column:
        near = find(F.concat_ws(" ", *(F.get("words", i + (j - 1)) for j in (0, k // 2, k - 1))))
        probe = F.concat(F.lit("\n"), F.array_join(F.slice("words", i, k), " "), F.lit("\t"))
        return let(near, lambda x: F.when(x.isNotNull(), F.when(F.contains(x, probe), text_between(x, probe, "\n"))))

    starts = F.when(F.size("words") >= k, F.sequence(F.lit(1), F.size("words") - (k - 1))).otherwise(F.array().cast("array<int>"))
    return F.filter(F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.lit(k).alias("n_words"), items(i).alias("items"))), lambda hit: hit["items"].isNotNull())


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, n: int = 10,
                        max_windows: int = 500_000) -> DataFrame:
    """Mark the words of each document that lie in a benchmark window.

    Adds to ``docs``: ``words`` (normalised), ``hit_words`` (sorted 1-based positions
    of words inside any occurrence of a window) and ``hit_items`` (sorted texts of the
    items with an occurring window). All are empty for null or wordless texts and for
    an empty benchmark; columns of ``docs`` with these names are replaced.

    Benchmarks are test sets of fixed size. Their windows are gathered on the driver
    to build the hash set, so ``max_windows`` bounds them; for a larger benchmark,
    call this for its parts.
    """
    windows = benchmark_windows(benchmark, n).limit(max_windows + 1).collect()
    if len(windows) > max_windows:
        raise ValueError(f"The benchmark has over {max_windows} windows; search for it in parts.")
    hits = [_hits([r for r in windows if r["n_words"] == k], k) for k in sorted({r["n_words"] for r in windows})]
    none = F.array().cast("array<struct<start:int,n_words:int,items:string>>")
    docs = docs.withColumn("words", normalised_words(F.col("text"))).withColumn("_hits", F.concat(none, *hits))
    covered = F.flatten(F.transform("_hits", lambda h: F.sequence(h["start"], h["start"] + h["n_words"] - 1)))
    items = F.flatten(F.transform("_hits", lambda h: F.split(h["items"], ",")))
    return (docs.withColumn("hit_words", F.array_sort(F.array_distinct(covered)))
            .withColumn("hit_items", F.array_sort(F.array_distinct(items))).drop("_hits"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """The documents, all columns unchanged, that hold no benchmark window."""
    found = find_benchmark_text(docs.select(F.struct(*docs.columns).alias("_row"), "text"), benchmark, n)
    # Filtering a generated column keeps Spark from pushing the search into the filter,
    # where it would split each text again for every window.
    return found.select("_row", F.explode(F.array(F.size("hit_words") == 0)).alias("clean")).where("clean").select("_row.*")


def contamination_report(spark: SparkSession, location: str) -> DataFrame:
    """Which documents hold benchmark text: words hit and items found, per document.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (SHA-256 of the found
    item ids, sorted as texts and comma-joined) and contaminated.
    """
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{location}/benchmark.parquet"))
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
