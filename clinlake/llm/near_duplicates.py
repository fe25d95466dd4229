"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of shingles (5 words in a row). Classic banding draws fresh
minhashes for every hash table. Here a few small collections of minhashes are drawn
once, and each pair of them forms the key of one table: 12 collections of 3 give 66
tables of 6 minhashes each for 36 minhashes instead of 396. Documents that meet in a table are candidates; links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.llm.components import connected_components
from clinlake.llm.lookup import rows_near
from clinlake.llm.words import mix, sequence_hashes, text_slices, word_hashes
from clinlake.sources.sinks import saved

SHINGLE_WORDS, PER_COLLECTION, NEIGHBOURS = 5, 3, 6
#: Longs of a set's parity sketch.
SKETCH_LONGS = 4
#: The chance that a pair at the threshold shares no table is kept under this.
MISSED = 0.00025


def collections_for(percent: int) -> int:
    """How many collections it takes to miss no more than ``MISSED`` of the pairs that are
    ``percent`` % similar (those with fewer than two equal collections): 12 for 85%."""
    equal, n = (min(max(percent, 50), 99) / 100) ** PER_COLLECTION, 2
    while (1 - equal) ** n + n * equal * (1 - equal) ** (n - 1) > MISSED:
        n += 1
    return n


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer than ``n``
    words has its whole sequence as one shingle, one without words has none."""
    for _, _, data, offsets in text_slices(texts):
        words, first, *_ = word_hashes(data, offsets, fold_case=True)
        runs = sequence_hashes(words, n)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= n:
                yield np.unique(runs[a:b - n + 1])
            else:
                yield sequence_hashes(words[a:b], b - a) if b > a else words[:0]


def parities(shingles: np.ndarray) -> np.ndarray:
    """A set's parity sketch: each shingle flips one of its bits."""
    counts = np.bincount((shingles % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS)
    return np.packbits(counts & 1).view(np.int64)


def can_be_similar(x: Column, y: Column, percent: int) -> Column:
    """Whether two sets (structs of size and sketch) can be ``percent`` % similar.

    Each shingle that only one of them has flips one bit of difference between their
    sketches, so they differ in at least as many shingles as bits. Never wrong about
    similar sets; sets that differ in far more shingles than there are bits pass too."""
    bits = [F.bit_count(F.get(x["sketch"], F.lit(i)).bitwiseXOR(F.get(y["sketch"], F.lit(i)))) for i in range(SKETCH_LONGS)]
    return (100 + percent) * sum(bits[1:], bits[0]) <= (100 - percent) * (x["size"] + y["size"])


def signatures(collections: int):
    """From (doc_id, text): the set's size, its 128-bit fingerprint, a key per collection and
    its parity sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = mix(np.arange(1, 2 * collections * PER_COLLECTION + 1, dtype=np.uint64)) | np.uint64(1)
        flip, times = draw.reshape(2, -1)
        for batch in batches:
            sizes, prints, keys, sketches = [], [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                sketches.append(parities(shingles))
                if len(shingles):
                    least = np.min([((part ^ flip) * times).min(0) for part in np.array_split(
                        shingles[:, None], len(shingles) // 50_000 + 1)], axis=0)
                    keys.append(np.bitwise_xor.reduce(mix(least.reshape(collections, -1) + np.arange(
                        PER_COLLECTION, dtype=np.uint64)), axis=1).view(np.int64))
                    prints.append(f"{int(shingles.sum()):016x}{int(mix(shingles ^ flip[0]).sum()):016x}")
                else:
                    keys.append(None)
                    prints.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.string()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "keys", "sketch"])
    return sign


def confirmed(percent: int):
    """Keep the pairs whose full shingle sets share ``percent`` of their union or more."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch["text_a"]), shingle_sets(batch["text_b"])):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return check


def _confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Attach both texts to the pairs of ids and keep the similar ones."""
    pairs = saved(pairs)
    docs = rows_near(docs, "doc_id", pairs.select(F.explode(F.array("a", "b"))))
    texts = [docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    both = pairs.join(texts[0], "a").join(texts[1], "b").select("a", "b", "text_a", "text_b")
    return saved(both.mapInArrow(confirmed(percent), "a long, b long"))


def listed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, found, text): the shingles of each text instead of the text."""
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["found"], pa.array(sets, pa.list_(pa.int64()))], ["id", "found", "shingles"])


def pairs_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of ids from different groups that can be ``percent`` % similar.

    ``sets`` has id, found (the group) and shingles. Each set is read from its rarest
    shingle to its most common one. The first that two sets share bounds what they have in
    common: no more than either set still has from there on. So similar sets meet in a
    shingle near the start of both, even nearer for the smaller set, and what a crowd of
    different texts shares stands too far back to pair them. Within a shingle, the largest
    group is compared with the others only, never with itself."""
    entries = sets.select("id", "found", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("shingle"))
    shared = entries.join(entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle")
    rest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("n"), F.desc("shingle")))
    early = saved(shared.withColumn("rest", rest).where(100 * F.col("rest") >= percent * F.col("size"))
                  .withColumn("first", (100 + percent) * F.col("rest") >= 2 * percent * F.col("size")).drop("n"))
    groups = early.groupBy("shingle", "found").agg(F.count("*").alias("n"), F.max("first").alias("first"))
    mixed = groups.groupBy("shingle").agg(F.max_by("found", "n").alias("largest"), F.count("*").alias("groups"),
                                          F.max("first").alias("any_first")).where("groups > 1 AND any_first")
    early = early.join(mixed.select("shingle", "largest"), "shingle").withColumn("inside", F.col("found") == F.col("largest"))
    small = early.where("first").select("shingle", "inside", F.struct("id", "found", "size", "rest").alias("x"))
    large = early.select("shingle", F.struct("id", "found", "size", "rest").alias("y"), F.explode(
        F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("inside"))
    return small.join(large, ["shingle", "inside"]).where(
        (F.col("x.found") != F.col("y.found")) & (F.col("x.size") <= F.col("y.size"))
        & ((100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.size") + F.col("y.size")))) \
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicate_components(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` % or more.

    Reads ``doc_id`` (unique) and ``text``; other columns are ignored. Returns doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (whether that is the document itself). Null, empty and blank texts have no shingles
    and no links. A pair at the threshold shares no table with a chance of 2 in 10,000;
    more similar pairs far less.

    Documents with equal sets count once. Each is first compared with the smallest id
    that it met in any table, which settles large groups with one comparison a document.
    Where a table's bucket still holds different groups, its members are compared with
    its smallest id and with their next ``NEIGHBOURS`` in an order that differs by table.
    That is every pair of a small bucket. Pairs whose sketches differ too much to be
    similar (``can_be_similar``) are dropped before their texts are read. Members of larger ones that hold different groups
    even then are compared with all that can be similar (``pairs_by_rare_shingles``).
    """
    docs, collections = docs.select("doc_id", "text"), collections_for(percent)
    signed = saved(docs.mapInArrow(signatures(collections),
                                    "doc_id long, n_shingles long, set_id string, keys array<long>, sketch array<long>"))
    classes = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("keys").alias("keys"),
        F.first(F.struct(F.col("n_shingles").alias("size"), "sketch")).alias("set"))
    tables = F.array(*[F.xxhash64(F.lit(i * collections + j), F.get("keys", F.lit(i)), F.get("keys", F.lit(j)))
                       for i, j in combinations(range(collections), 2)])
    entries = classes.select("id", F.explode(tables).alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("leader")).where("n > 1")
    met = saved(entries.join(shared, "key"))
    nearest = met.where("leader <> id").groupBy(F.col("id").alias("b")).agg(F.min("leader").alias("a"))
    first = _confirm(nearest, docs, percent)

    member = classes.join(connected_components(first), "id", "left").select(
        "id", F.struct("id", F.coalesce("component", "id").alias("found"), "set").alias("member"))
    entries, met = met, met.join(member, "id")
    open_keys = met.groupBy("key").agg(F.min("member.found").alias("low"), F.max("member.found").alias("high"),
                                       F.min_by("member", "id").alias("first_member")).where("low <> high")
    # Buckets beyond some 10,000 members are dealt over several tasks.
    order = Window.partitionBy("key", F.pmod(F.xxhash64("id", "key"), F.ceil(F.col("n") / 10_000))).orderBy(F.xxhash64("key", "id"))
    near = met.join(open_keys, "key").select("id", "member", F.array(
        "first_member", *[F.lead("member", k).over(order) for k in range(1, NEIGHBOURS + 1)]).alias("next"))
    others = F.filter("next", lambda x: (x["found"] != F.col("member.found"))
                      & can_be_similar(x["set"], F.col("member.set"), percent))
    pairs = near.select("id", F.explode(others).alias("x")) \
        .select(F.least("id", "x.id").alias("a"), F.greatest("id", "x.id").alias("b")).distinct()
    second = _confirm(pairs.join(nearest, ["a", "b"], "left_anti"), docs, percent)

    reached = connected_components(first.union(second))
    crowds = entries.where(F.col("n") > NEIGHBOURS + 1).join(reached, "id", "left").withColumn("found", F.coalesce("component", "id"))
    open_keys = crowds.groupBy("key").agg(F.min("found").alias("low"), F.max("found").alias("high")).where("low <> high")
    members = saved(crowds.join(open_keys, "key", "left_semi").select("id", "found").distinct())
    if not members.isEmpty():
        sets = saved(members.join(rows_near(docs, "doc_id", members.select("id")).withColumnRenamed("doc_id", "id"), "id").select("id", "found", "text")
                     .mapInArrow(listed_sets, "id long, found long, shingles array<long>"))
        third = _confirm(pairs_by_rare_shingles(sets, percent), docs, percent)
        reached = connected_components(reached.toDF("a", "b").union(third))
    classes = classes.select("set_id", "id").join(reached, "id", "left") \
        .select("set_id", F.coalesce("component", "id").alias("component"))
    return signed.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id;
    all columns unchanged."""
    return docs.join(near_duplicate_components(docs, percent).where("NOT kept").select("doc_id"), "doc_id", "left_anti") \
        .select(docs.columns)


def near_duplicate_report(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate group of every document, for deduplicating a corpus."""
    return near_duplicate_components(spark.read.parquet(f"{location}/documents.parquet"))
