"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.sources.sinks import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``id`` and ``component``.

    ``links`` has id columns ``a`` and ``b``. Each round hangs every id's larger
    neighbours, then its smaller ones, on the smallest id near it, until each component
    is a star around its smallest id. A round costs a few joins of the links, which are
    never gathered anywhere, and is kept by ``checkpoint``, so a lost executor repeats
    one round at most. Null ids and links to oneself are ignored; no links, no rows.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("far")).join(least, "a") \
            .select(F.col("far").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = saved(larger.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
            .select("x.a", "x.b").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
