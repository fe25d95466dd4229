"""Looking along a history without holding it whole in one task.

Rows are windowed per key and time bucket. What crosses the edge of a bucket comes from a
table with a few rows for each key and bucket, whose size depends on the calendar and not on
the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.columns import time_bucket


def running_max(df: DataFrame, key: str, bucket: str, order: list[str], value: Column, out: str,
                current: bool = True) -> DataFrame:
    """Add the largest ``value`` of a key's rows so far, in ``order``, with or without the
    ``current`` one. ``bucket`` must not fall in that order; null values count as none."""
    so_far = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    tops = df.groupBy(key, bucket).agg(F.max(value).alias("_top"))
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(key, bucket, F.max("_top").over(earlier).alias("_carried"))
    return df.withColumn("_inside", F.max(value).over(so_far)).join(carried, [key, bucket], "left") \
        .withColumn(out, F.greatest("_inside", "_carried")).drop("_inside", "_carried")


def next_start(points: DataFrame, starts: DataFrame, key: str, out: str = "next_start") -> DataFrame:
    """Add to each of ``points`` when the first of ``starts`` at or after it begins.

    Both have ``key``, ``id`` and the instant ``at``; a point never finds a start of its own
    id. All columns of ``points`` stay. Windows run per key and day. In a day, events are read
    backwards, so the last start seen before a point is the nearest one after it. If there is
    none, the first start of the nearest later day counts."""
    row = F.struct(*points.columns)
    nothing = F.lit(None).cast(points.select(row.alias("row")).schema["row"].dataType)
    day = time_bucket("at", 1).alias("day")
    events = starts.select(key, "id", "at", day, F.lit(1).alias("kind"), nothing.alias("row")).union(
        points.select(key, "id", "at", day, F.lit(0).alias("kind"), row.alias("row")))
    backwards = Window.partitionBy(key, "day").orderBy(F.desc("at"), F.desc("kind"), F.desc("id"))
    is_start = F.col("kind") == 1
    after = F.last(F.when(is_start, F.col("at")), ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    nearest = F.last(F.when(is_start, F.struct("at", "id", "after")), ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, 0))
    found = events.withColumn("after", after).withColumn("nearest", nearest).where("kind = 0")

    # The first two starts of each day: a point skips the first one if it is its own.
    first = starts.select(key, "id", "at", day).withColumn("n", F.row_number().over(Window.partitionBy(key, "day").orderBy("at", "id"))) \
        .where("n <= 2").withColumn("after", F.lead("at").over(Window.partitionBy(key).orderBy("at", "id"))).where("n = 1")
    first = first.select(key, "day", F.lit(1).alias("kind"), F.struct("at", "id", "after").alias("first"))
    asked = points.select(key, day).distinct().select(key, "day", F.lit(0).alias("kind"), F.lit(None).cast(first.schema["first"].dataType).alias("first"))
    later_days = Window.partitionBy(key).orderBy(F.desc("day"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    later = asked.union(first).withColumn("later", F.last("first", ignorenulls=True).over(later_days)) \
        .where("kind = 0").select(key, "day", "later")

    other = lambda start: F.when(start["id"] == F.col("id"), start["after"]).otherwise(start["at"])
    return found.join(later, [key, "day"], "left").select("row.*", F.coalesce(other(F.col("nearest")), other(F.col("later"))).alias(out))
