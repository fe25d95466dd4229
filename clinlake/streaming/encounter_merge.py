"""Merge accepted Encounter changes from the feed into an encounter table, in place.

The table is stored as Parquet partitioned by a hash bucket of resource_id. Each
row is the winning version of one encounter with the time it arrived and the
latest DELETE seen for it (a tombstone), so merging batch by batch gives the same
table as merging everything at once: the winner is the largest version, then the
latest time, then the largest record id, and a delete received after the winner's
time hides it.

The feed is read as a stream with a checkpoint, so a restart resumes from the last
committed micro-batch. Each micro-batch rewrites only the buckets it touches
(dynamic partition overwrite) from a reliable checkpoint of their new contents;
re-applying a batch yields the same rows, so replays change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.functions import current_rows
from clinlake.sources import fhir
from clinlake.sources import sinks
from clinlake.sources.tables import SCHEMAS
from clinlake.streaming import parquet_stream

BUCKETS = 64
STATE_COLUMNS = [*fhir.MERGED_ENCOUNTER_COLUMNS, "_time", "_record_id", "_deleted_at"]


def _bucket():
    return F.pmod(F.xxhash64("resource_id"), F.lit(BUCKETS)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _resolve(candidates: DataFrame, deletes: DataFrame) -> DataFrame:
    """One state row per resource: the winning candidate and the latest delete."""
    w = Window.partitionBy("resource_id").orderBy(
        F.desc_nulls_last("version_id"), F.desc_nulls_last("_time"), F.desc_nulls_last("_record_id"))
    winners = candidates.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_deleted_at")
    last_delete = deletes.groupBy("resource_id").agg(F.max("_deleted_at").alias("_deleted_at"))
    # A full join keeps delete-only resources, so a later, older version stays hidden.
    return winners.join(last_delete, "resource_id", "full").select(*STATE_COLUMNS)


def initial_state(encounters: DataFrame) -> DataFrame:
    """State from the current rows of the flat encounter table (time = ingested_at)."""
    return current_rows(encounters).select(
        *fhir.MERGED_ENCOUNTER_COLUMNS, F.col("ingested_at").alias("_time"),
        F.lit(None).cast("long").alias("_record_id"), F.lit(None).cast("timestamp").alias("_deleted_at"))


def merge_batch(batch: DataFrame, table: str) -> None:
    """Merge one batch of feed records into the bucketed encounter table."""
    spark = batch.sparkSession
    validated = fhir.validate_feed(batch).persist()
    puts = (fhir.flatten_encounter(validated, ("received_at",))
            .select(*fhir.MERGED_ENCOUNTER_COLUMNS, F.col("received_at").alias("_time"),
                    F.col("record_id").alias("_record_id"), F.lit(None).cast("timestamp").alias("_deleted_at")))
    deletes = (fhir.fhir_feed_ingest(validated)
               .filter((F.col("resource_type") == "Encounter") & (F.col("method") == "DELETE"))
               .select("resource_id", F.col("received_at").alias("_deleted_at")))
    touched = puts.select("resource_id").unionByName(deletes.select("resource_id")).distinct() \
        .withColumn("_bucket", _bucket()).persist()
    buckets = [r._bucket for r in touched.select("_bucket").distinct().collect()]
    if buckets:
        state = spark.read.parquet(table).filter(F.col("_bucket").isin(buckets)).drop("_bucket")
        candidates = state.unionByName(puts)
        all_deletes = state.select("resource_id", "_deleted_at").filter(F.col("_deleted_at").isNotNull()) \
            .unionByName(deletes)
        # Cut the lineage to the table before overwriting the buckets it was read from.
        merged = _resolve(candidates, all_deletes).withColumn("_bucket", _bucket()).checkpoint(eager=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket").parquet(table))
    touched.unpersist()
    validated.unpersist()


def start_encounter_merge(spark: SparkSession, encounters: DataFrame, feed_path: str, table: str,
                          checkpoint: str, available_now: bool = True):
    """Create the table from the flat encounters if it does not exist, then merge the
    feed into it as a stream."""
    if not _exists(spark, table):
        (initial_state(encounters).withColumn("_bucket", _bucket())
         .write.mode("errorifexists").partitionBy("_bucket").parquet(table))
    stream = parquet_stream(spark, feed_path, SCHEMAS["fhir_resources"])
    sinks.ensure_checkpoint_dir(spark)
    writer = (stream.writeStream.foreachBatch(lambda df, epoch: merge_batch(df, table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The visible encounters: winners not removed by a later delete."""
    state = spark.read.parquet(table)
    return (state.filter(F.col("_time").isNotNull()
                         & (F.col("_deleted_at").isNull() | (F.col("_deleted_at") <= F.col("_time"))))
            .select(*fhir.MERGED_ENCOUNTER_COLUMNS))


def merge_location(spark: SparkSession, folder: str) -> tuple[str, str]:
    return os.path.join(folder, "table"), os.path.join(folder, "checkpoint")
