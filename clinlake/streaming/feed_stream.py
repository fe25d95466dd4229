"""Continuous ingest of the FHIR change feed with Structured Streaming.

The feed folder is read as a file stream with the declared feed schema. Each
micro-batch is validated exactly like the batch job, then written to the
accepted index, the quarantine and one flat table per resource type.

Exactly-once output: every output table is partitioned by ``_epoch`` (the
micro-batch id). A batch replayed after a restart rewrites only its own epoch
partition (dynamic partition overwrite), and a commit marker per epoch lets a
finished epoch be skipped. The stream checkpoint records which input files each
epoch consumed, so a restart neither loses nor repeats records. Validation never
looks at event time, so late records are accepted like any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.sources import fhir
from clinlake.sources.tables import SCHEMAS
from clinlake.streaming import parquet_stream


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _mark(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    (df.withColumn("_epoch", F.lit(epoch).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_epoch").parquet(path))


def ingest_batch(batch: DataFrame, epoch: int, output: str) -> None:
    """Validate one micro-batch and write every output for its epoch."""
    spark = batch.sparkSession
    marker = os.path.join(output, "_commits", str(epoch))
    if _fs_exists(spark, marker):
        return
    # Validate once; every output reads the persisted, parsed batch.
    batch = fhir.validate_feed(batch).persist()
    _write_epoch(fhir.fhir_feed_ingest(batch), os.path.join(output, "accepted"), epoch)
    _write_epoch(fhir.fhir_feed_quarantine(batch), os.path.join(output, "quarantine"), epoch)
    for resource_type, flatten in fhir.FLATTENERS.items():
        _write_epoch(flatten(batch), os.path.join(output, resource_type.lower()), epoch)
    batch.unpersist()
    _mark(spark, marker)


def start_feed_stream(spark: SparkSession, feed_path: str, output: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the ingest stream from ``feed_path`` (a Parquet folder or file)."""
    stream = parquet_stream(spark, feed_path, SCHEMAS["fhir_resources"], max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, epoch: ingest_batch(df, epoch, output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


_EMPTY_BUILDERS = {"accepted": fhir.fhir_feed_ingest, "quarantine": fhir.fhir_feed_quarantine,
                   **{t.lower(): f for t, f in fhir.FLATTENERS.items()}}


def read_output(spark: SparkSession, output: str, name: str) -> DataFrame:
    """One output table of the stream, without its epoch column; empty (with the
    right columns) when no epoch produced a row for it."""
    path = os.path.join(output, name.lower())
    if _fs_exists(spark, path):
        return spark.read.parquet(path).drop("_epoch")
    empty = spark.createDataFrame([], SCHEMAS["fhir_resources"])
    return _EMPTY_BUILDERS[name.lower()](empty)
