"""All-cause readmission flags maintained as encounter rows arrive as a stream.

Readmission status depends only on one patient's own visits, so each
micro-batch only has to recompute the patients it touches:

1. the batch's rows are appended to an encounter history partitioned by a hash
   bucket of patient_id (a replayed batch only adds exact copies, which the
   current-version rule collapses, so the append is idempotent);
2. the patients that own a version of any visit of the batch, now or before, are
   touched; all versions of their visits are read back and their flags recomputed
   with the batch operator, so a visit that moves to another patient leaves the old one;
3. the result table, partitioned by the same buckets, is upserted by rewriting
   just the touched buckets (dynamic partition overwrite), from a reliable
   checkpoint of the new bucket contents.

Late rows and re-sent versions are handled by construction: nothing is dropped
for lateness, and a late visit can turn an earlier index admission into a
non-index one or set its flag.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.operators import readmission
from clinlake.sources import sinks
from clinlake.sources.tables import SCHEMAS
from clinlake.streaming import parquet_stream

BUCKETS = 64


def _bucket(col: str = "patient_id"):
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def update_batch(batch: DataFrame, epoch: int, output: str) -> None:
    spark = batch.sparkSession
    history_path = os.path.join(output, "history")
    result_path = os.path.join(output, "flags")
    rows = batch.withColumn("_bucket", _bucket()).persist()
    rows.write.mode("append").partitionBy("_bucket").parquet(history_path)

    schema = T.StructType([*SCHEMAS["encounters"].fields, T.StructField("_bucket", T.IntegerType())])
    history = spark.read.schema(schema).parquet(history_path)
    owners = history.join(rows.select("resource_id").distinct(), "resource_id", "left_semi")
    touched = owners.select("patient_id", "_bucket").distinct().persist()
    buckets = [r._bucket for r in touched.select("_bucket").distinct().collect()]
    visits = history.filter(F.col("_bucket").isin(buckets)).join(touched.select("patient_id"), "patient_id", "left_semi")
    versions = history.join(visits.select("resource_id").distinct(), "resource_id", "left_semi").drop("_bucket")
    fresh = readmission.allcause_readmission_flags(versions) \
        .join(touched.select("patient_id"), "patient_id", "left_semi").withColumn("_bucket", _bucket())
    if _exists(spark, result_path):
        old = (spark.read.parquet(result_path).filter(F.col("_bucket").isin(buckets))
               .join(touched.select("patient_id"), "patient_id", "left_anti"))
        merged = old.unionByName(fresh)
    else:
        merged = fresh
    # Cut the lineage to the result table before overwriting its buckets.
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(result_path))
    touched.unpersist()
    rows.unpersist()


def start_readmission_stream(spark: SparkSession, encounters_path: str, output: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start maintaining all-cause readmission flags from a stream of encounter rows."""
    stream = parquet_stream(spark, encounters_path, SCHEMAS["encounters"], max_files_per_trigger)
    sinks.ensure_checkpoint_dir(spark)
    writer = (stream.writeStream.foreachBatch(lambda df, epoch: update_batch(df, epoch, output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_flags(spark: SparkSession, output: str) -> DataFrame:
    """The maintained flags, with the columns of the batch operator."""
    path = os.path.join(output, "flags")
    if not _exists(spark, path):
        empty = spark.createDataFrame([], SCHEMAS["encounters"])
        return readmission.allcause_readmission_flags(empty)
    return spark.read.parquet(path).select(*readmission.VISIT_COLUMNS, "readmitted_30d")
