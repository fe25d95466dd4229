"""Writers: catalog tables with descriptions, and JSON documents.

Tables are replaced through the session catalog (``saveAsTable`` in overwrite
mode), so a run swaps the table it owns by name. JSON exports go to a folder
given by the caller; each run should use a new folder, and an existing folder
is never cleared.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the one that ``spark.checkpoint.dir`` names.

    Where it is unset, a session that runs in one process uses its warehouse folder; on
    a cluster that folder may be the disk of one machine, so this raises an error."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/clinlake"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run's exports (nothing is created or removed)."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The SparkContext checkpoint folder: kept if set, else ``spark.checkpoint.dir``,
    else a folder under the output root."""
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    folder = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(output_root(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, for plans that
    read it several times."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, table: str, descriptions: dict[str, str] | None = None,
                table_comment: str | None = None, partition_by: list[str] | None = None,
                path: str | None = None) -> DataFrame:
    """Replace catalog table ``table`` with ``df``; column descriptions become column
    comments and ``table_comment`` the table comment. Returns the written table.

    Each run writes all files to a new folder (``path``, or one under the shared output
    root) and only then points the catalog entry at it, so after a failed run the old
    table is still there. Folders of earlier runs are left to their owner's clean-up.
    """
    spark, descriptions = df.sparkSession, descriptions or {}
    location = path or new_run_folder(spark, os.path.join("tables", table))
    df.write.partitionBy(*(partition_by or [])).parquet(location)
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                        + (f" COMMENT {quoted(descriptions[f.name])}" if f.name in descriptions else "") for f in df.schema)
    partitions = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    comment = f" COMMENT {quoted(table_comment)}" if table_comment else ""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{partitions} LOCATION {quoted(location)}{comment}")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.table(table)


def surface_table_sink(surface: DataFrame, table: str, descriptions: dict[str, str],
                       table_comment: str) -> DataFrame:
    """Replace the savings surface table, with column and table descriptions."""
    return write_table(surface, table, descriptions, table_comment)


def surface_json_sink(documents: DataFrame, path: str) -> str:
    """Write one JSON document per row of ``documents`` (a single struct column
    ``document``); NULL fields are written as null. Returns the folder written."""
    (documents.select(F.to_json("document", {"ignoreNullFields": "false"}).alias("value"))
     .write.mode("errorifexists").text(path))
    return path
