"""Bring the flat clinical tables up to date from the raw FHIR change feed.

For each resource, the largest version wins among the table's current row and the accepted
changes of the feed, then the latest to arrive, then the largest record id. A deletion that
arrives after the winner removes the resource. The result depends on what the table and the
feed hold, not on how often or in which order the feed is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions import current_rows
from clinlake.sources import fhir

#: Flat table -> the resource type that changes it.
RESOURCE_TYPES = {
    "patients": "Patient",
    "encounters": "Encounter",
    "conditions": "Condition",
    "procedure_records": "Procedure",
    "medication_requests": "MedicationRequest",
    "observations": "Observation",
}


def apply_feed(flat: DataFrame, feed: DataFrame, resource_type: str) -> DataFrame:
    """The current rows of a flat table after the feed's changes of one resource type.

    ``feed`` is the raw feed or, to parse it once for several types, a validated one. Rows
    keep the columns that both the table and the flattened resources have. The winner is
    found by an aggregate, so many versions of a resource are reduced before the shuffle."""
    changes = fhir.FLATTENERS[resource_type](feed, ("received_at",))
    columns = [c for c in flat.columns if c in changes.columns]
    rank = lambda time, record: F.struct(F.col("version_id"), F.col(time).alias("time"), record.cast("long").alias("record"))
    row = F.struct(*columns)
    candidates = current_rows(flat).select("resource_id", rank("ingested_at", F.lit(None)).alias("rank"), row.alias("row")).unionByName(
        changes.select("resource_id", rank("received_at", F.col("record_id")).alias("rank"), row.alias("row")))
    winners = candidates.groupBy("resource_id").agg(F.max_by("row", "rank").alias("row"), F.max("rank").alias("rank"))
    deletes = fhir.fhir_feed_ingest(feed).where((F.col("resource_type") == resource_type) & (F.col("method") == "DELETE")) \
        .groupBy("resource_id").agg(F.max("received_at").alias("deleted_at"))
    return winners.join(deletes, "resource_id", "left").where("deleted_at IS NULL OR deleted_at <= rank.time").select("row.*")


def apply_feed_to_all(tables: dict[str, DataFrame], feed: DataFrame) -> dict[str, DataFrame]:
    """``tables`` with all flat clinical tables brought up to date."""
    return {**tables, **{name: apply_feed(tables[name], feed, kind) for name, kind in RESOURCE_TYPES.items()}}
