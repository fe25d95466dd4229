"""Declared schemas of the flat clinical tables and readers that never infer.

Each flat table is one Parquet dataset per FHIR resource type. Reading with a
declared schema keeps planning cheap on large folders (no footer sampling) and
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS, DT = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                      T.TimestampType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("resource_id", S), ("version_id", L), ("gender", S), ("birth_date", DT),
        ("birth_date_text", S), ("race_code", S), ("ethnicity_code", S), ("address", S),
        ("postal_code", S), ("deceased_at", TS), ("source_system", S), ("ingested_at", TS)),
    "encounters": _schema(
        ("resource_id", S), ("version_id", L), ("patient_id", S), ("hospital_id", L),
        ("class_code", S), ("status", S), ("period_start", TS), ("period_end", TS),
        ("discharge_disposition", S), ("source_system", S), ("ingested_at", TS)),
    "conditions": _schema(
        ("resource_id", S), ("version_id", L), ("patient_id", S), ("encounter_id", S),
        ("code_system", S), ("code", S), ("display", S), ("onset", TS), ("abatement", TS),
        ("clinical_status", S), ("ingested_at", TS)),
    "medication_requests": _schema(
        ("resource_id", S), ("version_id", L), ("patient_id", S), ("encounter_id", S),
        ("medication_code", S), ("medication_display", S), ("authored_on", DT),
        ("days_supply", I), ("status", S), ("dosage_text", S), ("ingested_at", TS)),
    "procedure_records": _schema(
        ("resource_id", S), ("version_id", L), ("patient_id", S), ("encounter_id", S),
        ("code", S), ("display", S), ("performed_date", DT), ("status", S),
        ("ingested_at", TS)),
    "observations": _schema(
        ("resource_id", S), ("version_id", L), ("patient_id", S), ("encounter_id", S),
        ("category", S), ("code", S), ("display", S), ("value", D), ("unit", S),
        ("value_text", S), ("effective_date", DT), ("status", S), ("ingested_at", TS)),
    "fhir_resources": _schema(
        ("record_id", L), ("batch_id", L), ("resource_type", S), ("method", S),
        ("request_url", S), ("raw_json", S), ("received_at", TS)),
    "hospitals": _schema(
        ("hospital_id", L), ("ccn", S), ("name", S), ("state", S), ("beds", I),
        ("total_discharges", L), ("base_drg_revenue", D), ("dual_eligible_pct", D),
        ("ownership", S)),
    "hospital_condition_mix": _schema(
        ("hospital_id", L), ("fiscal_quarter", DT), ("category", S), ("discharges", L),
        ("readmission_rate_pct", D), ("reported_at", TS)),
    "concept_lookup": _schema(
        ("concept_id", L), ("vocabulary", S), ("source_code", S), ("concept_name", S),
        ("domain", S)),
    "icd10_crosswalk": _schema(
        ("snomed_code", S), ("icd10_code", S), ("hrrp_category", S), ("map_rule", S)),
    "concept_ancestor": _schema(
        ("ancestor_concept_id", L), ("descendant_concept_id", L), ("min_levels", T.IntegerType())),
}

# The flat tables that hold versioned FHIR resources.
FLAT_TABLES = ("patients", "encounters", "conditions", "procedure_records",
               "medication_requests", "observations")


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` in a dataset folder: ``<location>/<name>.parquet``."""
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one clinical table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def scan_clinical_tables(spark: SparkSession, location: str,
                         names: tuple[str, ...] | None = None,
                         register_views: bool = True) -> dict[str, DataFrame]:
    """Read a dataset's tables by name and expose each to SQL as a temp view."""
    frames = {}
    for name in names or tuple(SCHEMAS):
        frames[name] = read_table(spark, location, name)
        if register_views:
            frames[name].createOrReplaceTempView(name)
    return frames
