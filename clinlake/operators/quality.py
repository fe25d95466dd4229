"""Profiles of the flat tables: surrogate-key collisions, copies and versions,
missing codes, dangling references and vocabulary coverage.

Each profile is one small aggregate per table; the per-table results are unioned,
so the work is a handful of partial aggregates and never a driver-side loop over
rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions import current_rows, surrogate_id
from clinlake.sources.tables import FLAT_TABLES

# Column holding each flat table's code, if any.
CODE_COLUMNS = {
    "patients": None,
    "encounters": "class_code",
    "conditions": "code",
    "procedure_records": "code",
    "medication_requests": "medication_code",
    "observations": "code",
}

# Coverage domains: table, code column, vocabulary.
COVERAGE_DOMAINS = (
    ("condition", "conditions", "code", "SNOMED"),
    ("procedure", "procedure_records", "code", "SNOMED"),
    ("drug", "medication_requests", "medication_code", "RxNorm"),
    ("observation", "observations", "code", "LOINC"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def surrogate_key_collisions(df: DataFrame, table_name: str) -> DataFrame:
    """Distinct resource ids, distinct surrogate ids and surrogate ids shared by
    several resource ids, for one table. One shuffle on the surrogate id."""
    per_id = (df.select("resource_id").filter(F.col("resource_id").isNotNull())
              .groupBy(surrogate_id("resource_id").alias("sid"))
              .agg(F.countDistinct("resource_id").alias("n")))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("distinct_resource_ids"),
        F.count(F.lit(1)).cast("long").alias("distinct_surrogate_ids"),
        F.count_if(F.col("n") > 1).cast("long").alias("colliding_ids"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def surrogate_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per flat table with its surrogate-id collision counts."""
    return _union([surrogate_key_collisions(tables[t], t) for t in FLAT_TABLES if t in tables])


def table_quality(df: DataFrame, table_name: str, patient_ids: DataFrame | None) -> DataFrame:
    """Rows, resources, exact copies, superseded rows, missing codes and orphans.

    Rows equal in (resource_id, version_id) are copies, so the table is read once and
    counted per version, then per resource."""
    code, has_patient = CODE_COLUMNS[table_name], patient_ids is not None and "patient_id" in df.columns
    versions = df.groupBy("resource_id", "version_id").agg(
        F.count(F.lit(1)).alias("n"), F.first(code or "resource_id").alias("code"),
        F.first("patient_id" if has_patient else "resource_id").alias("patient"))
    resources = versions.groupBy("resource_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"),
        F.max_by(F.struct("n", "code", "patient"), "version_id").alias("current"))
    known = F.lit(None).cast("boolean")
    if has_patient:
        people = patient_ids.select(F.col("resource_id").alias("_person")).distinct()
        resources = resources.join(people, F.col("current.patient") == F.col("_person"), "left")
        known = F.col("_person").isNotNull()
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)
    count = lambda flag, name, use: (F.count_if(flag) if use else F.lit(None)).cast("long").alias(name)
    return resources.agg(
        total("n", "rows"), F.count("resource_id").alias("resources"),
        total(F.col("n") - F.col("versions"), "exact_copies"),
        total(F.col("n") - F.col("current.n"), "superseded_rows"),
        count(F.col("current.code").isNull(), "missing_code", code),
        count(~known, "orphan_rows", has_patient)).select(F.lit(table_name).alias("table_name"), "*")


def clinical_data_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """One quality row per flat table."""
    patients = tables["patients"]
    return _union([table_quality(tables[t], t, None if t == "patients" else patients)
                   for t in FLAT_TABLES if t in tables])


def concept_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Per domain: coded current rows, rows whose code has a concept, unmapped codes.

    Codes are counted per distinct value before the vocabulary join, so the join
    sees one row per code however common it is.
    """
    concepts = tables["concept_lookup"]
    frames = []
    for domain, table, col, vocabulary in COVERAGE_DOMAINS:
        codes = (current_rows(tables[table])
                 .select(F.trim(F.col(col)).alias("_code"))
                 .filter(F.col("_code").isNotNull())
                 .groupBy("_code").agg(F.count(F.lit(1)).alias("_n")))
        vocab = (concepts.filter(F.col("vocabulary") == vocabulary)
                 .select(F.col("source_code").alias("_code"), F.lit(True).alias("_mapped")).distinct())
        frames.append(
            codes.join(vocab, "_code", "left").agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("coded_rows"),
                F.coalesce(F.sum(F.when(F.col("_mapped"), F.col("_n"))), F.lit(0)).cast("long")
                .alias("mapped_rows"),
                F.count_if(F.col("_mapped").isNull()).cast("long").alias("unmapped_codes"))
            .select(F.lit(domain).alias("domain"), "*"))
    return _union(frames)


def icd10_crosswalk_categories(conditions: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Readmission categories of current conditions through the SNOMED -> ICD-10
    crosswalk: one row per (condition, category)."""
    pairs = (crosswalk.filter(F.col("hrrp_category").isNotNull())
             .select(F.col("snomed_code").alias("_code"), "hrrp_category").distinct())
    cur = (current_rows(conditions).filter(F.col("code").isNotNull())
           .select(F.col("resource_id").alias("condition_id"), "patient_id",
                   F.trim(F.col("code")).alias("_code")))
    return (cur.join(pairs, "_code").select("condition_id", "patient_id", "hrrp_category")
            .distinct())


def concept_unmapped_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Codes of current rows without a vocabulary concept, per domain, with the rows and
    patients they affect and the text of one such row, for vocabulary curation."""
    frames = []
    for domain, table, col, vocabulary in COVERAGE_DOMAINS:
        display = "medication_display" if domain == "drug" else "display"
        codes = (current_rows(tables[table]).withColumn("code", F.trim(F.col(col))).where("code IS NOT NULL")
                 .groupBy("code", "patient_id").agg(F.count(F.lit(1)).alias("n"), F.min(display).alias("display"))
                 .groupBy("code").agg(F.min("display").alias("display"), F.sum("n").cast("long").alias("row_count"),
                                      F.count("patient_id").alias("patients")))
        known = tables["concept_lookup"].where(F.col("vocabulary") == vocabulary).select(F.col("source_code").alias("code"))
        frames.append(codes.join(known, "code", "left_anti").select(F.lit(domain).alias("domain"), "*"))
    return _union(frames)
