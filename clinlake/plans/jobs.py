"""Batch jobs that write their results: OMOP CDM build, readmission baseline and the
savings surface with its export.

Each job reads the flat tables with declared schemas, writes tables through the
catalog and returns the written data read back, so callers see exactly what was
stored and later stages do not recompute the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions import null_safe_join
from clinlake.operators import omop, penalty, readmission
from clinlake.sources import sinks
from clinlake.sources.tables import read_table

OMOP_TABLES = ("omop_person", "omop_observation_period", "omop_visit_occurrence",
               "omop_condition_occurrence", "omop_procedure_occurrence", "omop_drug_exposure",
               "omop_measurement", "omop_observation", "omop_death")


def omop_cdm_build(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    """Write the nine OMOP tables (replacing them) and return table_name, row_count
    counted from the written tables."""
    tables = {n: read_table(spark, location, n) for n in (
        "patients", "encounters", "conditions", "procedure_records", "medication_requests",
        "observations", "concept_lookup")}
    built = omop.omop_tables(tables)
    counts = []
    for name in OMOP_TABLES:
        written = sinks.write_table(built[name], f"{prefix}{name}",
                                    table_comment=f"OMOP CDM 5.4 {name[5:]} table")
        counts.append(written.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def _hospital_baseline(spark: SparkSession, location: str) -> DataFrame:
    enc = read_table(spark, location, "encounters")
    cond = read_table(spark, location, "conditions")
    return readmission.readmission_baseline(readmission.combined_readmission_flags(enc, cond),
                                            by=["hospital_id"])


def readmission_baseline_job(spark: SparkSession, location: str,
                             table: str = "readmission_baseline") -> DataFrame:
    """Measure the per-hospital baseline ('ALL' and six categories) in one pass over
    the encounter history and replace the baseline table."""
    baseline = _hospital_baseline(spark, location)
    return sinks.write_table(
        baseline, table,
        {"hospital_id": "Hospital of the index admission (NULL: unknown hospital)",
         "category": "'ALL' for all-cause, else the readmission category",
         "readmission_rate": "Readmitted / index admissions (4 dp)",
         "avg_los_hours": "Mean length of stay of index admissions in hours (1 dp)"},
        "30-day readmission baseline per hospital")


def _documents(surface: DataFrame, baseline: DataFrame, by: list[str]) -> DataFrame:
    """One export document per group: axes, four matrices and the baseline."""
    mats = penalty.surface_matrices(surface, by)
    report = penalty.baseline_report(baseline, by)
    overall = report.filter(F.col("category") == "ALL").select(
        *by, F.col("rate_pct").alias("overallRate"), F.col("visits").alias("totalVisits"),
        F.col("patients").alias("totalPatients"), F.col("avg_los_hours").alias("avgLosHours"))
    conds = (report.filter(F.col("category") != "ALL")
             .groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct(
                 "category", F.struct(F.col("visits"), F.col("rate_pct").alias("rate"),
                                      F.col("national_rate_pct").alias("nationalRate"))))).alias("conditions")))
    base = null_safe_join(overall, conds, by, "left")
    joined = null_safe_join(mats, base, by, "left")
    return joined.select(*by, F.struct(
        *[F.col(c) for c in by],
        F.col("rates"), F.col("revenues"),
        F.col("penalty_amount").alias("penaltyAmount"), F.col("penalty_pct").alias("penaltyPct"),
        F.col("excess_readmissions").alias("excessReadmissions"),
        F.col("savings_per_prevented").alias("savingsPerPrevented"),
        F.struct("overallRate", "totalVisits", "totalPatients", "avgLosHours", "conditions")
        .alias("baseline")).alias("document"))


def hrrp_savings_job(spark: SparkSession, location: str, table: str = "hrrp_savings_surface",
                     export_path: str | None = None, dry_run: bool = False,
                     multipliers=None, revenues=None) -> DataFrame:
    """Price every hospital's measured baseline over the scenario grid, replace the
    surface table, then export one JSON document per hospital.

    The baseline is written first and read back, so the readmission pipeline runs
    once for both the surface and the export. The table is written before the
    export; a failed export leaves the new table in place. A dry run computes the
    surface lazily and writes nothing.
    """
    by = ["hospital_id"]
    baseline = _hospital_baseline(spark, location)
    if dry_run:
        wide = penalty.baseline_wide(baseline, by)
        return penalty.savings_surface(wide, multipliers, revenues, by)
    baseline = sinks.write_table(baseline, f"{table}_baseline",
                                 table_comment="Per-hospital baseline priced by the savings surface")
    wide = penalty.baseline_wide(baseline, by)
    surface = penalty.savings_surface(wide, multipliers, revenues, by)
    written = sinks.surface_table_sink(
        surface, table, penalty.SURFACE_DESCRIPTIONS,
        "Readmission penalty and savings per hospital over rate multiplier and revenue scenarios")
    path = export_path or sinks.new_run_folder(spark, "hrrp_savings_export")
    sinks.surface_json_sink(_documents(written, baseline, by), path)
    return written


def readmission_risk_job(spark: SparkSession, location: str, table: str = "readmission_risk_scores",
                         model_path: str | None = None, holdout_fraction: float = 0.2) -> DataFrame:
    """Build discharge features, fit the readmission model on a patient-level split,
    save it, reload it to score every stay, tier the scores and write them.

    Patients go to the held-out part by a hash of their id, so every stay of a
    patient lands on the same side. Held-out AUC and the training calibration gap
    are written to ``<table>_metrics``.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from clinlake.operators import models
    enc, cond, pat = (read_table(spark, location, n) for n in ("encounters", "conditions", "patients"))
    features = sinks.write_table(models.readmission_features(enc, cond, pat), f"{table}_features")
    bucket = F.pmod(F.xxhash64("patient_id"), F.lit(1000)) < int(holdout_fraction * 1000)
    train, held_out = features.filter(~bucket), features.filter(bucket)
    path = model_path or sinks.new_run_folder(spark, "readmission_model")
    models.fit_readmission_model(train).write().save(path)
    model = PipelineModel.load(path)
    scores = models.score_readmission(model, features).withColumn(
        "risk_tier", models.risk_tier(F.col("readmission_risk")))
    written = sinks.write_table(scores, table, table_comment="30-day readmission risk per inpatient stay")
    labelled = written.join(features.select("encounter_id", "readmitted_30d"), "encounter_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="readmission_risk", labelCol="_label").evaluate(
        labelled.join(held_out.select("encounter_id"), "encounter_id", "left_semi")
        .withColumn("_label", F.col("readmitted_30d").cast("double")))
    train_stats = labelled.join(train.select("encounter_id"), "encounter_id", "left_semi").agg(
        F.avg("readmission_risk").alias("mean_risk"), F.avg("readmitted_30d").alias("label_rate"))
    metrics = train_stats.select(F.lit(float(auc)).alias("holdout_auc"), "mean_risk", "label_rate",
                                 F.lit(path).alias("model_path"))
    sinks.write_table(metrics, f"{table}_metrics", table_comment="Held-out metrics of the readmission model")
    return written.select("encounter_id", "patient_id", "readmission_risk", "risk_tier")


def patient_segmentation_job(spark: SparkSession, location: str, table: str = "patient_segments",
                             model_path: str | None = None, k: int = 5) -> DataFrame:
    """Build patient features, fit k-means segments, save the model and centroids,
    write the assignments and the segment profiles computed from them."""
    from pyspark.ml import PipelineModel

    from clinlake.operators import models
    pat, cond, meds, enc = (read_table(spark, location, n) for n in
                            ("patients", "conditions", "medication_requests", "encounters"))
    features = sinks.write_table(models.patient_features(pat, cond, meds, enc), f"{table}_features")
    path = model_path or sinks.new_run_folder(spark, "segment_model")
    models.fit_segments(features, k).write().save(path)
    model = PipelineModel.load(path)
    centers = model.stages[-1].clusterCenters()
    centroid_rows = [(i, [float(x) for x in c]) for i, c in enumerate(centers)]
    sinks.write_table(spark.createDataFrame(centroid_rows, "cluster int, center array<double>"),
                      f"{table}_centroids", table_comment="Standardised k-means centroids")
    assigned = sinks.write_table(models.assign_segments(model, features), table,
                                 table_comment="Patient segment assignments")
    sinks.write_table(models.segment_profiles(assigned, features), f"{table}_profiles",
                      table_comment="Profiles of the patient segments")
    return assigned


def lab_forecast_job(spark: SparkSession, location: str, table: str = "lab_forecast") -> DataFrame:
    """Write the monthly series of the ten most frequent labs, then their 12-month
    forecasts computed from the written series."""
    from clinlake.operators import population
    obs = read_table(spark, location, "observations")
    series = sinks.write_table(population.lab_monthly_series(obs), f"{table}_series",
                               table_comment="Monthly population mean of the most frequent labs")
    return sinks.write_table(population.lab_trend_forecast(series), table,
                             table_comment="Twelve-month lab forecasts: linear trend plus calendar-month effect")


def encounter_upsert_job(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Merge the feed's accepted Encounter changes into a bucketed encounter table in
    place, as a restartable stream; returns the visible merged encounters."""
    from clinlake.sources.tables import table_path
    from clinlake.streaming import encounter_merge
    folder = folder or sinks.new_run_folder(spark, "encounter_merge")
    table, checkpoint = encounter_merge.merge_location(spark, folder)
    query = encounter_merge.start_encounter_merge(
        spark, read_table(spark, location, "encounters"), table_path(location, "fhir_resources"), table, checkpoint)
    query.awaitTermination()
    return encounter_merge.read_merged(spark, table)


def fhir_feed_ingest_job(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Ingest the feed into the accepted index, the quarantine and one flat table per
    resource type, through the checkpointed stream so a restart resumes without loss
    or repeats; returns the accepted index."""
    from clinlake.sources.tables import table_path
    from clinlake.streaming import feed_stream
    folder = folder or sinks.new_run_folder(spark, "fhir_feed_ingest")
    query = feed_stream.start_feed_stream(spark, table_path(location, "fhir_resources"),
                                          folder + "/out", folder + "/checkpoint")
    query.awaitTermination()
    return feed_stream.read_output(spark, folder + "/out", "accepted")


def clinical_data_quality_job(spark: SparkSession, location: str,
                              table: str = "clinical_data_quality") -> DataFrame:
    """Profile the flat tables and write the quality report table."""
    from clinlake.operators import quality
    from clinlake.sources.tables import FLAT_TABLES
    report = quality.clinical_data_quality({n: read_table(spark, location, n) for n in FLAT_TABLES})
    return sinks.write_table(report, table, {
        "exact_copies": "Rows minus distinct rows",
        "superseded_rows": "Rows below their resource's largest version",
        "missing_code": "Current rows without a code (NULL for patients)",
        "orphan_rows": "Current rows whose patient is unknown (NULL for patients)"},
        "Quality profile of the flat clinical tables")


def care_targeting_job(spark: SparkSession, location: str, table: str = "care_targeting",
                       scores: str = "readmission_risk_scores") -> DataFrame:
    """Write the care worklist of every hospital, ranked by the risk in the table
    ``scores``, which the readmission risk job writes; it runs first if there is none."""
    from clinlake.operators import readmission, whatif
    if not spark.catalog.tableExists(scores):
        readmission_risk_job(spark, location, scores)
    flags = readmission.condition_readmission_flags(*(read_table(spark, location, n) for n in ("encounters", "conditions")))
    return sinks.write_table(whatif.care_targeting(flags, spark.table(scores)), table, {
        "cost_at_stake": "Cost of a readmission, summed over the patient's stays and categories",
        "exposure": "The same, weighted by each stay's readmission risk"}, "Patients for care management, by hospital")


def omop_era_build(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    """Write the OMOP tables ``condition_era`` and ``drug_era`` and return both as one,
    with the domain of each row."""
    from clinlake.operators import omop
    concepts = read_table(spark, location, "concept_lookup")
    conditions = omop.omop_condition_occurrence(read_table(spark, location, "conditions"), concepts).selectExpr(
        "person_id", "condition_concept_id AS concept_id", "condition_start_date AS start_date", "condition_end_date AS end_date")
    drugs = omop.omop_drug_exposure(read_table(spark, location, "medication_requests"), concepts).selectExpr(
        "person_id", "drug_concept_id AS concept_id", "drug_exposure_start_date AS start_date", "drug_exposure_end_date AS end_date")
    written = [sinks.write_table(omop.omop_eras(records), f"{prefix}{domain}_era").select(F.lit(domain).alias("domain"), "*")
               for domain, records in (("condition", conditions), ("drug", drugs))]
    return written[0].unionByName(written[1])


def omop_refresh_job(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    """Write the nine OMOP tables as they are after the changes in the raw feed.

    The feed is parsed once for all six resource types. Since each resource's winner follows
    from the flat tables and the whole feed, applying the same feed again changes nothing.
    Returns, per table, its rows and how many were added, removed and changed by the feed."""
    from clinlake.sources import changes, fhir
    from clinlake.sources.tables import FLAT_TABLES
    tables = {n: read_table(spark, location, n) for n in (*FLAT_TABLES, "concept_lookup")}
    feed = fhir.validate_feed(read_table(spark, location, "fhir_resources")).where("reason IS NULL").persist()
    before, after = omop.omop_tables(tables), omop.omop_tables(changes.apply_feed_to_all(tables, feed))
    counts = []
    for name in OMOP_TABLES:
        written = sinks.write_table(after[name], f"{prefix}{name}", table_comment=f"OMOP CDM 5.4 {name[5:]} table")
        counts.append(omop.table_changes(before[name], written, written.columns[0]).select(F.lit(name).alias("table_name"), "*"))
    feed.unpersist()
    return reduce(DataFrame.unionByName, counts)


def omop_cohort_build(spark: SparkSession, location: str, table: str = "cohort") -> DataFrame:
    """Write the OMOP cohort table of newly diagnosed patients in the readmission categories."""
    from clinlake.operators import cohorts
    enc, cond, pat = (read_table(spark, location, n) for n in ("encounters", "conditions", "patients"))
    members = cohorts.omop_cohorts(cond, omop.omop_observation_period(enc), omop.omop_death(pat))
    return sinks.write_table(members, table, {"cohort_definition_id": "Readmission category, from 1 in report order"},
                             "Patients newly diagnosed after a year of observation")


def omop_characterization_job(spark: SparkSession, location: str, table: str = "omop_characterization") -> DataFrame:
    """Write the results table that data browsers read: counts over all nine OMOP tables."""
    from clinlake.operators import characterization
    from clinlake.sources.tables import FLAT_TABLES
    tables = omop.omop_tables({n: read_table(spark, location, n) for n in (*FLAT_TABLES, "concept_lookup")})
    return sinks.write_table(characterization.omop_characterization(tables), table, {
        "analysis_id": "What is counted, and by what", "stratum_1": "The concept, or the one grouping"}, "Counts over the OMOP tables")


def risk_adjusted_err_job(spark: SparkSession, location: str, table: str = "risk_adjusted_err") -> DataFrame:
    """Write each hospital's excess readmission ratio against its own patients' risk.

    The model's input is written first, as fitting reads it many times."""
    from clinlake.constants import ACUTE_CLASSES
    from clinlake.operators import models, risk_adjustment
    enc, cond, pat = (read_table(spark, location, n) for n in ("encounters", "conditions", "patients"))
    features = models.readmission_features(enc, cond, pat, classes=ACUTE_CLASSES)
    admissions = sinks.write_table(risk_adjustment.risk_adjusted_inputs(
        readmission.condition_readmission_flags(enc, cond), features), f"{table}_admissions")
    return sinks.write_table(risk_adjustment.risk_adjusted_err(admissions), table, {
        "expected_readmissions": "Sum of the patients' readmission probabilities", "err": "Readmitted / expected"},
        "Risk-adjusted excess readmission ratio per hospital and category")
