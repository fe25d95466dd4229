"""Small hand-made cases for rules that the ordinary tables rarely touch."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clinlake.functions import global_rank
from clinlake.operators import omop, readmission, whatif
from clinlake.sources import fhir, sinks

UTC = dt.timezone.utc
FEED = ("record_id long, batch_id long, resource_type string, method string, request_url string, "
        "raw_json string, received_at timestamp")


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)


def test_global_rank_keeps_every_row_and_its_payload(spark, scratch_dir):
    path = f"{scratch_dir}/rows"
    n = 600_000
    spark.range(n, numPartitions=12).select(
        F.col("id"), F.when(F.col("id") % 7 > 0, F.pmod(F.xxhash64("id"), F.lit(1000)) / 3.0).alias("x"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload")).write.parquet(path)
    ranked = global_rank(spark.read.parquet(path), ["x", "id"])
    before = ranked.alias("a").join(ranked.alias("b"), F.expr("b._rank = a._rank + 1"))
    ordered = F.expr("a.x IS NULL AND b.x IS NOT NULL OR a.x < b.x OR a.x <=> b.x AND a.id < b.id")
    assert ranked.agg(F.count("payload"), F.min("_rank"), F.max("_rank"), F.count_distinct("_rank")).first() == (n, 1, n, n)
    assert before.where(~ordered).count() == 0


def feed(spark, bodies):
    """Made-up feed records of one patient, each with its own body."""
    return spark.createDataFrame([(i, 1, "Patient", "PUT", "Patient/p1", body, day(0)) for i, body in enumerate(bodies, 10)], FEED)


def test_bodies_are_one_json_object_with_a_version_that_fits(spark):
    patient = lambda version: json.dumps({"resourceType": "Patient", "id": "p1", "meta": {"versionId": version}})
    good = patient("3")
    bodies = [good, patient(4), f" {good}\n", good + "]", good + "] text", good + "}", good + ",null", good + ",13,13",
              patient("99999999999999999999"), patient(99999999999999999999), patient(-1), "[1]", "", None]
    records = feed(spark, bodies)
    accepted = {r.record_id: r.version_id for r in fhir.fhir_feed_ingest(records).collect()}
    assert accepted == {10: 3, 11: 4, 12: 3}
    rejected = {r.record_id for r in fhir.fhir_feed_quarantine(records).collect()}
    assert rejected == set(range(13, 24))


def test_a_body_is_parsed_once(spark):
    plan = fhir.flatten_patient(feed(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") == 1


def test_a_visit_is_not_its_own_readmission(spark):
    schema = ("resource_id string, version_id long, patient_id string, hospital_id long, class_code string, "
              "period_start timestamp, period_end timestamp")
    visit = lambda name, patient, start, end: (name, 1, patient, 1, "IMP", day(start), day(end))
    visits = spark.createDataFrame([
        visit("alone", "p1", 10, 9), visit("backward", "p2", 10, 9), visit("next", "p2", 20, 21),
        visit("far", "p3", 10, 9), visit("late", "p3", 200, 201), visit("twin1", "p4", 10, 9), visit("twin2", "p4", 10, 12)], schema)
    flags = {r.encounter_id: r.readmitted_30d for r in readmission.flag_finished_visits(readmission.acute_visits(visits)).collect()}
    assert flags == {"alone": 0, "backward": 1, "next": 0, "far": 0, "late": 0, "twin1": 1, "twin2": 0}


def test_no_excess_is_known_without_discharges(spark):
    mix = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "HF", 0, 20.0, day(0)), (1, dt.date(2024, 1, 1), "AMI", 100, 25.5, day(0))],
        "hospital_id long, fiscal_quarter date, category string, discharges long, readmission_rate_pct double, reported_at timestamp")
    rows = {r.category: r for r in whatif.hospital_condition_err(mix).collect()}
    assert rows["HF"].excess_readmissions is None and rows["HF"].excess_cost is None
    assert rows["AMI"].excess_readmissions == pytest.approx(10.0)


def test_a_failed_replacement_leaves_the_old_table(spark):
    sinks.write_table(spark.range(3), "kept_table", {"id": "It's a number"}, "A table")
    broken = spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        sinks.write_table(broken, "kept_table")
    assert spark.table("kept_table").count() == 3
    assert spark.table("kept_table").schema["id"].metadata["comment"] == "It's a number"
    assert sinks.write_table(spark.range(5), "kept_table").count() == 5


def test_alerts_compare_twelve_months_with_the_month_before(spark):
    month = lambda y, m: dt.date(y, m, 1)
    rows = [(1, month(2023, 1), "HF", 10, 1), (1, month(2023, 2), "HF", 10, 9), (1, month(2024, 2), "HF", 10, 0),
            (1, month(2023, 1), "ALL", 10, 0), (1, month(2023, 2), "ALL", 10, 9), (None, month(2023, 2), "HF", 1, 1)]
    monthly = spark.createDataFrame(rows, "hospital_id long, discharge_month date, hrrp_category string, index_admissions long, readmitted long")
    got = [tuple(r) for r in whatif.measured_err_alerts(monthly).orderBy("discharge_month").collect()]
    low, high = 0.1 / 0.215, 0.5 / 0.215
    assert got == [(1, "HF", month(2023, 2), 20, 10, pytest.approx(low), pytest.approx(high), "above"),
                   (1, "HF", month(2024, 2), 10, 0, pytest.approx(high), 0.0, "below")]


def test_a_plan_saves_what_falls_below_the_cap(spark):
    err = spark.createDataFrame(
        [(1, "HF", 100, 0.315, 0.215, 135_000.0), (1, "AMI", 100, None, 0.155, None)],
        "hospital_id long, category string, discharges long, readmission_rate double, national_rate double, excess_cost double")
    plan = spark.createDataFrame([(1, "HF", 20), (1, "AMI", 10)], "hospital_id long, category string, reduction_pct int")
    hospitals = spark.createDataFrame([(1, 4_000_000.0), (2, None)], "hospital_id long, base_drg_revenue double")
    row = whatif.intervention_plan_savings(err, hospitals, plan).first()
    # The cut prevents 6.3 of 10 excess readmissions; 3.7 at $13,500 remain, and 3% of revenue was the cap.
    assert (row.interventions, row.penalty_before) == (2, 120_000.0)
    assert row.penalty_after == pytest.approx(49_950.0) and row.savings == 70_050.0
    assert row.prevented_readmissions == pytest.approx(6.3) and row.savings_per_prevented == 11_119.05


def test_care_targeting_counts_a_stay_once_per_category(spark):
    flags = spark.createDataFrame(
        [("e1", "p1", 1, "HF", 1), ("e1", "p1", 1, "AMI", 1), ("e2", "p2", 1, "HF", 1), ("e3", "p2", 1, "HF", 1), ("e4", "p3", 2, "HF", 0)],
        "encounter_id string, patient_id string, hospital_id long, hrrp_category string, readmitted_30d int")
    scores = spark.createDataFrame([("e1", 0.5), ("e2", 0.1), ("e4", 0.9)], "encounter_id string, readmission_risk double")
    got = [tuple(r) for r in whatif.care_targeting(flags, scores).orderBy("rank").collect()]
    assert got == [(1, "p1", 1, 28_300.0, pytest.approx(14_150.0), 1), (1, "p2", 1, 13_500.0, pytest.approx(1_350.0), 2)]


def test_immunizations_become_exposures_of_the_latest_version(spark):
    shot = lambda name, version, code, at: ("Immunization", "PUT", name, json.dumps({
        "resourceType": "Immunization", "id": name, "meta": {"versionId": str(version)}, "patient": {"reference": "Patient/p"},
        "vaccineCode": {"coding": [{"code": code}]}, "occurrenceDateTime": "2024-01-02T23:30:00-02:00"}), at)
    records = [shot("a", 2, " 140 ", 1), shot("a", 2, " 140 ", 2), shot("a", 1, "8", 3), shot("b", 1, "8", 1), shot("c", 1, None, 5),
               ("Immunization", "DELETE", "b", None, 2), ("Immunization", "DELETE", "c", None, 4)]
    feed = spark.createDataFrame([(i, 1, kind, method, f"{kind}/{name}", body, day(at)) for i, (kind, method, name, body, at) in enumerate(records)], FEED)
    concepts = spark.createDataFrame([(7, "CVX", "140"), (8, "SNOMED", "8")], "concept_id long, vocabulary string, source_code string")
    deletes = fhir.fhir_feed_ingest(feed).where("method = 'DELETE'")
    rows = omop.omop_immunization_exposure(fhir.flatten_immunization(feed, ("received_at",)), deletes, concepts).collect()
    got = sorted((r.drug_concept_id, r.drug_source_value or "", r.drug_exposure_start_date) for r in rows)
    assert got == [(0, "", dt.date(2024, 1, 3)), (7, " 140 ", dt.date(2024, 1, 3))]


def test_procedures_and_text_results_keep_their_values_in_omop(spark):
    concepts = spark.createDataFrame([(7, "SNOMED", "1"), (8, "LOINC", "1")], "concept_id long, vocabulary string, source_code string")
    procedures = spark.createDataFrame(
        [("r1", 1, "p", "9", dt.date(2024, 1, 1)), ("r1", 2, "p", " 1 ", dt.date(2024, 1, 2))],
        "resource_id string, version_id long, patient_id string, code string, performed_date date")
    (row,) = omop.omop_procedure_occurrence(procedures, concepts).collect()
    assert (row.procedure_concept_id, row.procedure_date, row.procedure_source_value) == (7, dt.date(2024, 1, 2), " 1 ")
    observations = spark.createDataFrame(
        [("t", 1, "p", "1", None, dt.date(2024, 1, 1)), ("n", 1, "p", "1", 2.5, dt.date(2024, 1, 1))],
        "resource_id string, version_id long, patient_id string, code string, value double, effective_date date")
    (row,) = omop.omop_observation(observations, concepts).collect()
    assert (row.observation_concept_id, row.observation_date, row.observation_source_value) == (8, dt.date(2024, 1, 1), "1")
    # The first 15 hex digits of the MD5 of "t".
    assert row.observation_id == int("e358efa489f5806", 16)
