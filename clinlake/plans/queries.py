"""Ready-to-run queries: each takes (spark, location) and returns a lazy DataFrame.

``location`` is a dataset folder holding one Parquet dataset per table
(``<location>/<table>.parquet``). Each function reads only the tables it needs,
with declared schemas, and applies one operator of ``clinlake.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import (
    cohorts, episodes, omop, population, quality, readmission, treatment, whatif)
from clinlake.plans import jobs
from clinlake.sources import fhir
from clinlake.sources.sinks import saved
from clinlake.sources.tables import FLAT_TABLES, read_table, table_path


def _t(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, location, n) for n in names]


def _tables(spark: SparkSession, location: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, location, n) for n in names}


# Readmission measurement

def allcause_index_admissions(spark, location):
    return readmission.allcause_index_admissions(*_t(spark, location, "encounters"))


def allcause_readmission_flags(spark, location):
    return readmission.allcause_readmission_flags(*_t(spark, location, "encounters"))


def hrrp_conditions(spark, location):
    return readmission.hrrp_conditions(*_t(spark, location, "conditions"))


def condition_visits(spark, location):
    return readmission.condition_visits(*_t(spark, location, "encounters", "conditions"))


def condition_index_admissions(spark, location):
    return readmission.condition_index_admissions(*_t(spark, location, "encounters", "conditions"))


def condition_readmission_flags(spark, location):
    return readmission.condition_readmission_flags(*_t(spark, location, "encounters", "conditions"))


def readmission_overall(spark, location):
    (enc,) = _t(spark, location, "encounters")
    return readmission.readmission_overall(readmission.allcause_readmission_flags(enc))


def readmission_by_condition(spark, location):
    enc, cond = _t(spark, location, "encounters", "conditions")
    return readmission.readmission_by_condition(readmission.condition_readmission_flags(enc, cond))


def readmission_monthly_by_hospital(spark, location):
    return readmission.readmission_monthly_by_hospital(*_t(spark, location, "encounters", "conditions"))


# OMOP CDM projections

def omop_person(spark, location):
    return omop.omop_person(*_t(spark, location, "patients"))


def omop_observation_period(spark, location):
    return omop.omop_observation_period(*_t(spark, location, "encounters"))


def omop_visit_occurrence(spark, location):
    return omop.omop_visit_occurrence(*_t(spark, location, "encounters"))


def omop_condition_occurrence(spark, location):
    return omop.omop_condition_occurrence(*_t(spark, location, "conditions", "concept_lookup"))


def omop_procedure_occurrence(spark, location):
    return omop.omop_procedure_occurrence(*_t(spark, location, "procedure_records", "concept_lookup"))


def omop_drug_exposure(spark, location):
    return omop.omop_drug_exposure(*_t(spark, location, "medication_requests", "concept_lookup"))


def omop_measurement(spark, location):
    return omop.omop_measurement(*_t(spark, location, "observations", "concept_lookup"))


def omop_observation(spark, location):
    return omop.omop_observation(*_t(spark, location, "observations", "concept_lookup"))


def omop_death(spark, location):
    return omop.omop_death(*_t(spark, location, "patients"))


# Data quality and vocabulary coverage

def surrogate_key_audit(spark, location):
    return quality.surrogate_key_audit(_tables(spark, location, *FLAT_TABLES))


def clinical_data_quality(spark, location):
    return quality.clinical_data_quality(_tables(spark, location, *FLAT_TABLES))


def concept_coverage(spark, location):
    return quality.concept_coverage(_tables(
        spark, location, "conditions", "procedure_records", "medication_requests", "observations",
        "concept_lookup"))


def icd10_crosswalk_categories(spark, location):
    return quality.icd10_crosswalk_categories(*_t(spark, location, "conditions", "icd10_crosswalk"))


# Population analytics

def patient_demographics(spark, location):
    return population.patient_demographics(*_t(spark, location, "patients"))


def age_distribution(spark, location):
    return population.age_distribution(*_t(spark, location, "patients"))


def visit_type_distribution(spark, location):
    return population.visit_type_distribution(*_t(spark, location, "encounters"))


def monthly_visit_volume(spark, location):
    return population.monthly_visit_volume(*_t(spark, location, "encounters"))


def readmission_rate_30d(spark, location):
    return population.readmission_rate_30d(*_t(spark, location, "encounters"))


def readmission_by_age(spark, location):
    return population.readmission_by_age(*_t(spark, location, "encounters", "patients"))


def condition_prevalence(spark, location):
    return population.condition_prevalence(*_t(spark, location, "conditions", "patients"))


def approx_condition_prevalence(spark, location):
    return population.approx_condition_prevalence(*_t(spark, location, "conditions"))


def top_conditions(spark, location):
    return population.top_conditions(*_t(spark, location, "conditions"))


def comorbidity_pairs(spark, location):
    return population.comorbidity_pairs(*_t(spark, location, "conditions"))


def top_medications(spark, location):
    return population.top_medications(*_t(spark, location, "medication_requests"))


def polypharmacy_distribution(spark, location):
    return population.polypharmacy_distribution(*_t(spark, location, "medication_requests"))


def lab_summary(spark, location):
    return population.lab_summary(*_t(spark, location, "observations"))


def abnormal_labs(spark, location):
    return population.abnormal_labs(*_t(spark, location, "observations"))


def approx_lab_quantiles(spark, location):
    return population.approx_lab_quantiles(*_t(spark, location, "observations"))


def lab_monthly_series(spark, location):
    return population.lab_monthly_series(*_t(spark, location, "observations"))


def lab_trend_forecast(spark, location):
    (obs,) = _t(spark, location, "observations")
    return population.lab_trend_forecast(population.lab_monthly_series(obs))


# Penalty and savings over the whole-population baseline


# Jobs that write their results

def readmission_baseline_job(spark, location):
    return jobs.readmission_baseline_job(spark, location)


def hrrp_savings_job(spark, location):
    return jobs.hrrp_savings_job(spark, location)


def omop_cdm_build(spark, location):
    return jobs.omop_cdm_build(spark, location)


# What-if analysis over reported hospital figures

def _hospital_err(spark, location):
    (mix,) = _t(spark, location, "hospital_condition_mix")
    return whatif.hospital_condition_err(mix)


def hospital_condition_err(spark, location):
    return _hospital_err(spark, location)


def hospital_penalty(spark, location):
    (hosp,) = _t(spark, location, "hospitals")
    return whatif.hospital_penalty(_hospital_err(spark, location), hosp)


def project_savings(spark, location):
    (hosp,) = _t(spark, location, "hospitals")
    return whatif.project_savings(_hospital_err(spark, location), hosp)


def breakeven(spark, location):
    return whatif.breakeven(_hospital_err(spark, location))


def condition_priority(spark, location):
    (hosp,) = _t(spark, location, "hospitals")
    err = _hospital_err(spark, location)
    return whatif.condition_priority(err, whatif.hospital_penalty(err, hosp), hosp)


def peer_group_err(spark, location):
    (hosp,) = _t(spark, location, "hospitals")
    return whatif.peer_group_err(_hospital_err(spark, location), hosp)


def err_threshold_alerts(spark, location):
    return whatif.err_threshold_alerts(*_t(spark, location, "hospital_condition_mix"))


# Interventions on measured index admissions, scored with the fixed stand-in risk

def _scored_index_admissions(spark, location):
    enc, cond = _t(spark, location, "encounters", "conditions")
    flags = readmission.condition_readmission_flags(enc, cond).filter(F.col("hospital_id").isNotNull())
    return flags.withColumn("risk", whatif.stand_in_risk(F.col("los_hours")))


def target_err(spark, location):
    return whatif.target_err(_scored_index_admissions(spark, location))


def patients_to_breakeven(spark, location):
    return whatif.patients_to_breakeven(_scored_index_admissions(spark, location))


def care_worklist(spark, location):
    return whatif.care_worklist(_scored_index_admissions(spark, location))


# The raw FHIR change feed

def fhir_feed_ingest(spark, location):
    return fhir.fhir_feed_ingest(*_t(spark, location, "fhir_resources"))


def fhir_feed_quarantine(spark, location):
    return fhir.fhir_feed_quarantine(*_t(spark, location, "fhir_resources"))


def fhir_flatten_patient(spark, location):
    return fhir.flatten_patient(*_t(spark, location, "fhir_resources"))


def fhir_flatten_encounter(spark, location):
    return fhir.flatten_encounter(*_t(spark, location, "fhir_resources"))


def fhir_flatten_condition(spark, location):
    return fhir.flatten_condition(*_t(spark, location, "fhir_resources"))


def fhir_flatten_procedure(spark, location):
    return fhir.flatten_procedure(*_t(spark, location, "fhir_resources"))


def fhir_flatten_medication_request(spark, location):
    return fhir.flatten_medication_request(*_t(spark, location, "fhir_resources"))


def fhir_flatten_observation(spark, location):
    return fhir.flatten_observation(*_t(spark, location, "fhir_resources"))


def fhir_flatten_diagnostic_report(spark, location):
    return fhir.flatten_diagnostic_report(*_t(spark, location, "fhir_resources"))


def fhir_flatten_immunization(spark, location):
    return fhir.flatten_immunization(*_t(spark, location, "fhir_resources"))


def encounter_upsert_merge(spark, location):
    return fhir.encounter_upsert_merge(*_t(spark, location, "encounters", "fhir_resources"))


# Features and models


def readmission_risk_job(spark, location):
    return jobs.readmission_risk_job(spark, location)


def patient_segmentation_job(spark, location):
    return jobs.patient_segmentation_job(spark, location)


def lab_forecast_job(spark, location):
    return jobs.lab_forecast_job(spark, location)


# Streaming ingest, run to completion over the table as it stands

def fhir_stream_ingest(spark, location):
    from clinlake.sources import sinks
    from clinlake.streaming import feed_stream
    run = sinks.new_run_folder(spark, "fhir_stream")
    query = feed_stream.start_feed_stream(spark, table_path(location, "fhir_resources"),
                                          run + "/out", run + "/checkpoint")
    query.awaitTermination()
    return feed_stream.read_output(spark, run + "/out", "accepted")


def allcause_readmissions_stream(spark, location):
    from clinlake.sources import sinks
    from clinlake.streaming import readmission_stream
    run = sinks.new_run_folder(spark, "readmission_stream")
    query = readmission_stream.start_readmission_stream(spark, table_path(location, "encounters"),
                                                        run + "/out", run + "/checkpoint")
    query.awaitTermination()
    return readmission_stream.read_flags(spark, run + "/out")


def clinical_data_quality_job(spark, location):
    return jobs.clinical_data_quality_job(spark, location)


def fhir_feed_ingest_job(spark, location):
    return jobs.fhir_feed_ingest_job(spark, location)


def encounter_upsert_job(spark, location):
    return jobs.encounter_upsert_job(spark, location)


def omop_concept_ancestry(spark, location):
    cond, concepts, ancestors = _t(spark, location, "conditions", "concept_lookup", "concept_ancestor")
    return omop.omop_concept_ancestry(omop.omop_condition_occurrence(cond, concepts), concepts, ancestors)


def concept_unmapped_codes(spark, location):
    return quality.concept_unmapped_codes(_tables(
        spark, location, "conditions", "procedure_records", "medication_requests", "observations", "concept_lookup"))


def measured_err_alerts(spark, location):
    return whatif.measured_err_alerts(readmission_monthly_by_hospital(spark, location))


def care_targeting_job(spark, location):
    # A fresh score table for these data, whatever an earlier run left in the catalog.
    jobs.readmission_risk_job(spark, location)
    return jobs.care_targeting_job(spark, location)


def omop_immunization_exposure(spark, location):
    feed, concepts = _t(spark, location, "fhir_resources", "concept_lookup")
    deletes = fhir.fhir_feed_ingest(feed).where("resource_type = 'Immunization' AND method = 'DELETE'")
    return omop.omop_immunization_exposure(fhir.flatten_immunization(feed, ("received_at",)), deletes, concepts)


def omop_era_build(spark, location):
    return jobs.omop_era_build(spark, location)


def omop_plausibility_checks(spark, location):
    return omop.omop_plausibility_checks(omop.omop_tables(_tables(spark, location, *FLAT_TABLES, "concept_lookup")))


# Deaths within 30 days of a visit, by type and year of the visit.
MORTALITY_SQL = """
SELECT visit_concept_id, year(visit_start_date) AS visit_year, count(*) AS visits, count(DISTINCT v.person_id) AS persons,
       count_if(death_date BETWEEN visit_start_date AND visit_start_date + INTERVAL 30 DAYS) AS deaths_30d,
       100.0D * count_if(death_date BETWEEN visit_start_date AND visit_start_date + INTERVAL 30 DAYS) / count(*) AS mortality_pct
FROM omop_visit_occurrence v LEFT JOIN omop_death d ON v.person_id = d.person_id
GROUP BY visit_concept_id, year(visit_start_date)
"""


def omop_sql_mortality(spark, location):
    return omop.query_omop(_tables(spark, location, *FLAT_TABLES, "concept_lookup"), MORTALITY_SQL)


def omop_refresh_job(spark, location):
    return jobs.omop_refresh_job(spark, location)


def omop_characterization_job(spark, location):
    return jobs.omop_characterization_job(spark, location)


def omop_cohort_build(spark, location):
    return jobs.omop_cohort_build(spark, location)


def risk_adjusted_err_job(spark, location):
    return jobs.risk_adjusted_err_job(spark, location)


def cohort_survival(spark, location):
    enc, cond, pat = _t(spark, location, "encounters", "conditions", "patients")
    deaths = omop.omop_death(pat)
    return cohorts.cohort_survival(cohorts.omop_cohorts(cond, omop.omop_observation_period(enc), deaths), deaths)


def condition_incidence(spark, location):
    cond, enc = _t(spark, location, "conditions", "encounters")
    return cohorts.condition_incidence(cond, omop.omop_observation_period(enc))


def acute_episode_readmissions(spark, location):
    return episodes.acute_episode_readmissions(*_t(spark, location, "encounters"))


def medication_adherence(spark, location):
    meds, enc = _t(spark, location, "medication_requests", "encounters")
    return treatment.medication_adherence(meds, omop.omop_observation_period(enc))


def discharge_lab_snapshot(spark, location):
    return treatment.discharge_lab_snapshot(*_t(spark, location, "encounters", "observations"))
