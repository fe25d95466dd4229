"""Population questions over the current clinical records.

Every operator is a grouped aggregate with map-side partial aggregation; top-k
reports end in ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a single small merge. Orderings always end in a unique key so
results are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.constants import VISIT_TYPE_LABELS
from clinlake.functions import (
    birth_year, class_code, current_rows, neighbor_across_buckets, round_half_away, time_bucket, utc_date,
)
from clinlake.operators.omop import visit_concept

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _age(as_of: dt.date) -> Column:
    return (F.lit(as_of.year) - birth_year()).cast("long")


def patient_demographics(patients: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per gender (trimmed, lower-cased): patients and mean, minimum and maximum age."""
    cur = current_rows(patients).select(F.lower(F.trim(F.col("gender"))).alias("gender"),
                                        _age(as_of).alias("age"))
    return cur.groupBy("gender").agg(
        F.count(F.lit(1)).cast("long").alias("patient_count"),
        round_half_away(F.avg("age"), 1).alias("avg_age"),
        F.min("age").cast("long").alias("min_age"),
        F.max("age").cast("long").alias("max_age"))


def age_band(age: Column) -> Column:
    """Bands <18, 18-39, 40-64 and 65+; an unknown age falls in the oldest band."""
    return (F.when(age < 18, "<18").when(age < 40, "18-39").when(age < 65, "40-64")
            .otherwise("65+"))


def age_distribution(patients: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current patients per age band."""
    return (current_rows(patients).select(age_band(_age(as_of)).alias("age_group"))
            .groupBy("age_group").agg(F.count(F.lit(1)).cast("long").alias("patient_count")))


def visit_type_distribution(encounters: DataFrame) -> DataFrame:
    """Per visit concept: label, visits, distinct patients, mean stay in calendar days."""
    labels = F.create_map(*[F.lit(x) for kv in VISIT_TYPE_LABELS.items() for x in kv])
    cur = current_rows(encounters).select(
        visit_concept().alias("visit_concept_id"), "patient_id",
        F.datediff(utc_date("period_end"), utc_date("period_start")).alias("_days"))
    return cur.groupBy("visit_concept_id").agg(
        F.count(F.lit(1)).cast("long").alias("visit_count"),
        F.countDistinct("patient_id").cast("long").alias("patient_count"),
        round_half_away(F.avg("_days"), 1).alias("avg_los_days"),
    ).select("visit_concept_id",
             F.coalesce(F.element_at(labels, F.col("visit_concept_id")), F.lit("Other")).alias("visit_type"),
             "visit_count", "patient_count", "avg_los_days")


def monthly_visit_volume(encounters: DataFrame) -> DataFrame:
    """Per UTC start month ('yyyy-MM'): total, inpatient and emergency visits."""
    cur = current_rows(encounters).filter(F.col("period_start").isNotNull()).select(
        F.date_format(utc_date("period_start"), "yyyy-MM").alias("month"),
        class_code().alias("_class"))
    return cur.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("total_visits"),
        F.count_if(F.col("_class") == "IMP").cast("long").alias("inpatient_visits"),
        F.count_if(F.col("_class") == "EMER").cast("long").alias("emergency_visits"))


def inpatient_next_admissions(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Current inpatient stays with ``_readmit``: the patient's next inpatient stay
    (by start, then id) starts within ``days`` calendar days of this discharge date.
    No washout; negative gaps count; open stays stay in the denominator."""
    stays = (current_rows(encounters)
             .filter((class_code() == "IMP") & F.col("period_start").isNotNull())
             .select("resource_id", "patient_id", "period_start", "period_end"))
    # The next stay is found per (patient, 30-day start bucket), the last stay of a
    # bucket taking the first stay of the nearest later bucket.
    stays = (stays.withColumn("_start_date", utc_date("period_start"))
             .withColumn("_sb", time_bucket("period_start", 30)))
    with_next = neighbor_across_buckets(stays, ["patient_id"], "_sb", ["period_start", "resource_id"],
                                        "_start_date", "_next", "lead")
    gap = F.datediff(F.col("_next"), utc_date("period_end"))
    return with_next.withColumn("_readmit", F.coalesce(gap <= days, F.lit(False)))


def _readmit_summary(df: DataFrame, keys: list[str], n_name: str, pct_name: str) -> DataFrame:
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias(n_name),
                                F.count_if("_readmit").cast("long").alias("_r"))
    pct = round_half_away(F.try_divide(F.col("_r") * 100.0, F.col(n_name).cast("double")), 1)
    return agg.select(*keys, n_name, *([] if keys else [F.col("_r").alias("readmissions_30d")]),
                      pct.alias(pct_name))


def readmission_rate_30d(encounters: DataFrame) -> DataFrame:
    """The simple inpatient measure: discharges, readmissions and percent (1 dp)."""
    return _readmit_summary(inpatient_next_admissions(encounters), [],
                            "total_discharges", "readmission_rate_pct")


def age_band_50(age: Column) -> Column:
    """Bands <50, 50-64, 65-79 and 80+; an unknown age falls in the oldest band."""
    return (F.when(age < 50, "<50").when(age < 65, "50-64").when(age < 80, "65-79")
            .otherwise("80+"))


def readmission_by_age(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """The simple inpatient measure by age at the visit, for stays of known patients."""
    stays = inpatient_next_admissions(encounters)
    people = current_rows(patients).select(F.col("resource_id").alias("patient_id"),
                                           birth_year().alias("_birth_year"))
    aged = stays.join(people, "patient_id").withColumn(
        "age_group", age_band_50(F.year(utc_date("period_start")) - F.col("_birth_year")))
    return _readmit_summary(aged, ["age_group"], "discharges", "readmit_rate_pct")


def _current_codes(df: DataFrame, col: str) -> DataFrame:
    return (current_rows(df).select("patient_id", F.trim(F.col(col)).alias("code"))
            .filter(F.col("code").isNotNull()))


def condition_prevalence(conditions: DataFrame, patients: DataFrame, k: int = 20) -> DataFrame:
    """Top k codes by distinct patients, with occurrences and percent of all persons."""
    per_code = _current_codes(conditions, "code").groupBy("code").agg(
        F.count(F.lit(1)).cast("long").alias("occurrences"),
        F.countDistinct("patient_id").cast("long").alias("patients"))
    # A scalar subquery: evaluated once and inlined, no join.
    population = current_rows(patients).agg(F.countDistinct("resource_id")).scalar()
    pct = round_half_away(F.try_divide(F.col("patients") * 100.0, population.cast("double")), 1)
    return (per_code
            .select("code", "occurrences", "patients", pct.alias("pct_of_population"))
            .orderBy(F.desc("patients"), F.desc("occurrences"), F.asc("code")).limit(k))


def approx_condition_prevalence(conditions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Every code with exact occurrences and a HyperLogLog++ estimate of distinct
    patients (relative standard deviation ``rsd``); one fixed-size sketch per code."""
    return _current_codes(conditions, "code").groupBy("code").agg(
        F.count(F.lit(1)).cast("long").alias("occurrences"),
        F.approx_count_distinct("patient_id", rsd).cast("long").alias("approx_patients"))


def top_conditions(conditions: DataFrame, k: int = 20) -> DataFrame:
    """Top k codes by occurrences, with distinct patients."""
    return (_current_codes(conditions, "code").groupBy("code").agg(
        F.count(F.lit(1)).cast("long").alias("occurrences"),
        F.countDistinct("patient_id").cast("long").alias("patients"))
        .orderBy(F.desc("occurrences"), F.asc("code")).limit(k))


def comorbidity_pairs(conditions: DataFrame, min_patients: int = 10, k: int = 20) -> DataFrame:
    """Code pairs (a < b) held by more than ``min_patients`` patients; top k.

    A pair can only pass if each of its codes passes on its own, so rare codes are
    removed (semi-join) before the self-join on patient, which keeps the pair
    expansion to codes that can still matter.
    """
    held = _current_codes(conditions, "code").distinct()
    frequent = (held.groupBy("code").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > min_patients).select("code"))
    held = held.join(frequent, "code", "left_semi")
    a = held.select("patient_id", F.col("code").alias("code_a"))
    b = held.select("patient_id", F.col("code").alias("code_b"))
    pairs = a.join(b, "patient_id").filter(F.col("code_a") < F.col("code_b"))
    return (pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).cast("long").alias("shared_patients"))
            .filter(F.col("shared_patients") > min_patients)
            .orderBy(F.desc("shared_patients"), F.asc("code_a"), F.asc("code_b")).limit(k))


def top_medications(prescriptions: DataFrame, k: int = 20) -> DataFrame:
    """Top k medication codes by prescriptions, with distinct patients."""
    return (_current_codes(prescriptions, "medication_code").groupBy("code").agg(
        F.count(F.lit(1)).cast("long").alias("prescriptions"),
        F.countDistinct("patient_id").cast("long").alias("patients"))
        .orderBy(F.desc("prescriptions"), F.asc("code")).limit(k)
        .withColumnRenamed("code", "medication_code"))


def polypharmacy_distribution(prescriptions: DataFrame) -> DataFrame:
    """Histogram of distinct medication codes per patient."""
    per_patient = (_current_codes(prescriptions, "medication_code").groupBy("patient_id")
                   .agg(F.countDistinct("code").cast("long").alias("num_medications")))
    return per_patient.groupBy("num_medications").agg(F.count(F.lit(1)).cast("long").alias("patients"))


def _numeric_observations(observations: DataFrame) -> DataFrame:
    return current_rows(observations).filter(F.col("value").isNotNull())


def lab_summary(observations: DataFrame, k: int = 20) -> DataFrame:
    """Per (code, unit) as stored: count, mean and sample deviation (2 dp); top k by count."""
    return (_numeric_observations(observations).groupBy("code", "unit").agg(
        F.count(F.lit(1)).cast("long").alias("value_count"),
        round_half_away(F.avg("value"), 2).alias("mean_value"),
        round_half_away(F.stddev_samp("value"), 2).alias("stddev_value"))
        .orderBy(F.desc("value_count"), F.asc_nulls_last("code"), F.asc_nulls_last("unit")).limit(k))


def abnormal_labs(observations: DataFrame, z: float = 2.0, min_count: int = 100,
                  k: int = 50) -> DataFrame:
    """Values more than ``z`` sample deviations from their code's mean, for codes
    with more than ``min_count`` values; top k by absolute z-score.

    The per-code statistics are one row per code; the join back to the values
    is left to adaptive execution, which broadcasts it when it is small.
    """
    vals = _numeric_observations(observations).filter(F.col("code").isNotNull())
    stats = (vals.groupBy("code").agg(F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_mean"),
                                      F.stddev_samp("value").alias("_sd"))
             .filter((F.col("_n") > min_count) & (F.col("_sd") > 0)))
    scored = (vals.join(stats, "code")
              .withColumn("_z", (F.col("value") - F.col("_mean")) / F.col("_sd"))
              .filter(F.abs(F.col("value") - F.col("_mean")) > z * F.col("_sd")))
    return (scored.orderBy(F.desc(F.abs("_z")), F.asc("resource_id")).limit(k)
            .select(F.col("resource_id").alias("observation_id"), "patient_id", "code", "value", "unit",
                    round_half_away("_mean", 2).alias("code_mean"),
                    round_half_away("_sd", 2).alias("code_sd"),
                    round_half_away("_z", 2).alias("z_score")))


def approx_lab_quantiles(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (code, unit) as stored: exact count and approximate 5th, 50th and 95th
    percentiles (rank error about value_count / accuracy), from mergeable sketches."""
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (_numeric_observations(observations).groupBy("code", "unit")
            .agg(F.count(F.lit(1)).cast("long").alias("value_count"), q.alias("_q"))
            .select("code", "unit", "value_count", F.col("_q")[0].alias("p05"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))


def lab_monthly_series(observations: DataFrame, top: int = 10) -> DataFrame:
    """Monthly population mean value of the ``top`` most frequent lab codes."""
    vals = (_numeric_observations(observations)
            .filter(F.col("code").isNotNull() & F.col("effective_date").isNotNull())
            .select(F.trim(F.col("code")).alias("code"), "value", "effective_date"))
    leaders = (vals.groupBy("code").agg(F.count(F.lit(1)).alias("_n"))
               .orderBy(F.desc("_n"), F.asc("code")).limit(top).select("code"))
    chosen = vals.join(F.broadcast(leaders), "code", "left_semi")
    return (chosen.groupBy("code", F.trunc("effective_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("value_count"),
                 F.avg("value").alias("mean_value")))


def lab_trend_forecast(series: DataFrame, horizon: int = 12,
                       origin: dt.date = dt.date(2019, 1, 1)) -> DataFrame:
    """Forecast each series ``horizon`` months past its last month as a least-squares
    linear trend in months since ``origin`` plus the mean residual of the calendar
    month. All per-series work is grouped aggregation; no series is collected."""
    s = (series.filter(F.col("month") >= F.lit(origin))
         .withColumn("_t", F.months_between("month", F.lit(origin)).cast("int"))
         .withColumn("_y", F.col("mean_value")))
    fit = s.groupBy("code").agg(
        F.regr_slope("_y", "_t").alias("_b"), F.regr_intercept("_y", "_t").alias("_a"),
        F.avg("_y").alias("_mean"), F.max("_t").alias("_t_last"), F.max("month").alias("_last"),
        F.count(F.lit(1)).alias("_n"))
    fit = fit.select("code", "_t_last", "_last",
                     F.when(F.col("_n") > 1, F.col("_b")).otherwise(F.lit(0.0)).alias("_b"),
                     F.when(F.col("_n") > 1, F.col("_a")).otherwise(F.col("_mean")).alias("_a"))
    resid = (s.join(fit, "code")
             .withColumn("_r", F.col("_y") - (F.col("_a") + F.col("_b") * F.col("_t")))
             .groupBy("code", F.month("month").alias("_k")).agg(F.avg("_r").alias("_s")))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    ahead = ahead.withColumn("forecast_month", F.add_months("_last", F.col("_h"))) \
        .withColumn("_k", F.month("forecast_month"))
    return (ahead.join(resid, ["code", "_k"], "left")
            .select("code", "forecast_month",
                    (F.col("_a") + F.col("_b") * (F.col("_t_last") + F.col("_h"))
                     + F.coalesce(F.col("_s"), F.lit(0.0))).alias("forecast_value")))
