"""Cohorts of newly diagnosed patients, their survival, and the incidence of conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.constants import CATEGORIES
from clinlake.functions import current_rows, surrogate_id, utc_date
from clinlake.operators.readmission import hrrp_conditions

DAYS_PER_YEAR = 365.25


def omop_cohorts(conditions: DataFrame, periods: DataFrame, deaths: DataFrame, observed_days: int = 365) -> DataFrame:
    """Who has a first diagnosis in a readmission category after a year of observation.

    ``periods`` and ``deaths`` are the OMOP observation periods and deaths. Cohorts are
    numbered from 1 in the order of the categories. A member stays until death or, alive,
    until the end of the observation. Only the first diagnosis of a category counts: if it
    comes too early or after the end, a later one doesn't make the person a member."""
    first = hrrp_conditions(conditions).groupBy("patient_id", "hrrp_category").agg(F.min("onset_day").alias("onset"))
    number = F.array_position(F.array(*map(F.lit, CATEGORIES)), F.col("hrrp_category"))
    entries = first.select(number.cast("long").alias("cohort_definition_id"), surrogate_id("patient_id").alias("person_id"),
                           utc_date("onset").alias("cohort_start_date"))
    leaves = periods.join(deaths.select("person_id", "death_date"), "person_id", "left").select(
        "person_id", "observation_period_start_date", F.coalesce("death_date", "observation_period_end_date").alias("cohort_end_date"))
    known = F.date_diff("cohort_start_date", "observation_period_start_date") >= observed_days
    return entries.join(leaves, "person_id").where(known & (F.col("cohort_start_date") <= F.col("cohort_end_date"))).select(
        "cohort_definition_id", F.col("person_id").alias("subject_id"), "cohort_start_date", "cohort_end_date")


def cohort_survival(cohorts: DataFrame, deaths: DataFrame) -> DataFrame:
    """Kaplan-Meier survival per cohort, with a row for each day on which someone leaves.

    ``cohorts`` is what ``omop_cohorts`` gives. Members without a row in ``deaths`` leave
    alive on their last day and are at risk until then. They are counted per day first, so
    the windows see one row for each day and not for each member."""
    dead = deaths.select(F.col("person_id").alias("subject_id"), F.lit(1).alias("died"))
    days = cohorts.join(dead, "subject_id", "left").groupBy(
        "cohort_definition_id", F.date_diff("cohort_end_date", "cohort_start_date").alias("day")).agg(
            F.count("died").alias("deaths"), F.count_if(F.col("died").isNull()).alias("left_alive"))
    onwards = Window.partitionBy("cohort_definition_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    until = Window.partitionBy("cohort_definition_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = days.withColumn("at_risk", F.sum(F.col("deaths") + F.col("left_alive")).over(onwards))
    return at_risk.select("cohort_definition_id", "day", "at_risk", "deaths", "left_alive",
                          F.product(1 - F.col("deaths") / F.col("at_risk")).over(until).alias("survival"))


def _days_by_year(spans: DataFrame, *keys: str) -> DataFrame:
    """Days from ``first`` to ``last``, both included, summed by ``keys`` and calendar year."""
    years = spans.where("first <= last").withColumn("year", F.explode(F.sequence(F.year("first"), F.year("last"))))
    start = F.greatest("first", F.make_date("year", F.lit(1), F.lit(1)))
    end = F.least("last", F.make_date("year", F.lit(12), F.lit(31)))
    return years.groupBy(*keys, "year").agg(F.sum(F.date_diff(end, start) + 1).alias("days"))


def condition_incidence(conditions: DataFrame, periods: DataFrame) -> DataFrame:
    """New cases per 1,000 person-years at risk, for each condition code and calendar year.

    ``periods`` is the OMOP observation period. A patient is at risk of a code until its
    first onset, so the days at risk are all observed days less those after the onset in
    the patients who have the code. This needs no row for patients without it."""
    observed = periods.select("person_id", F.col("observation_period_start_date").alias("first"), F.col("observation_period_end_date").alias("last")) \
        .where("first <= last")
    onsets = current_rows(conditions).where("code IS NOT NULL AND onset IS NOT NULL").groupBy("patient_id", F.trim("code").alias("code")) \
        .agg(F.min("onset").alias("onset")).select(surrogate_id("patient_id").alias("person_id"), "code", utc_date("onset").alias("onset"))
    ill = onsets.join(observed, "person_id")
    cases = ill.where("onset BETWEEN first AND last").groupBy("code", F.year("onset").alias("year")).agg(F.count(F.lit(1)).alias("new_cases"))
    after = _days_by_year(ill.withColumn("first", F.greatest("first", F.date_add("onset", 1))), "code").withColumnRenamed("days", "after")
    at_risk = cases.join(after, ["code", "year"], "left").join(_days_by_year(observed), "year") \
        .withColumn("person_years", (F.col("days") - F.coalesce("after", F.lit(0))) / DAYS_PER_YEAR)
    return at_risk.select("code", "year", "new_cases", "person_years", (1000 * F.col("new_cases") / F.col("person_years")).alias("incidence_per_1000"))
