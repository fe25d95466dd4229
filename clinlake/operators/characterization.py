"""Counts over all OMOP tables in one results table, as research data browsers read them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.operators.omop import EVENT_DATES

#: Number of the first analysis of each event table, and its concept column. The next ones
#: follow from it: records (+1), persons by month (+2), by year, gender and age decile (+4).
EVENT_ANALYSES = {
    "omop_visit_occurrence": (200, "visit_concept_id"),
    "omop_condition_occurrence": (400, "condition_concept_id"),
    "omop_procedure_occurrence": (600, "procedure_concept_id"),
    "omop_drug_exposure": (700, "drug_concept_id"),
    "omop_observation": (800, "observation_concept_id"),
    "omop_measurement": (1800, "measurement_concept_id"),
}
PERSONS, BY_GENDER, BY_BIRTH_YEAR, BY_OBSERVED_MONTH, DEATHS_BY_MONTH = 1, 2, 3, 117, 502
STRATA = ["stratum_1", "stratum_2", "stratum_3", "stratum_4"]


def _month(date):
    return F.date_format(date, "yyyyMM")


def _stratified(rows: DataFrame, analysis: int, *strata) -> DataFrame:
    """Count ``rows`` by the given columns; rows where one is missing don't count."""
    named = [s.cast("string").alias(name) for s, name in zip(strata, STRATA)]
    counted = rows.select(*named).dropna().groupBy(*STRATA[:len(named)]).agg(F.count(F.lit(1)).alias("count_value"))
    return counted.where("count_value > 0").select(
        F.lit(analysis).alias("analysis_id"), *[F.col(s) if s in counted.columns else F.lit(None).cast("string").alias(s) for s in STRATA], "count_value")


def omop_characterization(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of persons and records by concept, month, gender and age over the OMOP tables.

    Returns analysis_id, four strata as text (null where unused) and count_value. Events are
    first counted per person, concept and month, so later steps don't see single records.
    Events of unknown persons count everywhere but by gender and age."""
    people, periods, deaths = (tables[f"omop_{name}"] for name in ("person", "observation_period", "death"))
    months = periods.where("observation_period_start_date <= observation_period_end_date").withColumn("month", F.explode(F.sequence(
        F.trunc("observation_period_start_date", "month"), F.trunc("observation_period_end_date", "month"), F.expr("INTERVAL 1 MONTH"))))
    simple = [
        _stratified(people, PERSONS), _stratified(people, BY_GENDER, F.col("gender_concept_id")),
        _stratified(people, BY_BIRTH_YEAR, F.col("year_of_birth")), _stratified(months, BY_OBSERVED_MONTH, _month("month")),
        _stratified(deaths, DEATHS_BY_MONTH, _month("death_date"))]

    events = reduce(DataFrame.unionByName, [
        tables[name].groupBy(F.lit(base).alias("base"), F.col(concept).cast("string").alias("concept"), "person_id",
                             F.trunc(EVENT_DATES[name][0], "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
        for name, (base, concept) in EVENT_ANALYSES.items()])
    known = people.select("person_id", F.col("gender_concept_id").cast("string").alias("gender"), "year_of_birth")
    decile = F.floor((F.year("month") - F.col("year_of_birth")) / 10).cast("string")
    none = F.lit(None).cast("string")
    analysis = lambda offset, *strata: F.struct((F.col("base") + offset).alias("analysis_id"), *[
        s.alias(name) for s, name in zip([F.col("concept"), *strata, none, none, none], STRATA)])
    rows = events.join(known, "person_id", "left").select("person_id", "n", F.explode(F.array_compact(F.array(
        analysis(0), F.when(F.col("month").isNotNull(), analysis(2, _month("month"))),
        F.when(F.col("gender").isNotNull() & decile.isNotNull(), analysis(4, F.year("month").cast("string"), F.col("gender"), decile))))).alias("s"))
    persons = rows.groupBy("s", "person_id").agg(F.sum("n").alias("n")).groupBy("s").agg(F.count(F.lit(1)).alias("persons"), F.sum("n").alias("n"))
    counts = F.array_compact(F.array(F.struct(F.lit(0).alias("more"), F.col("persons").alias("count_value")), F.when(
        F.col("s.analysis_id").isin([base for base, _ in EVENT_ANALYSES.values()]), F.struct(F.lit(1).alias("more"), F.col("n").alias("count_value")))))
    found = persons.select("s.*", F.inline(counts)).select((F.col("analysis_id") + F.col("more")).alias("analysis_id"), *STRATA, "count_value")
    return reduce(DataFrame.unionByName, [found, *simple])
