"""FHIR flat tables -> OMOP CDM 5.4 tables.

Each projection reads the current version of every resource, derives ids with
``surrogate_id`` (the same text gives the same id in every table, so foreign
keys need no lookup) and maps codes to concepts with a left join on the
vocabulary table. The vocabulary join carries no broadcast hint: adaptive
execution broadcasts it when its measured size is under the threshold and
keeps a sort-merge join (with skew splitting) when a full vocabulary is large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake import constants as K
from clinlake.functions import class_code, current_rows, midnight_utc, surrogate_id, utc_date


def concept_mapping(df: DataFrame, code_col: str, vocabulary: str, concepts: DataFrame,
                    out_col: str = "concept_id") -> DataFrame:
    """Add ``out_col``: the concept id of the trimmed code in ``vocabulary``, else 0."""
    vocab = (concepts.filter(F.col("vocabulary") == vocabulary)
             .select(F.col("source_code").alias("_code"), F.col("concept_id").alias("_concept")))
    keyed = df.withColumn("_code", F.trim(F.col(code_col)))
    return (keyed.join(vocab, "_code", "left")
            .withColumn(out_col, F.coalesce(F.col("_concept"), F.lit(0)).cast("long"))
            .drop("_code", "_concept"))


def _birth_part(i: int):
    """Part i (year, month, day) of the birth date as sent, NULL where absent."""
    return F.expr(f"try_cast(get(split(birth_date_text, '-'), {i}) as bigint)")


def omop_person(patients: DataFrame) -> DataFrame:
    """Current patients with coded gender and the birth date parts that were sent."""
    gender = F.lower(F.trim(F.col("gender")))
    gender_concept = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in K.GENDER_CONCEPTS.items() for x in kv]), gender),
        F.lit(0))
    return current_rows(patients).select(
        surrogate_id("resource_id").alias("person_id"),
        gender_concept.cast("long").alias("gender_concept_id"),
        _birth_part(0).alias("year_of_birth"),
        _birth_part(1).alias("month_of_birth"),
        _birth_part(2).alias("day_of_birth"),
        midnight_utc("birth_date").alias("birth_datetime"),
        F.lit(0).cast("long").alias("race_concept_id"),
        F.lit(0).cast("long").alias("ethnicity_concept_id"),
        F.col("resource_id").alias("person_source_value"),
        F.col("gender").alias("gender_source_value"))


def omop_observation_period(encounters: DataFrame) -> DataFrame:
    """One period per patient of the current encounters: earliest start to latest end."""
    spans = (current_rows(encounters).groupBy("patient_id")
             .agg(F.min("period_start").alias("_start"), F.max("period_end").alias("_end")))
    pid = surrogate_id("patient_id")
    return spans.select(
        pid.alias("observation_period_id"), pid.alias("person_id"),
        utc_date("_start").alias("observation_period_start_date"),
        utc_date("_end").alias("observation_period_end_date"),
        F.lit(K.OBSERVATION_PERIOD_TYPE).cast("long").alias("period_type_concept_id"))


def visit_concept(col: str = "class_code"):
    mapping = F.create_map(*[F.lit(x) for kv in K.VISIT_CONCEPTS.items() for x in kv])
    return F.coalesce(F.element_at(mapping, class_code(col)), F.lit(0)).cast("long")


def omop_visit_occurrence(encounters: DataFrame) -> DataFrame:
    """Current encounters as visits with a coded visit type and date and time bounds."""
    return current_rows(encounters).select(
        surrogate_id("resource_id").alias("visit_occurrence_id"),
        surrogate_id("patient_id").alias("person_id"),
        visit_concept().alias("visit_concept_id"),
        utc_date("period_start").alias("visit_start_date"),
        F.col("period_start").alias("visit_start_datetime"),
        utc_date("period_end").alias("visit_end_date"),
        F.col("period_end").alias("visit_end_datetime"),
        F.lit(K.VISIT_TYPE).cast("long").alias("visit_type_concept_id"),
        F.col("class_code").alias("visit_source_value"))


def omop_condition_occurrence(conditions: DataFrame, concepts: DataFrame) -> DataFrame:
    """Current conditions with SNOMED concepts and onset and abatement dates."""
    mapped = concept_mapping(current_rows(conditions), "code", "SNOMED", concepts)
    return mapped.select(
        surrogate_id("resource_id").alias("condition_occurrence_id"),
        surrogate_id("patient_id").alias("person_id"),
        F.col("concept_id").alias("condition_concept_id"),
        utc_date("onset").alias("condition_start_date"),
        utc_date("abatement").alias("condition_end_date"),
        F.lit(K.CONDITION_TYPE).cast("long").alias("condition_type_concept_id"),
        F.col("code").alias("condition_source_value"),
        F.col("concept_id").alias("condition_source_concept_id"))


def omop_procedure_occurrence(procedures: DataFrame, concepts: DataFrame) -> DataFrame:
    """Current procedure records with SNOMED concepts, whatever their status."""
    mapped = concept_mapping(current_rows(procedures), "code", "SNOMED", concepts)
    return mapped.select(
        surrogate_id("resource_id").alias("procedure_occurrence_id"),
        surrogate_id("patient_id").alias("person_id"),
        F.col("concept_id").alias("procedure_concept_id"),
        F.col("performed_date").alias("procedure_date"),
        F.lit(K.PROCEDURE_TYPE).cast("long").alias("procedure_type_concept_id"),
        F.col("code").alias("procedure_source_value"))


def omop_drug_exposure(prescriptions: DataFrame, concepts: DataFrame) -> DataFrame:
    """Current prescriptions with RxNorm concepts; the end date adds the days supplied."""
    mapped = concept_mapping(current_rows(prescriptions), "medication_code", "RxNorm", concepts)
    return mapped.select(
        surrogate_id("resource_id").alias("drug_exposure_id"),
        surrogate_id("patient_id").alias("person_id"),
        F.col("concept_id").alias("drug_concept_id"),
        F.col("authored_on").alias("drug_exposure_start_date"),
        F.date_add("authored_on", F.coalesce(F.col("days_supply"), F.lit(0))).alias("drug_exposure_end_date"),
        F.lit(K.DRUG_TYPE).cast("long").alias("drug_type_concept_id"),
        F.col("medication_code").alias("drug_source_value"))


def omop_measurement(observations: DataFrame, concepts: DataFrame) -> DataFrame:
    """Current observations with a numeric value, with LOINC concepts."""
    cur = current_rows(observations).filter(F.col("value").isNotNull())
    mapped = concept_mapping(cur, "code", "LOINC", concepts)
    return mapped.select(
        surrogate_id("resource_id").alias("measurement_id"),
        surrogate_id("patient_id").alias("person_id"),
        F.col("concept_id").alias("measurement_concept_id"),
        F.col("effective_date").alias("measurement_date"),
        F.col("value").alias("value_as_number"),
        F.col("unit").alias("unit_source_value"),
        F.col("code").alias("measurement_source_value"))


def omop_observation(observations: DataFrame, concepts: DataFrame) -> DataFrame:
    """Current observations without a numeric value; with measurements they partition
    the current observations."""
    cur = current_rows(observations).filter(F.col("value").isNull())
    mapped = concept_mapping(cur, "code", "LOINC", concepts)
    return mapped.select(
        surrogate_id("resource_id").alias("observation_id"),
        surrogate_id("patient_id").alias("person_id"),
        F.col("concept_id").alias("observation_concept_id"),
        F.col("effective_date").alias("observation_date"),
        F.lit(K.OBSERVATION_TYPE).cast("long").alias("observation_type_concept_id"),
        F.col("code").alias("observation_source_value"))


def omop_death(patients: DataFrame) -> DataFrame:
    """One row per patient whose current row records a death."""
    return (current_rows(patients).filter(F.col("deceased_at").isNotNull())
            .select(surrogate_id("resource_id").alias("person_id"),
                    utc_date("deceased_at").alias("death_date"),
                    F.col("deceased_at").alias("death_datetime"),
                    F.lit(K.DEATH_TYPE).cast("long").alias("death_type_concept_id"),
                    F.lit(None).cast("string").alias("cause_source_value")))


def omop_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All nine OMOP tables from the flat tables and the concept vocabulary."""
    concepts = tables["concept_lookup"]
    return {
        "omop_person": omop_person(tables["patients"]),
        "omop_observation_period": omop_observation_period(tables["encounters"]),
        "omop_visit_occurrence": omop_visit_occurrence(tables["encounters"]),
        "omop_condition_occurrence": omop_condition_occurrence(tables["conditions"], concepts),
        "omop_procedure_occurrence": omop_procedure_occurrence(tables["procedure_records"], concepts),
        "omop_drug_exposure": omop_drug_exposure(tables["medication_requests"], concepts),
        "omop_measurement": omop_measurement(tables["observations"], concepts),
        "omop_observation": omop_observation(tables["observations"], concepts),
        "omop_death": omop_death(tables["patients"]),
    }


def omop_concept_ancestry(occurrences: DataFrame, concepts: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Condition records and persons per concept, its own and with all narrower concepts.

    ``occurrences`` is the OMOP condition table; unmapped records (concept 0) are left
    out. Records are first counted per concept and person, so the hierarchy join sees one
    row for each pair however many records it has."""
    own = occurrences.where("condition_concept_id <> 0").groupBy(
        F.col("condition_concept_id").alias("leaf"), "person_id").agg(F.count(F.lit(1)).alias("n"))
    above = ancestors.select(F.col("descendant_concept_id").alias("leaf"), F.col("ancestor_concept_id").alias("concept_id")) \
        .where("leaf <> concept_id").distinct()
    itself = own.withColumn("concept_id", F.col("leaf"))
    rolled = itself.unionByName(own.join(above, "leaf")).groupBy("concept_id", "person_id").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("leaf") == F.col("concept_id"), F.col("n"))).alias("direct"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    counts = rolled.groupBy("concept_id").agg(
        total("direct").alias("record_count"), F.count("direct").alias("person_count"),
        total("n").alias("rolled_up_records"), F.count(F.lit(1)).alias("rolled_up_persons"))
    return counts.join(concepts.select("concept_id", "concept_name"), "concept_id", "left").select(
        "concept_id", "concept_name", "record_count", "person_count", "rolled_up_records", "rolled_up_persons")


def omop_immunization_exposure(immunizations: DataFrame, deletes: DataFrame, concepts: DataFrame) -> DataFrame:
    """Immunizations of the feed as OMOP drug exposures with vaccine (CVX) concepts.

    ``immunizations`` are the flattened records with received_at; per resource the largest
    version wins, then the latest received, then the largest record id. ``deletes``
    (resource_id, received_at) remove what was received before them."""
    columns = ["version_id", "received_at", "record_id", "patient_id", "vaccine_code", "occurrence_date"]
    winners = immunizations.groupBy("resource_id").agg(F.max(F.struct(*columns)).alias("x")).select("resource_id", "x.*")
    gone = deletes.groupBy("resource_id").agg(F.max("received_at").alias("deleted_at"))
    kept = winners.join(gone, "resource_id", "left").where("deleted_at IS NULL OR deleted_at <= received_at")
    return concept_mapping(kept, "vaccine_code", "CVX", concepts).select(
        surrogate_id("resource_id").alias("drug_exposure_id"), surrogate_id("patient_id").alias("person_id"),
        F.col("concept_id").alias("drug_concept_id"), F.col("occurrence_date").alias("drug_exposure_start_date"),
        F.col("occurrence_date").alias("drug_exposure_end_date"),
        F.lit(K.DRUG_TYPE).cast("long").alias("drug_type_concept_id"), F.col("vaccine_code").alias("drug_source_value"))


def omop_eras(records: DataFrame, gap_days: int = 30) -> DataFrame:
    """Continuous spans of a concept per person, bridging gaps of up to ``gap_days``.

    ``records`` has person_id, concept_id, start_date and end_date. Unmapped records
    (concept 0) and those without a start are left out; a missing or earlier end counts
    as the start. Equal records are counted first, so copies cost nothing later."""
    spans = records.where("concept_id <> 0 AND start_date IS NOT NULL").groupBy(
        "person_id", "concept_id", "start_date", F.greatest("start_date", "end_date").alias("end_date")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("person_id", "concept_id").orderBy("start_date", "end_date")
    reached = F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.date_diff("start_date", "reached") <= gap_days, 0).otherwise(1)
    eras = spans.withColumn("reached", reached).withColumn("era", F.sum(opens).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return eras.groupBy("person_id", "concept_id", "era").agg(
        F.min("start_date").alias("era_start_date"), F.max("end_date").alias("era_end_date"),
        F.sum("n").alias("occurrence_count")).drop("era")


#: Event table -> columns of its start date and, where it has one, end date.
EVENT_DATES = {
    "omop_visit_occurrence": ("visit_start_date", "visit_end_date"),
    "omop_condition_occurrence": ("condition_start_date", "condition_end_date"),
    "omop_procedure_occurrence": ("procedure_date", None),
    "omop_drug_exposure": ("drug_exposure_start_date", "drug_exposure_end_date"),
    "omop_measurement": ("measurement_date", None),
    "omop_observation": ("observation_date", None),
}


def omop_plausibility_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Implausible records per OMOP event table: unknown persons, ends before starts, and
    starts before birth, after death or outside the person's observation period.

    Events are counted per person and dates before they meet the one row that holds a
    person's birth, death and period. A comparison with a missing date never counts."""
    no_date = F.lit(None).cast("date")
    people = reduce(DataFrame.unionByName, [
        tables["omop_person"].select("person_id", F.lit(1).alias("known"), utc_date("birth_datetime").alias("born"),
                                     *(no_date.alias(c) for c in ("died", "first", "last")), F.lit(None).cast("int").alias("seen")),
        tables["omop_death"].select("person_id", F.lit(None).cast("int").alias("known"), no_date.alias("born"), F.col("death_date").alias("died"),
                                    no_date.alias("first"), no_date.alias("last"), F.lit(None).cast("int").alias("seen")),
        tables["omop_observation_period"].select(
            "person_id", F.lit(None).cast("int").alias("known"), no_date.alias("born"), no_date.alias("died"),
            F.col("observation_period_start_date").alias("first"), F.col("observation_period_end_date").alias("last"), F.lit(1).alias("seen"))])
    people = people.groupBy("person_id").agg(*(F.max(c).alias(c) for c in people.columns[1:]))
    events = reduce(DataFrame.unionByName, [
        tables[name].groupBy(F.lit(name).alias("table_name"), "person_id", F.col(start).alias("start"),
                             (F.col(end) if end else no_date).alias("end")).agg(F.count(F.lit(1)).alias("n"))
        for name, (start, end) in EVENT_DATES.items()])
    count = lambda flag: F.coalesce(F.sum(F.when(flag, F.col("n"))), F.lit(0)).cast("long")
    ended = F.col("table_name").isin([name for name, (_, end) in EVENT_DATES.items() if end])
    outside = F.col("start").isNotNull() & (F.col("seen").isNull() | F.coalesce(F.col("start") < F.col("first"), F.lit(False))
                                            | F.coalesce(F.col("start") > F.col("last"), F.lit(False)))
    return events.join(people, "person_id", "left").groupBy("table_name").agg(
        F.sum("n").cast("long").alias("row_count"), count(F.col("known").isNull()).alias("unknown_person"),
        F.when(F.first(ended), count(F.col("end") < F.col("start"))).alias("end_before_start"),
        count(F.col("start") < F.col("born")).alias("before_birth"), count(F.col("start") > F.col("died")).alias("after_death"),
        count(outside).alias("outside_observation"))


def query_omop(tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Answer a SQL text that names OMOP tables, straight from the flat tables.

    All nine can be named as if they were written; Spark computes only what the text needs.
    The names stand for these tables while the text is analysed and are free again after."""
    spark, made = tables["patients"].sparkSession, []
    try:
        for name, table in omop_tables(tables).items():
            table.createTempView(name)
            made.append(name)
        return spark.sql(sql)
    finally:
        for name in made:
            spark.catalog.dropTempView(name)


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Compare two versions of a table with a unique ``key``: rows now, added, removed and
    changed. A value that appears or vanishes is a change."""
    side = lambda table, name: table.select(F.col(key).alias("key"), F.struct(*[c for c in before.columns if c != key]).alias(name))
    both = side(before, "old").join(side(after, "new"), "key", "full")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(F.count_if(new).alias("row_count"), F.count_if(new & ~old).alias("added"), F.count_if(old & ~new).alias("removed"),
                    F.count_if(old & new & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"))
