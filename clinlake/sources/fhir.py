"""The raw FHIR change feed: validation, quarantine and flattening per resource type.

Validation is row-local, so it needs no shuffle. Bodies are parsed into Spark's VARIANT
type with ``try_parse_json``. That parser stops after the first complete value, so each
body is parsed as ``[`` body ``,`` record id ``]``: only if the body is one JSON value is
the record id the second element, and the last. The parse stands in a generator, so it
runs once however many fields are read from it. Fields are read with
``try_variant_get`` paths; a missing field gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.constants import FHIR_RESOURCE_TYPES
from clinlake.functions import utc_date



def _get(path: str, dtype: str = "string") -> Column:
    return F.expr(f"try_variant_get(_doc, '{path}', '{dtype}')")


def _instant(path: str) -> Column:
    """A FHIR dateTime converted to UTC by its offset."""
    return F.expr(f"try_cast(try_variant_get(_doc, '{path}', 'string') as timestamp)")


def _after(prefix: str, path: str) -> Column:
    ref = _get(path)
    return F.when(ref.startswith(prefix), F.substring(ref, len(prefix) + 1, 1 << 30))


def validate_feed(feed: DataFrame) -> DataFrame:
    """Every feed record with ``reason`` (NULL when accepted), the parsed body
    ``_doc``, the url's type and id, and the trimmed body."""
    # Spark's trim removes spaces only; JSON white space also has tabs and line breaks.
    body = F.regexp_replace(F.col("raw_json"), r"^\s+|\s+$", "")
    url = F.regexp_extract(F.col("request_url"), r"^([A-Za-z]+)/([^/\s]+)$", 0)
    url_type = F.when(url != "", F.regexp_extract("request_url", r"^([A-Za-z]+)/", 1))
    url_id = F.when(url != "", F.regexp_extract("request_url", r"/([^/\s]+)$", 1))
    known_type = F.col("_url_type").isin(*FHIR_RESOURCE_TYPES)
    method = F.col("method")
    wrapped = F.expr("try_parse_json(concat('[', raw_json, ',', record_id, ']'))")
    parsed = (feed
              .withColumn("_url_type", url_type).withColumn("_url_id", url_id)
              .select("*", F.explode(F.array(F.when(known_type & (method == "PUT"), wrapped))).alias("_wrapped"))
              .withColumn("_body", body))
    parsed = parsed.withColumn("_doc", F.expr("try_variant_get(_wrapped, '$[0]', 'variant')"))
    single = F.expr("try_variant_get(_wrapped, '$[1]', 'bigint') <=> record_id"
                    " AND try_variant_get(_wrapped, '$[2]', 'variant') IS NULL")
    parsed = parsed.withColumn("_version", F.expr(
        "try_cast(try_variant_get(_doc, '$.meta.versionId', 'string') AS bigint)"))
    is_object = F.expr("schema_of_variant(_doc)").startswith("OBJECT")
    rtype, rid = _get("$.resourceType"), _get("$.id")
    ver_type = F.expr("schema_of_variant(try_variant_get(_doc, '$.meta.versionId'))")
    ver_text = _get("$.meta.versionId")
    whole = (F.when(ver_type == "STRING", ver_text.rlike(r"^[0-9]+$"))
             .otherwise((ver_type == "BIGINT") | ver_type.rlike(r"^DECIMAL\(\d+,0\)$"))
             & (F.col("_version") >= 0))
    reason = (F.when(F.col("_url_type").isNull(), "bad_request_url")
              .when(~known_type, "unknown_resource_type")
              .when(method == "DELETE", F.lit(None))
              .when(method != "PUT", "unknown_method")
              .when(F.col("raw_json").isNull(), "missing_body")
              .when(F.col("_wrapped").isNull(), "malformed_json")
              .when(~single, "trailing_content")
              .when(~is_object, "not_an_object")
              .when(rtype.isNull() | (rtype != F.col("_url_type"))
                    | (F.lower(rtype) != F.lower(F.trim(F.col("resource_type")))), "type_mismatch")
              .when(rid.isNull() | (rid != F.col("_url_id")), "id_mismatch")
              .when(~F.coalesce(whole, F.lit(False)), "bad_version_id"))
    return parsed.withColumn("reason", reason)


def _validated(feed: DataFrame) -> DataFrame:
    """The feed with validation columns; a frame that already has them is reused."""
    return feed if "reason" in feed.columns else validate_feed(feed)


def fhir_feed_ingest(feed: DataFrame) -> DataFrame:
    """Accepted feed records, one row each (resends included), indexed for flattening."""
    v = _validated(feed).filter(F.col("reason").isNull())
    is_put = F.col("method") == "PUT"
    return v.select(
        "record_id", F.col("_url_type").alias("resource_type"), F.col("_url_id").alias("resource_id"),
        "method",
        F.when(is_put, F.col("_version")).alias("version_id"),
        F.when(is_put, _instant("$.meta.lastUpdated")).alias("last_updated"),
        "received_at")


def fhir_feed_quarantine(feed: DataFrame) -> DataFrame:
    """Rejected feed records with the reason, for review and replay."""
    return (_validated(feed).filter(F.col("reason").isNotNull())
            .select("record_id", "resource_type", "request_url", "reason"))


def _accepted_puts(feed: DataFrame, resource_type: str) -> DataFrame:
    return (_validated(feed)
            .filter(F.col("reason").isNull() & (F.col("method") == "PUT")
                    & (F.col("_url_type") == resource_type)))


def _common() -> list[Column]:
    return [F.col("record_id"), F.col("_url_id").alias("resource_id"),
            F.col("_version").alias("version_id")]


def _first_code(path: str) -> Column:
    return _get(f"{path}.coding[0].code")


def flatten_patient(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    text = _get("$.birthDate")
    full = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return _accepted_puts(feed, "Patient").select(
        *keep, *_common(), _get("$.gender").alias("gender"), text.alias("birth_date_text"),
        F.when(full, F.expr("try_to_date(try_variant_get(_doc, '$.birthDate', 'string'), 'yyyy-MM-dd')"))
        .alias("birth_date"),
        _instant("$.deceasedDateTime").alias("deceased_at"),
        _get("$.address[0].postalCode").alias("postal_code"),
        F.col("_body").alias("raw_json"))


def flatten_encounter(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encounters, with the feed columns named in ``keep`` after the usual ones."""
    return _accepted_puts(feed, "Encounter").select(
        *keep, *_common(), _after("Patient/", "$.subject.reference").alias("patient_id"),
        F.expr("try_cast(" + "substring(try_variant_get(_doc, '$.serviceProvider.reference', 'string'), 14)"
               + " as bigint)").alias("_hid"),
        _get("$.serviceProvider.reference").alias("_sp"),
        _get("$.class.code").alias("class_code"), _get("$.status").alias("status"),
        _instant("$.period.start").alias("period_start"), _instant("$.period.end").alias("period_end"),
        F.col("_body").alias("raw_json"),
    ).select("record_id", "resource_id", "version_id", "patient_id",
             F.when(F.col("_sp").startswith("Organization/"), F.col("_hid")).alias("hospital_id"),
             "class_code", "status", "period_start", "period_end", "raw_json", *keep)


def flatten_condition(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return _accepted_puts(feed, "Condition").select(
        *keep, *_common(), _after("Patient/", "$.subject.reference").alias("patient_id"),
        _get("$.code.coding[0].system").alias("code_system"), _first_code("$.code").alias("code"),
        _instant("$.onsetDateTime").alias("onset"), _instant("$.abatementDateTime").alias("abatement"),
        _first_code("$.clinicalStatus").alias("clinical_status"), F.col("_body").alias("raw_json"))


def flatten_procedure(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return _accepted_puts(feed, "Procedure").select(
        *keep, *_common(), _after("Patient/", "$.subject.reference").alias("patient_id"),
        _first_code("$.code").alias("code"), _get("$.status").alias("status"),
        utc_date(_instant("$.performedDateTime")).alias("performed_date"), F.col("_body").alias("raw_json"))


def flatten_medication_request(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return _accepted_puts(feed, "MedicationRequest").select(
        *keep, *_common(), _after("Patient/", "$.subject.reference").alias("patient_id"),
        _first_code("$.medicationCodeableConcept").alias("medication_code"),
        F.expr("try_to_date(substring(try_variant_get(_doc, '$.authoredOn', 'string'), 1, 10), 'yyyy-MM-dd')")
        .alias("authored_on"),
        _get("$.dispenseRequest.expectedSupplyDuration.value", "int").alias("days_supply"),
        _get("$.status").alias("status"), F.col("_body").alias("raw_json"))


def flatten_observation(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return _accepted_puts(feed, "Observation").select(
        *keep, *_common(), _after("Patient/", "$.subject.reference").alias("patient_id"),
        _first_code("$.code").alias("code"), _get("$.valueQuantity.value", "double").alias("value"),
        _get("$.valueQuantity.unit").alias("unit"), _get("$.valueString").alias("value_text"),
        utc_date(_instant("$.effectiveDateTime")).alias("effective_date"),
        _get("$.status").alias("status"), F.col("_body").alias("raw_json"))


def flatten_diagnostic_report(feed: DataFrame) -> DataFrame:
    refs = F.expr("try_variant_get(_doc, '$.result', 'array<struct<reference:string>>')")
    prefix = "Observation/"
    ids = F.filter(F.transform(F.coalesce(refs, F.array().cast("array<struct<reference:string>>")),
                               lambda r: F.when(r["reference"].startswith(prefix),
                                                F.substring(r["reference"], len(prefix) + 1, 1 << 30))),
                   lambda x: x.isNotNull())
    return _accepted_puts(feed, "DiagnosticReport").select(
        *_common(), _after("Patient/", "$.subject.reference").alias("patient_id"),
        _first_code("$.code").alias("code"), _instant("$.issued").alias("issued"),
        ids.alias("result_ids"), _get("$.status").alias("status"), F.col("_body").alias("raw_json"))


def flatten_immunization(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Immunizations, with the feed columns named in ``keep`` first."""
    return _accepted_puts(feed, "Immunization").select(
        *keep, *_common(), _after("Patient/", "$.patient.reference").alias("patient_id"),
        _first_code("$.vaccineCode").alias("vaccine_code"),
        utc_date(_instant("$.occurrenceDateTime")).alias("occurrence_date"),
        _get("$.status").alias("status"), F.col("_body").alias("raw_json"))


FLATTENERS = {
    "Patient": flatten_patient,
    "Encounter": flatten_encounter,
    "Condition": flatten_condition,
    "Procedure": flatten_procedure,
    "MedicationRequest": flatten_medication_request,
    "Observation": flatten_observation,
    "DiagnosticReport": flatten_diagnostic_report,
    "Immunization": flatten_immunization,
}


MERGED_ENCOUNTER_COLUMNS = ["resource_id", "version_id", "patient_id", "hospital_id", "class_code",
                            "status", "period_start", "period_end"]


def encounter_merge_candidates(encounters: DataFrame, feed: DataFrame) -> DataFrame:
    """Versions competing for each encounter: current flat rows (time = ingested_at)
    and accepted Encounter PUTs of the feed (time = received_at)."""
    from clinlake.functions import current_rows
    flat = current_rows(encounters).select(
        *MERGED_ENCOUNTER_COLUMNS, F.col("ingested_at").alias("_time"),
        F.lit(None).cast("long").alias("_record_id"))
    puts = (flatten_encounter(feed, ("received_at",))
            .select(*MERGED_ENCOUNTER_COLUMNS, F.col("received_at").alias("_time"),
                    F.col("record_id").alias("_record_id")))
    return flat.unionByName(puts)


def merge_encounters(candidates: DataFrame, deletes: DataFrame) -> DataFrame:
    """Latest version wins (then latest time, then largest record id); a DELETE
    received after the winner's time removes the resource. All keyed on
    resource_id, so candidates, deletes and winners share one partitioning."""
    from pyspark.sql import Window
    w = Window.partitionBy("resource_id").orderBy(
        F.desc_nulls_last("version_id"), F.desc_nulls_last("_time"), F.desc_nulls_last("_record_id"))
    winners = candidates.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    last_delete = deletes.groupBy("resource_id").agg(F.max("received_at").alias("_deleted_at"))
    kept = (winners.join(last_delete, "resource_id", "left")
            .filter(F.col("_deleted_at").isNull() | (F.col("_deleted_at") <= F.col("_time"))))
    return kept.select(*MERGED_ENCOUNTER_COLUMNS)


def encounter_upsert_merge(encounters: DataFrame, feed: DataFrame) -> DataFrame:
    """The current encounter table after merging the feed's accepted Encounter changes."""
    accepted = fhir_feed_ingest(feed)
    deletes = accepted.filter((F.col("resource_type") == "Encounter") & (F.col("method") == "DELETE"))
    return merge_encounters(encounter_merge_candidates(encounters, feed), deletes)
