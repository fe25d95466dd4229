"""OMOP tables brought up to date from a feed, and what hospitals are measured against.

The feed's resources are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clinlake.operators import omop
from clinlake.plans import jobs
from clinlake.plans import queries as Q
from clinlake.sources import changes
from clinlake.sources.tables import FLAT_TABLES, SCHEMAS, read_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_latest_version_wins_and_later_deletes_remove(spark):
    flat = spark.createDataFrame([(i, v, "p", None, "c", code, "text", at(0), None, "active", at(hour)) for i, v, code, hour in [
        ("kept", 1, "old", 0), ("kept", 2, "flat", 5), ("updated", 2, "flat", 0), ("same version", 2, "flat", 5), ("deleted", 1, "flat", 5),
        ("deleted before", 1, "flat", 5)]], SCHEMAS["conditions"])

    def put(record, id, version, code, hour, kind="Condition"):
        body = {"resourceType": kind, "id": id, "meta": {"versionId": str(version)}, "subject": {"reference": "Patient/p"}, "code": {"coding": [{"code": code}]}}
        return (record, 1, kind, "PUT", f"{kind}/{id}", json.dumps(body), at(hour))

    feed = spark.createDataFrame([
        put(1, "kept", 1, "older", 9), put(2, "updated", 3, "new", 1), put(3, "updated", 3, "resent", 1), put(4, "same version", 2, "feed", 4),
        put(5, "new", 1, "new", 1), put(6, "new", 9, "other type", 1, "Procedure"), put(7, "gone", 1, "new", 1),
        (8, 1, "Condition", "DELETE", "Condition/deleted", None, at(6)), (9, 1, "Condition", "DELETE", "Condition/deleted before", None, at(4)),
        (10, 1, "Condition", "DELETE", "Condition/gone", None, at(2)), (11, 1, "Procedure", "DELETE", "Procedure/kept", None, at(99)),
        (12, 1, "Condition", "PUT", "Condition/updated", "{broken", at(99))], SCHEMAS["fhir_resources"])
    merged = changes.apply_feed(flat, feed, "Condition")
    expected = {"kept": "flat", "updated": "resent", "same version": "flat", "new": "new", "deleted before": "flat"}
    assert {r.resource_id: r.code for r in merged.collect()} == expected
    again = changes.apply_feed(merged.withColumn("ingested_at", F.lit(at(1))), feed.where("method = 'PUT'"), "Condition")
    assert again.where("resource_id <> 'gone'").count() == len(expected)


def test_changes_of_a_table(spark):
    table = lambda rows: spark.createDataFrame(rows, "id long, a string, b double")
    before = table([(1, "x", None), (2, "x", 1.0), (3, None, 1.0), (4, "gone", 1.0)])
    after = table([(1, "x", None), (2, "y", 1.0), (3, "x", 1.0), (5, "new", None), (6, "new", None)])
    assert tuple(omop.table_changes(before, after, "id").first()) == (5, 2, 1, 2)


def test_refresh_is_repeatable_and_matches_the_encounter_merge(spark, odd):
    first = {r.table_name: r for r in jobs.omop_refresh_job(spark, odd, prefix="r_").collect()}
    assert {r.table_name: r for r in jobs.omop_refresh_job(spark, odd, prefix="r_").collect()} == first
    assert set(first) == set(jobs.OMOP_TABLES) and first["omop_visit_occurrence"].row_count == Q.encounter_upsert_merge(spark, odd).count()
    for name in ("omop_person", "omop_condition_occurrence"):
        old, r = getattr(Q, name)(spark, odd).count(), first[name]
        assert r.row_count == old + r.added - r.removed == spark.table(f"r_{name}").count() and r.added > 0


def test_analysts_can_name_all_omop_tables(spark, odd):
    tables = {name: read_table(spark, odd, name) for name in (*FLAT_TABLES, "concept_lookup")}
    counts = " UNION ALL ".join(f"SELECT '{name}' AS name, count(*) AS n FROM {name}" for name in jobs.OMOP_TABLES)
    found = omop.query_omop(tables, counts)
    assert {r.name: r.n for r in found.collect()} == {name: getattr(Q, name)(spark, odd).count() for name in jobs.OMOP_TABLES}
    assert not [t for t in spark.catalog.listTables() if t.isTemporary and t.name.startswith("omop_")]
    with pytest.raises(Exception, match="no_such_table"):
        omop.query_omop(tables, "SELECT * FROM no_such_table")
    assert not [t for t in spark.catalog.listTables() if t.isTemporary and t.name.startswith("omop_")]
