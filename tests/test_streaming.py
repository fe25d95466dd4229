"""Streaming jobs equal the batch operators, also across a stop and restart."""

import os

import pyarrow.parquet as pq

from clinlake.operators import readmission
from clinlake.sources import fhir
from clinlake.sources.tables import read_table
from clinlake.streaming import feed_stream, readmission_stream


def _split(src: str, folder: str, parts: int) -> None:
    table = pq.read_table(src)
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))


def test_feed_stream_restart_neither_loses_nor_repeats(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    _split(f"{odd}/fhir_resources.parquet", src, 3)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    # First run consumes one file and stops; the restart picks up the rest.
    q = feed_stream.start_feed_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    q.processAllAvailable() if q.isActive else None
    q.stop()
    feed_stream.start_feed_stream(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    feed = read_table(spark, odd, "fhir_resources")
    got = sorted(feed_stream.read_output(spark, out, "accepted").collect())
    assert got == sorted(fhir.fhir_feed_ingest(feed).collect())
    quarantined = sorted(feed_stream.read_output(spark, out, "quarantine").collect())
    assert quarantined == sorted(fhir.fhir_feed_quarantine(feed).collect())
    enc = feed_stream.read_output(spark, out, "Encounter")
    assert sorted(enc.collect()) == sorted(fhir.flatten_encounter(feed).collect())


def test_readmission_stream_matches_batch(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "enc")
    _split(f"{odd}/encounters.parquet", src, 4)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    readmission_stream.start_readmission_stream(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sorted(readmission_stream.read_flags(spark, out).collect())
    want = sorted(readmission.allcause_readmission_flags(read_table(spark, odd, "encounters")).collect())
    assert got == want


def test_encounter_merge_job_equals_batch_merge_and_is_idempotent(spark, odd, scratch_dir):
    from clinlake.plans import jobs
    from clinlake.streaming import encounter_merge
    got = sorted(jobs.encounter_upsert_job(spark, odd, scratch_dir).collect())
    enc, feed = read_table(spark, odd, "encounters"), read_table(spark, odd, "fhir_resources")
    assert got == sorted(fhir.encounter_upsert_merge(enc, feed).collect())
    table, _ = encounter_merge.merge_location(spark, scratch_dir)
    encounter_merge.merge_batch(feed, table)
    assert sorted(encounter_merge.read_merged(spark, table).collect()) == got


def test_a_visit_that_changes_patient_leaves_the_old_one(spark, scratch_dir):
    import datetime as dt

    from clinlake.operators import readmission
    from clinlake.sources.tables import SCHEMAS
    at = lambda day: dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
    row = lambda **kw: {"status": "finished", "class_code": "IMP", "source_system": "made up", "ingested_at": at(1), "hospital_id": 1, **kw}
    batches = [
        [row(resource_id="a", version_id=1, patient_id="p1", period_start=at(1), period_end=at(2)),
         row(resource_id="b", version_id=1, patient_id="p1", period_start=at(9), period_end=at(10))],
        [row(resource_id="b", version_id=2, patient_id="p2", period_start=at(9), period_end=at(10))],
        [row(resource_id="c", version_id=1, patient_id="p1", period_start=at(20), period_end=at(21))]]
    src = os.path.join(scratch_dir, "moved")
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS["encounters"]).coalesce(1).write.mode("append").parquet(src)
        readmission_stream.start_readmission_stream(
            spark, src, os.path.join(scratch_dir, "flags"), os.path.join(scratch_dir, "checkpoint")).awaitTermination()
        want = readmission.allcause_readmission_flags(spark.read.schema(SCHEMAS["encounters"]).parquet(src))
        assert sorted(readmission_stream.read_flags(spark, os.path.join(scratch_dir, "flags")).collect()) == sorted(want.collect())
