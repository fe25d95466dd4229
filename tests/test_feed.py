"""Feed validation and flattening against a plain-Python reading of the rules."""

import datetime as dt

import pyarrow.parquet as pq

from clinlake.sources import fhir
from clinlake.sources.tables import SCHEMAS, read_table
from tests.feed_reference import classify, utc


def _records(odd):
    return pq.read_table(f"{odd}/fhir_resources.parquet").to_pylist()


def test_ingest_and_quarantine_partition_the_feed(spark, odd):
    feed = read_table(spark, odd, "fhir_resources")
    recs = _records(odd)
    accepted = {r.record_id: r for r in fhir.fhir_feed_ingest(feed).collect()}
    rejected = {r.record_id: r for r in fhir.fhir_feed_quarantine(feed).collect()}
    assert not set(accepted) & set(rejected)
    assert len(accepted) + len(rejected) == len(recs)
    for rec in recs:
        ok, obj, _, _ = classify(rec)
        assert ok == (rec["record_id"] in accepted), rec["record_id"]
        if ok and obj is not None:
            got = accepted[rec["record_id"]]
            assert got.version_id == int(obj["meta"]["versionId"])
            assert got.last_updated == utc(obj["meta"].get("lastUpdated"))


def test_edge_bodies(spark):
    # Made-up feed records for the test: a trailing text, a wrong id, a
    # non-integer version, a body that is an array, and a clean record.
    good = '{"resourceType":"Patient","id":"a","meta":{"versionId":"2","lastUpdated":"2020-01-01T05:00:00+05:00"},"birthDate":"1950"}'
    rows = [
        (1, 1, "Patient", "PUT", "Patient/a", good + " trailing", dt.datetime(2020, 1, 1)),
        (2, 1, "Patient", "PUT", "Patient/b", good, dt.datetime(2020, 1, 1)),
        (3, 1, "Patient", "PUT", "Patient/a", good.replace('"2"', '"2.5"'), dt.datetime(2020, 1, 1)),
        (4, 1, "Patient", "PUT", "Patient/a", "[" + good + "]", dt.datetime(2020, 1, 1)),
        (5, 1, "patient", "PUT", "Patient/a", "  " + good + "\n", dt.datetime(2020, 1, 1)),
        (6, 1, "Patient", "DELETE", "Patient/a", None, dt.datetime(2020, 1, 2)),
        (7, 1, "Patient", "PUT", "Patient/a", good + good, dt.datetime(2020, 1, 1)),
    ]
    feed = spark.createDataFrame(rows, SCHEMAS["fhir_resources"])
    accepted = {r.record_id: r for r in fhir.fhir_feed_ingest(feed).collect()}
    assert sorted(accepted) == [5, 6]
    assert accepted[5].last_updated == dt.datetime(2020, 1, 1, 0, 0)
    assert accepted[6].version_id is None
    pat = fhir.flatten_patient(feed).first()
    assert pat.birth_date_text == "1950" and pat.birth_date is None and pat.raw_json == good


def test_flatten_encounter_matches_python(spark, odd):
    feed = read_table(spark, odd, "fhir_resources")
    got = {r.record_id: r for r in fhir.flatten_encounter(feed).collect()}
    for rec in _records(odd):
        ok, obj, utype, _ = classify(rec)
        if not ok or obj is None or utype != "Encounter":
            continue
        row = got.pop(rec["record_id"])
        period = obj.get("period") or {}
        assert row.period_start == utc(period.get("start")) and row.period_end == utc(period.get("end"))
        assert row.class_code == (obj.get("class") or {}).get("code")
        ref = (obj.get("subject") or {}).get("reference") or ""
        assert row.patient_id == (ref[8:] if ref.startswith("Patient/") else None)
    assert not got


def test_encounter_merge_matches_python(spark, odd):
    enc_rows = pq.read_table(f"{odd}/encounters.parquet").to_pylist()
    feed_rows = _records(odd)
    candidates, deletes = {}, {}
    for r in enc_rows:
        cur = candidates.get(r["resource_id"])
        if cur is None or r["version_id"] > cur[0][0]:
            candidates[r["resource_id"]] = [(r["version_id"], r["ingested_at"], -1, (
                r["resource_id"], r["version_id"], r["patient_id"], r["hospital_id"], r["class_code"],
                r["status"], r["period_start"], r["period_end"]))]
    for rec in feed_rows:
        ok, obj, utype, uid = classify(rec)
        if not ok or utype != "Encounter":
            continue
        t = rec["received_at"].replace(tzinfo=None) if rec["received_at"].tzinfo else rec["received_at"]
        if rec["method"] == "DELETE":
            deletes[uid] = max(deletes.get(uid, t), t)
            continue
        ref = (obj.get("subject") or {}).get("reference") or ""
        sp = (obj.get("serviceProvider") or {}).get("reference") or ""
        hid = int(sp[13:]) if sp.startswith("Organization/") and sp[13:].isdigit() else None
        period = obj.get("period") or {}
        row = (uid, int(obj["meta"]["versionId"]), ref[8:] if ref.startswith("Patient/") else None, hid,
               (obj.get("class") or {}).get("code"), obj.get("status"), utc(period.get("start")), utc(period.get("end")))
        candidates.setdefault(uid, []).append((row[1], t, rec["record_id"], row))
    want = []
    for rid, cands in candidates.items():
        def key(c):
            t = c[1].replace(tzinfo=None) if getattr(c[1], "tzinfo", None) else c[1]
            return (c[0], t, c[2])
        best = max(cands, key=key)
        best_t = key(best)[1]
        if rid in deletes and deletes[rid] > best_t:
            continue
        want.append(best[3])
    enc, feed = read_table(spark, odd, "encounters"), read_table(spark, odd, "fhir_resources")
    got = [tuple(r) for r in fhir.encounter_upsert_merge(enc, feed).collect()]

    def norm(row):
        return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for v in row)
    assert sorted(map(norm, got), key=str) == sorted(map(norm, want), key=str)


def test_each_type_is_flattened_into_its_columns(spark):
    # Made-up resources, one of each type, with an offset that moves the UTC date.
    import json
    late = "2024-03-01T23:30:00-02:00"
    coded = lambda code: {"coding": [{"system": "s", "code": code}, {"code": "second"}]}
    person = {"subject": {"reference": "Patient/p"}}
    bodies = {
        "Condition": {**person, "code": coded("c1"), "onsetDateTime": late, "clinicalStatus": coded("active")},
        "Procedure": {**person, "code": coded("c2"), "status": "completed", "performedDateTime": late},
        "MedicationRequest": {**person, "medicationCodeableConcept": coded("m1"), "authoredOn": "2024-03-01", "status": "active",
                              "dispenseRequest": {"expectedSupplyDuration": {"value": 30}}},
        "Observation": {**person, "code": coded("o1"), "valueQuantity": {"value": 1.5, "unit": "mg"}, "effectiveDateTime": late, "status": "final"},
        "DiagnosticReport": {**person, "code": coded("d1"), "issued": late, "status": "final",
                             "result": [{"reference": "Observation/x"}, {"reference": "Other/y"}, {"reference": "Observation/z"}]},
        "Immunization": {"patient": {"reference": "Patient/p"}, "vaccineCode": coded("v1"), "occurrenceDateTime": late, "status": "completed"}}
    rows = [(i, 1, kind, "PUT", f"{kind}/r", json.dumps({"resourceType": kind, "id": "r", "meta": {"versionId": "1"}, **body}), dt.datetime(2024, 4, 1))
            for i, (kind, body) in enumerate(bodies.items())]
    feed = spark.createDataFrame(rows, SCHEMAS["fhir_resources"])
    utc_time, next_day = dt.datetime(2024, 3, 2, 1, 30), dt.date(2024, 3, 2)
    expected = {
        "Condition": {"code_system": "s", "code": "c1", "onset": utc_time, "abatement": None, "clinical_status": "active"},
        "Procedure": {"code": "c2", "status": "completed", "performed_date": next_day},
        "MedicationRequest": {"medication_code": "m1", "authored_on": dt.date(2024, 3, 1), "days_supply": 30, "status": "active"},
        "Observation": {"code": "o1", "value": 1.5, "unit": "mg", "value_text": None, "effective_date": next_day, "status": "final"},
        "DiagnosticReport": {"code": "d1", "issued": utc_time, "result_ids": ["x", "z"], "status": "final"},
        "Immunization": {"vaccine_code": "v1", "occurrence_date": next_day, "status": "completed"}}
    for kind, columns in expected.items():
        (row,) = fhir.FLATTENERS[kind](feed).collect()
        got = row.asDict()
        assert (got.pop("resource_id"), got.pop("version_id"), got.pop("patient_id")) == ("r", 1, "p")
        assert {k: got[k] for k in got if k not in ("record_id", "raw_json")} == columns
