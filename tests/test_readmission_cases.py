"""Readmission boundary rules on small hand-worked visits."""

import datetime as dt

import pytest

from clinlake.operators import population, readmission
from clinlake.sources.tables import SCHEMAS


def ts(month, day, hour=0, minute=0, second=0):
    return dt.datetime(2020, month, day, hour, minute, second)


# Made-up visits and conditions for the test: person 1 has two heart-failure rows,
# person 2 an AMI, person 3 nothing and person 4 COPD.
VISITS = [
    ("v01", "p1", "IMP", ts(1, 10), ts(1, 15)),
    ("v02", "p1", "EMER", ts(2, 14), ts(2, 14, 4)),        # exactly 30 days on
    ("v03", "p2", "IMP", ts(1, 10), ts(1, 15)),
    ("v04", "p2", "IMP", ts(2, 14, 0, 0, 1), ts(2, 16)),   # one second too late
    ("v05", "p3", "IMP", ts(1, 1), ts(1, 2)),
    ("v06", "p3", "IMP", ts(4, 1, 23), ts(4, 2)),          # gap of 90 d 23 h
    ("v07", "p3", "IMP", ts(7, 2), ts(7, 3)),              # gap of 91 d
    ("v08", "p4", "IMP", ts(2, 1), ts(2, 3)),
    ("v09", "p4", "AMB", ts(2, 10), ts(2, 10, 1)),
    ("v10", "p4", "IMP", ts(3, 20), ts(3, 22)),
    ("v11", "p4", "EMER", ts(3, 25), None),
]
CONDITIONS = [
    ("c1", "p1", "88805009", ts(1, 1)),
    ("c2", "p1", "84114007", ts(1, 2)),
    ("c3", "p2", "22298006", ts(1, 10)),
    ("c4", "p4", "185086009", ts(3, 1)),
]


@pytest.fixture(scope="module")
def tables(spark):
    enc_rows = [(vid, 1, pid, 1, cls, "finished", s, e, None, "made-up", s) for vid, pid, cls, s, e in VISITS]
    # A repeated copy of one visit must not change anything.
    enc_rows.append(enc_rows[0])
    cond_rows = [(cid, 1, pid, None, "snomed", code, "x", onset, None, "active", onset)
                 for cid, pid, code, onset in CONDITIONS]
    enc = spark.createDataFrame(enc_rows, SCHEMAS["encounters"])
    cond = spark.createDataFrame(cond_rows, SCHEMAS["conditions"])
    return enc, cond


def test_allcause_overall(tables):
    enc, _ = tables
    flags = readmission.allcause_readmission_flags(enc)
    assert sorted(r.encounter_id for r in flags.collect()) == ["v01", "v03", "v05", "v07", "v08"]
    row = readmission.readmission_overall(flags).first()
    assert (row.index_admissions, row.patients, row.readmitted) == (5, 4, 1)
    assert row.readmission_rate == 0.2 and row.avg_los_hours == 67.2


def test_by_condition(tables):
    enc, cond = tables
    rows = {r.hrrp_category: r for r in
            readmission.readmission_by_condition(readmission.condition_readmission_flags(enc, cond)).collect()}
    assert len(rows) == 6
    assert (rows["HF"].index_admissions, rows["HF"].readmission_rate) == (1, 1.0)
    assert (rows["AMI"].index_admissions, rows["AMI"].readmission_rate) == (1, 0.0)
    assert (rows["COPD"].index_admissions, rows["COPD"].readmission_rate) == (1, 1.0)
    for cat in ("Pneumonia", "CABG", "THA_TKA"):
        assert rows[cat].index_admissions == 0 and rows[cat].readmission_rate is None


def test_condition_visits_count_once(tables):
    enc, cond = tables
    hf = [r for r in readmission.condition_visits(enc, cond).collect() if r.encounter_id == "v01"]
    assert [r.hrrp_category for r in hf] == ["HF"]


def test_simple_inpatient_measure(tables):
    enc, _ = tables
    row = population.readmission_rate_30d(enc).first()
    assert (row.total_discharges, row.readmissions_30d, row.readmission_rate_pct) == (8, 1, 12.5)


def test_results_do_not_depend_on_partitioning(spark, tables):
    enc, cond = tables
    base = sorted(readmission.condition_readmission_flags(enc, cond).collect())
    spread = sorted(readmission.condition_readmission_flags(enc.repartition(7), cond.repartition(3)).collect())
    assert base == spread
