"""Visits across bucket edges, long histories and hospital episodes, on rows made for the tests."""

import datetime as dt
import os
import random

import pytest

from clinlake.operators import episodes, readmission
from clinlake.sources.tables import SCHEMAS, read_table
from tests.conftest import data_root

START = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def encounters(spark, visits):
    """Visits as (id, patient, start, end, disposition), with times in days."""
    at = lambda days: None if days is None else START + days * DAY
    rows = [(i, 1, p, 1, "IMP", "finished", at(s), at(e), way, "test", at(s)) for i, p, s, e, way in visits]
    return spark.createDataFrame(rows, SCHEMAS["encounters"])


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_index_admissions_carry_the_all_cause_flags(spark, dataset):
    enc = read_table(spark, os.path.join(data_root(), dataset), "encounters")
    found = episodes.history_readmissions(enc).where("index_admission = 1").select("encounter_id", "readmitted_30d").collect()
    assert sorted(found) == sorted(readmission.allcause_readmission_flags(enc).select("encounter_id", "readmitted_30d").collect())


def test_crowded_history_equals_brute_force(spark):
    rng, visits = random.Random(4), []
    for i in range(400):
        start = rng.choice([rng.randrange(300), 50 + rng.randrange(40) / 20])
        visits.append((f"v{i:03}", rng.choice(["p", None]), start, rng.choice([None, start, start + rng.randrange(6) / 2, start - 1]), None))
    got = {r.encounter_id: r for r in episodes.history_readmissions(encounters(spark, visits)).collect()}
    finished = [v for v in visits if v[3] is not None]
    assert len(got) == len(finished)
    for i, p, s, e, _ in finished:
        later = [v[2] for v in visits if v[1] == p and v[0] != i and e <= v[2] <= e + 30]
        before = [v for v in finished if v[1] == p and (v[2], v[0]) < (s, i)]
        last = max(before, key=lambda v: (v[2], v[0]))[3] if before else None
        utc = lambda t: None if t is None else (START + t * DAY).timestamp()
        stamp = lambda t: None if t is None else t.timestamp()
        assert stamp(got[i].readmitted_at) == utc(min(later, default=None)) and stamp(got[i].previous_end) == utc(last)
        assert got[i].index_admission == int(last is None or s - last >= 91)


def test_episodes(spark):
    hour = 1 / 24
    rows = encounters(spark, [
        ("a1", "a", 0, 10, None), ("a2", "a", 2, 5, "exp"), ("a3", "a", 10, 40, "home"), ("a4", "a", 40 + hour, None, None),  # one stay within another
        ("b1", "b", 0, 5, "OTHER-HCF "), ("b2", "b", 5 + 24 * hour, 9, "other-hcf"), ("b3", "b", 10 + 2 * hour, 11, "exp"), ("b4", "b", 101, 102, "home"),
        ("c1", "c", 0, 5, "other-hcf"), ("c2", "c", 1, 5, "home"), ("c3", "c", 5.5, 6, None), ("c4", "c", 97, 98, None), ("c5", "c", 127.5, None, None),
        ("d1", "d", 0, None, None)])
    got = {r.episode_id: r for r in episodes.acute_episode_readmissions(rows).collect()}
    short = {k: (r.visits, r.died, r.index_episode, r.readmitted_30d) for k, r in got.items()}
    assert short == {"a1": (3, 0, 1, 1), "b1": (2, 0, 1, 1), "b3": (1, 1, 0, 0), "b4": (1, 0, 0, 0),
                     "c1": (2, 0, 1, 1), "c3": (1, 0, 0, 0), "c4": (1, 0, 1, 1)}
    assert got["a1"].episode_end.timestamp() == (START + 40 * DAY).timestamp()
