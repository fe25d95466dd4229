"""A patient with a long, dense history: bucketed windows equal a brute-force reading."""

import datetime as dt
import random

from clinlake.operators import population, readmission
from clinlake.sources.tables import SCHEMAS

DAY = dt.timedelta(days=1)


def _visits(seed: int = 11):
    # Made-up encounters for the test: one hot patient with hundreds of visits, some
    # long stays that overlap later admissions, open stays, ties at bucket edges.
    rng = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for p, n in (("hot", 600), ("a", 12), ("b", 5)):
        t = base
        for i in range(n):
            t += dt.timedelta(hours=rng.choice([1, 6, 24, 24 * 29, 24 * 30, 24 * 31, 24 * 89, 24 * 91, 24 * 120]))
            cls = rng.choice(["IMP", "IMP", "EMER", "AMB", " imp "])
            stay = dt.timedelta(hours=rng.choice([0, 2, 30, 24 * 40, 24 * 200]))
            end = None if rng.random() < 0.05 else t + stay
            rows.append((f"{p}-{i:04d}", p, cls, t, end))
    return rows


def _brute_force(rows, days=30, washout=90):
    acute = [r for r in rows if r[2].strip().upper() in ("IMP", "EMER")]
    out = {}
    for pid in {r[1] for r in acute}:
        mine = sorted((r for r in acute if r[1] == pid), key=lambda r: (r[3], r[0]))
        finished = [r for r in mine if r[4] is not None]
        prev_end = None
        for r in finished:
            ok = prev_end is None or (r[3] - prev_end) >= (washout + 1) * DAY
            prev_end = r[4]
            if ok:
                flag = any(o[0] != r[0] and r[4] <= o[3] <= r[4] + days * DAY for o in mine)
                out[r[0]] = int(flag)
    return out


def _simple_measure(rows, days=30):
    stays = sorted((r for r in rows if r[2].strip().upper() == "IMP"), key=lambda r: (r[1], r[3], r[0]))
    hits = 0
    for i, r in enumerate(stays):
        nxt = stays[i + 1] if i + 1 < len(stays) and stays[i + 1][1] == r[1] else None
        if nxt and r[4] is not None and (nxt[3].date() - r[4].date()).days <= days:
            hits += 1
    return len(stays), hits


def test_bucketed_flags_equal_brute_force(spark):
    rows = _visits()
    enc = spark.createDataFrame(
        [(rid, 1, pid, 7, cls, "finished", s, e, None, "made-up", s) for rid, pid, cls, s, e in rows],
        SCHEMAS["encounters"])
    got = {r.encounter_id: r.readmitted_30d for r in readmission.allcause_readmission_flags(enc).collect()}
    assert got == _brute_force(rows)
    summary = population.readmission_rate_30d(enc).first()
    assert (summary.total_discharges, summary.readmissions_30d) == _simple_measure(rows)


def test_windows_are_split_by_time(spark):
    rows = _visits()
    enc = spark.createDataFrame(
        [(rid, 1, pid, 7, cls, "finished", s, e, None, "made-up", s) for rid, pid, cls, s, e in rows],
        SCHEMAS["encounters"])
    plan = readmission.allcause_readmission_flags(enc)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Window ")]
    assert windows and all("_b" in w or "_sb" in w or "resource_id" in w for w in windows)


def test_stays_to_breakeven_with_a_hot_group(spark):
    from clinlake.operators import whatif
    # Made-up scored index admissions: one large hospital group with many tied risks.
    rng = random.Random(5)
    rows = []
    for h, n in ((1, 3000), (2, 40), (3, 5)):
        for i in range(n):
            risk = rng.choice([0.2, 0.5, 0.71, 0.9, rng.random()])
            rows.append((h, "HF", f"e{h}-{i:05d}", risk, int(rng.random() < 0.4)))
    df = spark.createDataFrame(rows, "hospital_id long, hrrp_category string, encounter_id string, "
                                     "risk double, readmitted_30d int")
    got = {r.hospital_id: (r.excess_needed, r.stays_needed) for r in whatif.patients_to_breakeven(df).collect()}
    for h in (1, 2, 3):
        mine = sorted((r for r in rows if r[0] == h), key=lambda r: (-r[3], r[2]))
        need = max(0.0, sum(r[4] for r in mine) - len(mine) * 0.215)
        cum, stays = 0.0, None
        for pos, r in enumerate(mine, 1):
            cum += r[3] * 0.3
            if cum >= need:
                stays = pos
                break
        want = 0 if need == 0 else stays
        assert got[h][0] == need and got[h][1] == want, (h, got[h], need, want)
