"""Approximate operators stay within their stated error; plans stay on the JVM."""

import numpy as np
from pyspark.sql import functions as F

from clinlake.functions import current_rows
from clinlake.operators import population, readmission
from clinlake.plans import queries as Q
from clinlake.sources.tables import read_table


def test_approx_prevalence_error(spark, sf001):
    cond = read_table(spark, sf001, "conditions")
    approx = {r.code: r for r in population.approx_condition_prevalence(cond).collect()}
    exact = {r.code: r.n for r in current_rows(cond).select("patient_id", F.trim("code").alias("code"))
             .filter(F.col("code").isNotNull()).groupBy("code").agg(F.countDistinct("patient_id").alias("n"))
             .collect()}
    assert set(approx) == set(exact)
    errors = np.array([abs(approx[c].approx_patients - n) / n for c, n in exact.items()])
    assert (errors <= 0.05).mean() >= 0.95 and errors.max() <= 0.10


def test_approx_quantile_ranks(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    got = population.approx_lab_quantiles(obs).collect()
    values = (current_rows(obs).filter(F.col("value").isNotNull()).groupBy("code", "unit")
              .agg(F.collect_list("value").alias("v")).collect())
    exact = {(r.code, r.unit): np.sort(np.array(r.v)) for r in values}
    assert len(got) == len(exact)
    for r in got:
        v = exact[(r.code, r.unit)]
        assert r.value_count == len(v)
        for q, est in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo, hi = np.searchsorted(v, est, "left"), np.searchsorted(v, est, "right")
            target = q * len(v)
            assert est in v and (lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1)


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_readmission_plan_has_no_python_or_cartesian(spark, sf001):
    enc = read_table(spark, sf001, "encounters")
    plan = _physical(readmission.allcause_readmission_flags(enc))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns(spark, sf001):
    df = Q.monthly_visit_volume(spark, sf001)
    scans = [line for line in _physical(df).splitlines() if "FileScan parquet" in line]
    assert scans and all("address" not in s and "discharge_disposition" not in s for s in scans)


def test_global_rank_equals_row_number(spark, sf001):
    from pyspark.sql import Window

    from clinlake.functions import global_rank
    obs = read_table(spark, sf001, "observations").select("resource_id", "version_id", "value")
    got = {(r.resource_id, r.version_id, r.value): r._rank
           for r in global_rank(obs, ["value", "resource_id", "version_id"]).collect()}
    want = {(r.resource_id, r.version_id, r.value): r.rn for r in obs.withColumn(
        "rn", F.row_number().over(Window.orderBy("value", "resource_id", "version_id"))).collect()}
    assert got == want
