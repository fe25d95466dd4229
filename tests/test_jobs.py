"""Jobs write what the queries return, with descriptions, and the export reads back."""

import json
import os

from pyspark.sql import functions as F

from clinlake.operators import readmission
from clinlake.plans import jobs
from clinlake.plans import queries as Q
from clinlake.sources.tables import read_table


def test_omop_build_counts_match_queries(spark, sf0001):
    counts = {r.table_name: r.row_count for r in jobs.omop_cdm_build(spark, sf0001, prefix="t_").collect()}
    assert len(counts) == 9
    for name, n in counts.items():
        assert getattr(Q, name)(spark, sf0001).count() == n
    assert counts["omop_measurement"] + counts["omop_observation"] == \
        read_table(spark, sf0001, "observations").select("resource_id").distinct().count()


def test_dry_run_writes_nothing(spark, sf0001):
    before = {t.name for t in spark.catalog.listTables()}
    df = jobs.hrrp_savings_job(spark, sf0001, table="t_dry", dry_run=True)
    assert df.count() > 0
    assert {t.name for t in spark.catalog.listTables()} == before


def test_single_group_baseline_equals_population(spark, sf0001):
    enc, cond = read_table(spark, sf0001, "encounters"), read_table(spark, sf0001, "conditions")
    allcause, by_cat = readmission.readmission_flags(enc, cond)
    combined = readmission.combined_readmission_flags(enc, cond).withColumn("g", F.lit(1))
    grouped = {r.category: r for r in readmission.readmission_baseline(combined, by=["g"]).collect()}
    overall = readmission.readmission_overall(allcause).first()
    assert grouped["ALL"].index_admissions == overall.index_admissions
    assert grouped["ALL"].readmission_rate == overall.readmission_rate
    for r in readmission.readmission_by_condition(by_cat).collect():
        assert grouped[r.hrrp_category].index_admissions == r.index_admissions
        assert grouped[r.hrrp_category].readmission_rate == r.readmission_rate
