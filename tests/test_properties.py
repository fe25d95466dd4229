"""Properties of the readmission and pricing operators on the odd tables."""

from pyspark.sql import functions as F

from clinlake.operators import readmission
from clinlake.sources.tables import read_table


def test_repeated_condition_rows_change_nothing(spark, odd):
    enc, cond = read_table(spark, odd, "encounters"), read_table(spark, odd, "conditions")
    once = sorted(readmission.combined_readmission_flags(enc, cond).collect())
    thrice = sorted(readmission.combined_readmission_flags(enc.unionByName(enc), cond.unionByName(cond)
                                                           .unionByName(cond)).collect())
    assert once == thrice


def test_grouped_baselines_add_up_to_the_population(spark, odd):
    enc, cond = read_table(spark, odd, "encounters"), read_table(spark, odd, "conditions")
    combined = readmission.combined_readmission_flags(enc, cond)
    population = {r.category: r for r in readmission.readmission_baseline(combined, by=()).collect()}
    by_hospital = readmission.readmission_baseline(combined, by=["hospital_id"])
    totals = {r.category: r for r in by_hospital.groupBy("category").agg(
        F.sum("index_admissions").alias("n"), F.sum("readmitted").alias("k")).collect()}
    # Hospitals without an all-cause index admission are left out of the grouped
    # baseline, so their category rows can only make the grouped totals smaller.
    for cat, row in population.items():
        if cat == "ALL":
            assert (totals[cat].n, totals[cat].k) == (row.index_admissions, row.readmitted)
        else:
            assert totals[cat].n <= row.index_admissions and totals[cat].k <= row.readmitted
