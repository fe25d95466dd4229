"""What-if analysis over hospital tables.

Two inputs feed these operators. Reported figures (``hospital_condition_mix``:
discharges and readmission rates per hospital, quarter and category) drive the
program penalty, savings projections, break-even targets, priorities, peer
comparison and alerts. Measured per-category index admissions with a risk score
per stay drive the intervention operators (target ERR, stays to break even and
the care worklist).

All of it is grouped aggregation on hospital keys with partial aggregation;
lookups of national rates and costs are literal maps inside the expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake import constants as K
from clinlake.functions import global_rank, round_half_away


def _lit_map(d: Mapping[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for k, v in d.items() for x in (k, float(v))])


def canonical_category(col: str = "category") -> Column:
    """A reported category matched to one of the six, trimmed and case-insensitive."""
    names = F.create_map(*[F.lit(x) for c in K.CATEGORIES for x in (c.upper(), c)])
    return F.element_at(names, F.upper(F.trim(F.col(col))))


def current_reports(mix: DataFrame, year: int | None = None) -> DataFrame:
    """Reports matched to a category, keeping the latest report per (hospital,
    quarter, category); optionally only quarters of ``year``."""
    df = mix.withColumn("category", canonical_category()).filter(F.col("category").isNotNull())
    if year is not None:
        df = df.filter((F.col("fiscal_quarter") >= F.lit(f"{year}-01-01").cast("date"))
                       & (F.col("fiscal_quarter") < F.lit(f"{year + 1}-01-01").cast("date")))
    w = (Window.partitionBy("hospital_id", "fiscal_quarter", "category")
         .orderBy(F.desc("reported_at"), F.desc_nulls_last("discharges"),
                  F.desc_nulls_last("readmission_rate_pct")))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def hospital_condition_err(mix: DataFrame, year: int = 2024,
                           national: Mapping[str, float] | None = None,
                           costs: Mapping[str, float] | None = None) -> DataFrame:
    """Per hospital and category for a year: discharges, discharge-weighted rate,
    ERR, excess readmissions and their cost (unrounded)."""
    nat, cost = _lit_map(national or K.NATIONAL_RATES), _lit_map(costs or K.READMISSION_COSTS)
    rep = current_reports(mix, year)
    usable = F.col("discharges").isNotNull() & F.col("readmission_rate_pct").isNotNull()
    agg = rep.groupBy("hospital_id", "category").agg(
        F.sum(F.when(usable, F.col("discharges"))).alias("_d"),
        F.sum(F.when(usable, F.col("discharges") * F.col("readmission_rate_pct") / 100.0)).alias("_r"))
    D = F.coalesce(F.col("_d"), F.lit(0)).cast("long")
    e = F.element_at(nat, F.col("category"))
    out = agg.select("hospital_id", "category", D.alias("discharges"),
                     F.try_divide(F.col("_r"), D.cast("double")).alias("readmission_rate"),
                     e.alias("national_rate"), F.element_at(cost, F.col("category")).alias("_c"))
    over = F.col("discharges") * (F.col("readmission_rate") - F.col("national_rate"))
    excess = F.when(over.isNotNull(), F.greatest(F.lit(0.0), over))  # unknown without a rate
    return out.select(
        "hospital_id", "category", "discharges", "readmission_rate", "national_rate",
        (F.col("readmission_rate") / F.col("national_rate")).alias("err"),
        excess.alias("excess_readmissions"), (excess * F.col("_c")).alias("excess_cost"))


def _penalty_share(total: Column, revenue: Column) -> Column:
    return (F.when(revenue.isNull(), F.lit(None).cast("double"))
            .when(revenue <= 0, F.lit(0.0))
            .otherwise(F.least(total / revenue, F.lit(K.PENALTY_CAP))))


def hospital_penalty(err: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Per hospital: excess cost, penalty share and amount, and payment adjustment
    factor (1 - p), from reported figures without revenue scaling."""
    totals = err.groupBy("hospital_id").agg(
        F.sum(F.coalesce(F.col("excess_cost"), F.lit(0.0))).alias("total_excess_cost"))
    joined = totals.join(hospitals.select("hospital_id", "base_drg_revenue"), "hospital_id")
    p = _penalty_share(F.col("total_excess_cost"), F.col("base_drg_revenue"))
    return joined.select(
        "hospital_id", "total_excess_cost", (p * 100.0).alias("penalty_pct"),
        (p * F.col("base_drg_revenue")).alias("penalty_amount"),
        (F.lit(1.0) - p).alias("payment_adjustment_factor"))


def project_savings(err: DataFrame, hospitals: DataFrame, category: str = "HF",
                    target_reduction_pct: float = 15.0,
                    costs: Mapping[str, float] | None = None) -> DataFrame:
    """Penalty saved per hospital if one category's rate falls by a relative
    percentage, other categories unchanged."""
    c = float((costs or K.READMISSION_COSTS)[category])
    factor = 1.0 - target_reduction_pct / 100.0
    is_cat = F.col("category") == category
    new_excess = F.greatest(F.lit(0.0), F.col("discharges") * (F.col("readmission_rate") * factor
                                                                - F.col("national_rate")))
    new_cost = F.when(is_cat, new_excess * c).otherwise(F.col("excess_cost"))
    totals = err.groupBy("hospital_id").agg(
        F.sum(F.coalesce(F.col("excess_cost"), F.lit(0.0))).alias("_before"),
        F.sum(F.coalesce(new_cost, F.lit(0.0))).alias("_after"))
    joined = (totals.join(hospitals.select("hospital_id", "base_drg_revenue"), "hospital_id")
              .filter(F.col("base_drg_revenue").isNotNull()))
    rev = F.col("base_drg_revenue")
    before = _penalty_share(F.col("_before"), rev) * rev
    after = _penalty_share(F.col("_after"), rev) * rev
    return joined.select("hospital_id", before.alias("penalty_before"), after.alias("penalty_after"),
                         (before - after).alias("savings"))


def breakeven(err: DataFrame) -> DataFrame:
    """The rate at which ERR reaches 1, the rate cut needed and the readmissions to
    prevent (ceiling of the excess after rounding off float noise at 6 dp)."""
    rows = err.filter(F.col("readmission_rate").isNotNull())
    excess = F.coalesce(F.col("excess_readmissions"), F.lit(0.0))
    return rows.select(
        "hospital_id", "category", F.col("national_rate").alias("breakeven_rate"),
        F.greatest(F.lit(0.0), F.col("readmission_rate") - F.col("national_rate")).alias("rate_reduction_needed"),
        F.ceil(F.round(excess, 6)).cast("long").alias("readmissions_to_prevent"))


def condition_priority(err: DataFrame, penalties: DataFrame, hospitals: DataFrame,
                       costs: Mapping[str, float] | None = None) -> DataFrame:
    """Rank each hospital's categories by penalty dollars saved by preventing one
    readmission, allowing for the 3% cap."""
    cost = _lit_map(costs or K.READMISSION_COSTS)
    hosp = (penalties.select("hospital_id", "total_excess_cost")
            .join(hospitals.select("hospital_id", "base_drg_revenue"), "hospital_id")
            .filter(F.col("base_drg_revenue") > 0))
    rows = (err.filter(F.col("excess_readmissions") > 0).join(hosp, "hospital_id")
            .withColumn("_c", F.element_at(cost, F.col("category"))))
    T, cap, x = F.col("total_excess_cost"), F.lit(K.PENALTY_CAP) * F.col("base_drg_revenue"), F.col("excess_readmissions")
    value = F.least(T, cap) - F.least(T - F.col("_c") * F.least(F.lit(1.0), x), cap)
    w = Window.partitionBy("hospital_id").orderBy(F.desc("value_per_prevented"), F.desc("_c"), F.asc("category"))
    return (rows.withColumn("value_per_prevented", value)
            .withColumn("priority_rank", F.row_number().over(w).cast("int"))
            .select("hospital_id", "category", "value_per_prevented", "priority_rank"))


def peer_groups(hospitals: DataFrame, groups: int = 5) -> DataFrame:
    """Split hospitals with a known dual-eligible share into equal groups by
    ascending (share, hospital_id); sizes differ by at most one, larger first.

    Ranks come from a distributed global rank, and the group follows from the rank
    and the hospital count, so no window holds every hospital.
    """
    known = hospitals.filter(F.col("dual_eligible_pct").isNotNull()).select("hospital_id", "dual_eligible_pct")
    total = known.count()
    ranked = global_rank(known, ["dual_eligible_pct", "hospital_id"])
    base, extra = divmod(total, groups)
    big = extra * (base + 1)
    r = F.col("_rank")
    group = (F.when(r <= big, F.floor((r - 1) / (base + 1)) + 1)
             .otherwise(extra + F.floor((r - big - 1) / max(base, 1)) + 1))
    return ranked.select("hospital_id", group.cast("int").alias("peer_group"))


def peer_group_err(err: DataFrame, hospitals: DataFrame, groups: int = 5) -> DataFrame:
    """Each hospital's ERR against the median ERR of its peer group and category."""
    rows = err.filter(F.col("err").isNotNull()).join(peer_groups(hospitals, groups), "hospital_id")
    medians = rows.groupBy("peer_group", "category").agg(F.median("err").alias("peer_median_err"))
    return (rows.join(medians, ["peer_group", "category"])
            .select("hospital_id", "category", "peer_group", "err", "peer_median_err",
                    F.try_divide(F.col("err"), F.col("peer_median_err")).alias("relative_err")))


def err_threshold_alerts(mix: DataFrame, threshold: float = 1.0,
                         national: Mapping[str, float] | None = None) -> DataFrame:
    """Quarters in which a hospital's reported ERR for a category crosses the
    threshold, 'above' or 'below', relative to its previous reported quarter."""
    nat = _lit_map(national or K.NATIONAL_RATES)
    rep = (current_reports(mix).filter(F.col("readmission_rate_pct").isNotNull())
           .withColumn("err", F.col("readmission_rate_pct") / 100.0 / F.element_at(nat, F.col("category"))))
    w = Window.partitionBy("hospital_id", "category").orderBy("fiscal_quarter")
    prev = rep.withColumn("previous_err", F.lag("err").over(w)).filter(F.col("previous_err").isNotNull())
    direction = (F.when((F.col("err") > threshold) & (F.col("previous_err") <= threshold), "above")
                 .when((F.col("err") <= threshold) & (F.col("previous_err") > threshold), "below"))
    return (prev.withColumn("direction", direction).filter(F.col("direction").isNotNull())
            .select("hospital_id", "category", "fiscal_quarter", "previous_err", "err", "direction"))


def stand_in_risk(los_hours: Column, intercept: float = -2.0, slope: float = 0.01) -> Column:
    """A fixed logistic score of stay length, used where model scores are absent."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(intercept) + F.lit(slope) * los_hours)))


def _group_stats(scored: DataFrame, threshold: float, efficacy: float,
                 national: Mapping[str, float]) -> DataFrame:
    nat = _lit_map(national)
    agg = scored.groupBy("hospital_id", "hrrp_category").agg(
        F.count(F.lit(1)).cast("long").alias("index_admissions"),
        F.sum("readmitted_30d").cast("long").alias("readmitted"),
        F.coalesce(F.sum(F.when(F.col("risk") > threshold, F.col("risk") * efficacy)), F.lit(0.0))
        .alias("expected_prevented"))
    return agg.withColumn("_e", F.element_at(nat, F.col("hrrp_category")))


def target_err(scored: DataFrame, threshold: float = 0.7, efficacy: float = 0.3,
               national: Mapping[str, float] | None = None) -> DataFrame:
    """Measured ERR per hospital and category before and after intervening on
    index admissions with risk above ``threshold``; expected prevented readmissions
    are the sum of risk x efficacy. ``scored`` holds condition index admissions
    with ``risk``."""
    g = _group_stats(scored, threshold, efficacy, national or K.NATIONAL_RATES)
    n = F.col("index_admissions").cast("double")
    return g.select(
        "hospital_id", "hrrp_category", "index_admissions", "readmitted", "expected_prevented",
        (F.col("readmitted") / n / F.col("_e")).alias("err_before"),
        (F.greatest(F.lit(0.0), F.col("readmitted") - F.col("expected_prevented")) / n / F.col("_e"))
        .alias("err_after"))


def patients_to_breakeven(scored: DataFrame, efficacy: float = 0.3,
                          national: Mapping[str, float] | None = None, bins: int = 1024) -> DataFrame:
    """Fewest highest-risk index admissions whose expected prevented readmissions
    cover the excess (readmitted - n x national rate), per hospital and category;
    NULL when all of them together fall short.

    Stays are ordered by risk (descending) then id. A large hospital's stays are not
    ranked in one task: they are split into risk buckets (the bucket index never
    decreases along that order), each bucket's count and expected total come from a
    small per-bucket table, and only the running sum inside a bucket is windowed.
    """
    nat = _lit_map(national or K.NATIONAL_RATES)
    keys = ["hospital_id", "hrrp_category"]
    bucket = F.least(F.lit(bins), F.floor((F.lit(1.0) - F.col("risk")) * bins)).cast("int")
    rows = scored.select(*keys, "encounter_id", "risk", "readmitted_30d", bucket.alias("_rb"))
    per_bucket = rows.groupBy(*keys, "_rb").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("risk") * efficacy).alias("_s"),
        F.sum("readmitted_30d").alias("_k"))
    earlier = Window.partitionBy(*keys).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    buckets = per_bucket.select(
        *keys, "_rb",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0.0)).alias("_s_before"),
        F.greatest(F.lit(0.0), F.sum("_k").over(whole) - F.sum("_n").over(whole)
                   * F.element_at(nat, F.col("hrrp_category"))).alias("excess_needed"))
    within = Window.partitionBy(*keys, "_rb").orderBy(F.desc("risk"), F.asc("encounter_id"))
    running = rows.select(
        *keys, "_rb", F.sum(F.col("risk") * efficacy).over(within.rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)).alias("_cum"),
        F.row_number().over(within).alias("_pos"))
    reached = (running.join(buckets, [*keys, "_rb"])
               .filter(F.col("_s_before") + F.col("_cum") >= F.col("excess_needed"))
               .groupBy(*keys).agg(F.min(F.col("_n_before") + F.col("_pos")).alias("_m")))
    groups = buckets.select(*keys, "excess_needed").distinct()
    return (groups.join(reached, keys, "left")
            .select(*keys, "excess_needed",
                    F.when(F.col("excess_needed") == 0, F.lit(0)).otherwise(F.col("_m")).cast("long")
                    .alias("stays_needed")))


def care_worklist(scored: DataFrame, k: int = 100, national: Mapping[str, float] | None = None,
                  costs: Mapping[str, float] | None = None) -> DataFrame:
    """Per hospital, the k patients with the largest penalty exposure: the sum of
    risk x cost over their index admissions in categories whose ERR is above 1."""
    cost = _lit_map(costs or K.READMISSION_COSTS)
    nat = _lit_map(national or K.NATIONAL_RATES)
    errs = (scored.groupBy("hospital_id", "hrrp_category")
            .agg((F.sum("readmitted_30d") / F.count(F.lit(1))).alias("_rate"))
            .filter(F.col("_rate") / F.element_at(nat, F.col("hrrp_category")) > 1.0)
            .select("hospital_id", "hrrp_category"))
    exposed = scored.join(errs, ["hospital_id", "hrrp_category"], "left_semi")
    per_patient = (exposed.groupBy("hospital_id", "patient_id")
                   .agg(F.sum(F.col("risk") * F.element_at(cost, F.col("hrrp_category"))).alias("exposure"))
                   .filter(F.col("exposure") > 0))
    w = Window.partitionBy("hospital_id").orderBy(F.desc("exposure"), F.asc("patient_id"))
    return (per_patient.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def intervention_plan_savings(err: DataFrame, hospitals: DataFrame, plan: DataFrame,
                              costs: Mapping[str, float] | None = None) -> DataFrame:
    """Penalty saved per hospital when all cuts of a plan take effect together.

    ``plan`` has hospital_id, category and reduction_pct, the percent by which the
    category's readmission rate falls; a missing row is no cut. The 3% cap applies to the
    hospital's total before and after. Hospitals without a reported revenue are left out."""
    cost = F.element_at(_lit_map(costs or K.READMISSION_COSTS), F.col("category"))
    cut = F.col("readmission_rate") * (1 - F.coalesce("reduction_pct", F.lit(0)) / 100)
    excess = F.greatest(F.lit(0.0), F.col("discharges") * (cut - F.col("national_rate"))) * cost
    totals = err.join(plan, ["hospital_id", "category"], "left").groupBy("hospital_id").agg(
        F.count_if(F.col("reduction_pct") > 0).alias("interventions"),
        F.sum(F.coalesce("excess_cost", F.lit(0.0))).alias("before"),
        F.sum(F.when(cut.isNotNull(), excess).otherwise(0.0)).alias("after"),
        F.sum(F.coalesce(F.col("discharges") * (F.col("readmission_rate") - cut), F.lit(0.0))).alias("prevented_readmissions"))
    revenue = F.col("base_drg_revenue")
    priced = totals.join(hospitals.select("hospital_id", "base_drg_revenue"), "hospital_id").where("base_drg_revenue IS NOT NULL") \
        .withColumn("penalty_before", _penalty_share(F.col("before"), revenue) * revenue) \
        .withColumn("penalty_after", _penalty_share(F.col("after"), revenue) * revenue)
    saved = F.col("penalty_before") - F.col("penalty_after")
    return priced.select(
        "hospital_id", "interventions", "penalty_before", "penalty_after", round_half_away(saved, 2).alias("savings"),
        "prevented_readmissions", round_half_away(F.when(
            F.col("prevented_readmissions") != 0, saved / F.col("prevented_readmissions")), 2).alias("savings_per_prevented"))


def measured_err_alerts(monthly: DataFrame, threshold: float = 1.0, national: Mapping[str, float] | None = None) -> DataFrame:
    """Months in which a hospital's measured ERR for a category crosses the threshold.

    ``monthly`` holds measured admissions and readmissions per hospital, category and
    discharge month. The ERR of a month covers the 12 months that end with it and is
    compared with the one of the latest earlier month that has a row."""
    history = Window.partitionBy("hospital_id", "hrrp_category").orderBy("_month")
    month = F.year("discharge_month") * 12 + F.month("discharge_month")
    rows = monthly.where("hospital_id IS NOT NULL AND hrrp_category <> 'ALL'").withColumn("_month", month)
    for c in ("index_admissions", "readmitted"):
        rows = rows.withColumn(f"_{c}", F.sum(c).over(history.rangeBetween(-11, 0)))
    nat = F.element_at(_lit_map(national or K.NATIONAL_RATES), F.col("hrrp_category"))
    rows = rows.withColumn("err", F.col("_readmitted") / F.col("_index_admissions") / nat) \
        .withColumn("previous_err", F.lag("err").over(history))
    above, was_above = F.col("err") > threshold, F.col("previous_err") > threshold
    return rows.where(above != was_above).select(
        "hospital_id", "hrrp_category", "discharge_month", F.col("_index_admissions").alias("index_admissions"),
        F.col("_readmitted").alias("readmitted"), "previous_err", "err", F.when(above, "above").otherwise("below").alias("direction"))


def care_targeting(flags: DataFrame, scores: DataFrame, national: Mapping[str, float] | None = None,
                   costs: Mapping[str, float] | None = None) -> DataFrame:
    """Every hospital's patients by the penalty exposure that model scores give them.

    ``flags`` are flagged index admissions per category, ``scores`` have encounter_id and
    readmission_risk. Only categories whose measured ERR at the hospital is above 1 count,
    and only stays with a score."""
    nat, cost = (F.element_at(_lit_map(m), F.col("hrrp_category")) for m in (national or K.NATIONAL_RATES, costs or K.READMISSION_COSTS))
    flags = flags.where("hospital_id IS NOT NULL")
    over = flags.groupBy("hospital_id", "hrrp_category").agg((F.avg("readmitted_30d") / nat).alias("err")).where("err > 1")
    stays = flags.join(over, ["hospital_id", "hrrp_category"], "left_semi").join(
        scores.select("encounter_id", "readmission_risk"), "encounter_id").withColumn("cost", cost)
    order = Window.partitionBy("hospital_id").orderBy(F.desc("exposure"), "patient_id")
    return stays.groupBy("hospital_id", "patient_id").agg(
        F.count_distinct("encounter_id").alias("stays"), F.sum("cost").alias("cost_at_stake"),
        F.sum(F.col("readmission_risk") * F.col("cost")).alias("exposure")).withColumn("rank", F.row_number().over(order))
