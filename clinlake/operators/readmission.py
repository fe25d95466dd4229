"""30-day readmission measurement: index admissions, readmission flags and rates.

Plan shape. Encounters are reduced to their current version (one shuffle on
resource_id), then everything else is keyed on patient_id, so the washout
windows, the readmission lookup and the per-category pairing all run on one
hash partitioning of the visits.

The readmission test "another acute visit starts within [end, end + 30 days]"
is an as-of lookup, not a range join: starts and discharges are put in one
event stream per patient and a window finds the nearest later start. That is
linear per patient, where an equi-join on patient with a BETWEEN residual would
emit every pair of a patient's visits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.constants import CATEGORIES, HRRP_CODES, READMISSION_DAYS, WASHOUT_DAYS
from clinlake.functions import (
    DAY_US, acute, current_rows, hours_between, midnight_utc, neighbor_across_buckets, null_safe_join,
    round_half_away, time_bucket, utc_date,
)

VISIT_COLUMNS = ["encounter_id", "patient_id", "hospital_id", "period_start", "period_end", "los_hours"]
CATEGORY_VISIT_COLUMNS = ["encounter_id", "patient_id", "hospital_id", "hrrp_category",
                          "period_start", "period_end", "los_hours"]


def acute_visits(encounters: DataFrame) -> DataFrame:
    """Current acute (inpatient or emergency) visits with a start time."""
    return (current_rows(encounters)
            .filter(acute("class_code") & F.col("period_start").isNotNull())
            .select(F.col("resource_id").alias("encounter_id"), "patient_id", "hospital_id",
                    "period_start", "period_end"))


WASHOUT_BUCKET_DAYS = 30


def flag_finished_visits(acute_df: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Finished acute visits with ``readmitted_30d``: 1 when another acute visit of the
    same patient starts in [period_end, period_end + days], both ends inclusive.

    Starts (kind 0) and discharges (kind 1) form one event stream, windowed per
    (patient, time bucket of ``days`` width) so a patient with a very long history
    is spread over many tasks. A discharge in bucket k can only be followed within
    ``days`` by starts in buckets k and k + 1, so every start is also copied into the
    bucket before its own. Ordered by time descending with discharges before starts
    at equal times, the last start seen before a discharge is the nearest start
    strictly after it. A visit that ends before it starts can find its own start there
    and takes the next one instead. Starts at exactly the discharge instant are counted
    over the peers of that instant, less the visit's own start when it lasted no time.
    """
    width = max(int(days), 1)
    nul = {c: F.lit(None).cast(acute_df.schema[c].dataType) for c in ("hospital_id", "period_start", "period_end")}

    def event(t, kind, bucket, payload: bool):
        cols = {c: (F.col(c) if payload else nul[c]) for c in ("hospital_id", "period_start", "period_end")}
        return F.struct(t.alias("_t"), F.lit(kind).alias("_kind"), bucket.alias("_b"),
                        *[v.alias(k) for k, v in cols.items()])

    sb, eb = time_bucket("period_start", width), time_bucket("period_end", width)
    kinds = F.array(event(F.col("period_start"), 0, sb, False), event(F.col("period_start"), 0, sb - 1, False),
                    F.when(F.col("period_end").isNotNull(), event(F.col("period_end"), 1, eb, True)))
    events = (acute_df.select("patient_id", "encounter_id", F.explode(kinds).alias("_e"))
              .filter(F.col("_e").isNotNull()).select("patient_id", "encounter_id", "_e.*"))

    later = (Window.partitionBy("patient_id", "_b")
             .orderBy(F.col("_t").desc(), F.col("_kind").desc(), F.col("encounter_id"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_instant = (Window.partitionBy("patient_id", "_b").orderBy("_t")
                    .rangeBetween(Window.currentRow, Window.currentRow))
    is_start = F.col("_kind") == 0
    following = F.last(F.when(is_start, F.col("_t")), ignorenulls=True).over(
        later.rowsBetween(Window.unboundedPreceding, -1))
    nearest = F.last(F.when(is_start, F.struct("_t", "encounter_id", "_following")), ignorenulls=True).over(later)
    next_start = F.when(F.col("_nearest.encounter_id") == F.col("encounter_id"), F.col("_nearest._following")) \
        .otherwise(F.col("_nearest._t"))
    starts_at_end = F.count(F.when(F.col("_kind") == 0, 1)).over(same_instant)

    flagged = (events
               .withColumn("_following", following)
               .withColumn("_nearest", nearest)
               .withColumn("_next", next_start)
               .withColumn("_peers", starts_at_end)
               .filter(F.col("_kind") == 1))
    own_start_at_end = F.when(F.col("period_start") == F.col("period_end"), 1).otherwise(0)
    within = (F.unix_micros("_next") - F.unix_micros("period_end")) <= F.lit(days * DAY_US)
    readmitted = (F.coalesce(within, F.lit(False))
                  | ((F.col("_peers") - own_start_at_end) > 0))
    return flagged.select(
        "encounter_id", "patient_id", "hospital_id", "period_start", "period_end",
        hours_between("period_start", "period_end").alias("los_hours"),
        readmitted.cast("int").alias("readmitted_30d"))


def _after_washout(visits: DataFrame, keys: Sequence[str], washout_days: int) -> DataFrame:
    """Keep visits whose previous visit in ``keys`` (by start, then id) is absent or
    ended more than ``washout_days`` whole days before this start.

    The previous visit is found per (keys, start bucket), with the first visit of a
    bucket taking the last visit of the nearest earlier bucket, so the window never
    needs one key's whole history in one task.
    """
    bucketed = visits.withColumn("_sb", time_bucket("period_start", WASHOUT_BUCKET_DAYS))
    with_prev = neighbor_across_buckets(bucketed, keys, "_sb", ["period_start", "encounter_id"],
                                        "period_end", "_prev_end", "lag")
    gap = F.unix_micros("period_start") - F.unix_micros(F.col("_prev_end"))
    return (with_prev.filter(F.col("_prev_end").isNull() | (gap >= F.lit((washout_days + 1) * DAY_US)))
            .drop("_prev_end", "_sb"))


def allcause_readmission_flags(encounters: DataFrame, washout_days: int = WASHOUT_DAYS,
                               days: int = READMISSION_DAYS) -> DataFrame:
    """All-cause index admissions with their 30-day readmission flag."""
    flagged = flag_finished_visits(acute_visits(encounters), days)
    return _after_washout(flagged, ["patient_id"], washout_days).select(*VISIT_COLUMNS, "readmitted_30d")


def allcause_index_admissions(encounters: DataFrame, washout_days: int = WASHOUT_DAYS) -> DataFrame:
    """Finished acute visits with no finished acute visit of the patient ending
    within the washout before their start."""
    return allcause_readmission_flags(encounters, washout_days).select(*VISIT_COLUMNS)


def code_map_column(code_map: Mapping[str, Sequence[str]] | None = None) -> Column:
    """A literal code -> category map; small and fixed, so it stays in generated code."""
    pairs = [(code, cat) for cat, codes in (code_map or HRRP_CODES).items() for code in codes]
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def hrrp_conditions(conditions: DataFrame,
                    code_map: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Current conditions whose trimmed code is a readmission-program code, with the
    category and onset day (midnight UTC of the onset date)."""
    code = F.trim(F.col("code"))
    return (current_rows(conditions)
            .filter(F.col("onset").isNotNull() & F.col("code").isNotNull())
            .withColumn("hrrp_category", F.element_at(code_map_column(code_map), code))
            .filter(F.col("hrrp_category").isNotNull())
            .select(F.col("resource_id").alias("condition_id"), "patient_id",
                    code.alias("code"), "hrrp_category",
                    midnight_utc(utc_date("onset")).alias("onset_day")))


def _first_onsets(conditions: DataFrame, code_map=None) -> DataFrame:
    # Earliest onset per patient and category: at most six rows per patient, so the
    # join below cannot multiply a patient's visits by more than six.
    return (hrrp_conditions(conditions, code_map)
            .groupBy("patient_id", "hrrp_category")
            .agg(F.min("onset_day").alias("_first_onset")))


def _category_visits(flagged: DataFrame, conditions: DataFrame, code_map=None) -> DataFrame:
    onsets = _first_onsets(conditions, code_map)
    return (flagged.join(onsets, "patient_id")
            .filter(F.col("_first_onset") <= F.col("period_start"))
            .drop("_first_onset"))


def condition_visits(encounters: DataFrame, conditions: DataFrame, code_map=None) -> DataFrame:
    """Each finished acute visit paired with every category the patient already had
    at the visit start; several matching conditions still give one row."""
    flagged = flag_finished_visits(acute_visits(encounters))
    return _category_visits(flagged, conditions, code_map).select(*CATEGORY_VISIT_COLUMNS)


def condition_readmission_flags(encounters: DataFrame, conditions: DataFrame,
                                washout_days: int = WASHOUT_DAYS, days: int = READMISSION_DAYS,
                                code_map=None) -> DataFrame:
    """Per-category index admissions, flagged for any-cause readmission."""
    flagged = flag_finished_visits(acute_visits(encounters), days)
    pairs = _category_visits(flagged, conditions, code_map)
    return (_after_washout(pairs, ["patient_id", "hrrp_category"], washout_days)
            .select(*CATEGORY_VISIT_COLUMNS, "readmitted_30d"))


def condition_index_admissions(encounters: DataFrame, conditions: DataFrame,
                               washout_days: int = WASHOUT_DAYS, code_map=None) -> DataFrame:
    """Per-category index admissions after the washout within patient and category."""
    return condition_readmission_flags(encounters, conditions, washout_days,
                                       code_map=code_map).select(*CATEGORY_VISIT_COLUMNS)


ALL = "ALL"


def _onset_maps(conditions: DataFrame, code_map=None) -> DataFrame:
    """One row per patient: a map category -> earliest onset day."""
    return (_first_onsets(conditions, code_map)
            .groupBy("patient_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("hrrp_category", "_first_onset"))).alias("_onsets")))


def combined_readmission_flags(encounters: DataFrame, conditions: DataFrame,
                               washout_days: int = WASHOUT_DAYS, days: int = READMISSION_DAYS,
                               code_map=None) -> DataFrame:
    """All-cause (category 'ALL') and per-category index admissions with their flag,
    from one flagging pass and one washout window.

    Each finished acute visit is expanded into 'ALL' plus every category whose first
    onset is on or before its start (read from a per-patient onset map, so the join
    matches at most one row per visit); the washout then runs per (patient, category),
    which the patient partitioning already satisfies.
    """
    flagged = flag_finished_visits(acute_visits(encounters), days)
    joined = flagged.join(_onset_maps(conditions, code_map), "patient_id", "left")
    held = F.map_keys(F.map_filter("_onsets", lambda k, v: v <= F.col("period_start")))
    cats = F.array_union(F.array(F.lit(ALL)), F.coalesce(held, F.array().cast("array<string>")))
    rows = joined.select(*VISIT_COLUMNS, "readmitted_30d", F.explode(cats).alias("hrrp_category"))
    return _after_washout(rows, ["patient_id", "hrrp_category"], washout_days).select(
        *CATEGORY_VISIT_COLUMNS, "readmitted_30d")


def readmission_flags(encounters: DataFrame, conditions: DataFrame,
                      washout_days: int = WASHOUT_DAYS, days: int = READMISSION_DAYS,
                      code_map=None) -> tuple[DataFrame, DataFrame]:
    """All-cause and per-category flags as two frames (both read one combined plan)."""
    combined = combined_readmission_flags(encounters, conditions, washout_days, days, code_map)
    allcause = combined.filter(F.col("hrrp_category") == ALL).select(*VISIT_COLUMNS, "readmitted_30d")
    return allcause, combined.filter(F.col("hrrp_category") != ALL)


def _totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("index_admissions"),
        F.countDistinct("patient_id").alias("patients"),
        F.coalesce(F.sum("readmitted_30d"), F.lit(0)).cast("long").alias("readmitted"),
        F.avg("los_hours").alias("_avg_los"))


def _rate(readmitted: str = "readmitted", n: str = "index_admissions") -> Column:
    return round_half_away(F.try_divide(F.col(readmitted).cast("double"), F.col(n).cast("double")), 4)


def readmission_overall(flags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Index admissions, patients, readmitted, rate (4 dp) and mean stay in hours (1 dp)."""
    return _totals(flags, by).select(
        *by, F.col("index_admissions").cast("long"), F.col("patients").cast("long"), "readmitted",
        _rate().alias("readmission_rate"),
        round_half_away("_avg_los", 1).alias("avg_los_hours"))


def _category_grid(groups: DataFrame, by: Sequence[str]) -> DataFrame:
    return groups.select(*by, F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("hrrp_category"))


def readmission_by_condition(category_flags: DataFrame, by: Sequence[str] = (),
                             groups: DataFrame | None = None) -> DataFrame:
    """Index admissions, readmitted and rate per category: six rows per group even
    when a category is empty (0 admissions, NULL rate; a true 0 stays 0)."""
    totals = _totals(category_flags, [*by, "hrrp_category"])
    if by:
        base = groups if groups is not None else category_flags.select(*by).distinct()
        grid = _category_grid(base.select(*by).distinct(), by)
        joined = null_safe_join(grid, totals, [*by, "hrrp_category"], "left")
    else:
        grid = category_flags.sparkSession.createDataFrame(
            [(c, i) for i, c in enumerate(CATEGORIES)], "hrrp_category string, _ord int")
        joined = F.broadcast(grid).join(totals, "hrrp_category", "left").orderBy("_ord")
    return joined.select(
        *by, "hrrp_category",
        F.coalesce(F.col("index_admissions"), F.lit(0)).cast("long").alias("index_admissions"),
        F.coalesce(F.col("readmitted"), F.lit(0)).cast("long").alias("readmitted"),
        _rate().alias("readmission_rate"))


def readmission_monthly_by_hospital(encounters: DataFrame, conditions: DataFrame) -> DataFrame:
    """All-cause ('ALL') and per-category rates per hospital and discharge month.

    Flags are set over each patient's whole history before grouping, so a
    readmission at another hospital or in the next month still counts.
    """
    combined = combined_readmission_flags(encounters, conditions)
    month = F.trunc(utc_date("period_end"), "month").alias("discharge_month")
    return (combined.groupBy("hospital_id", month, "hrrp_category")
            .agg(F.count(F.lit(1)).alias("index_admissions"),
                 F.sum("readmitted_30d").cast("long").alias("readmitted"))
            .select("hospital_id", "discharge_month", "hrrp_category",
                    F.col("index_admissions").cast("long"), "readmitted",
                    _rate().alias("readmission_rate")))


def readmission_baseline(combined: DataFrame, by: Sequence[str] = ("hospital_id",)) -> DataFrame:
    """Seven rows per group: 'ALL' and the six categories, with index admissions,
    patients, readmitted, rate (4 dp) and mean stay (1 dp). With grouping columns,
    only groups with an all-cause index admission appear; without, the single
    population group always appears.

    Two aggregations: per (group, category, patient) first, which the patient
    partitioning of the flags already satisfies (no shuffle), then per group with
    one conditional aggregate per category, so distinct patients need no
    distinct-aggregate expansion and empty categories still get a row.
    """
    by = list(by)
    per_patient = combined.groupBy(*by, "hrrp_category", "patient_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("readmitted_30d").alias("_r"), F.sum("los_hours").alias("_los"))
    cats = [ALL, *CATEGORIES]
    aggs = []
    for i, c in enumerate(cats):
        hit = F.col("hrrp_category") == c
        aggs += [F.sum(F.when(hit, F.col("_n"))).alias(f"n{i}"), F.count_if(hit).alias(f"p{i}"),
                 F.sum(F.when(hit, F.col("_r"))).alias(f"r{i}"), F.sum(F.when(hit, F.col("_los"))).alias(f"l{i}")]
    wide = per_patient.groupBy(*by).agg(*aggs)
    if by:
        wide = wide.filter(F.col("n0") > 0)
    rows = F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"n{i}").alias("n"), F.col(f"p{i}").alias("p"),
                              F.col(f"r{i}").alias("r"), F.col(f"l{i}").alias("l"))
                     for i, c in enumerate(cats)])
    long = wide.select(*by, F.inline(rows))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return long.select(
        *by, "category", n.alias("index_admissions"),
        F.coalesce(F.col("p"), F.lit(0)).cast("long").alias("patients"),
        F.coalesce(F.col("r"), F.lit(0)).cast("long").alias("readmitted"),
        round_half_away(F.try_divide(F.col("r").cast("double"), n.cast("double")), 4).alias("readmission_rate"),
        round_half_away(F.try_divide(F.col("l").cast("double"), n.cast("double")), 1).alias("avg_los_hours"))


def population_baseline(combined: DataFrame) -> DataFrame:
    """The whole-population baseline in long form: an 'ALL' row and one row per
    category (always six), as priced by the penalty model. Category rows carry no
    patient count or mean stay."""
    b = readmission_baseline(combined, by=())
    is_all = F.col("category") == ALL
    return b.select("category", "index_admissions",
                    F.when(is_all, F.col("patients")).alias("patients"), "readmission_rate",
                    F.when(is_all, F.col("avg_los_hours")).alias("avg_los_hours"))
