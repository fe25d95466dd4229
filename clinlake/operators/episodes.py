"""Readmissions within any kind of history, and per hospital episode.

Both read the acute visits of a history in time order, however many it holds: windows run
per history and day or month (see ``clinlake.functions.histories``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.constants import READMISSION_DAYS, WASHOUT_DAYS
from clinlake.functions import DAY_US, HOUR_US, acute, current_rows, neighbor_across_buckets, time_bucket
from clinlake.functions.histories import next_start, running_max
from clinlake.operators.readmission import acute_visits

#: Discharge dispositions: moved to another facility, and died in hospital.
TRANSFERRED, DIED = "other-hcf", "exp"
TRANSFER_HOURS = 24


def _later(instant: Column, micros: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(instant) + micros)


def _passed_washout(previous_end: Column, start: Column, washout_days: int) -> Column:
    """1 if there is no earlier end, or more than ``washout_days`` whole days lie between."""
    gap = F.unix_micros(start) - F.unix_micros(previous_end)
    return F.when(previous_end.isNull() | (gap >= (washout_days + 1) * DAY_US), 1).otherwise(0)


def history_readmissions(encounters: DataFrame, history: str = "patient_id", washout_days: int = WASHOUT_DAYS,
                         days: int = READMISSION_DAYS) -> DataFrame:
    """Every finished acute visit with the one before it and the next one after it.

    ``history`` names the column whose visits belong together, usually the patient's; a
    missing value is a history of its own. ``index_admission`` is 1 after a washout without
    a visit, ``readmitted_at`` the next start within ``days`` days of the discharge. With
    patients, the index admissions are those of the all-cause readmission flags. A history
    may hold any number of visits: no task reads more than a day of it."""
    visits = acute_visits(encounters).select(
        "*", F.col(history).alias("history_id"), F.coalesce(F.col(history).cast("string"), F.lit("")).alias("key"), F.col("encounter_id").alias("id"))
    finished = visits.where("period_end IS NOT NULL").select("key", "id", F.col("period_end").alias("at"), "history_id", "period_start", "period_end")
    found = next_start(finished, visits.select("key", "id", F.col("period_start").alias("at")), "key").withColumn("day", time_bucket("period_start", 1))
    found = neighbor_across_buckets(found, ["key"], "day", ["period_start", "id"], "period_end", "previous_end")
    soon = F.unix_micros("next_start") - F.unix_micros("period_end") <= days * DAY_US
    return found.withColumn("readmitted_at", F.when(soon, F.col("next_start"))).select(
        F.col("id").alias("encounter_id"), "history_id", "period_start", "period_end", "previous_end",
        _passed_washout(F.col("previous_end"), F.col("period_start"), washout_days).alias("index_admission"),
        "readmitted_at", F.col("readmitted_at").isNotNull().cast("int").alias("readmitted_30d"))


def acute_episode_readmissions(encounters: DataFrame, washout_days: int = WASHOUT_DAYS, days: int = READMISSION_DAYS) -> DataFrame:
    """Acute visits joined to episodes, with each episode's readmission within ``days`` days.

    A finished visit belongs to the running episode of its patient if it starts before the
    latest end so far, or within 24 hours after it if that stay ended with a transfer. Death
    and hospital are those of the stay that ends the episode. An episode that ends in death
    is no index case. A readmission is any acute visit that starts later than what would
    still belong to the episode; visits without an end count for that, but form no episodes."""
    disposition = F.lower(F.trim("discharge_disposition"))
    visits = current_rows(encounters).where(acute() & F.col("period_start").isNotNull()).select(
        F.col("resource_id").alias("encounter_id"), "patient_id", "hospital_id", "period_start", "period_end",
        F.coalesce(disposition == TRANSFERRED, F.lit(False)).alias("transferred"),
        F.coalesce(disposition == DIED, F.lit(False)).cast("int").alias("died"), time_bucket("period_start", 30).alias("month"))
    order, wait = ["period_start", "encounter_id"], TRANSFER_HOURS * HOUR_US
    end = F.struct("period_end", "period_start", "encounter_id", "transferred", "hospital_id", "died")
    finished = running_max(visits.where("period_end IS NOT NULL"), "patient_id", "month", order, end, "latest", current=False)
    reach = lambda stay: _later(stay["period_end"], F.when(stay["transferred"], wait).otherwise(0))
    opens = F.col("latest").isNull() | (F.col("period_start") > reach(F.col("latest")))
    joined = running_max(finished, "patient_id", "month", order, F.when(opens, F.struct(*order)), "first")
    episodes = joined.groupBy("patient_id", "first").agg(F.max(end).alias("last"), F.count(F.lit(1)).alias("visits")).select(
        "patient_id", F.col("first.encounter_id").alias("id"), F.col("first.period_start").alias("episode_start"),
        F.col("last.period_end").alias("episode_end"), "visits", "last.hospital_id", "last.died",
        _later(reach(F.col("last")), 1).alias("at"), time_bucket("first.period_start", 30).alias("month"))
    episodes = neighbor_across_buckets(episodes, ["patient_id"], "month", ["episode_start", "id"], "episode_end", "previous_end")
    starts = visits.select("patient_id", F.col("encounter_id").alias("id"), F.col("period_start").alias("at"))
    soon = F.unix_micros("next_start") - F.unix_micros("episode_end") <= days * DAY_US
    return next_start(episodes, starts, "patient_id").select(
        F.col("id").alias("episode_id"), "patient_id", "hospital_id", "episode_start", "episode_end", "visits", "died",
        F.when(F.col("died") == 1, 0).otherwise(_passed_washout(F.col("previous_end"), F.col("episode_start"), washout_days)).alias("index_episode"),
        F.coalesce(soon, F.lit(False)).cast("int").alias("readmitted_30d"))
