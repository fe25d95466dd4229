"""What happens during treatment: medication at hand, and lab values over a stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions import class_code, current_rows, surrogate_id, utc_date


def medication_adherence(prescriptions: DataFrame, periods: DataFrame, days: int = 365, adherent: float = 0.8) -> DataFrame:
    """Share of days on which a patient had a prescribed medication at hand.

    ``periods`` is the OMOP observation period. Days count from the first prescription for
    ``days`` days, or to the end of the observation. Patients without two prescription dates
    in that time are left out. Supplies add up: one that comes early starts when the earlier
    ones are used up. So every supplied day is a covered one, but for those after the end.
    The supplies last until the largest, over all dates, of the days before the date plus
    all that is supplied from then on. Prescriptions are summed per date first, so a window
    holds a year of dates at most."""
    supply = F.greatest(F.coalesce("days_supply", F.lit(0)), F.lit(0)).cast("long")
    dates = current_rows(prescriptions).where(
        "medication_code IS NOT NULL AND authored_on IS NOT NULL AND NOT status <=> 'entered-in-error'").groupBy(
            "patient_id", F.trim("medication_code").alias("medication_code"), "authored_on").agg(F.count(F.lit(1)).alias("n"), F.sum(supply).alias("supply"))
    pair = Window.partitionBy("patient_id", "medication_code")
    dates = dates.withColumn("first", F.min("authored_on").over(pair)).withColumn("person_id", surrogate_id("patient_id"))
    last = F.least(F.date_add("first", days - 1), "observation_period_end_date")
    inside = dates.join(periods.where("observation_period_end_date IS NOT NULL").select("person_id", "observation_period_end_date"), "person_id") \
        .withColumn("length", F.date_diff(last, "first") + 1).withColumn("day", F.date_diff("authored_on", "first")).where("day < length")
    onwards = F.sum("supply").over(pair.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    pairs = inside.withColumn("until", F.col("day") + onwards).groupBy("patient_id", "medication_code").agg(
        F.sum("n").alias("prescriptions"), F.count(F.lit(1)).alias("dates"), F.max("length").alias("window_days"),
        F.sum("supply").alias("supply"), F.max("until").alias("until")).where("dates >= 2")
    covered = F.col("supply") - F.greatest(F.col("until") - F.col("window_days"), F.lit(0))
    share = F.col("covered_days") / F.col("window_days")
    return pairs.withColumn("covered_days", covered.cast("int")).select(
        "patient_id", "medication_code", "prescriptions", "window_days", "covered_days", share.alias("pdc"), (share >= adherent).cast("int").alias("adherent"))


def discharge_lab_snapshot(encounters: DataFrame, observations: DataFrame, bucket_days: int = 30) -> DataFrame:
    """The last value of every lab in each finished inpatient stay, and its change.

    A result belongs to all stays of its patient that include its date. Results are first
    reduced to the first and last of each patient, code and date (of one date, the larger
    id is the later). They meet the stays by patient and month, so a patient's stays aren't
    compared with all of that patient's results. Values in different units have no change."""
    bucket = lambda date: F.floor(F.unix_date(date) / bucket_days)
    stays = current_rows(encounters).where(class_code() == "IMP").select(
        F.col("resource_id").alias("encounter_id"), "patient_id", utc_date("period_start").alias("start"), utc_date("period_end").alias("end")) \
        .where("start <= end").withColumn("bucket", F.explode(F.sequence(bucket("start"), bucket("end"))))
    result = F.struct(F.col("effective_date").alias("date"), "resource_id", "value", F.lower(F.trim("unit")).alias("unit"))
    daily = current_rows(observations).where("value IS NOT NULL AND code IS NOT NULL AND effective_date IS NOT NULL").groupBy(
        "patient_id", F.trim("code").alias("code"), "effective_date").agg(
            F.count(F.lit(1)).alias("n"), F.min(result).alias("first"), F.max(result).alias("last")).withColumn("bucket", bucket("effective_date"))
    found = stays.join(daily, ["patient_id", "bucket"]).where("effective_date BETWEEN start AND end").groupBy("encounter_id", "code").agg(
        F.sum("n").alias("results"), F.min("first").alias("first"), F.max("last").alias("last"))
    change = F.when(F.col("first.unit").eqNullSafe(F.col("last.unit")), F.col("last.value") - F.col("first.value"))
    return found.select("encounter_id", "code", "results", F.col("first.value").alias("first_value"), F.col("last.value").alias("last_value"),
                        F.col("last.date").alias("last_date"), "last.unit", change.alias("change"))
