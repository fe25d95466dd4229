"""Column helpers: versions, ids, rounding and time arithmetic.

Time helpers work on absolute instants (microseconds since the epoch), so their
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.constants import ACUTE_CLASSES

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def current_rows(df: DataFrame, key: str = "resource_id", version: str = "version_id") -> DataFrame:
    """Keep the latest version of each resource; exact copies collapse to one row.

    Rows equal in (key, version) are copies, so any one of the top rows will do.
    Spark plans ``row_number() == 1`` as a WindowGroupLimit that also runs before
    the shuffle, so a resource with many copies is reduced map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def class_code(col: str = "class_code") -> Column:
    """Visit class, trimmed and upper-cased."""
    return F.upper(F.trim(F.col(col)))


def acute(col: str = "class_code") -> Column:
    """True for inpatient and emergency visits."""
    return class_code(col).isin(*ACUTE_CLASSES)


def surrogate_id(col: str | Column) -> Column:
    """Stable non-negative id: the first 15 hex digits of the MD5 of the text.

    The same text gives the same id in every table, so foreign keys need no lookup.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(c), 1, 15), 16, 10).cast("long")


def round_half_away(col: str | Column, digits: int) -> Column:
    """Round half away from zero in doubles: sign(x) * floor(|x| * 10^d + 0.5) / 10^d."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return (F.signum(c) * F.floor(F.abs(c) * scale + 0.5) / scale).cast("double")


def _floor_div(micros: Column, unit: int) -> Column:
    # The numerator is an exact multiple of unit, so the double quotient is exact.
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_date(col: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(_floor_div(F.unix_micros(c), DAY_US).cast("int"))


def midnight_utc(date_col: str | Column) -> Column:
    """Midnight UTC at the start of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.timestamp_micros(F.unix_date(c).cast("long") * F.lit(DAY_US))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed hours from start to end, truncated toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    diff = F.unix_micros(e) - F.unix_micros(s)
    # Java remainder keeps the dividend's sign, so this truncates toward zero.
    return ((diff - diff % F.lit(HOUR_US)) / F.lit(HOUR_US)).cast("long")


def birth_year(col: str = "birth_date_text") -> Column:
    """Birth year from the date as sent (YYYY, YYYY-MM or YYYY-MM-DD)."""
    return F.expr(f"try_cast(substring({col}, 1, 4) as bigint)")


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping the left key columns.

    Used where a NULL key is a group of its own (visits without a hospital)."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def time_bucket(col: str | Column, width_days: int) -> Column:
    """Index of the ``width_days``-wide UTC time bucket holding an instant."""
    c = F.col(col) if isinstance(col, str) else col
    return _floor_div(F.unix_micros(c), width_days * DAY_US)


def neighbor_across_buckets(df: DataFrame, keys, bucket: str, order, value: str, out: str,
                            direction: str = "lag") -> DataFrame:
    """``lag`` (previous) or ``lead`` (next) of ``value`` per ``keys`` in ``order``,
    computed per (keys, bucket) so one key's rows spread over many tasks.

    ``bucket`` must be non-decreasing in ``order`` within a key. Inside a bucket the
    window gives the neighbour; the first (or last) row of a bucket takes the last
    (or first) value of the nearest non-empty earlier (or later) bucket, read from a
    table of one row per (keys, bucket).
    """
    keys, order = list(keys), list(order)
    # One explicit exchange feeds both the edge table and the window, so Spark can
    # reuse it instead of recomputing the input for each branch.
    df = df.repartition(*keys, bucket)
    within = Window.partitionBy(*keys, bucket).orderBy(*order)
    fn = F.lag if direction == "lag" else F.lead
    edge = F.max_by if direction == "lag" else F.min_by
    ends = df.groupBy(*keys, bucket).agg(edge(F.col(value), F.struct(*order)).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy(bucket)
    carry = ends.select(*keys, bucket, fn("_edge").over(across).alias("_carry"))
    local = df.withColumn("_local", fn(value).over(within)) \
        .withColumn("_is_edge", fn(F.lit(1)).over(within).isNull())
    joined = local.join(carry, [*keys, bucket], "left")
    return (joined.withColumn(out, F.when(F.col("_is_edge"), F.col("_carry")).otherwise(F.col("_local")))
            .drop("_local", "_is_edge", "_carry"))


def global_rank(df: DataFrame, order, out: str = "_rank", buckets: int = 64) -> DataFrame:
    """Consecutive 1-based rank of every row in ``order`` (a unique ordering that starts
    with a numeric column) without moving all rows to one task.

    Fixed value boundaries of the first column, near its quantiles, deal the rows into
    buckets. A row's rank is the number of rows in lower buckets plus its position in its
    own. The boundaries are literals, so counting and ranking always agree on the buckets.
    """
    order = list(order)
    bounds = sorted(set(df.approxQuantile(order[0], [i / buckets for i in range(1, buckets)], 0.001)))
    # Null values sort first and lie in the lowest bucket.
    bucket = sum((F.when(F.col(order[0]) >= b, 1).otherwise(0) for b in bounds), F.lit(0))
    dealt = df.withColumn("_bucket", bucket)
    counts = dealt.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket, so this unpartitioned window is bounded.
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order)
    return (dealt.withColumn("_pos", F.row_number().over(within)).join(F.broadcast(offsets), "_bucket")
            .withColumn(out, (F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_bucket", "_pos", "_offset"))
