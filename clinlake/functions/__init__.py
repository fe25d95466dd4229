"""Column expressions shared by the operators; all built-in Spark functions."""

from clinlake.functions.columns import (
    acute,
    birth_year,
    class_code,
    current_rows,
    global_rank,
    hours_between,
    midnight_utc,
    neighbor_across_buckets,
    null_safe_join,
    time_bucket,
    round_half_away,
    surrogate_id,
    utc_date,
    DAY_US,
    HOUR_US,
)

__all__ = [
    "acute", "birth_year", "class_code", "current_rows", "global_rank", "hours_between", "midnight_utc", "neighbor_across_buckets", "null_safe_join", "time_bucket",
    "round_half_away", "surrogate_id", "utc_date", "DAY_US", "HOUR_US",
]
