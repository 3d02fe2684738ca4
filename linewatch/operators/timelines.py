"""Track a key, such as a login or an address, across a device's consecutive successful polls.

A disconnected subscriber produces no row, so disconnects must be inferred from missing rows. Each
observation gets its device's poll sequence number, and a gap in those numbers means the key was absent.
Failed and missed polls are not numbered, so they don't create gaps.

Every window partition in this module holds at most one row per poll of one device, regardless of the
device's session count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, max_by, row_number


def number_polls(polls: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Add a 1-based `poll_no` per partition, and the adjacent polls' timestamps as `previous_ts` and `next_ts`."""
    window = Window.partitionBy(*partition_keys).orderBy("poll_ts")
    return polls.withColumns(
        {
            "poll_no": row_number().over(window),
            "previous_ts": lag("poll_ts").over(window),
            "next_ts": lead("poll_ts").over(window),
        }
    )


def poll_order_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by poll number."""
    return Window.partitionBy(*keys).orderBy("poll_no")


def in_previous_poll(keys: Sequence[str]) -> Column:
    """Check whether the previous poll also contains the row's `keys`. Expects one row per key and numbered poll."""
    return lag("poll_no").over(poll_order_window(keys)).eqNullSafe(col("poll_no") - 1)


def missing_from_next_poll(keys: Sequence[str]) -> Column:
    """Check whether a next poll exists and lacks the row's `keys`. Expects one row per key and numbered poll."""
    next_seen_poll_no = lead("poll_no").over(poll_order_window(keys))
    return col("next_ts").isNotNull() & ~next_seen_poll_no.eqNullSafe(
        col("poll_no") + 1
    )


def aggregate_consecutive_runs(
    observations: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate one row per key and numbered poll into runs of consecutive polls (gaps and islands).

    Returns `first_seen`, `last_seen`, `polls`, `ended_at` (the first poll without the key, if any)
    and any additional `aggregates`.
    """
    run_id = col("poll_no") - row_number().over(poll_order_window(keys))
    return (
        observations.withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(
            F.min("poll_ts").alias("first_seen"),
            F.max("poll_ts").alias("last_seen"),
            count("*").alias("polls"),
            max_by("next_ts", "poll_no").alias("ended_at"),
            *aggregates,
        )
        .drop("run")
    )
