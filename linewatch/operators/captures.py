"""Filters for successful captures, their polls and their output rows.

Output tables also contain partial output from failed runs, and a successful run with an empty result writes
no rows. Only the `captures` table distinguishes these cases, so every reader starts from it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from linewatch.functions.times import seconds_between
from linewatch.network import CAPTURE_KEYS, POLL_KEYS, Kind
from linewatch.operators.keyed import join_lookup, matching, union_all


def successful_captures(captures: DataFrame, kind: str, *targets: str) -> DataFrame:
    """Return the successful captures of `kind`, optionally restricted to `targets`. Duplicates are kept."""
    return captures.where(col("ok") & _matches_kind_and_targets(kind, targets))


def successful_polls(captures: DataFrame, kind: str, *targets: str) -> DataFrame:
    """Return the (device, poll_ts) of polls with a successful capture of `kind` for every one of `targets`."""
    successful = successful_captures(captures, kind, *targets)
    if len(targets) < 2:
        return successful.select(*POLL_KEYS).distinct()
    polls = successful.groupBy(*POLL_KEYS).agg(
        has_all_targets(targets, col("target")).alias("whole")
    )
    return polls.where("whole").drop("whole")


def has_all_targets(targets: Sequence[str], target: Column) -> Column:
    """Return an aggregate that checks whether `target` covers all `targets`, or has any value if none are given."""
    if not targets:
        return count(target) > 0
    target_bit = coalesce(
        *(when(target == name, 1 << index) for index, name in enumerate(targets)),
        lit(0)
    )
    return bit_or(target_bit) == (1 << len(targets)) - 1


def get_latest_polls(polls: DataFrame, keys: Sequence[str] = ("device",)) -> DataFrame:
    return polls.groupBy(*keys).agg(F.max("poll_ts").alias("poll_ts"))


def filter_by_polls(df: DataFrame, polls: DataFrame) -> DataFrame:
    """Keep the rows that belong to one of `polls`."""
    return join_lookup(df, polls, POLL_KEYS, "left_semi")


def filter_lines_by_kind(lines: DataFrame, kind: str, *targets: str) -> DataFrame:
    """Return (device, poll_ts, target, line_no, line) for captures of `kind`, whether or not they succeeded."""
    return lines.where(_matches_kind_and_targets(kind, targets)).drop("kind")


def successful_capture_lines(
    captures: DataFrame, lines: DataFrame, kind: str, *targets: str
) -> DataFrame:
    """Restrict `filter_lines_by_kind` to successful captures. Duplicates are left for downstream aggregation."""
    return matching(
        filter_lines_by_kind(lines, kind, *targets),
        successful_captures(captures, kind, *targets),
        [*POLL_KEYS, "target"],
    )


def successful_capture_varbinds(
    captures: DataFrame, varbinds: DataFrame, *targets: str
) -> DataFrame:
    """Return the decoded varbinds of successful captures, optionally restricted to `targets`. Duplicates are kept."""
    target_varbinds = (
        varbinds.where(col("target").isin(*targets)) if targets else varbinds
    )
    return matching(
        target_varbinds,
        successful_captures(captures, Kind.SNMP_VALUES, *targets),
        [*POLL_KEYS, "target"],
    )


def limit_capture_lines(lines: DataFrame, max_lines: int | None) -> DataFrame:
    """Keep the first `max_lines` lines of each capture, or all lines if `max_lines` is None."""
    return lines.where(~_exceeds_line_limit(max_lines))


def find_truncated_captures(lines: DataFrame, max_lines: int | None) -> DataFrame:
    """Return the captures that `limit_capture_lines` truncates, with the number of dropped lines as `lines_cut`."""
    return (
        lines.where(_exceeds_line_limit(max_lines))
        .groupBy(*POLL_KEYS, "target")
        .agg(count_distinct("line_no").alias("lines_cut"))
    )


def with_as_of_poll(
    polls: DataFrame, lookup_polls: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, the timestamp of the device's latest poll in `lookup_polls` at or before each poll."""
    timeline = union_all(
        lookup_polls.select(*POLL_KEYS, col("poll_ts").alias(output_col)),
        polls.withColumn("asked", lit(True)),
    )
    running_window = Window.partitionBy("device").orderBy("poll_ts")
    return (
        timeline.withColumn(output_col, F.max(output_col).over(running_window))
        .where("asked")
        .drop("asked")
    )


def collection_health(
    captures: DataFrame, lines: DataFrame, varbinds: DataFrame, late_after_s: int
) -> DataFrame:
    """Count captures by outcome per device and kind, including captures that appear only in the output tables."""
    has_output = lit(True).alias("has_output")
    is_late = seconds_between("poll_ts", "landed_ts") > late_after_s
    capture_records = union_all(
        captures.select(
            *CAPTURE_KEYS, lit(True).alias("listed"), "ok", is_late.alias("late")
        ),
        lines.select(*CAPTURE_KEYS, has_output),
        varbinds.withColumn("kind", lit(Kind.SNMP_VALUES)).select(
            *CAPTURE_KEYS, has_output
        ),
    )
    capture_flags = capture_records.groupBy(*CAPTURE_KEYS).agg(
        *(F.max(flag).alias(flag) for flag in ("listed", "ok", "late", "has_output"))
    )
    ok = col("ok")
    return capture_flags.groupBy("device", "kind").agg(
        count_if(ok).alias("good"),
        count_if(~ok).alias("failed"),
        count_if(col("listed") & ok.isNull()).alias("undecided"),
        count_if(isnull("listed")).alias("unlisted"),
        count_if(ok & isnull("has_output")).alias("empty_good"),
        count_if("late").alias("late"),
        F.max(when(ok, col("poll_ts"))).alias("last_good_ts"),
    )


def _exceeds_line_limit(max_lines: int | None) -> Column:
    return lit(False) if max_lines is None else col("line_no") > max_lines


def _matches_kind_and_targets(kind: str, targets: Sequence[str]) -> Column:
    is_kind = col("kind") == kind
    return is_kind & col("target").isin(*targets) if targets else is_kind
