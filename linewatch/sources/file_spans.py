"""Prune source files using their min/max poll timestamps.

Spark doesn't push `timestamp_ntz` filters down to Parquet, so every batch would otherwise scan all files received so
far that day. Each job therefore records a file's poll range in its target the first time it sees the file. New and
modified files are always read.
"""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, input_file_name, lit

from linewatch.functions.times import HOUR, epoch_seconds, floor_to_multiple
from linewatch.operators.keyed import union_all
from linewatch.sources.database import Database, Table
from linewatch.sources.telemetry import Telemetry, is_in_files

# Each range covers the whole file, regardless of the `day` it was listed under. Jobs read only the days they process.
FILE_POLL_RANGES = Table(
    "file_spans",
    "file bigint, first_poll timestamp_ntz, last_poll timestamp_ntz, day date",
    divided_by=("day",),
)
# Capture files whose successful polls have all been applied by a vendor's sync. Entries are dropped when the file
# is removed from the source.
PROCESSED_FILES = Table(
    "settled_files",
    "vendor string, file bigint, path string, first_poll timestamp_ntz, last_poll timestamp_ntz",
)


def prune_source_files(
    tables: Telemetry, table_names: Sequence[str], polls: DataFrame, database: Database
) -> tuple[Telemetry, DataFrame]:
    """Return the source without files known to contain none of `polls`, and `FILE_POLL_RANGES` rows for new files."""
    hourly_ranges = (
        polls.groupBy(floor_to_multiple(epoch_seconds("poll_ts"), HOUR))
        .agg(*_poll_range_aggregates())
        .collect()
    )
    days = sorted({poll_range.first_poll.date() for poll_range in hourly_ranges})
    known_ranges = database.read(FILE_POLL_RANGES, days).collect()
    source = Telemetry(
        tables.spark,
        tables.folder,
        days,
        _non_overlapping_files(known_ranges, hourly_ranges),
    )
    file_polls = union_all(
        *(source.with_files(name).select("file", "poll_ts") for name in table_names)
    )
    new_ranges_df = (
        file_polls.where(~is_in_files([r.file for r in known_ranges]))
        .groupBy("file")
        .agg(*_poll_range_aggregates())
        .dropna()
    )
    return source, new_ranges_df.withColumn("day", explode(lit(days)))


def find_unprocessed_captures(
    tables: Telemetry, vendor: str, database: Database
) -> tuple[DataFrame, DataFrame]:
    """Return the captures that may contain new polls, and the `PROCESSED_FILES` rows to store after syncing them.

    A poll's walks can span several files, so a processed file is reread if its time range overlaps a new file's.
    """
    stored_df = database.read(PROCESSED_FILES)
    captures = tables.with_files("captures")
    input_paths = set(captures.inputFiles())
    matches_vendor = col("vendor") == vendor
    processed_ranges = [
        r for r in stored_df.where(matches_vendor).collect() if r.path in input_paths
    ]
    unread_df = captures.where(~is_in_files([r.file for r in processed_ranges])).select(
        "file", "poll_ts"
    )
    new_ranges_df = (
        unread_df.withColumn("path", input_file_name())
        .groupBy("file", "path")
        .agg(*_poll_range_aggregates())
        .dropna()
    )
    new_ranges = new_ranges_df.collect() if processed_ranges else []
    changed_paths = {r.path for r in new_ranges}
    retained_df = stored_df.where(
        ~matches_vendor
        | is_in_files([r.file for r in processed_ranges if r.path not in changed_paths])
    )
    unprocessed_df = captures.where(
        ~is_in_files(_non_overlapping_files(processed_ranges, new_ranges))
    ).drop("file")
    return unprocessed_df, union_all(
        retained_df, new_ranges_df.withColumn("vendor", lit(vendor))
    )


def _non_overlapping_files(
    file_ranges: Sequence[Row], query_ranges: Sequence[Row]
) -> list[int]:
    """Return the IDs of files whose poll range overlaps none of `query_ranges`.

    A file qualifies if every query range that starts at or before its last poll ends before its first poll.
    """
    query_ranges = sorted(query_ranges, key=lambda r: r.first_poll)
    starts = [r.first_poll for r in query_ranges]
    running_max_end = list(
        accumulate((r.last_poll for r in query_ranges), max, initial=datetime.min)
    )
    return [
        r.file
        for r in file_ranges
        if running_max_end[bisect_right(starts, r.last_poll)] < r.first_poll
    ]


def _poll_range_aggregates() -> tuple[Column, Column]:
    return F.min("poll_ts").alias("first_poll"), F.max("poll_ts").alias("last_poll")
