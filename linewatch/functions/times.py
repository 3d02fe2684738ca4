"""Conversions between epoch values and UTC timestamps without a time zone (TIMESTAMP_NTZ).

None of them depends on the session time zone. `unix_timestamp`, `date_trunc` and `timestampdiff`
all do, and would shift results on a cluster that isn't set to UTC.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, lit, pmod

from linewatch.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor(exact_seconds_between(start, end)).cast("bigint")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return seconds_between(_epoch(), timestamp)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return (exact_seconds_between(_epoch(), timestamp) * MICROS_PER_SECOND).cast(
        "bigint"
    )


def add_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    return as_column(timestamp) + as_column(seconds).cast("interval second")


def from_epoch(clock: ColumnOrName) -> Column:
    return add_seconds(_epoch(), clock)


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round `value` down to a multiple of `step`, for example to truncate epoch seconds to the hour."""
    return as_column(value) - pmod(value, lit(step))


def clock_day(clock: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(clock) / DAY).cast("int"))


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")
