"""Expressions for parsing the `key=value` listings and durations in MikroTik router output."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from linewatch.functions.columns import ColumnOrName
from linewatch.functions.text import substring_after_last, before, field
from linewatch.functions.times import DAY, HOUR, MINUTE

# Matches a key of word characters and a value that is either in angle brackets or ends at whitespace.
KEY_VALUE_PATTERN = r"(?<!\w)\w++=(?:<[^>]++>|\S++)"
UPTIME_UNITS = {"w": 7 * DAY, "d": DAY, "h": HOUR, "m": MINUTE, "s": 1}


def extract_key_value_pairs(line: ColumnOrName) -> Column:
    """Extract a line's key-value pairs into one string for `get_pair_value`, each prefixed with a newline.

    Input lines never contain a newline. Using a plain string keeps the lookups in codegen,
    which higher-order functions over arrays and maps don't support.
    """
    return concat_ws("\n", lit(""), regexp_extract_all(line, lit(KEY_VALUE_PATTERN), 0))


def get_pair_value(pairs: ColumnOrName, key: str) -> Column:
    """Return the last value of `key` in `extract_key_value_pairs` output, without angle brackets; '' if absent."""
    return btrim(before(substring_after_last(pairs, f"\n{key}="), "\n"), lit("<>"))


def uptime_seconds(uptime: ColumnOrName) -> Column:
    """Parse a duration such as `1w2d5h7s` into seconds; any other single-line text yields null.

    A single regex replacement turns a valid duration into five newline-separated numbers and leaves other text as is.
    """
    pattern = (
        r"\A(?=.)"
        + "".join(rf"(?:(\d{{1,9}}){unit})?" for unit in UPTIME_UNITS)
        + r"\z"
    )
    numbers = regexp_replace(
        uptime,
        pattern,
        "\n".join(f"0${group}" for group in range(1, len(UPTIME_UNITS) + 1)),
    )
    parts = [
        field(numbers, "\n", position).try_cast("int").cast("bigint") * unit_seconds
        for position, unit_seconds in enumerate(UPTIME_UNITS.values(), 1)
    ]
    return reduce(add, parts)
