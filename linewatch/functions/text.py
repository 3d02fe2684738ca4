"""String expressions. Whitespace and digits are always ASCII-only, matching the devices."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split_part,
    substr,
    substring_index,
    trim,
    when,
)

from linewatch.functions.columns import ColumnOrName, as_column

WHITESPACE = " \t\n\x0b\f\r"


def strip_space(text: ColumnOrName) -> Column:
    """Trim all leading and trailing whitespace; Spark's `trim` keeps tabs and carriage returns."""
    return btrim(text, lit(WHITESPACE))


def strip_quotes(text: ColumnOrName) -> Column:
    return btrim(text, lit('"'))


def squeeze_space(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return trim(regexp_replace(text, r"\s+", " "))


def before(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring before the first delimiter, or the whole text if there is none."""
    return substring_index(text, delimiter, 1)


def substring_after_last(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring after the last delimiter, or the whole text if there is none."""
    return substring_index(text, delimiter, -1)


def after_first(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring after the first delimiter, or '' if there is none."""
    return substr(text, length(before(text, delimiter)) + (len(delimiter) + 1))


def field(text: ColumnOrName, delimiter: str, position: int) -> Column:
    """Return the delimited field at the 1-based `position`, or '' if out of range."""
    return split_part(text, lit(delimiter), lit(position))


def tokens(text: ColumnOrName) -> Column:
    """Split the text into whitespace-separated tokens."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def token_at(text: ColumnOrName, position: int) -> Column:
    """Return the token at the 1-based `position`, or '' if out of range."""
    return regexp_extract(text, rf"\A\s*+(?:\S++\s++){{{position - 1}}}(\S+)", 1)


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the whole text matches `pattern`; a `$` anchor would also accept a trailing line break."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast the text to `data_type` if it fully matches `pattern`, else null; a plain cast would accept padding too."""
    return when(full_match(text, pattern), as_column(text).try_cast(data_type))


def digits_as_int(text: ColumnOrName) -> Column:
    return cast_if_matches(text, r"\d{1,9}", "int")


def parse_long(text: ColumnOrName) -> Column:
    return cast_if_matches(text, r"\d{1,18}", "bigint")


def coalesce_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))
