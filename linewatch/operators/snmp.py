"""Parse SNMP varbinds from walk output and key them by index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    concat,
    expr,
    floor,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    startswith,
    struct,
    substr,
    substring_index,
    try_validate_utf8,
    unhex,
    when,
)

from linewatch.functions.columns import optimizer_barrier
from linewatch.functions.text import (
    after_first,
    substring_after_last,
    before,
    full_match,
    null_if_empty,
    strip_quotes,
    strip_space,
)
from linewatch.network import POLL_KEYS, Kind
from linewatch.operators.captures import successful_capture_lines
from linewatch.operators.keyed import get_latest_per_key
from linewatch.operators.ordered import LINES_PER_BLOCK, running_max
from linewatch.scratch import written

# Matches a numeric OID and ' = ', followed by either an empty quoted string or a type tag and colon.
WALK_LINE_PATTERN = (
    r'\A(?:\.|iso\.)?\d++(?:\.\d++)*+ = \s*+(?:""\s*+\z|[A-Za-z0-9-]++:)'
)
EMPTY_STRING = '""'
# Patterns for lossless decoding of raw output.
VARBIND_PREFIX_PATTERN = (
    r"\A\.(\d++(?:\.\d++)*+ = (?:Hex-STRING|[A-Za-z0-9]++))(?:: |\z)"
)
QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\["\\])*+"'
HEX_PREFIX_PATTERN = r"\A[.\d]++ = Hex-STRING: "
HEX_PAIRS_PATTERN = r"(?:[0-9A-Fa-f]{2}(?: ++|\z))++"


def parse_varbinds(lines: DataFrame) -> DataFrame:
    """Parse `OID = TYPE: value` lines into varbind rows, preserving quotes. All other lines are skipped."""
    typed_value = strip_space(after_first("line", " = "))
    is_empty_string = typed_value == EMPTY_STRING
    return lines.where(col("line").rlike(WALK_LINE_PATTERN)).select(
        *POLL_KEYS,
        "target",
        "line_no",
        btrim(replace(before("line", " = "), lit("iso"), lit("1")), lit(".")).alias(
            "oid"
        ),
        when(is_empty_string, "STRING")
        .otherwise(before(typed_value, ":"))
        .alias("value_type"),
        when(is_empty_string, EMPTY_STRING)
        .otherwise(strip_space(after_first(typed_value, ":")))
        .alias("value"),
    )


def decode_varbinds(lines: DataFrame) -> DataFrame:
    """Losslessly decode raw `.OID = TYPE: value` output, keeping each varbind's first `line_no` and raw `text`.

    A STRING is unquoted and unescaped. A Hex-STRING, which may span several lines, is decoded as UTF-8 into
    a STRING. A type without a colon has a null value. Malformed text has a null `oid`.
    A capture's line numbers must be contiguous and unique. Only Hex-STRING lines are shuffled.
    """
    line = col("line")
    capture_keys = [*POLL_KEYS, "target"]
    is_hex = _starts_hex_string(line) | (
        ~line.startswith(".") & full_match(line, HEX_PAIRS_PATTERN)
    )
    raw_varbinds = (
        lines.where(~is_hex)
        .select(*capture_keys, "line_no", line.alias("text"))
        .unionByName(_merge_hex_continuations(lines.where(is_hex), capture_keys))
        .withColumn(
            "head", optimizer_barrier(regexp_extract("text", VARBIND_PREFIX_PATTERN, 1))
        )
        .withColumn(
            "rest",
            optimizer_barrier(
                when(col("head") != "", substr("text", length("head") + 2)).otherwise(
                    ""
                )
            ),
        )
    )
    oid = substring_index("head", " ", 1)
    type_tag = substring_index("head", " ", -1)
    has_no_value = col("rest") == ""
    raw_value = substr("rest", lit(3))
    unquoted = regexp_replace(
        substr(raw_value, lit(2), length(raw_value) - 2), r"\\(.)", "$1"
    )
    hex_decoded = try_validate_utf8(unhex(replace(raw_value, lit(" "))).cast("string"))
    value = (
        when(has_no_value, None)
        .when(
            type_tag == "STRING",
            when(full_match(raw_value, QUOTED_STRING_PATTERN), unquoted),
        )
        .when(
            type_tag == "Hex-STRING",
            when(full_match(raw_value, HEX_PAIRS_PATTERN), hex_decoded),
        )
        .otherwise(raw_value)
    )
    return raw_varbinds.select(
        *capture_keys,
        "line_no",
        when(has_no_value | value.isNotNull(), null_if_empty(oid)).alias("oid"),
        replace(type_tag, lit("Hex-")).alias("value_type"),
        value.alias("value"),
        "text",
    )


def parse_successful_walks(
    captures: DataFrame, lines: DataFrame, *targets: str
) -> DataFrame:
    """Parse the varbinds of successful walks, optionally filtered to `targets`. Duplicates are kept."""
    return parse_varbinds(
        successful_capture_lines(captures, lines, Kind.SNMP_WALK, *targets)
    )


def is_in_target_subtree() -> Column:
    """Check whether a varbind is in its walk target's subtree. The dot is needed: ifName's OID is a prefix of ifAlias's."""
    return startswith("oid", concat("target", lit(".")))


def last_arc(oid: str = "oid") -> Column:
    return substring_after_last(oid, ".")


def deduplicate_varbinds(varbinds: DataFrame) -> DataFrame:
    """Keep the last varbind per capture and `index`, which is the OID suffix after the target."""
    index = substr("oid", length("target") + 2).alias("index")
    indexed_varbinds = varbinds.where(is_in_target_subtree()).select(
        *POLL_KEYS, "target", index, "line_no", "value_type", "value"
    )
    return get_latest_per_key(
        indexed_varbinds, [*POLL_KEYS, "target", "index"], "line_no"
    )


def extract_string_varbinds(varbinds: DataFrame) -> DataFrame:
    """Return the STRING varbinds in the target subtree, with the last arc as `index` and the unquoted value as `text`."""
    strings = varbinds.where(is_in_target_subtree() & (col("value_type") == "STRING"))
    return strings.select(
        *POLL_KEYS,
        "target",
        "line_no",
        last_arc().alias("index"),
        strip_quotes("value").alias("text"),
    )


def _starts_hex_string(line: Column) -> Column:
    return line.contains("Hex-") & line.rlike(HEX_PREFIX_PATTERN)


def _merge_hex_continuations(
    hex_lines: DataFrame, capture_keys: list[str]
) -> DataFrame:
    """Concatenate each Hex-STRING's first line with its continuation lines. Orphan hex lines remain separate rows."""
    lines = written(hex_lines.select(*capture_keys, "line_no", "line"))
    is_hex_start = _starts_hex_string(col("line"))
    successors = lines.select(
        *capture_keys,
        (col("line_no") + 1).alias("line_no"),
        lit(True).alias("follows_hex"),
    )
    flagged_lines = lines.join(successors, [*capture_keys, "line_no"], "left")
    group_start = when(
        is_hex_start | isnull("follows_hex"),
        struct("line_no", is_hex_start.alias("is_hex")),
    )
    with_group_start = running_max(
        flagged_lines,
        capture_keys,
        "line_no",
        floor(col("line_no") / LINES_PER_BLOCK),
        group_start,
        "opening",
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    grouped_lines = with_group_start.groupBy(
        *capture_keys,
        expr("if(opening.is_hex, opening.line_no, line_no) as first_line"),
    )
    return grouped_lines.agg(
        array_join(sorted_lines, " ").alias("text")
    ).withColumnRenamed("first_line", "line_no")
