"""Parse, compare and version interface descriptions from alias walks and operator-maintained files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, row_number, when

from linewatch.functions.text import (
    after_first,
    before,
    parse_long,
    strip_space,
    token_at,
)
from linewatch.network import POLL_KEYS
from linewatch.operators.keyed import join_lookup, get_latest_per_key, union_all
from linewatch.operators.snmp import EMPTY_STRING, extract_string_varbinds
from linewatch.operators.timelines import number_polls, aggregate_consecutive_runs

# Delimiter between the index and the text in a descriptions file.
SEPARATOR = " = "
INTERFACE_KEYS = ["device", "if_index"]


def interface_descriptions(aliases: DataFrame) -> DataFrame:
    """Extract non-empty aliases from alias walk varbinds and format each as a descriptions file line."""
    string_varbinds = extract_string_varbinds(
        aliases.where(col("value") != EMPTY_STRING)
    ).distinct()
    return string_varbinds.select(
        "device",
        "line_no",
        col("index").alias("if_index"),
        col("text").alias("description"),
        concat("index", lit(SEPARATOR), "text").alias("file_line"),
    )


def parse_description_entries(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Parse `index = text` lines into (file_keys, if_index, description), keeping the last line per index."""
    entries = lines.where(col("line").contains(SEPARATOR)).select(
        *file_keys,
        "line_no",
        strip_space(before("line", SEPARATOR)).alias("if_index"),
        strip_space(after_first("line", SEPARATOR)).alias("description"),
    )
    return get_latest_per_key(entries, [*file_keys, "if_index"], "line_no").drop(
        "line_no"
    )


def compare_descriptions(entries: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return interfaces whose file entry is `stale`, `missing` or `orphaned` relative to the router's description."""
    file_df = entries.select(*INTERFACE_KEYS, col("description").alias("in_file"))
    latest_descriptions = get_latest_per_key(descriptions, INTERFACE_KEYS, "line_no")
    router_df = latest_descriptions.select(
        *INTERFACE_KEYS, strip_space("description").alias("on_router")
    )
    finding = (
        when(isnull("in_file"), "missing")
        .when(isnull("on_router"), "orphaned")
        .otherwise("stale")
    )
    return (
        file_df.join(router_df, INTERFACE_KEYS, "full")
        .where("not in_file <=> on_router")
        .withColumn("finding", finding)
    )


def extend_alias_history(
    history: DataFrame, aliases: DataFrame, polls: DataFrame
) -> DataFrame:
    """Merge new alias walks into each interface's alias history (SCD Type 2).

    All walks must be newer than those already in `history`. Open versions are assigned poll number 0,
    so they merge with subsequent polls that report the same alias.
    """
    parsed_aliases = extract_string_varbinds(aliases).selectExpr(
        *POLL_KEYS, "line_no", "index as if_index", "text as if_alias"
    )
    observations = get_latest_per_key(
        parsed_aliases, [*POLL_KEYS, "if_index"], "line_no"
    ).join(number_polls(polls, ["device"]), POLL_KEYS)
    first_polls = polls.groupBy("device").agg(F.min("poll_ts").alias("next_ts"))
    open_versions = join_lookup(
        history.where("valid_to is null"), first_polls, ["device"], "left"
    ).select(
        *INTERFACE_KEYS,
        "if_alias",
        col("valid_from").alias("poll_ts"),
        lit(0).alias("poll_no"),
        "next_ts",
    )
    runs = aggregate_consecutive_runs(
        union_all(observations, open_versions), [*INTERFACE_KEYS, "if_alias"]
    ).selectExpr(
        *INTERFACE_KEYS, "if_alias", "first_seen as valid_from", "ended_at as valid_to"
    )
    return (
        union_all(history.where("valid_to is not null"), runs)
        .withColumn(
            "version",
            row_number().over(
                Window.partitionBy(*INTERFACE_KEYS).orderBy("valid_from")
            ),
        )
        .select(*INTERFACE_KEYS, "version", "if_alias", "valid_from", "valid_to")
    )


def parse_pppoe_totals(lines: DataFrame) -> DataFrame:
    """Parse the count from each `TOTAL : n` line of interface statistics; null if the line has no number."""
    total = parse_long(token_at("line", 3)).alias("total")
    total_lines = lines.where(col("line").contains("TOTAL"))
    return total_lines.select(
        *POLL_KEYS, col("target").alias("interface"), "line_no", total
    ).distinct()
