"""Discovery documents: JSON arrays of `{#MACRO}` objects from which a monitoring system creates items."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from linewatch.functions.columns import coalesce_zero
from linewatch.operators.keyed import join_lookup, union_all

POLL_DOCUMENT_SCHEMA = (
    "device string, poll_ts timestamp_ntz, entries bigint, document string"
)
ENTRIES_PER_SECTION = 1_000_000

# Macro-to-column mappings for each document type, in output order.
VLAN_MACROS = {
    "{#SNMPINDEXVLA}": "snmp_index_vla",
    "{#IFALIAS}": "if_alias",
    "{#VLAN}": "vlan",
}
SERVICE_MACROS = {"{#SERVICENAME}": "service", "{#SERVICEINTERFACE}": "interface"}
PORT_MACROS = {
    "{#SNMPINDEXOLD}": "if_index",
    "{#ENTPHYSICALNAME}": "if_name",
    "{#IFALIAS}": "if_alias",
    "{#SNMPINDEX}": "ent_index",
    "{#IFALIASOLD}": "ent_name",
}
PEER_MACROS = {"{#PEERADDR}": "peer_ip", "{#PEERAS}": "asn", "{#ASNAME}": "as_name"}


def build_discovery_json(
    df: DataFrame,
    groups: DataFrame,
    order_by: Sequence[str],
    macros: Mapping[str, str],
    envelope: str | None = None,
    parts: Sequence[str] = (),
) -> DataFrame:
    """Build a JSON `document` and its `entries` count for each row of `groups`, such as a poll or a device.

    The document is an array with one object of string values per matching row of `df`, nested under the key
    `envelope` if given. A group with no rows gets an empty array. Entries are sorted by `parts`, then `order_by`.
    Each part, such as a poll, is sorted and serialized separately, so the final task only concatenates strings.
    """
    keys = groups.columns
    fragments = df.withColumns({"fragment": _entry_to_json(macros), "entries": lit(1)})
    fragments = _concat_fragments(fragments, [*keys, *parts], order_by)
    joined = groups.join(
        _concat_fragments(fragments, keys, parts) if parts else fragments, keys, "left"
    )
    prefix, suffix = _envelope_delimiters(envelope)
    document = concat_ws("", lit(prefix), "fragment", lit(suffix))
    return joined.select(*keys, coalesce_zero("entries"), document.alias("document"))


def build_document_lines(
    df: DataFrame,
    devices: DataFrame,
    macros: Mapping[str, str],
    envelope: str | None = None,
    entries_per_section: int = ENTRIES_PER_SECTION,
) -> DataFrame:
    """Build each device's document across all its polls as (device, section, poll_ts, line_no, line) rows.

    Sorted by those columns, the lines concatenate to the output of `build_discovery_json`, but no value holds more
    than one entry. A section is a run of whole polls with about `entries_per_section` entries, which one task can
    write independently.
    """
    polls = df.groupBy("device", "poll_ts").agg(
        count("*").alias("entries"), F.min("line_no").alias("first_line")
    )
    entry_offset = F.sum("entries").over(
        Window.partitionBy("device").orderBy("poll_ts")
    ) - col("entries")
    polls = polls.withColumn("before", entry_offset).withColumn(
        "section", floor(col("before") / entries_per_section)
    )
    separator = when(expr("before > 0 or line_no > first_line"), ",").otherwise("")
    entries = join_lookup(df, polls, ["device", "poll_ts"]).withColumn(
        "line", concat(separator, _entry_to_json(macros))
    )

    def build_delimiter_row(text: str, section: Column, year: str) -> Column:
        sentinel_ts = expr(f"timestamp_ntz '{year}-01-01'")
        return struct(
            section.alias("section"),
            sentinel_ts.alias("poll_ts"),
            lit(text).alias("line"),
        )

    prefix, suffix = _envelope_delimiters(envelope)
    last_sections = (
        union_all(devices, polls)
        .groupBy("device")
        .agg(F.max("section").alias("section"))
    )
    delimiter_rows = array(
        build_delimiter_row(prefix, lit(0).cast("long"), "0001"),
        build_delimiter_row(suffix, coalesce_zero("section"), "9999"),
    )
    lines = union_all(entries, last_sections.select("device", inline(delimiter_rows)))
    return lines.select("device", "section", "poll_ts", "line_no", "line")


def _entry_to_json(macros: Mapping[str, str]) -> Column:
    values = (
        coalesce(col(name).cast("string"), lit("")).alias(macro)
        for macro, name in macros.items()
    )
    return to_json(struct(*values))


def _envelope_delimiters(envelope: str | None) -> tuple[str, str]:
    return (f"{{{json.dumps(envelope)}:[", "]}") if envelope else ("[", "]")


def _concat_fragments(
    fragments: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    sorted_fragments = sort_array(collect_list(struct(*order_by, "fragment")))[
        "fragment"
    ]
    concatenated = array_join(sorted_fragments, ",").alias("fragment")
    return fragments.groupBy(*keys).agg(concatenated, F.sum("entries").alias("entries"))
