"""Parse vendor-specific PPPoE sessions and normalize them to a common schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    regexp_replace,
    size,
    try_element_at,
    when,
)

from linewatch.functions.columns import optimizer_barrier
from linewatch.functions.listings import extract_key_value_pairs, get_pair_value
from linewatch.functions.text import (
    digits_as_int,
    parse_long,
    coalesce_empty,
    strip_space,
    tokens,
)
from linewatch.network import (
    HUAWEI,
    MIKROTIK,
    POLL_KEYS,
    ROUTER_POLL_KEYS,
    VENDORS,
    Kind,
    Oid,
)
from linewatch.operators.captures import (
    successful_captures,
    successful_capture_lines,
    has_all_targets,
    filter_lines_by_kind,
    filter_by_polls,
)
from linewatch.operators.keyed import join_lookup, union_all
from linewatch.operators.snmp import is_in_target_subtree, last_arc

HUAWEI_WALKS = {
    "login": Oid.SESSION_LOGIN,
    "ip_address": Oid.SESSION_ADDRESS,
    "vlan": Oid.SESSION_VLAN,
    "connection_time": Oid.SESSION_AGE,
}
# The common session schema: the union of both vendors' fields.
SESSION_FIELDS = {
    "snmp_index": "int",
    "login": "string",
    "ip_address": "string",
    "vlan": "string",
    "connection_time": "bigint",
    "uptime": "string",
    "mtu": "string",
}
# Prefixes of the header lines in a `ppp active` listing.
ACTIVE_HEADERS = ("Flags", "Columns", "#")


@dataclass(frozen=True)
class SessionCaptures:
    """The captures that must all succeed for a router's session poll to be complete."""

    kind: str
    targets: tuple[str, ...] = ()


SESSION_CAPTURES = {
    HUAWEI: SessionCaptures(Kind.SNMP_VALUES, tuple(HUAWEI_WALKS.values())),
    MIKROTIK: SessionCaptures(Kind.PPPOE_TERSE),
}


def session_captures(
    captures: DataFrame, vendors: Sequence[str] = VENDORS
) -> DataFrame:
    """Return the successful captures of session polls, tagged with their `vendor`. Duplicates are kept."""
    vendor_captures = [
        successful_captures(captures, required.kind, *required.targets).withColumn(
            "vendor", lit(vendor)
        )
        for vendor, required in SESSION_CAPTURES.items()
        if vendor in vendors
    ]
    return union_all(*vendor_captures).select(*ROUTER_POLL_KEYS, "target", "landed_ts")


def is_complete_poll(target: Column) -> Column:
    """Build an aggregate that checks whether a poll's `session_captures` cover every `target` its vendor requires."""
    vendor_checks = [
        when(col("vendor") == vendor, has_all_targets(required.targets, target))
        for vendor, required in SESSION_CAPTURES.items()
    ]
    return coalesce(*vendor_checks)


def session_polls(captures: DataFrame, vendors: Sequence[str] = VENDORS) -> DataFrame:
    """Return (vendor, device, poll_ts) for every successful session poll, including polls with no sessions."""
    polls = session_captures(captures, vendors).groupBy(*ROUTER_POLL_KEYS)
    return (
        polls.agg(is_complete_poll(col("target")).alias("whole"))
        .where("whole")
        .drop("whole")
    )


def assemble_sessions(varbinds: DataFrame) -> DataFrame:
    """Pivot Huawei's four session walks to one row of raw strings per poll and index in the login walk."""
    session_varbinds = (
        varbinds.where(
            col("target").isin(*HUAWEI_WALKS.values()) & is_in_target_subtree()
        )
        .select(
            *POLL_KEYS,
            "target",
            "line_no",
            "value",
            optimizer_barrier(digits_as_int(last_arc())).alias("snmp_index"),
        )
        .where("snmp_index is not null")
    )
    fields = [
        max_by(
            coalesce_empty("value"), when(col("target") == oid, col("line_no"))
        ).alias(name)
        for name, oid in HUAWEI_WALKS.items()
    ]
    sessions = (
        session_varbinds.groupBy(*POLL_KEYS, "snmp_index")
        .agg(*fields)
        .where("login is not null")
    )
    return sessions.fillna("", subset=list(HUAWEI_WALKS))


def cast_assembled_sessions(assembled: DataFrame) -> DataFrame:
    """Cast the numeric fields of assembled Huawei sessions. A missing age becomes 0; rows without a valid VLAN are kept."""
    age = when(col("connection_time") == "", 0).otherwise(parse_long("connection_time"))
    return assembled.withColumns(
        {"vlan": digits_as_int("vlan"), "connection_time": age}
    )


def normalize_huawei_sessions(assembled: DataFrame) -> DataFrame:
    """Convert assembled Huawei sessions to the common session schema."""
    return _to_common_schema(cast_assembled_sessions(assembled), HUAWEI, "snmp_index")


def parse_terse_sessions(lines: DataFrame) -> DataFrame:
    """Parse one session per non-blank line of a MikroTik `key=value` listing; `vlan` holds the interface."""
    parsed_lines = lines.where(strip_space("line") != "").withColumn(
        "pairs", optimizer_barrier(extract_key_value_pairs("line"))
    )
    return parsed_lines.select(
        *POLL_KEYS,
        "target",
        "line_no",
        regexp_replace(get_pair_value("pairs", "name"), r"\Apppoe-", "").alias("login"),
        get_pair_value("pairs", "interface").alias("vlan"),
        get_pair_value("pairs", "uptime").alias("uptime"),
        get_pair_value("pairs", "mtu").alias("mtu"),
        get_pair_value("pairs", "address").alias("mac"),
    )


def parse_successful_listings(captures: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the `parse_terse_sessions` rows of successful listings. Duplicates are kept.

    Spark would push a semi-join below the parsing and shuffle the raw lines; this join receives only the
    columns that the caller uses.
    """
    successful_keys = (
        successful_captures(captures, Kind.PPPOE_TERSE)
        .select(*POLL_KEYS, "target")
        .distinct()
    )
    return join_lookup(
        parse_terse_sessions(filter_lines_by_kind(lines, Kind.PPPOE_TERSE)),
        successful_keys,
        [*POLL_KEYS, "target"],
    ).drop("target")


def extract_vendor_sessions(
    captures: DataFrame, capture_output: DataFrame, vendor: str
) -> DataFrame:
    """Return a vendor's sessions in the common schema. The caller is expected to join them to all successful polls.

    `capture_output` is the varbinds for Huawei and the lines for MikroTik. Duplicate lines are kept.
    """
    if vendor == HUAWEI:
        return normalize_huawei_sessions(assemble_sessions(capture_output))
    return _to_common_schema(
        parse_successful_listings(captures, capture_output), vendor, "line_no"
    )


def extract_sessions_for_polls(
    captures: DataFrame, capture_output: DataFrame, vendor: str, polls: DataFrame
) -> DataFrame:
    """Like `extract_vendor_sessions`, but parse only the output of the given successful polls."""
    vendor_polls = polls.where(col("vendor") == vendor)
    if vendor == HUAWEI:
        return extract_vendor_sessions(
            captures, filter_by_polls(capture_output, vendor_polls), vendor
        )
    lines = successful_capture_lines(
        filter_by_polls(captures, vendor_polls), capture_output, Kind.PPPOE_TERSE
    )
    return _to_common_schema(parse_terse_sessions(lines), vendor, "line_no")


def active_addresses(
    lines: DataFrame, name_position: int = 3, min_tokens: int = 5
) -> DataFrame:
    """Parse `name` and `address` (the last token) from the columns of a MikroTik `ppp active` listing."""
    data_lines = lines.where(~col("line").rlike(rf"\A(?:{'|'.join(ACTIVE_HEADERS)})"))
    return (
        data_lines.withColumn("tokens", optimizer_barrier(tokens("line")))
        .where(size("tokens") >= min_tokens)
        .select(
            *POLL_KEYS,
            "line_no",
            try_element_at("tokens", lit(name_position)).alias("name"),
            try_element_at("tokens", lit(-1)).alias("address"),
        )
    )


def _to_common_schema(sessions: DataFrame, vendor: str, order_col: str) -> DataFrame:
    """Cast to the common schema, with nulls for missing fields. `order_col` becomes the `row_id` within each poll."""
    available_columns = set(sessions.columns)
    fields = [
        f"cast({name if name in available_columns else 'null'} as {data_type}) as {name}"
        for name, data_type in SESSION_FIELDS.items()
    ]
    return sessions.withColumn("vendor", lit(vendor)).selectExpr(
        *ROUTER_POLL_KEYS, f"bigint({order_col}) as row_id", *fields
    )
