"""Resolve BGP peer owners from stored WHOIS responses and track peer session states."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lag,
    last,
    lead,
    length,
    lit,
    min_by,
    regexp_extract,
    sort_array,
    struct,
    try_element_at,
    when,
)

from linewatch.functions.addresses import ip_to_oid_suffix
from linewatch.functions.columns import latest_non_null
from linewatch.functions.text import field, null_if_empty, squeeze_space
from linewatch.functions.times import day_of, seconds_between
from linewatch.network import Kind, Oid
from linewatch.operators.keyed import join_lookup, union_all
from linewatch.operators.ordered import find_overlap_deltas, running_total
from linewatch.operators.snmp import deduplicate_varbinds
from linewatch.scratch import checkpointed

# The placeholder an AS lookup returns for an unnamed ASN, and the column header that precedes its result.
NO_NAME = "NO_NAME"
AS_REPLY_HEADER = "AS Name"
# Owner attributes of an IP lookup response, in priority order: (line marker, colon-separated field position).
ADDRESS_ATTRIBUTES = {
    "owner": ("owner:", 2),
    "org_name": ("network:Org-Name:", 3),
    "netname": ("netname:", 2),
}
# The values of bgpPeerState, numbered from 1 (RFC 4273).
PEER_STATES = ("idle", "connect", "active", "opensent", "openconfirm", "established")
WALKED_PEER_KEYS = ["device", "target", "index"]


def parse_whois_attributes(whois_lines: DataFrame) -> DataFrame:
    """Parse WHOIS responses into (lookup_key, attribute, value), with one row per non-empty name attribute.

    The `as` attribute is the body of an AS response. Multi-line attributes are concatenated in line order.
    """
    line = col("line")
    attribute_exprs = {
        "as": when(
            col("lookup_key").startswith("AS") & ~line.contains(AS_REPLY_HEADER), line
        )
    }
    for attribute, (marker, position) in ADDRESS_ATTRIBUTES.items():
        attribute_exprs[attribute] = when(
            line.contains(marker), field(line, ":", position)
        )
    ordered_values = sort_array(collect_set(struct("line_no", "piece")))["piece"]
    return (
        whois_lines.withColumns(attribute_exprs)
        .unpivot(["lookup_key", "line_no"], list(attribute_exprs), "attribute", "piece")
        .where("piece is not null")
        .groupBy("lookup_key", "attribute")
        .agg(squeeze_space(array_join(ordered_values, " ")).alias("value"))
        .where("value != ''")
    )


def resolve_as_names(peers: DataFrame, attributes: DataFrame) -> DataFrame:
    """Resolve each distinct peering's name from its AS lookup, falling back to its IP lookup and then `NO_NAME`."""
    is_as_name = col("attribute") == "as"
    names_by_asn = attributes.where(is_as_name & (col("value") != NO_NAME)).select(
        col("lookup_key").alias("as_key"),
        struct("value", "attribute").alias("by_number"),
    )
    priority = array_position(lit(list(ADDRESS_ATTRIBUTES)), col("attribute"))
    names_by_ip = (
        attributes.where(~is_as_name)
        .groupBy(col("lookup_key").alias("peer_ip"))
        .agg(min_by(struct("value", "attribute"), priority).alias("by_address"))
    )
    resolved_name = coalesce("by_number", "by_address")
    return (
        peers.select("device", "peer_ip", "asn")
        .distinct()
        .withColumn("as_key", concat(lit("AS"), col("asn").cast("string")))
        .join(names_by_asn, "as_key", "left")
        .transform(join_lookup, names_by_ip, ["peer_ip"], "left")
        .select(
            "device",
            "peer_ip",
            "asn",
            coalesce(resolved_name["value"], lit(NO_NAME)).alias("as_name"),
            coalesce(resolved_name["attribute"], lit("none")).alias("source"),
        )
    )


def address_family() -> Column:
    return when(col("peer_ip").contains(":"), "ipv6").otherwise("ipv4")


def owner_totals(resolved_peers: DataFrame) -> DataFrame:
    """Count the peerings, routers, addresses and AS numbers per owner."""
    return resolved_peers.groupBy("as_name").agg(
        count("*").alias("peerings"),
        count_if(address_family() == "ipv6").alias("ipv6_peerings"),
        count_distinct("device").alias("routers"),
        count_distinct("peer_ip").alias("addresses"),
        count_distinct("asn").alias("as_numbers"),
    )


def with_state_oid(peers: DataFrame) -> DataFrame:
    """Add each peer's state OID as `target` and its OID suffix as `index`, which is null for an invalid address."""
    target = when(address_family() == "ipv6", Oid.BGP_IPV6_PEER_STATE).otherwise(
        Oid.BGP_PEER_STATE
    )
    return peers.withColumns(
        {"target": target, "index": ip_to_oid_suffix(col("peer_ip"))}
    )


def state_readings(varbinds: DataFrame) -> DataFrame:
    """Parse each peer's state from its last varbind in each walk.

    `state` is null unless the value is an INTEGER from 1 to 6, either bare (`6`) or labelled (`established(6)`).
    """
    state_code = null_if_empty(
        regexp_extract("value", r"\A(?:[a-z]+\((?=.\))|(?=.\z))([1-6])\)?\z", 1)
    ).cast("int")
    state = when(
        col("value_type") == "INTEGER",
        try_element_at(lit(list(PEER_STATES)), state_code),
    )
    is_bare = length("value") == 1
    return deduplicate_varbinds(varbinds).select(
        *WALKED_PEER_KEYS, "poll_ts", state.alias("state"), is_bare.alias("is_bare")
    )


def peer_states(
    peers: DataFrame, captures: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return each peer's latest state, when it began, the session drop count and the router's last successful walk.

    A peer without a valid reading has state `unknown` and one of these `reason` values: `invalid_address`,
    `not_walked`, `walks_failed`, `not_listed` or `unusable_answers`.
    """
    preceding_polls_window = (
        Window.partitionBy(*WALKED_PEER_KEYS)
        .orderBy("poll_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    states = (
        readings.withColumn(
            "previous", last("state", ignorenulls=True).over(preceding_polls_window)
        )
        .groupBy(*WALKED_PEER_KEYS)
        .agg(
            latest_non_null("state", "poll_ts").alias("state"),
            expr(
                "max(poll_ts) filter (where state is not null and not state <=> previous) as since"
            ),
            expr("max(poll_ts) filter (where state is not null) as polled_at"),
            count_if(expr("previous = 'established' and state != previous")).alias(
                "falls"
            ),
        )
    )
    walk_stats = (
        captures.where(col("kind") == Kind.SNMP_VALUES)
        .groupBy("device", "target")
        .agg(
            count("*").alias("walks"),
            expr("max(poll_ts) filter (where ok) as last_good_poll"),
        )
    )
    reason = (
        when(isnull("index"), "invalid_address")
        .when(isnull("walks"), "not_walked")
        .when(isnull("last_good_poll"), "walks_failed")
        .when(isnull("falls"), "not_listed")
        .when(isnull("state"), "unusable_answers")
    )
    return (
        with_state_oid(peers.select("device", "peer_ip").distinct())
        .join(states, WALKED_PEER_KEYS, "left")
        .transform(join_lookup, walk_stats, ["device", "target"], "left")
        .select(
            "device",
            "peer_ip",
            "state",
            "since",
            "polled_at",
            "falls",
            reason.alias("reason"),
            "last_good_poll",
        )
        .fillna({"state": "unknown", "falls": 0})
    )


def find_as_outages(peers: DataFrame, readings: DataFrame) -> DataFrame:
    """Find the periods from when an AS lost its last established session until one was restored.

    Each outage includes the number of sessions and routers seen for that AS by its start. Only first readings
    and up/down changes are processed, in daily blocks, so a very common AS number doesn't cause skew.
    """
    is_up = (col("state") == "established").cast("int")
    was_up = lag(is_up).over(Window.partitionBy(*WALKED_PEER_KEYS).orderBy("poll_ts"))
    session_changes = checkpointed(
        readings.where("state is not null")
        .withColumns(
            {"change": is_up - coalesce(was_up, lit(0)), "is_first": was_up.isNull()}
        )
        .where("is_first or change != 0")
        .join(
            with_state_oid(peers.where("asn is not null").distinct()), WALKED_PEER_KEYS
        )
        .selectExpr("asn", "device", "poll_ts as at", "change", "is_first")
    )
    transitions = find_overlap_deltas(session_changes, ["asn"], 1)
    with_restored_at = transitions.withColumn(
        "restored_at", lead("at").over(Window.partitionBy("asn").orderBy("at"))
    )
    first_readings = session_changes.where("is_first")
    timeline = checkpointed(
        union_all(
            with_restored_at.where("change < 0"),
            first_readings.selectExpr("asn", "at", "true as session"),
            first_readings.groupBy("asn", "device").agg(F.min("at").alias("at")),
        )
        .groupBy("asn", "at")
        .agg(
            *(
                count(name).alias(f"{name}s_added")
                for name in ("change", "session", "device")
            ),
            F.max("restored_at").alias("restored_at"),
        )
    )
    for increment_col, total_col in (
        ("sessions_added", "sessions"),
        ("devices_added", "routers"),
    ):
        timeline = running_total(
            timeline, ["asn"], "at", day_of("at"), col(increment_col), total_col
        )
    outage_duration = seconds_between("at", "restored_at").alias("outage_s")
    outages = timeline.where("changes_added > 0")
    return outages.select(
        "asn",
        col("at").alias("lost_at"),
        "restored_at",
        outage_duration,
        "sessions",
        "routers",
    )
