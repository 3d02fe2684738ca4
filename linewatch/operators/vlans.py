"""Transformations for Huawei VLANs, keyed by the index `interface.0.vlan`, and their session counters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    substring_index,
    unix_date,
    when,
)

from linewatch.functions.text import (
    before,
    digits_as_int,
    cast_if_matches,
    coalesce_empty,
)
from linewatch.functions.times import day_of
from linewatch.network import POLL_KEYS
from linewatch.operators.keyed import join_lookup, matching, union_all
from linewatch.operators.snmp import deduplicate_varbinds, last_arc

VLAN_KEYS = ["device", "vlan_index"]


def vlan_indexes(varbinds: DataFrame) -> DataFrame:
    """Extract the VLAN index (the last three arcs) from every walked OID with more than three arcs."""
    index = substring_index("oid", ".", -3)
    return (
        varbinds.where(index != col("oid"))
        .select(*POLL_KEYS, "line_no", index.alias("vlan_index"))
        .distinct()
    )


def monitored_vlans(vlans: DataFrame, allow_list: DataFrame) -> DataFrame:
    return matching(vlans, allow_list, VLAN_KEYS)


def describe_vlans(
    vlans: DataFrame, polls: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Enrich each VLAN with its quoted interface description, from the file identified by its poll's `file_ts`."""
    description_lookup = descriptions.withColumnRenamed("poll_ts", "file_ts")
    return (
        vlans.join(polls, POLL_KEYS)
        .withColumn("if_index", before("vlan_index", "."))
        .transform(
            join_lookup, description_lookup, ["device", "file_ts", "if_index"], "left"
        )
        .select(
            *POLL_KEYS,
            "line_no",
            col("vlan_index").alias("snmp_index_vla"),
            concat(lit('"'), coalesce_empty("description"), lit('"')).alias("if_alias"),
            last_arc("vlan_index").alias("vlan"),
        )
    )


def session_counters(varbinds: DataFrame) -> DataFrame:
    """Return the router-reported session count per poll and VLAN index. `error` gives the reason a count is invalid."""
    is_integer = col("value_type") == "INTEGER"
    return (
        deduplicate_varbinds(varbinds)
        .withColumn(
            "sessions",
            when(is_integer, cast_if_matches("value", r"-?\d{1,10}", "bigint")),
        )
        .withColumn(
            "error", when(~is_integer, "type").when(isnull("sessions"), "value")
        )
        .select(*POLL_KEYS, col("index").alias("vlan_index"), "sessions", "error")
    )


def compare_counts(sessions: DataFrame, counters: DataFrame) -> DataFrame:
    """Reconcile the number of session rows with the router-reported counters, per poll and VLAN tag."""
    combined = union_all(
        sessions.select(*POLL_KEYS, "vlan", lit(True).alias("is_session")),
        counters.select(
            *POLL_KEYS,
            digits_as_int(last_arc("vlan_index")).alias("vlan"),
            "sessions",
            "error",
        ),
    )
    return (
        combined.where("vlan is not null")
        .groupBy(*POLL_KEYS, "vlan")
        .agg(
            count("is_session").alias("counted"),
            when(count("error") == 0, F.sum("sessions")).alias("reported"),
        )
        .withColumn("difference", col("reported") - col("counted"))
    )


def daily_peaks(counters: DataFrame) -> DataFrame:
    """Compute each VLAN's daily session statistics and the change in its peak from the previous calendar day."""
    daily_stats = (
        counters.where("sessions is not null")
        .groupBy(*VLAN_KEYS, day_of("poll_ts").alias("day"))
        .agg(
            count("*").alias("readings"),
            F.min("sessions").alias("min_sessions"),
            F.max("sessions").alias("peak_sessions"),
            avg("sessions").alias("mean_sessions"),
            min_by("poll_ts", struct(-col("sessions"), "poll_ts")).alias("peak_at"),
        )
    )
    previous_day_window = (
        Window.partitionBy(*VLAN_KEYS).orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    return daily_stats.withColumn(
        "peak_change",
        col("peak_sessions") - F.max("peak_sessions").over(previous_day_window),
    )


def list_coverage(
    vlans: DataFrame, allow_list: DataFrame, walked_devices: DataFrame
) -> DataFrame:
    """Compare current VLANs with the allow list, classifying each as `monitored`, `unmonitored`, `missing` or `unpolled`."""
    indexes = (
        union_all(
            vlans.select(*VLAN_KEYS, lit(True).alias("in_walk")),
            allow_list.select(*VLAN_KEYS, lit(True).alias("on_list")),
        )
        .groupBy(*VLAN_KEYS)
        .agg(F.max("in_walk").alias("in_walk"), count("on_list").alias("list_entries"))
    )
    status = (
        when(col("list_entries") == 0, "unmonitored")
        .when(col("in_walk"), "monitored")
        .when(col("was_walked"), "missing")
        .otherwise("unpolled")
    )
    walked_lookup = walked_devices.select("device", lit(True).alias("was_walked"))
    return join_lookup(indexes, walked_lookup, ["device"], "left").select(
        *VLAN_KEYS, status.alias("status"), "list_entries"
    )


def update_registry(
    registry: DataFrame, counters: DataFrame, allow_list: DataFrame
) -> DataFrame:
    """Upsert `session_counters` into the registry's one row per VLAN. Polls must be new but may arrive in any order."""
    updates = counters.selectExpr(
        *VLAN_KEYS,
        "poll_ts as first_seen",
        "poll_ts as last_seen",
        "1 as polls",
        "sessions",
        "if(sessions is null, null, poll_ts) as counted_at",
        "sessions as peak_sessions",
    )
    return (
        union_all(
            registry.drop("monitored"),
            updates,
            allow_list.withColumn("on_list", lit(True)),
        )
        .groupBy(*VLAN_KEYS)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("polls").alias("polls"),
            max_by("sessions", "counted_at").alias("sessions"),
            F.max("counted_at").alias("counted_at"),
            F.max("peak_sessions").alias("peak_sessions"),
            (count("on_list") > 0).alias("monitored"),
        )
        .where("polls > 0")
    )
