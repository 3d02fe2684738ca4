"""Infer network topology from telemetry: links between routers, and subscribers who share equipment or a fault."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    size,
    sort_array,
    struct,
    upper,
)

from linewatch.functions.text import before, full_match
from linewatch.network import ROUTER_KEYS, ROUTER_LOGIN_KEYS
from linewatch.operators.graphs import (
    connected_components,
    descendant_counts,
    distances_to_root,
)
from linewatch.operators.keyed import (
    join_lookup,
    matching,
    union_all,
    with_group_aggregates,
    with_unique_ids,
)
from linewatch.operators.overlaps import find_overlap_matches
from linewatch.scratch import checkpointed, written

MAC_PATTERN = r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"
# Network operators set the description of a port that connects to another router to `DEVICE--port`.
NEIGHBOUR_SEPARATOR = "--"


def group_logins_by_mac(sessions: DataFrame) -> DataFrame:
    """Group logins into connected components linked by shared MAC addresses.

    Each login is linked only to the minimum login of each of its MACs, so a cloned MAC adds one edge
    per login, not one per pair.
    """
    login_macs = sessions.where(
        (col("login") != "") & full_match("mac", MAC_PATTERN)
    ).select("login", upper("mac").alias("mac"))
    login_macs = checkpointed(
        with_group_aggregates(
            login_macs.distinct(), ["mac"], F.min("login").alias("anchor")
        )
    )
    components = connected_components(
        login_macs.selectExpr("login as a", "anchor as b")
    )
    logins = (
        login_macs.groupBy("login")
        .agg(count_if(col("login") == col("anchor")).alias("anchored_macs"))
        .join(components.withColumnRenamed("node", "login"), "login", "left")
        .withColumn("group_id", coalesce("root", "login"))
    )
    totals = count("*").alias("group_logins"), F.sum("anchored_macs").alias(
        "group_macs"
    )
    return with_group_aggregates(logins, ["group_id"], *totals).select(
        "login", "group_id", "group_logins", "group_macs"
    )


def group_logins_by_joint_drops(drops: DataFrame, min_joint_drops: int) -> DataFrame:
    """Group a router's logins into connected components linked by at least `min_joint_drops` simultaneous same-VLAN drops.

    Each login is represented by its set of drops, at most one per poll. Logins with identical sets, such as
    those affected by the same outages, are deduplicated into one weighted set.
    """
    if min_joint_drops < 1:
        raise ValueError("Logins are linked by at least one joint drop.")
    logins = checkpointed(
        drops.where("vlan is not null")
        .groupBy(*ROUTER_LOGIN_KEYS)
        .agg(
            sort_array(collect_list(struct(*ROUTER_KEYS, "vlan", "dropped_at"))).alias(
                "elements"
            )
        )
        .where(size("elements") >= min_joint_drops)
    )
    drop_sets = with_unique_ids(
        logins.groupBy("elements").agg(count("*").alias("weight")), "set_id"
    )
    overlap_matches = checkpointed(
        find_overlap_matches(
            drop_sets, min_joint_drops, family=col("value").dropFields("dropped_at")
        )
    )
    components = connected_components(
        overlap_matches.selectExpr("set_id as a", "partner as b")
    )
    linked_sets = (
        drop_sets.join(
            overlap_matches.groupBy("set_id").agg(F.sum("weight").alias("partners")),
            "set_id",
            "left",
        )
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .selectExpr(
            "elements",
            "coalesce(root, set_id) as root",
            "weight - 1 + coalesce(partners, 0) as links",
        )
        .where("links > 0")
    )
    members = checkpointed(
        join_lookup(logins, linked_sets, ["elements"]).drop("elements")
    )
    groups = with_group_aggregates(
        members,
        ["root"],
        F.min("login").alias("group_id"),
        count("*").alias("group_size"),
    )
    return groups.select(*ROUTER_LOGIN_KEYS, "group_id", "group_size", "links")


def router_links(descriptions: DataFrame, devices: DataFrame) -> DataFrame:
    """Return (node, neighbour) edges, in both directions, for every port description that names another known device."""
    directed_edges = (
        descriptions.where(col("description").contains(NEIGHBOUR_SEPARATOR))
        .select(
            col("device").alias("node"),
            before("description", NEIGHBOUR_SEPARATOR).alias("neighbour"),
        )
        .where("node != neighbour")
        .transform(matching, devices.selectExpr("device as neighbour"), ["neighbour"])
    )
    bidirectional_expr = "inline(array(struct(node, neighbour), struct(neighbour as node, node as neighbour)))"
    return directed_edges.selectExpr(bidirectional_expr).distinct()


def shortest_paths_to_hub(devices: DataFrame, links: DataFrame) -> DataFrame:
    """Return each device's shortest path to the highest-degree device in its connected component, and its descendant count."""
    links = written(links)
    nodes_and_edges = union_all(devices.selectExpr("device as node"), links)
    node_degrees = written(
        nodes_and_edges.groupBy("node").agg(count("neighbour").alias("neighbours"))
    )
    distances = distances_to_root(
        node_degrees.selectExpr(
            "node", "struct(-neighbours as lack, node as name) as rank"
        ),
        links,
    )
    next_hops = (
        links.join(distances.selectExpr("node as neighbour", "hops"), "neighbour")
        .groupBy("node")
        .agg(F.min(struct("hops", "neighbour")).alias("nearest"))
    )
    tree = written(
        distances.join(next_hops, "node", "left").selectExpr(
            "node",
            "root.name as hub",
            "hops",
            "if(hops > 0, nearest.neighbour, null) as parent",
        )
    )
    return (
        tree.join(node_degrees, "node")
        .join(descendant_counts(tree), "node")
        .selectExpr(
            "node as device",
            "hub",
            "neighbours",
            "hops",
            "parent as next_hop",
            "descendants as behind",
        )
    )
