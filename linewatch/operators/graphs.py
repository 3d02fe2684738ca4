"""Graph algorithms implemented as iterative joins. Nodes may be of any orderable type.

Each iteration is written to shared storage, which truncates the query plan and tolerates executor loss.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, min_by

from linewatch.operators.keyed import (
    join_lookup,
    top_n_per_key,
    union_all,
    with_group_aggregates,
)
from linewatch.scratch import written

ITERATIONS_BEFORE_SHORTCUTS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of the edges (a, b). A root is the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and the iteration count is logarithmic in chain length.
    """
    edges = written(
        edges.where("a != b")
        .selectExpr("greatest(a, b) as high", "least(a, b) as low")
        .distinct()
    )
    while True:
        parents = edges.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("parent")
        )
        large_star_edges = join_lookup(edges, parents, ["low"], "left").selectExpr(
            "high", "coalesce(parent, low) as low", "parent is not null as moved"
        )
        edges = written(
            with_group_aggregates(
                large_star_edges, ["high"], F.min("low").alias("lowest")
            )
            .selectExpr(
                "if(low = lowest, high, low) as high",
                "lowest as low",
                "moved or low != lowest as moved",
            )
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        if edges.where("moved").isEmpty():
            return edges.selectExpr("high as node", "low as root")


def distances_to_root(
    nodes: DataFrame, links: DataFrame, plain_passes: int = ITERATIONS_BEFORE_SHORTCUTS
) -> DataFrame:
    """Return (node, root, hops): the minimum `rank` reachable from each node and the shortest distance to it.

    `nodes` are (node, rank); `links` are (node, neighbour), in both directions. Improved routes propagate
    to neighbours until convergence. After `plain_passes` iterations, shortcut edges of doubling length
    are added so that a long chain doesn't need one iteration per link.
    """
    weighted_edges = links.withColumn("length", lit(1))
    shortcuts = _generate_shortcut_edges(links)
    best_routes = nodes.selectExpr(
        "node", "struct(rank as root, 0 as hops) as route", "true as improved"
    )
    for iteration in count(1):
        candidate_routes = (
            best_routes.where("improved")
            .join(weighted_edges, "node")
            .selectExpr(
                "neighbour as node",
                "struct(route.root, route.hops + length as hops) as offer",
            )
        )
        best_routes = written(
            union_all(best_routes, candidate_routes)
            .groupBy("node")
            .agg(F.min("route").alias("route"), F.min("offer").alias("offer"))
            .selectExpr(
                "node", "least(route, offer) as route", "offer < route as improved"
            )
        )
        if best_routes.where("improved").isEmpty():
            break
        if (
            iteration >= plain_passes
            and (shortcut_edges := next(shortcuts, None)) is not None
        ):
            weighted_edges = weighted_edges.unionByName(shortcut_edges)
            best_routes = best_routes.withColumn("improved", lit(True))
    return best_routes.select("node", "route.*")


def descendant_counts(forest: DataFrame) -> DataFrame:
    """Return (node, descendants) for a forest of (node, parent) rows, where roots have a null parent.

    Uses pointer jumping: after iteration k, each node has counted the top 2^k levels of its subtree,
    including itself, and points to its ancestor 2^k levels up.
    """
    state = forest.selectExpr("node", "parent as ancestor", "1L as size")
    while not state.where("ancestor is not null").isEmpty():
        pointers = state.where("ancestor is not null")
        next_pointers = pointers.join(
            pointers.selectExpr("node as ancestor", "ancestor as beyond"), "ancestor"
        )
        state = written(
            union_all(
                state.select("node", "size"),
                pointers.selectExpr("ancestor as node", "size"),
                next_pointers.selectExpr("node", "beyond as ancestor"),
            )
            .groupBy("node")
            .agg(F.max("ancestor").alias("ancestor"), F.sum("size").alias("size"))
        )
    return state.selectExpr("node", "size - 1 as descendants")


def _generate_shortcut_edges(links: DataFrame) -> Iterator[DataFrame]:
    """Yield (node, neighbour, length) for walks of 2, 3, 5, 9, ... links, at most one per link and length.

    Walks are non-backtracking and prefer high-degree nodes, so they follow a chain rather than its leaves.
    Every shortcut is a real route, so it can speed up the shortest-path search but never change the result.
    """
    degrees = links.groupBy("neighbour").agg(F.count("*").alias("degree"))
    next_hops = top_n_per_key(
        join_lookup(links, degrees, ["neighbour"]),
        ["node"],
        [desc("degree"), "neighbour"],
        2,
    )
    walks = (
        join_lookup(
            links,
            next_hops.selectExpr("node as neighbour", "neighbour as onward", "place"),
            ["neighbour"],
        )
        .where("onward != node")
        .groupBy("node", "neighbour")
        .agg(min_by("onward", "place").alias("onward"))
        .selectExpr(
            "struct(node, neighbour) as first",
            "struct(neighbour as node, onward as neighbour) as last",
        )
    )
    for exponent in range(links.count().bit_length()):
        walks = written(walks)
        yield walks.select(
            "first.node", "last.neighbour", lit(2**exponent + 1).alias("length")
        )
        extensions = walks.selectExpr("first as last", "last as beyond")
        walks = walks.join(extensions, "last").selectExpr("first", "beyond as last")
