"""Union-find (connected components) over an edge list, using native Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit

from linewatch.llm.steps import staged
from linewatch.operators.keyed import join_lookup, union_all


def union_find(edges_df: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node of an edge list, where `root` is the smallest node in its component.

    Each iteration hooks every node to its smallest neighbour, shortcuts it to its grandparent (path halving), and
    moves its other edges up to the parents (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). A node with no incoming edges is then a leaf and is excluded from later iterations, so large
    components shrink as they merge. The edge count never grows, and no task has to collect all edges of one node.
    Every iteration is materialized to shared storage, so losing an executor costs at most one iteration. Edges with
    a null endpoint are ignored.
    """
    iteration_dfs = [
        staged(_orient_edges(edges_df.toDF("a", "b").withColumn("is_leaf", lit(False))))
    ]
    while not (
        edges_df := iteration_dfs[-1].where("not is_leaf").drop("is_leaf")
    ).isEmpty():
        by_node = union_all(edges_df, edges_df.selectExpr("root as node")).groupBy(
            "node"
        )
        parents_df = by_node.agg(
            F.min("root").alias("parent"), F.max(isnull("root")).alias("is_inner")
        ).dropna()
        inner_nodes_df = parents_df.where("is_inner").selectExpr(
            "node as root", "parent as above"
        )
        relinked_df = join_lookup(
            join_lookup(edges_df, parents_df, ["node"]),
            inner_nodes_df,
            ["root"],
            "left",
        ).selectExpr(
            "if(root = parent, node, parent) as a",
            "coalesce(above, root) as b",
            "root = parent and not is_inner as is_leaf",
        )
        iteration_dfs.append(staged(_orient_edges(relinked_df).distinct()))
    # A leaf points to a root or to a leaf of a later iteration, so the number of iterations bounds the path length.
    forest_df = union_all(*iteration_dfs).where("is_leaf").drop("is_leaf")
    depth = len(iteration_dfs) - 1
    while depth > 1:
        forest_df = staged(
            with_roots(forest_df, "root", forest_df, "top").selectExpr(
                "node", "top as root"
            )
        )
        depth = (depth + 1) // 2
    return forest_df


def with_roots(
    df: DataFrame, node_col: str, forest_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the root of `node_col` in a `union_find` result, falling back to the node itself."""
    joined_df = join_lookup(
        df, forest_df.toDF(node_col, output_col), [node_col], "left"
    )
    return joined_df.withColumn(output_col, coalesce(output_col, node_col))


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.where("a != b").selectExpr(
        "greatest(a, b) as node", "least(a, b) as root", "is_leaf"
    )
