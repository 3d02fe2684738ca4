"""Exact overlap set similarity join: find sets that share at least k elements without materializing all pairs.

Small and large sets are handled separately, following Deng, Tao and Li, "Overlap Set Similarity Joins with
Theoretical Guarantees" (2018):

* A small set is exploded into its subsets of k or more elements. Grouping by subset links such sets to a
  common representative and counts their matches by inclusion-exclusion. The cost is linear.
* A large set has too many subsets to enumerate. It is compared with others in tiles of bounded size, each a
  matrix product that returns at most one row per set. By the prefix filter, the rarest element that two
  overlapping sets share is not among the k - 1 most frequent of either, so a set is assigned only to the
  buckets (the `venue` column) of its other elements. An element that is rare in a large family gets its own
  bucket. The rest share their family's bucket, which avoids comparing the same sets repeatedly.
  The cost is quadratic in the number of sets per bucket; no exact method is known to avoid that.
"""

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    bit_count,
    bit_get,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linewatch.functions.tiles import tile_contacts
from linewatch.operators.keyed import (
    join_lookup,
    repartition_by_keys,
    union_all,
    with_group_aggregates,
    with_unique_ids,
)
from linewatch.scratch import checkpointed

SMALL_SET_SIZE = 6
MAX_SMALL_SET_SIZE = 16
# Approximate cost of shuffling one subset, measured in tile cells.
CELLS_PER_SUBSET = 500
# Approximate fixed overhead per tile, measured in tile cells.
CELLS_PER_TILE = 300_000
# The cost of a cell grows by one unit per this many distinct elements in its tile.
ELEMENTS_PER_CELL = 250
TILE_SIDE = 3_000


def find_overlap_matches(
    sets: DataFrame,
    min_overlap: int,
    family: Column,
    always_small: int = SMALL_SET_SIZE,
    small_if_cheaper: int = MAX_SMALL_SET_SIZE,
) -> DataFrame:
    """Return matches (set_id, partner, weight) for sets (set_id, elements, weight) with positive weights.

    A set's match weights sum to the total weight of all other sets that share at least `min_overlap`
    elements with it. As edges, the matches yield the same connected components as the full list of pairs.

    `family` is an expression over an element's `value` that groups elements that tend to co-occur.
    It and the two size thresholds affect only performance.
    """
    members = sets.select(
        "set_id",
        "weight",
        F.size("elements").alias("size"),
        explode("elements").alias("value"),
    )
    size = F.size("rarest_first")
    is_enumeration_cheaper = F.pow(2, size) * CELLS_PER_SUBSET <= array_max(
        "rarest_first.crowd"
    )
    encoded_sets = checkpointed(
        join_lookup(members, _shared_elements(members, family), ["value"])
        .groupBy("set_id", "weight")
        .agg(
            sort_array(collect_list(struct("crowd", "element", "venue"))).alias(
                "rarest_first"
            )
        )
        .where(size >= min_overlap)
        .select(
            "set_id",
            "weight",
            col("rarest_first.element").alias("elements"),
            sort_array(
                array_distinct(F.slice("rarest_first.venue", 1, size - min_overlap + 1))
            ).alias("venues"),
            (
                (size <= always_small)
                | ((size <= small_if_cheaper) & is_enumeration_cheaper)
            ).alias("is_small"),
        )
    )
    return union_all(
        _match_by_subset(
            encoded_sets.where("is_small"),
            min_overlap,
            max(always_small, small_if_cheaper),
        ),
        _match_by_tile(encoded_sets, min_overlap),
    )


def _shared_elements(members: DataFrame, family: Column) -> DataFrame:
    """Return the frequency (`crowd`), ID (`element`) and bucket (`venue`) of each `value` found in multiple sets."""
    element_stats = (
        members.groupBy("value")
        .agg(
            count("*").alias("crowd"),
            F.sum("size").alias("volume"),
            F.sum(1 / col("size")).alias("share"),
        )
        .where("crowd > 1")
        .withColumn("family", xxhash64(family))
    )
    # Each set contributes a total `share` of 1, so the sum over a family approximates its number of sets.
    cost_per_set = (F.sum("share") * (1 + count("*") / ELEMENTS_PER_CELL)).alias(
        "cost_per_set"
    )
    elements = with_unique_ids(
        with_group_aggregates(element_stats, ["family"], cost_per_set), "element"
    )
    dedicated_bucket_cost = (
        CELLS_PER_TILE + F.pow("crowd", 2) + CELLS_PER_SUBSET * col("volume")
    )
    bucket = when(
        dedicated_bucket_cost < expr("share * cost_per_set"), col("element")
    ).otherwise(col("family"))
    return elements.select("value", "crowd", "element", bucket.alias("venue"))


def _match_by_subset(small_sets: DataFrame, k: int, max_set_size: int) -> DataFrame:
    """Match small sets by enumerating their subsets of at least k elements.

    The inclusion-exclusion coefficients sum to exactly 1 over the subsets of any overlap of at least k elements.
    """
    coefficients = [
        (-1) ** (size - k) * comb(size - 1, k - 1) if size >= k else 0
        for size in range(max_set_size + 1)
    ]
    subsets = (
        repartition_by_keys(small_sets, "set_id")
        .withColumn(
            "mask", explode(expr("sequence(1, shiftleft(1, size(elements)) - 1)"))
        )
        .where(bit_count("mask") >= k)
        .select(
            "set_id",
            "weight",
            F.filter("elements", lambda _, i: bit_get("mask", i) == 1).alias("subset"),
        )
    )
    return (
        with_group_aggregates(
            subsets,
            ["subset"],
            F.min("set_id").alias("partner"),
            F.sum("weight").alias("holders"),
        )
        .where("holders > weight")
        .groupBy("set_id", "partner")
        .agg(
            F.sum(lit(coefficients)[F.size("subset")] * expr("holders - weight")).alias(
                "weight"
            )
        )
    )


def _match_by_tile(sets: DataFrame, k: int) -> DataFrame:
    """Match large sets against all sets by splitting each bucket into a grid of tiles.

    Each large set is replicated across one row as the probe side, and every set down one column as the build side.
    """
    bucketed_sets = sets.select(
        "*", posexplode("venues").alias("place", "venue")
    ).select(
        "venue",
        "set_id",
        "weight",
        "is_small",
        "elements",
        expr("slice(venues, 1, place) as earlier_venues"),
    )
    grid = with_group_aggregates(
        bucketed_sets,
        ["venue"],
        count("*").alias("visitors"),
        ceil(count_if(~col("is_small")) / TILE_SIDE).alias("rows"),
        ceil(count("*") / TILE_SIDE).alias("columns"),
    ).where("rows > 0 and visitors > 1")

    def hash_to_index(count_col: str) -> Column:
        return pmod(xxhash64("set_id"), count_col)

    def explode_indices(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    probe_side = grid.where("not is_small").select(
        "*",
        hash_to_index("rows").alias("row"),
        explode_indices("columns").alias("column"),
    )
    build_side = grid.select(
        "*",
        explode_indices("rows").alias("row"),
        hash_to_index("columns").alias("column"),
    )
    tile_inputs = union_all(
        probe_side.withColumn("is_probe", lit(True)),
        build_side.withColumn("is_probe", lit(False)),
    )
    tiles = repartition_by_keys(tile_inputs, "venue", "row", "column").groupBy(
        "venue", "row", "column"
    )
    return tiles.applyInPandas(
        lambda tile: tile_contacts(tile, k),
        "set_id bigint, partner bigint, weight bigint",
    )
