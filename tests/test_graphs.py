"""Test the graph and set-overlap algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit

from linewatch.operators import graphs, overlaps
from tests.compare import collect_sorted_rows


def distances(edges, origin) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    hops, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def reference_component_roots(edges) -> list[tuple]:
    root_by_node = {
        node: min(distances(edges, node)) for edge in edges for node in edge
    }
    return sorted((node, root) for node, root in root_by_node.items() if node != root)


def random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that records every DataFrame a graph algorithm materializes."""
    calls, original_written = [], graphs.written
    monkeypatch.setattr(
        graphs, "written", lambda df: calls.append(df) or original_written(df)
    )
    return calls


@pytest.fixture
def check_distances(table):
    def assert_distances(edges, **options) -> None:
        symmetric_edges = {
            edge for a, b in edges if a != b for edge in ((a, b), (b, a))
        }
        nodes = sorted({node for edge in edges for node in edge})
        root_by_node = dict(reference_component_roots(edges))
        expected = [
            (
                node,
                root_by_node.get(node, node),
                distances(edges, node)[root_by_node.get(node, node)],
            )
            for node in nodes
        ]
        nodes_df = table("node int, rank int", zip(nodes, nodes))
        assert (
            collect_sorted_rows(
                graphs.distances_to_root(
                    nodes_df,
                    table("node int, neighbour int", symmetric_edges),
                    **options,
                )
            )
            == expected
        )

    return assert_distances


def test_connected_components_with_self_loops_and_duplicate_edges(table):
    edges = random_edges(1, 120, 90) * 2 + [(500, 500)]
    assert collect_sorted_rows(
        graphs.connected_components(table("a int, b int", edges))
    ) == reference_component_roots(edges)


def test_connected_components_converge_quickly_on_long_path(table, passes):
    path = random.Random(2).sample(range(1000), 1000)
    components_df = graphs.connected_components(
        table("a int, b int", zip(path, path[1:]))
    )
    assert collect_sorted_rows(components_df) == [(node, 0) for node in range(1, 1000)]
    assert len(passes) <= 12


@pytest.mark.parametrize("plain_passes", [1, 100])
def test_shortcut_edges_do_not_change_distances(check_distances, plain_passes):
    check_distances(random_edges(3, 60, 65), plain_passes=plain_passes)


def test_distances_converge_quickly_on_long_path_with_leaves(check_distances, passes):
    check_distances(
        [(n, n + 1) for n in range(200)] + [(n, 1000 + n) for n in range(0, 200, 3)],
        plain_passes=2,
    )
    assert len(passes) <= 25


def test_descendant_counts_in_forest(table):
    rng = random.Random(4)
    parents = {
        node: None if node % 50 == 0 else node - rng.randint(1, min(3, node % 50))
        for node in range(101)
    }
    expected = Counter()
    for node in sorted(parents, reverse=True):
        expected[parents[node]] += expected[node] + 1
    counts_df = graphs.descendant_counts(table("node int, parent int", parents.items()))
    assert collect_sorted_rows(counts_df) == [
        (node, expected[node]) for node in parents
    ]


@pytest.mark.parametrize(
    "tile_cost", [overlaps.CELLS_PER_TILE, -1e9], ids=["dense", "sparse"]
)
@pytest.mark.parametrize(
    ("least_shared", "small"), [(3, 0), (3, 5), (3, 12), (1, 4), (2, 4)]
)
def test_overlaps_are_exact_for_any_small_set_threshold(
    table, monkeypatch, least_shared, small, tile_cost
):
    monkeypatch.setattr(overlaps, "TILE_SIDE", 4)
    monkeypatch.setattr(overlaps, "CELLS_PER_TILE", tile_cost)
    rng = random.Random(least_shared + small)
    sets = {
        n: {n % 3 * 100 + e for e in rng.sample(range(16), rng.randint(1, 9))}
        for n in range(60)
    }
    members_df = table(
        "set_id int, weight bigint, element int",
        [(n, n % 4 + 1, e) for n in sets for e in sets[n]],
    )
    sets_df = members_df.groupBy("set_id", "weight").agg(
        collect_list("element").alias("elements")
    )

    matches = overlaps.find_overlap_matches(
        sets_df, least_shared, expr("value div 6"), small, small
    ).collect()

    expected_pairs = [
        (a, b)
        for a in sets
        for b in sets
        if a != b and len(sets[a] & sets[b]) >= least_shared
    ]
    for n in sets:
        assert sum(row.weight for row in matches if row.set_id == n) == sum(
            b % 4 + 1 for a, b in expected_pairs if a == n
        )
    assert reference_component_roots(
        [(row.set_id, row.partner) for row in matches]
    ) == reference_component_roots(expected_pairs)


def test_sparse_sets_are_compared_only_when_they_share_a_rare_element(
    spark, monkeypatch
):
    def compare_with_size_check(tile, least_shared, compare=overlaps.tile_contacts):
        if tile.set_id.nunique() > 50:
            raise ValueError("Sets without a rare element in common were compared.")
        return compare(tile, least_shared)

    monkeypatch.setattr(overlaps, "tile_contacts", compare_with_size_check)
    # All sets share two elements; each group of 50 sets also shares a third.
    sets_df = spark.range(20_000).selectExpr(
        "id as set_id", "array(-1, -2, id div 50) as elements", "1L as weight"
    )
    matches_df = overlaps.find_overlap_matches(
        sets_df, 3, lit(0), always_small=0, small_if_cheaper=0
    )
    partner_counts_df = matches_df.groupBy("set_id").agg(
        F.sum("weight").alias("partners")
    )
    assert collect_sorted_rows(partner_counts_df.groupBy("partners").count()) == [
        (49, 20_000)
    ]
