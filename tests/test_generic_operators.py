"""Test the keyed, ordered and quantile operators against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linewatch.functions.times import floor_to_multiple
from linewatch.operators import keyed, ordered
from linewatch.operators.quantiles import exact_percentile
from tests.compare import sort_rows, collect_sorted_rows
from tests.network import hour


@pytest.fixture
def series() -> dict[str, list[tuple[int, int]]]:
    """Return time-ordered (time, value) pairs for three keys: a long, a short and a single-row series."""
    rng = random.Random(5)
    sizes = {"long": 300, "short": 7, "single": 1}
    return {
        key: [(t, rng.randint(-9, 9)) for t in sorted(rng.sample(range(900), n))]
        for key, n in sizes.items()
    }


@pytest.fixture
def series_table(table, series):
    return table(
        "key string, t int, value int",
        [(key, *row) for key, rows in series.items() for row in rows[::-1]],
    )


def test_get_latest_per_key_returns_full_row_including_nulls(table):
    df = table(
        "key string, no int, text string",
        [("a", 2, None), ("a", 1, "old"), ("b", 1, "only")],
    )
    assert collect_sorted_rows(keyed.get_latest_per_key(df, ["key"], "no")) == [
        ("a", 2, None),
        ("b", 1, "only"),
    ]


def test_upsert_overwrites_with_nulls_and_is_idempotent(table):
    target_df = table("key string, value int", [("kept", 1), ("changed", 2)])
    updates_df = table("key string, value int", [("changed", None), ("new", 3)])
    upserted_df = keyed.upsert_by_key(target_df, updates_df, ["key"])
    assert collect_sorted_rows(upserted_df) == [
        ("changed", None),
        ("kept", 1),
        ("new", 3),
    ]
    assert collect_sorted_rows(
        keyed.upsert_by_key(upserted_df, updates_df, ["key"])
    ) == collect_sorted_rows(upserted_df)


def test_empty_snapshot_removes_rows_of_polled_devices(table):
    target_df = table("device string, login string", [("polled", "a"), ("silent", "b")])
    result_df = keyed.replace_snapshot(
        target_df, target_df.limit(0), table("device string", [("polled",)])
    )
    assert collect_sorted_rows(result_df) == [("silent", "b")]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_matches_standard_join(table, series_table, monkeypatch, how):
    monkeypatch.setattr(keyed, "ROWS_PER_SHARE", 7)
    left_df = table(
        "key string, asked int",
        [(key, n // 2 * 30) for key in ("long", "short", None) for n in range(60)],
    )
    within_tolerance = F.abs(col("asked") - col("t")) < 20
    expected_df = left_df.join(
        series_table.withColumnRenamed("key", "other"),
        within_tolerance & expr("key = other"),
        how,
    )
    assert collect_sorted_rows(
        keyed.fan_out_join(left_df, series_table, ["key"], within_tolerance, how)
    ) == collect_sorted_rows(expected_df.drop("other"))


@pytest.mark.parametrize("block_size", [1, 50, 10_000])
def test_running_aggregates_are_independent_of_block_size(
    series, series_table, block_size
):
    block_col = floor_to_multiple("t", block_size)
    value_col = col("value")

    def build_expected_rows(scan_fn):
        return sort_rows(
            (key, *row, result)
            for key, rows in series.items()
            for row, result in zip(rows, scan_fn(rows))
        )

    running_total_df = ordered.running_total(
        series_table, ["key"], "t", block_col, value_col, "total"
    )
    assert collect_sorted_rows(running_total_df) == build_expected_rows(
        lambda rows: accumulate(v for _, v in rows)
    )
    running_max_df = ordered.running_max(
        series_table, ["key"], "t", block_col, value_col, "peak"
    )
    assert collect_sorted_rows(running_max_df) == build_expected_rows(
        lambda rows: accumulate((v for _, v in rows), max)
    )


def test_with_ordinal_numbers_rows_across_blocks(table):
    lines_df = table(
        "device string, line_no int",
        [("a", 200_000), ("a", 3), ("a", 70_000), ("b", 70_000)],
    )
    expected = [("a", 3, 1), ("a", 70_000, 2), ("a", 200_000, 3), ("b", 70_000, 1)]
    assert collect_sorted_rows(ordered.with_ordinal(lines_df, ["device"])) == expected


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_row(table, series, forward):
    right_rows = [
        (key, hour(t), value + offset)
        for key, rows in series.items()
        for t, value in rows
        for offset in (1, 0)
    ]
    left_rows = [
        (key, hour(lookup_hour))
        for key in (*series, "unknown")
        for lookup_hour in [*range(-1, 950, 7), 6, 6]
    ]

    def find_nearest_match(key, lookup_ts) -> tuple:
        candidates = [
            row[1:]
            for row in right_rows
            if row[0] == key
            and (row[1] >= lookup_ts if forward else row[1] <= lookup_ts)
        ]
        return min(
            candidates,
            key=lambda row: (abs(row[0] - lookup_ts), row[1]),
            default=(None, None),
        )

    input_dfs = table("key string, asked timestamp_ntz", left_rows), table(
        "key string, t timestamp_ntz, value int", right_rows
    )
    joined_df = ordered.as_of_join(*input_dfs, ["key"], "asked", "t", forward)
    assert collect_sorted_rows(joined_df) == sort_rows(
        (*left_row, *find_nearest_match(*left_row)) for left_row in left_rows
    )


def test_adjacent_spans_do_not_overlap(table):
    spans = [
        ("a", hour(start), hour(end))
        for start, end in [(0, 30), (30, 60), (50, 80), (55, 58), (70, 70)]
    ]
    deltas_df = ordered.spans_to_deltas(
        table("key string, start timestamp_ntz, end timestamp_ntz", spans),
        ["key"],
        "start",
        "end",
    )
    assert collect_sorted_rows(ordered.find_overlap_deltas(deltas_df, ["key"], 2)) == [
        ("a", hour(50), 1),
        ("a", hour(60), -1),
    ]
    assert collect_sorted_rows(ordered.find_overlap_deltas(deltas_df, ["key"], 1)) == [
        ("a", hour(0), 1),
        ("a", hour(80), -1),
    ]


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_exact_percentile_picks_the_nearest_rank(table, percent):
    rng = random.Random(percent)
    values_by_key = defaultdict(list)
    for key, (low, high) in enumerate(
        [(0, 3), (10**6, 10**6 + 50), (0, 10**12), (2**63 - 40, 2**63 - 1)] * 3
    ):
        values_by_key[key] = [
            rng.randint(low, high) for _ in range([1, 20, 201][key // 4])
        ]
    df = table(
        "key int, value bigint",
        [(key, value) for key, values in values_by_key.items() for value in values],
    )
    expected = [
        (key, len(v), sorted(v)[math.ceil(percent * len(v) / 100) - 1])
        for key, v in values_by_key.items()
    ]
    assert (
        collect_sorted_rows(exact_percentile(df, ["key"], "value", percent)) == expected
    )


@pytest.mark.parametrize("percent", [1, 95, 100])
def test_exact_percentile_is_unchanged_when_large_keys_are_bucketed(
    table, monkeypatch, percent
):
    monkeypatch.setattr("linewatch.operators.quantiles.UNBANDED_ROWS", 20)
    test_exact_percentile_picks_the_nearest_rank(table, percent)
