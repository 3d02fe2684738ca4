"""Tests that sketch estimates stay within their error bounds relative to the exact results."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from linewatch.operators.sketches import (
    daily_rate_quantiles,
    distinct_login_estimates,
    find_heavy_hitter_items,
    login_sketches,
)
from linewatch.plans.history import approx_flooding_items
from linewatch.plans.presence import approx_distinct_logins
from linewatch.plans.traffic import approx_rate_quantiles
from tests.compare import query_reference_rows

SOURCES = pytest.mark.parametrize(
    "tables", ["sample_source", "odd_source", "empty_source"]
)


@SOURCES
def test_distinct_login_estimates_are_within_error_bounds(request, spark, tables):
    source = request.getfixturevalue(tables)
    logins_by_group = defaultdict(list)
    for row in query_reference_rows("presence_log", source):
        router = (row["vendor"], row["device"])
        day = row["poll_ts"].date()
        for key in (
            ("router_day", *router, day),
            ("router", *router, None),
            ("day", None, None, day),
        ):
            logins_by_group[key].append(row["login"])
        logins_by_group["network", None, None, None].append(row["login"])

    actual = approx_distinct_logins(spark, source).collect()

    assert {row[:4]: row.presence_rows for row in actual} == {
        key: len(logins) for key, logins in logins_by_group.items()
    }
    for row in actual:
        assert row.logins == pytest.approx(
            len(set(logins_by_group[row[:4]])), rel=0.05, abs=2
        )


def test_login_sketches_are_compact_and_mergeable(spark):
    presence_df = spark.range(400_000).selectExpr(
        "'huawei' as vendor",
        "string(id % 2) as device",
        "timestamp_ntz'2025-03-08' as poll_ts",
        "string(id div 3) as login",
    )
    sketches_df = login_sketches(presence_df)
    assert max(len(row.sketch) for row in sketches_df.collect()) < 17_000
    network_row = (
        distinct_login_estimates(sketches_df).where("level = 'network'").first()
    )
    assert network_row.logins == pytest.approx(133_334, rel=0.05)


@SOURCES
def test_rate_quantiles_are_within_rank_error_bounds(request, spark, tables):
    source = request.getfixturevalue(tables)
    rates_by_group = defaultdict(list)
    for row in query_reference_rows("download_readings", source):
        for host in (row["host"], None):
            rates_by_group[host, row["read_at"].date()].append(row["download_bps"])

    actual = approx_rate_quantiles(spark, source).collect()

    assert {row[:2]: row.readings for row in actual} == {
        key: len(rates) for key, rates in rates_by_group.items()
    }
    for host, day, n, *estimates in actual:
        rates = sorted(rates_by_group[host, day])
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert rates[min_rank - 1] <= estimate <= rates[max_rank - 1]


def test_rate_quantiles_preserve_64_bit_precision(spark):
    downloads_df = spark.range(1_000_000).selectExpr(
        "'bng' as host", "0L as clock", f"{2**62} + id as download_bps"
    )
    for row in daily_rate_quantiles(downloads_df).collect():
        assert [estimate - 2**62 for estimate in row[3:]] == pytest.approx(
            [500_000, 950_000, 990_000], abs=5000
        )
    assert (
        daily_rate_quantiles(downloads_df.where(f"download_bps = {2**62 + 1}"))
        .first()
        .p50_bps
        == 2**62 + 1
    )


@SOURCES
def test_heavy_hitter_estimates_are_within_error_bounds(request, spark, tables):
    source = request.getfixturevalue(tables)
    counts_by_day = defaultdict(Counter)
    for itemid, clock, _ in spark.read.parquet(
        f"{source}/metric_history.parquet"
    ).collect():
        counts_by_day[date(1970, 1, 1) + timedelta(seconds=clock)][itemid] += 1

    actual = {row[:2]: row for row in approx_flooding_items(spark, source).collect()}

    heavy_hitters = {
        (day, item)
        for day, counts in counts_by_day.items()
        for item, n in counts.items()
        if 100 * n >= counts.total()
    }
    assert heavy_hitters <= actual.keys()
    for day, itemid, samples, day_samples in actual.values():
        assert day_samples == counts_by_day[day].total()
        assert (
            counts_by_day[day][itemid]
            >= 0.005 * day_samples
            >= abs(samples - counts_by_day[day][itemid])
        )


@pytest.mark.parametrize("is_flood", ["id < 2000", "id >= 198000", "id % 100 = 0"])
def test_finds_heavy_hitter_when_cardinality_far_exceeds_counters(spark, is_flood):
    history_df = spark.range(200_000).selectExpr(
        f"if({is_flood}, -1, id) as itemid", "0L as clock"
    )
    (heavy_hitter,) = find_heavy_hitter_items(history_df, share=0.01).collect()
    assert (heavy_hitter.itemid, heavy_hitter.samples) == (
        -1,
        pytest.approx(2000, abs=1000),
    )
