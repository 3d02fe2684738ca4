"""Tests for scalability: predicate pushdown, column pruning, shuffle reuse and data skew."""

import re
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from linewatch.functions import tiles
from linewatch.functions.times import seconds_between
from linewatch.operators.keyed import join_lookup
from linewatch.operators.overlaps import find_overlap_matches
from linewatch.operators.presence import detect_mass_drops
from linewatch.operators.rates import detect_download_spikes
from linewatch.operators.topology import (
    group_logins_by_mac,
    group_logins_by_joint_drops,
)
from linewatch.plans import history, optical, sessions, traffic
from linewatch.scratch import get_scratch_root
from tests.compare import collect_sorted_rows

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_source, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "In(target, [1.3.6.1.4.1.2011.5.25.31.1.1.3.1.32," in final_plan(
        optical.optical_power(spark, sample_source)
    )
    plan = final_plan(sessions.huawei_session_history(spark, sample_source))
    assert "EqualTo(kind,snmp_values)" in plan
    assert "value_type" not in plan and "landed_ts" not in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_source):
    assert re.search(
        "WindowGroupLimit .* Partial",
        final_plan(traffic.top_talkers(spark, sample_source)),
    )


@pytest.mark.parametrize("job", [traffic.percentile_billing, history.sample_gaps])
def test_two_passes_over_history_reuse_one_shuffle(spark, sample_source, settings, job):
    settings(NO_AUTO_BROADCAST)
    plan = final_plan(job(spark, sample_source))
    assert len(re.findall(r"FileScan parquet \[itemid#\w+,clock", plan)) == 1


def test_join_lookup_splits_skewed_key_between_aggregations(spark, settings):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    settings(NO_AUTO_BROADCAST | low_skew_thresholds)
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id % 1000) as key", "id"
    )
    joined_df = join_lookup(
        skewed_df, skewed_df.groupBy("key").agg(F.min("id").alias("least")), ["key"]
    )
    assert "skew=true" in final_plan(
        joined_df.groupBy("key").agg(F.sum(expr("id - least")))
    )


def test_mac_shared_by_many_logins_avoids_pairwise_explosion(spark):
    shared_mac_df = spark.range(50_000).selectExpr(
        "concat('u', id) as login", "'02:00:00:00:00:01' as mac"
    )
    assert collect_sorted_rows(
        group_logins_by_mac(shared_mac_df).drop("login").distinct()
    ) == [("u0", 50_000, 1)]


def test_vlan_wide_drop_avoids_pairwise_explosion(spark):
    drops_df = spark.range(20_000).selectExpr(
        "concat('u', id) as login", "explode(array(0, 1, 2, 3 + id % 5000)) as n"
    )
    drops_df = drops_df.selectExpr(
        "'huawei' as vendor",
        "'bng' as device",
        "login",
        "'100' as vlan",
        "timestamp_ntz'2025-03-08' + n * interval 1 minute as dropped_at",
    )
    groups_df = (
        group_logins_by_joint_drops(drops_df, 3)
        .select("group_id", "group_size", "links")
        .distinct()
    )
    assert collect_sorted_rows(groups_df) == [("u0", 20_000, 19_999)]


def test_large_overlapping_sets_produce_bounded_match_rows(spark):
    sets_df = spark.range(200).selectExpr(
        "id as set_id", "1L as weight", "sequence(id % 5, 20 + id % 7) as elements"
    )
    matches_df = find_overlap_matches(sets_df, 3, family=lit(0))
    assert matches_df.count() <= 2 * 200
    assert collect_sorted_rows(matches_df.groupBy("set_id").sum("weight")) == [
        (n, 199) for n in range(200)
    ]


def test_tile_match_counts_are_unchanged_by_small_block_size(monkeypatch):
    monkeypatch.setattr(tiles, "VALUES_PER_PRODUCT", 4)
    set_rows = [
        (n, 1, False, np.arange(5 * n, 5 * n + 13), np.array([], int)) for n in range(6)
    ]
    columns = ["set_id", "weight", "is_small", "elements", "earlier_venues", "is_probe"]
    tile_pdf = pd.DataFrame(
        [(*row, is_probe) for row in set_rows for is_probe in (True, False)],
        columns=columns,
    )
    assert tiles.tile_contacts(tile_pdf, 3).groupby("set_id").weight.sum().tolist() == [
        2,
        3,
        4,
        4,
        3,
        2,
    ]


def test_mass_drop_detection_scales_linearly_for_flapping_vlan(spark):
    timeline_df = spark.range(1, 8_000, 2).selectExpr(
        "'huawei' as vendor",
        "'bng' as device",
        "explode(sequence(1, 10)) as login",
        "'100' as vlan",
        "id as poll_no",
        "timestamp_ntz'2025-03-08' + id * interval 1 hour as poll_ts",
        "timestamp_ntz'2025-03-08' + (id + 1) * interval 1 hour as next_ts",
    )
    duration_counts_df = (
        detect_mass_drops(timeline_df, 3, 0.5)
        .groupBy(seconds_between("dropped_at", "recovered_at"))
        .count()
    )
    assert collect_sorted_rows(duration_counts_df) == [(None, 1), (3600, 3_999)]


def test_spike_detection_scales_linearly_for_per_second_readings(spark):
    readings_df = spark.range(200_000).selectExpr(
        "'huawei' as vendor",
        "'bng' as host",
        "'a' as subscriber",
        "id as clock",
        "if(id = 190000, 81L, 10L) as download_bps",
    )
    assert collect_sorted_rows(detect_download_spikes(readings_df, 8, 12)) == [
        ("huawei", "bng", "a", 190_000, 81, 86_400, 10.0)
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={"spark.checkpoint.dir": None},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
