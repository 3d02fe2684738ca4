"""Large sorts and aggregations scale their task count with input size, regardless of the session's partition count."""

import re
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name

from linewatch.cli import jobs
from linewatch.operators import keyed, ordered
from linewatch.plans.history import CLEAN, history_validation
from linewatch.sources import spool
from linewatch.sources.database import Database
from tests.network import Network

NUM_TASKS = 12
SUBSCRIBER_DAY_KEY = "vendor, host, subscriber, day"
GROWING_SHUFFLES = {
    "approx_rate_quantiles": {SUBSCRIBER_DAY_KEY},
    "top_talkers": {SUBSCRIBER_DAY_KEY},
    "traffic_profile_clusters": {SUBSCRIBER_DAY_KEY},
    "subscriber_rates": {SUBSCRIBER_DAY_KEY},
    "traffic_daily_snapshots": {SUBSCRIBER_DAY_KEY},
    "host_busy_hour": {SUBSCRIBER_DAY_KEY, "host, hour"},
    "usage_windows": {
        SUBSCRIBER_DAY_KEY,
        "vendor, host, subscriber, least_age",
        "vendor, host, subscriber",
    },
    "percentile_billing": {
        SUBSCRIBER_DAY_KEY,
        "vendor, host, subscriber, month, direction, band",
    },
    "traffic_spikes": {SUBSCRIBER_DAY_KEY, "vendor, host, subscriber, block"},
    "traffic_per_vlan": {
        SUBSCRIBER_DAY_KEY,
        "vendor, host, hour",
        "vendor, host, subscriber, poll_ts",
    },
    "traffic_forecast": {SUBSCRIBER_DAY_KEY, "vendor, host, subscriber, hour"},
    "sample_gaps": {"itemid, day", "itemid"},
}


def wide_shuffle_keys(df: DataFrame) -> set[str]:
    """Return the keys of the shuffles in the physical plan that have at least `NUM_TASKS` partitions."""
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return {
        keys
        for keys, count in re.findall(r"hashpartitioning\((.*), (\d+)\)", plan)
        if int(count) >= NUM_TASKS
    }


def history_bytes(source: str) -> int:
    table_path = Path(source, "metric_history.parquet")
    return sum(
        path.stat().st_size
        for path in (table_path, *table_path.rglob("*.parquet"))
        if path.is_file()
    )


@pytest.fixture
def shuffles_of(spark, monkeypatch) -> Callable[[DataFrame], set[str]]:
    """Return a function that collects `wide_shuffle_keys` for a job's result and all its writes and checkpoints."""
    df_class = type(spark.range(0))
    recorded_keys = set()

    def record_shuffles(method):
        return lambda df: recorded_keys.update(wide_shuffle_keys(df)) or method(df)

    monkeypatch.setattr(
        df_class, "write", property(record_shuffles(df_class.write.fget))
    )
    monkeypatch.setattr(df_class, "checkpoint", record_shuffles(df_class.checkpoint))
    return lambda result_df: recorded_keys | wide_shuffle_keys(result_df)


def test_partition_count_scales_with_file_size_not_joins(spark, tmp_path):
    partition_counts = []
    for num_rows in (25_000, 100_000):
        spark.range(0, num_rows, numPartitions=1).selectExpr(
            "xxhash64(id) as key"
        ).write.parquet(f"{tmp_path}/{num_rows}")
        df = spark.read.parquet(f"{tmp_path}/{num_rows}")
        partition_counts.append(
            keyed.repartition_by_input_size(
                df.join(df, "key"), "key", bytes_per_task=20_000
            ).rdd.getNumPartitions()
        )
    assert partition_counts == [10, 40]


def test_line_labelling_and_numbering_tasks_scale_with_text_size(
    spark, table, source, monkeypatch
):
    monkeypatch.setattr(spool, "TEXT_BYTES_PER_TASK", 100)
    monkeypatch.setattr(keyed, "FILE_BYTES_PER_TASK", 100)
    spark.range(10 * NUM_TASKS).selectExpr("'some text'").write.text(
        f"{source}/text/bundle=1"
    )
    labels_df = table(
        spool.LABEL_SCHEMA,
        [("bng", None, "listing", "", True, None, "1", 1, 10 * NUM_TASKS)],
    )
    numbered_df = ordered.with_ordinal(
        spool.read_labelled_lines(spark, source, labels_df), ["device"]
    )
    assert wide_shuffle_keys(numbered_df) >= {"bundle, page", "device, _block"}


def test_skewed_item_day_is_split_across_tasks_with_bounded_file_count(
    spark, source, target, monkeypatch
):
    network = Network()
    network.item(
        "bng",
        "CPU",
        [(seconds, seconds) for seconds in (*range(5_000), 90_000, 180_000)],
    )
    monkeypatch.setattr(keyed, "FILE_BYTES_PER_TASK", 4_000)
    history_validation(spark, network.write(source), target)
    rows_per_file = [
        count
        for _, count in Database(spark, target)
        .read(CLEAN)
        .groupBy(input_file_name())
        .count()
        .collect()
    ]
    assert (
        sum(rows_per_file) == 5_002
        and max(rows_per_file) < 1_000
        and len(rows_per_file) < 40
    )


@pytest.mark.parametrize("name", GROWING_SHUFFLES)
def test_job_shuffle_partitions_scale_with_history_size(
    spark, odd_source, monkeypatch, shuffles_of, name
):
    monkeypatch.setattr(
        keyed, "FILE_BYTES_PER_TASK", history_bytes(odd_source) // NUM_TASKS
    )
    assert shuffles_of(jobs()[name](spark, odd_source)) >= GROWING_SHUFFLES[name]
