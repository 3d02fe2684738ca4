"""Tests that streams match batch results regardless of micro-batch boundaries, input order, duplicates or restarts."""

import random
import shutil
import time
from itertools import product
from pathlib import Path

import pytest

from linewatch.cli import jobs
from linewatch.network import Oid
from linewatch.plain_sql import plain_sql, statements
from linewatch.sources.database import Database
from linewatch.sources.files import FileSystemClient
from linewatch.streaming.alerts import stream_alert_context, stream_alert_outbox
from linewatch.streaming.batches import CheckpointMismatchError
from linewatch.streaming.counters import stream_optical_alarms, stream_vlan_registry
from linewatch.streaming.sessions import (
    stream_presence_events,
    stream_sessions_huawei,
    stream_sessions_mikrotik,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.network import START_CLOCK, Network, add_corrupt_file, add_file, hour
from tests.odd_network import make_edge_case_network

STREAMS = [name for name in statements() if name.startswith("stream_")]
STREAMED_TABLES = ("captures", "metric_history", "alerts")
NUM_CHUNKS = 4


def add_vlan_count_poll(source: str, poll_hour: int) -> str:
    """Write a poll at `poll_hour` with one VLAN whose session count equals `poll_hour`."""
    network = Network()
    network.values(
        "h",
        hour(poll_hour),
        Oid.VLAN_SESSIONS,
        [("1.0.100", "INTEGER", str(poll_hour))],
    )
    return network.write(source)


@pytest.fixture(scope="module", params=["as they landed", "shuffled"])
def piecewise(request, spark, pool, tmp_path_factory):
    """Run every stream with one file per micro-batch, restarting halfway. Return the source path and final results."""
    base_dir = tmp_path_factory.mktemp("piecewise")
    network = make_edge_case_network(seed=3)
    source = network.write(base_dir / "source", without=STREAMED_TABLES)
    for table, time_column_index in zip(STREAMED_TABLES, (5, 1, 1)):
        network.rows[table].sort(key=lambda row: row[time_column_index])
        if request.param == "shuffled":
            random.Random(0).shuffle(network.rows[table])
    for chunk_ids in (range(NUM_CHUNKS // 2), range(NUM_CHUNKS // 2, NUM_CHUNKS)):
        for chunk_id in chunk_ids:
            for table in STREAMED_TABLES:
                rows = network.rows[table]
                add_file(
                    source,
                    table,
                    rows[
                        len(rows)
                        * chunk_id
                        // NUM_CHUNKS : len(rows)
                        * (chunk_id + 1)
                        // NUM_CHUNKS
                    ],
                )
        results = list(
            pool.map(
                lambda name: jobs()[name](
                    spark, source, str(base_dir / name), files_per_batch=1
                ),
                STREAMS,
            )
        )
    assert (
        Database(spark, str(base_dir / "stream_vlan_registry")).last_batch == NUM_CHUNKS
    )
    return source, dict(zip(STREAMS, results))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql_across_micro_batches_and_restarts(
    piecewise, name
):
    source, results = piecewise
    assert assert_matches_sql(results[name], plain_sql(name), source) > 0


def test_huawei_poll_is_applied_only_after_all_walks_arrive(spark, source, target):
    network = Network()
    network.huawei_poll("h", hour(1), {1: "ana"})
    last_walk = network.rows["captures"].pop()
    assert stream_sessions_huawei(spark, network.write(source), target).isEmpty()
    add_file(source, "captures", [last_walk])
    assert collect_sorted_rows(
        stream_sessions_huawei(spark, source, target), "status", "login"
    ) == [("online", "ana")]


@pytest.mark.parametrize(
    ("landed", "roster"), [(hour(3), [("bia", hour(2))]), (hour(4), [])]
)
def test_older_poll_is_ignored_if_it_arrived_after_newer_poll(
    spark, source, target, landed, roster
):
    newer_batch, older_batch = Network(), Network()
    newer_batch.mikrotik_poll("m", hour(2), ["ana"], landed=hour(3))
    older_batch.mikrotik_poll("m", hour(1), ["ana", "bia"], landed=landed)
    stream_sessions_mikrotik(spark, newer_batch.write(source), target)
    result_df = stream_sessions_mikrotik(spark, older_batch.write(source), target)
    assert collect_sorted_rows(
        result_df.where("status = 'online'"), "login", "created_at"
    ) == [("ana", hour(2))]
    assert (
        collect_sorted_rows(
            result_df.where("status = 'offline'"), "login", "created_at"
        )
        == roster
    )


def test_late_poll_retracts_events_in_another_day_partition(spark, source, target):
    on_time_batch, late_batch = Network(), Network()
    on_time_batch.mikrotik_poll("m", hour(22), ["ana"])
    on_time_batch.mikrotik_poll("m", hour(25), [])
    late_batch.mikrotik_poll("m", hour(23), [])
    events_df = stream_presence_events(spark, on_time_batch.write(source), target)
    assert collect_sorted_rows(events_df, "event_ts", "event") == [
        (hour(22), "up"),
        (hour(25), "down"),
    ]
    events_df = stream_presence_events(spark, late_batch.write(source), target)
    assert collect_sorted_rows(events_df, "event_ts", "event") == [
        (hour(22), "up"),
        (hour(23), "down"),
    ]


def test_late_reading_splits_alarm(spark, source, target):
    def ingest_and_collect_alarms(power_by_hour: dict[int, str]) -> list[tuple]:
        network = Network()
        for poll_hour, power in power_by_hour.items():
            network.values(
                "h", hour(poll_hour), Oid.OPTICAL_RX, [(1, "INTEGER", power)]
            )
        alarms_df = stream_optical_alarms(spark, network.write(source), target)
        return collect_sorted_rows(
            alarms_df, "raised_at", "cleared_at", "readings", "min_power"
        )

    assert ingest_and_collect_alarms(
        {1: "-2700", 2: "-2800", 26: "-2600", 50: "-3000"}
    ) == [(hour(2), None, 3, -30.0)]
    assert ingest_and_collect_alarms({49: "-2500"}) == [
        (hour(2), hour(49), 2, -28.0),
        (hour(50), None, 1, -30.0),
    ]


@pytest.mark.parametrize(
    "name",
    ["stream_optical_alarms", "stream_sessions_huawei", "stream_presence_events"],
)
def test_in_order_batch_does_not_read_older_partitions(spark, source, target, name):
    def add_poll_and_run(poll_hour: int):
        network = Network()
        network.huawei_poll("h", hour(poll_hour), {poll_hour: f"u{poll_hour}"})
        network.values("h", hour(poll_hour), Oid.OPTICAL_RX, [(1, "INTEGER", "-2900")])
        return jobs()[name](spark, network.write(source), target)

    add_poll_and_run(1)
    older_partitions = [
        path
        for path in Path(target).glob("*/*/day=2025-03-08")
        if path.parts[-3] != "presence_events"
    ]
    assert older_partitions
    for path in older_partitions:
        add_corrupt_file(path)
    assert assert_matches_sql(add_poll_and_run(49), plain_sql(name), source) > 0


@pytest.mark.parametrize(
    ("name", "state"),
    [
        ("session_sync_huawei", "online"),
        ("session_sync_mikrotik", "online"),
        ("stream_sessions_huawei", "online"),
        ("stream_sessions_mikrotik", "online"),
        ("traffic_load_mikrotik", "traffic_summary"),
    ],
)
def test_single_router_update_rewrites_one_bucket(spark, source, target, name, state):
    def run_and_list_buckets(
        router_ids: range, poll_hours: tuple[int, ...], **job_kwargs
    ) -> set[str]:
        network = Network()
        for router_id, poll_hour in product(router_ids, poll_hours):
            network.huawei_poll(
                f"h{router_id}", hour(poll_hour), {poll_hour: f"u{poll_hour}"}
            )
            network.mikrotik_poll(f"m{router_id}", hour(poll_hour), [f"u{poll_hour}"])
            network.rows["metric_history"].append(
                (router_id * 5_000, START_CLOCK + poll_hour, poll_hour)
            )
        result_df = jobs()[name](spark, network.write(source), target, **job_kwargs)
        assert assert_matches_sql(result_df, plain_sql(name), source) > 0
        return set(Database(spark, target).folders[state])

    add_file(source, "hosts", [(n, f"m{n}") for n in range(12)])
    add_file(
        source,
        "metric_items",
        [(n * 5_000, n, "Interface <pppoe-u>: Bits sent") for n in range(12)],
    )
    buckets_before = run_and_list_buckets(range(12), (1, 2))
    buckets_after = run_and_list_buckets(
        range(1), (3,), **({"hosts": ["m0"]} if name == "traffic_load_mikrotik" else {})
    )
    assert (
        len(buckets_before) > 3
        and len(buckets_before - buckets_after)
        == len(buckets_after - buckets_before)
        == 1
    )


def test_raises_when_target_checkpoint_is_missing(spark, source, target):
    stream_vlan_registry(spark, add_vlan_count_poll(source, 1), f"{target}/whole")
    shutil.copytree(
        f"{target}/whole",
        f"{target}/copy",
        ignore=shutil.ignore_patterns("_checkpoint"),
    )
    with pytest.raises(CheckpointMismatchError):
        stream_vlan_registry(spark, add_vlan_count_poll(source, 2), f"{target}/copy")


def test_raises_when_source_table_is_missing(spark, source):
    with pytest.raises(FileNotFoundError, match="captures"):
        stream_vlan_registry(spark, source)


def test_late_sample_from_previous_day_updates_alert_context(spark, source, target):
    network = Network()
    network.alert(hour(24.5), "Item ID: 7")
    assert collect_sorted_rows(
        stream_alert_context(spark, network.write(source), target),
        "samples",
        "last_value",
    ) == [(0, None)]
    add_file(
        source,
        "metric_history",
        [(7, START_CLOCK + 84_600, 5), (7, START_CLOCK + 84_599, 6)],
    )
    assert collect_sorted_rows(
        stream_alert_context(spark, source, target), "samples", "last_value"
    ) == [(1, 5)]


def test_alerts_without_recipient_are_routed_to_held_table(spark, source, target):
    network = Network()
    network.alert(hour(1), "no item")
    network.alert(hour(1), "Item ID: 7", chat="")
    outbox_df = stream_alert_outbox(spark, network.write(source), target)
    assert collect_sorted_rows(outbox_df, "alert_id", "route") == [
        (1, "send"),
        (2, "hold"),
    ]
    assert [
        collect_sorted_rows(Database(spark, target).read(name), "alert_id")
        for name in ("outbox", "held")
    ] == [[(1,)], [(2,)]]


@pytest.mark.parametrize("was_published", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    spark, source, target, monkeypatch, was_published
):
    def failing_create_text(
        *args, original_create_text=FileSystemClient.create_text
    ) -> None:
        if was_published:
            original_create_text(*args)
        raise InterruptedError("stopped by the test")

    stream_vlan_registry(spark, add_vlan_count_poll(source, 1), target)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(FileSystemClient, "create_text", failing_create_text)
        stream_vlan_registry(spark, add_vlan_count_poll(source, 2), target)
    assert collect_sorted_rows(
        stream_vlan_registry(spark, source, target), "polls", "sessions"
    ) == [(2, 2)]
    assert Database(spark, target).version == 3


def test_stream_with_trigger_interval_picks_up_new_files(spark, source, target, pool):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 300
        while Database(spark, target).last_batch < batch_id:
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    stream_future = pool.submit(
        stream_vlan_registry,
        spark,
        add_vlan_count_poll(source, 1),
        target,
        every="200 milliseconds",
    )
    try:
        wait_for_batch(0)
        add_vlan_count_poll(source, 2)
        wait_for_batch(1)
        spark.streams.active[0].processAllAvailable()
    finally:
        while not stream_future.done():
            for query in spark.streams.active:
                query.stop()
            time.sleep(0.2)
    assert collect_sorted_rows(stream_future.result(), "polls", "sessions") == [(2, 2)]
