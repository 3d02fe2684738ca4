from pathlib import Path

import pytest

from linewatch.network import HUAWEI, MIKROTIK, Kind, Oid
from linewatch.plans import sessions, state
from linewatch.sources.database import Database
from linewatch.sources.exports import read_sessions_csv
from linewatch.streaming.sessions import (
    stream_sessions_huawei,
    stream_sessions_mikrotik,
)
from tests.compare import sort_rows, collect_sorted_rows
from tests.network import Network, add_file, hour
from tests.odd_network import make_edge_case_network
from tests.poll_by_poll import apply_polls_sequentially

SYNC_JOBS = [state.session_sync_huawei, state.session_sync_mikrotik]


def make_two_vendor_network(polls: dict[int, dict[int, str]], **poll_kwargs) -> Network:
    """Build one router per vendor with identical sessions, given as {hour: {SNMP index: login}}."""
    network = Network()
    for poll_hour, logins in polls.items():
        network.huawei_poll("h", hour(poll_hour), logins, **poll_kwargs)
        network.mikrotik_poll("m", hour(poll_hour), logins.values(), **poll_kwargs)
    return network


@pytest.fixture
def five_polls(source) -> str:
    """Write polls covering index reuse, a login changing index, a failed poll, an empty poll and a reconnect."""
    make_two_vendor_network({3: {1: "cut off"}}, ok=False).write(source)
    polls = {
        1: {1: "ana", 2: "bia", 3: "caio"},
        2: {1: "ana", 2: "davi", 4: "caio"},
        4: {},
        5: {5: "ana"},
    }
    return make_two_vendor_network(polls).write(source)


def test_huawei_disconnects_are_keyed_by_index_and_use_last_seen_time(
    spark, five_polls
):
    assert collect_sorted_rows(
        sessions.departures_by_index(spark, five_polls),
        "login",
        "offline_start",
        "detected_at",
    ) == [
        ("ana", hour(2), hour(4)),
        ("caio", hour(1), hour(2)),
        ("caio", hour(2), hour(4)),
        ("davi", hour(2), hour(4)),
    ]
    findings = collect_sorted_rows(
        sessions.index_departure_audit(spark, five_polls), "login", "finding"
    )
    assert findings == [("bia", "hidden"), ("caio", "spurious")]


def test_mikrotik_disconnects_are_keyed_by_login_and_use_first_absent_time(
    spark, five_polls
):
    assert collect_sorted_rows(
        sessions.departures_by_name(spark, five_polls),
        "login",
        "created_at",
        "on_roster",
    ) == [
        ("ana", hour(4), False),
        ("bia", hour(2), True),
        ("caio", hour(4), True),
        ("davi", hour(4), True),
    ]


def test_huawei_sync_matches_sequential_reference(spark, odd_source):
    result_df = state.session_sync_huawei(spark, odd_source)
    null_fields = dict.fromkeys(["snmp_index", "ip_address", "connection_time"])
    reference_rows = [
        r | null_fields if "departed" in r else r
        for r in apply_polls_sequentially(odd_source, HUAWEI, stored=True, purge=False)
    ]
    assert collect_sorted_rows(result_df) == sort_rows(
        [row[name] for name in result_df.columns] for row in reference_rows
    )


@pytest.mark.parametrize("job", [state.session_sync_mikrotik, stream_sessions_mikrotik])
def test_mikrotik_state_matches_sequential_reference(spark, odd_source, job):
    result_df = job(spark, odd_source)
    reference_rows = apply_polls_sequentially(
        odd_source,
        MIKROTIK,
        stored=True,
        purge=True,
        by_arrival=job is stream_sessions_mikrotik,
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        [row[name] for name in result_df.columns] for row in reference_rows
    )


@pytest.mark.parametrize("job", [state.session_replay_huawei, stream_sessions_huawei])
def test_huawei_replay_matches_sequential_reference_with_purge(spark, odd_source, job):
    reference_rows = apply_polls_sequentially(
        odd_source,
        HUAWEI,
        stored=False,
        purge=True,
        by_arrival=job is stream_sessions_huawei,
    )
    expected = [
        (
            r["device"],
            r["status"],
            r["snmp_index"],
            r["login"],
            r["vlan"] or "",
            r["created_at"],
        )
        for r in reference_rows
    ]
    assert collect_sorted_rows(job(spark, odd_source)) == sort_rows(expected)


@pytest.mark.parametrize("job", SYNC_JOBS)
def test_incremental_sync_with_interruption_and_rerun_matches_full_run(
    spark, source, target, stop_before_publishing, job
):
    network = make_edge_case_network(seed=2)
    network.write(source, without=["captures"])
    add_file(
        source,
        "captures",
        [row for row in network.rows["captures"] if row[1] < hour(35)],
    )
    partial_run_rows = collect_sorted_rows(job(spark, source, target))
    state_before = collect_sorted_rows(state.read_state(Database(spark, target)).rows())

    add_file(source, "captures", network.rows["captures"])
    stop_before_publishing(lambda: job(spark, source, target))
    assert (
        collect_sorted_rows(state.read_state(Database(spark, target)).rows())
        == state_before
    )

    full_run_rows = collect_sorted_rows(job(spark, source))
    assert (
        collect_sorted_rows(job(spark, source, target))
        == full_run_rows
        != partial_run_rows
    )
    assert collect_sorted_rows(job(spark, source, target)) == full_run_rows


@pytest.mark.parametrize("job", SYNC_JOBS)
def test_incremental_sync_in_arrival_order_matches_full_run(spark, source, target, job):
    network = make_edge_case_network(seed=2)
    network.write(source, without=["captures"])
    for arrival_cutoff in (hour(30), hour(42), hour(999)):
        add_file(
            source,
            "captures",
            [row for row in network.rows["captures"] if row[5] < arrival_cutoff],
        )
        incremental_df = job(spark, source, target)
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        job(spark, source)
    )

    files_before = sorted(Path(target).rglob("*"))
    job(spark, source, target)
    assert sorted(Path(target).rglob("*")) == files_before


@pytest.mark.parametrize(("job", "since"), list(zip(SYNC_JOBS, [hour(2), hour(3)])))
def test_late_poll_is_applied_in_event_time_order(spark, source, target, job, since):
    job(
        spark,
        make_two_vendor_network({1: {1: "ana"}, 3: {1: "ana"}}).write(source),
        target,
    )
    result_df = job(
        spark, make_two_vendor_network({2: {1: "ana", 2: "bia"}}).write(source), target
    )
    assert collect_sorted_rows(result_df, "status", "login", "created_at") == [
        ("offline", "bia", since),
        ("online", "ana", hour(3)),
    ]


def test_late_poll_does_not_restore_purged_rows(spark, source, target):
    network = make_two_vendor_network({1: {1: "ana"}, 3: {}, 4: {2: "ana"}})
    network.rows["stored_sessions"] = [
        (1, HUAWEI, "h", "offline", None, "ana", None, "", None, None, None, hour(0))
    ]
    state.session_sync_huawei(spark, network.write(source), target)
    assert state.roster_purge(spark, source, target).where("purged").count() == 2
    result_df = state.session_sync_huawei(
        spark, make_two_vendor_network({2: {1: "ana"}, 5: {}}).write(source), target
    )
    assert collect_sorted_rows(result_df, "status", "login", "created_at") == [
        ("offline", "ana", hour(4))
    ]


def test_late_poll_is_applied_in_event_time_order_among_expired_polls(
    spark, source, target
):
    state.session_sync_mikrotik(
        spark,
        make_two_vendor_network({1: {1: "ana"}, 3: {}}).write(f"{source}/old"),
        target,
    )
    result_df = state.session_sync_mikrotik(
        spark,
        make_two_vendor_network({2: {}, 4: {1: "bia"}}).write(f"{source}/new"),
        target,
    )
    assert collect_sorted_rows(result_df, "login", "created_at") == [
        ("ana", hour(2)),
        ("bia", hour(4)),
    ]


def test_poll_with_one_failed_walk_is_ignored(spark, source, target):
    network = make_two_vendor_network({1: {1: "ana"}, 2: {}})
    network.rows["captures"] = [
        row
        for row in network.rows["captures"]
        if (row[1], row[3]) != (hour(2), Oid.SESSION_AGE)
    ]
    network.capture("h", hour(2), Kind.SNMP_VALUES, Oid.SESSION_AGE, ok=False)
    result_df = state.session_sync_huawei(spark, network.write(source), target)
    assert collect_sorted_rows(result_df, "status", "login", "created_at") == [
        ("online", "ana", hour(1))
    ]
    assert collect_sorted_rows(read_sessions_csv(spark, f"{target}/sessions_csv")) == [
        ("h", 1, "ana", "192.0.2.1", "100", "7200")
    ]


def test_sync_and_purge_jobs_share_state(spark, five_polls, target):
    for job in SYNC_JOBS:
        job(spark, five_polls, target)
    online_before = collect_sorted_rows(Database(spark, target).read(state.ONLINE))

    assert collect_sorted_rows(
        state.roster_purge(spark, five_polls, target).where("purged"), "device", "login"
    ) == [("h", "ana")]
    assert state.roster_purge(spark, five_polls, target).where("purged").isEmpty()

    database = Database(spark, target)
    expected_offline = [
        ("h", "caio"),
        ("h", "caio"),
        ("h", "davi"),
        ("m", "bia"),
        ("m", "caio"),
        ("m", "davi"),
    ]
    assert (
        collect_sorted_rows(state.read_state(database).offline, "device", "login")
        == expected_offline
    )
    assert collect_sorted_rows(database.read(state.PURGE_LOG), "device", "login") == [
        ("h", "ana")
    ]
    assert collect_sorted_rows(database.read(state.ONLINE)) == online_before


def test_reconcile_publishes_updated_counts_and_preserves_unpolled_routers(
    spark, odd_source, target
):
    changes_df = state.reconcile_newest_poll(spark, odd_source, target)
    published_state = state.read_state(Database(spark, target))
    unpolled_filter = "device in ('gone', 'silent')"
    for state_df, count_column in zip(
        published_state, ["online_after", "offline_after"]
    ):
        counts_df = (
            state_df.where(f"not {unpolled_filter}")
            .groupBy("vendor", "device", "login")
            .count()
        )
        assert collect_sorted_rows(counts_df) == collect_sorted_rows(
            changes_df.where(f"{count_column} > 0"),
            "vendor",
            "device",
            "login",
            count_column,
        )
    stored_df = spark.read.parquet(f"{odd_source}/stored_sessions.parquet").where(
        unpolled_filter
    )
    assert (
        collect_sorted_rows(
            published_state.rows().where(unpolled_filter), *stored_df.columns
        )
        == collect_sorted_rows(stored_df)
        != []
    )
