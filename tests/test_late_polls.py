"""Test session state when polls arrive out of order and earlier captures are unavailable to later runs."""

import random
from pathlib import Path

import pytest

from linewatch.network import HUAWEI, MIKROTIK, Kind
from linewatch.plain_sql import plain_sql
from linewatch.plans import state
from linewatch.plans.maintenance import read_table
from linewatch.sources import logs
from linewatch.sources.database import Database
from linewatch.sources.exports import read_sessions_csv
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.network import Network, add_corrupt_file, hour
from tests.test_session_state import SYNC_JOBS, make_two_vendor_network

NUM_DELIVERIES = 4
LOGINS = ["ana", "bia", "caio", ""]


def make_out_of_order_deliveries() -> list[Network]:
    """Generate many small routers with random initial state, assigning each poll to a random delivery."""
    rng = random.Random(7)
    deliveries = [Network() for _ in range(NUM_DELIVERIES)]
    stored_sessions = deliveries[0].rows["stored_sessions"]
    for device in map(str, range(150)):
        for vendor in (HUAWEI, MIKROTIK) * 3:
            row = (
                vendor,
                device,
                rng.choice(["online", "offline"]),
                rng.choice([None, 1, 2]),
            )
            stored_sessions.append(
                (
                    len(stored_sessions),
                    *row,
                    rng.choice(LOGINS),
                    None,
                    None,
                    None,
                    "1h",
                    "9",
                    hour(-9),
                )
            )
        for poll_ts in map(hour, rng.sample(range(0, 900, 5), rng.randint(0, 8))):
            network = rng.choice(deliveries)
            logins = {
                index: rng.choice(LOGINS) for index in range(4) if rng.random() < 0.6
            }
            network.huawei_poll(device, poll_ts, logins)
            lines = [
                f"{n} name=<pppoe-{login}> uptime={rng.randrange(999)}s"
                for n, login in logins.items()
            ]
            network.text(device, poll_ts, Kind.PPPOE_TERSE, lines)
    return deliveries


@pytest.mark.parametrize("job", SYNC_JOBS)
def test_out_of_order_polls_with_compaction_match_single_run(
    spark, source, target, monkeypatch, job
):
    monkeypatch.setattr(logs, "APPENDS_BEFORE_COMPACTION", 2)
    for index, delivery in enumerate(make_out_of_order_deliveries()):
        result_df = job(spark, delivery.write(f"{source}/{index}"), target)
        assert (
            assert_matches_sql(
                result_df, plain_sql(job.__name__), delivery.write(f"{source}/all")
            )
            > 0
        )
    assert len(Database(spark, target).folders[state.ROSTER_LOG.table.name]) == 2


def test_late_poll_splits_session_and_reads_only_partition_of_adjacent_polls(
    spark, source, target
):
    polls = dict.fromkeys([1, 49, 51, 99], {1: "ana"})
    state.session_sync_huawei(
        spark, make_two_vendor_network(polls).write(f"{source}/old"), target
    )
    for day in ("2025-03-08", "2025-03-12"):
        for partition_dir in list(Path(target).glob(f"*/*/day={day}")):
            add_corrupt_file(partition_dir)
    state.session_sync_huawei(
        spark, make_two_vendor_network({50: {2: "bia"}}).write(f"{source}/new"), target
    )
    offline_rows = collect_sorted_rows(
        read_table(spark, target, "offline"), "login", "created_at"
    )
    assert offline_rows == [("ana", hour(49)), ("bia", hour(50))]
    assert collect_sorted_rows(
        read_table(spark, target, "online"), "login", "created_at"
    ) == [("ana", hour(99))]
    assert collect_sorted_rows(
        read_sessions_csv(spark, f"{target}/{state.CSV_FOLDER}"), "login"
    ) == [("ana",)]
