import json
import uuid
from datetime import date
from pathlib import Path

import pytest
from linewatch.network import Kind, Oid
from linewatch.operators import snmp
from linewatch.plans.interfaces import capture_health
from linewatch.plans.sessions import mikrotik_session_history
from linewatch.plans.state import session_sync_huawei
from linewatch.plans.traffic import traffic_summary_huawei
from linewatch.sources.telemetry import Telemetry
from linewatch.streaming.sessions import (
    stream_ingested_sessions,
    stream_sessions_mikrotik,
)
from tests.compare import collect_sorted_rows
from tests.network import START_CLOCK, Network, hour

HISTORY = [(1, START_CLOCK + 3600 * n, n) for n in range(30)] + [
    (1, START_CLOCK, 0),
    (404, START_CLOCK, 2**63 - 1),
]
RAW_ANSWERS = {
    Oid.SESSION_LOGIN: 'STRING: "{}"',
    Oid.SESSION_ADDRESS: "IpAddress: 192.0.2.9",
    Oid.SESSION_VLAN: "INTEGER: 100",
    Oid.SESSION_AGE: "Gauge32: 60",
}


def write_text(spool_dir: str, bundle: str, filename: str, lines: list[str]) -> None:
    path = Path(spool_dir, "text", f"bundle={bundle}", filename)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_label(
    spool_dir: str,
    device: str,
    bundle: str,
    first_line: int,
    line_count: int,
    **overrides,
) -> None:
    label = {
        "device": device,
        "poll_ts": hour(1).isoformat(),
        "kind": Kind.PPPOE_TERSE,
        "target": "",
        "ok": True,
    }
    label |= {
        "landed_ts": hour(2).isoformat(),
        "bundle": bundle,
        "first_line": first_line,
        "line_count": line_count,
    }
    path = Path(spool_dir, "labels", f"{uuid.uuid4().hex}.json")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(label | overrides))


def deliver_capture(
    spool_dir: str, device: str, hours: int, lines: list[str], oid: str = ""
) -> None:
    """Write one capture to its own bundle: a MikroTik listing, or raw SNMP responses if `oid` is given."""
    bundle = uuid.uuid4().hex
    kind = Kind.SNMP_VALUES if oid else Kind.PPPOE_TERSE
    write_text(spool_dir, bundle, "text", lines)
    write_label(
        spool_dir,
        device,
        bundle,
        1,
        len(lines),
        poll_ts=hour(hours).isoformat(),
        kind=kind,
        target=oid,
    )


def deliver_polls(
    spool_dir: str, hours: int, logins: dict[int, str], without: str = ""
) -> None:
    """Write the same sessions for one router per vendor, skipping the Huawei walk whose OID is `without`."""
    deliver_capture(
        spool_dir,
        "m",
        hours,
        [f"name=<pppoe-{login}> interface=v1" for login in logins.values()],
    )
    for oid, template in RAW_ANSWERS.items():
        if oid != without:
            deliver_capture(
                spool_dir,
                "h",
                hours,
                [
                    f".{oid}.{n} = {template.format(login)}"
                    for n, login in logins.items()
                ],
                oid,
            )


def test_decode_varbinds_sorts_only_hex_string_and_continuation_lines(
    table, monkeypatch
):
    original_running_max = snmp.running_max
    scanned_dfs = []
    monkeypatch.setattr(
        snmp,
        "running_max",
        lambda df, *args: scanned_dfs.append(df) or original_running_max(df, *args),
    )
    monkeypatch.setattr(snmp, "LINES_PER_BLOCK", 2)
    # Synthetic SNMP output; the last two lines intentionally belong to no varbind.
    lines = [".1.3.1 = Hex-STRING: 61", "62", "63", ".1.3.2 = INTEGER: 7", "64", "65"]
    schema = (
        "device string, poll_ts timestamp_ntz, target string, line_no int, line string"
    )
    varbinds_df = snmp.decode_varbinds(
        table(schema, [("h", hour(1), "1.3", *line) for line in enumerate(lines, 1)])
    )
    expected = [
        (1, "1.3.1", "abc"),
        (4, "1.3.2", "7"),
        (5, None, None),
        (6, None, None),
    ]
    assert collect_sorted_rows(varbinds_df, "line_no", "oid", "value") == expected
    assert collect_sorted_rows(scanned_dfs[0], "line_no") == [
        (1,),
        (2,),
        (3,),
        (5,),
        (6,),
    ]


def test_ingestion_updates_sessions_from_late_and_partial_polls(spark, source, target):
    def ingest_and_collect_offline() -> list[tuple]:
        sessions_df = stream_ingested_sessions(
            spark, source, f"{target}/tables", f"{target}/state"
        )
        return collect_sorted_rows(
            sessions_df.where("status = 'offline'"), "vendor", "login", "created_at"
        )

    deliver_polls(source, 1, {1: "ana"})
    deliver_polls(source, 25, {2: "bia"}, without=Oid.SESSION_AGE)
    deliver_polls(source, 49, {})
    mikrotik_rows = [("mikrotik", "ana", hour(25)), ("mikrotik", "bia", hour(49))]
    assert ingest_and_collect_offline() == [("huawei", "ana", hour(1)), *mikrotik_rows]
    deliver_polls(source, 25, {2: "bia"})
    assert ingest_and_collect_offline() == [
        ("huawei", "ana", hour(1)),
        ("huawei", "bia", hour(25)),
        *mikrotik_rows,
    ]


def test_partitioned_source_is_pruned_to_polled_days(spark, source):
    network = Network()
    for hours in (1, 25):
        network.mikrotik_poll("m", hour(hours), ["ana"])
    unpartitioned = Telemetry(spark, network.write(f"{source}/flat"))
    for name in ("captures", "capture_lines"):
        with_day_df = unpartitioned.read(name).selectExpr("*", "date(poll_ts) as day")
        with_day_df.write.partitionBy("day").parquet(f"{source}/{name}.parquet")
    # Intentionally invalid Parquet, so the read fails unless this partition is pruned.
    Path(
        source, "capture_lines.parquet", "day=2025-03-08", "broken.parquet"
    ).write_text("broken")

    pruned_df = (
        Telemetry(spark, source)
        .during(unpartitioned.captures.where("day(poll_ts) = 9"))
        .lines
    )
    assert collect_sorted_rows(pruned_df) == collect_sorted_rows(
        unpartitioned.lines.where("day(poll_ts) = 9")
    )


def test_capture_arriving_mid_job_is_not_visible_without_its_lines(spark, source):
    telemetry = Telemetry(spark, Network().write(source))
    assert telemetry.lines.isEmpty()
    new_batch = Network()
    new_batch.mikrotik_poll("m", hour(1), ["ana"])
    new_batch.write(source)
    assert telemetry.captures.isEmpty()
