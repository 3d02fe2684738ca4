"""Tests for capture retention and for downstream jobs that run after captures have expired."""

import json
from pathlib import Path

from linewatch.network import Kind, Oid
from linewatch.operators.discovery import (
    VLAN_MACROS,
    build_discovery_json,
    build_document_lines,
)
from linewatch.plain_sql import plain_sql
from linewatch.plans import vlans
from linewatch.plans.retention import capture_retention
from linewatch.plans.state import session_sync_mikrotik
from linewatch.sources.database import Database
from linewatch.sources.exports import export_documents
from linewatch.sources.telemetry import Telemetry
from tests.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.network import Network, hour
from tests.odd_network import make_edge_case_network


def make_walk_network(
    walk_hours: list[int], descriptions_by_hour: dict[int, list[str]]
) -> Network:
    network = Network()
    network.rows["vlan_allow_list"] = [("h", "7.0.100")]
    for poll_hour in walk_hours:
        network.walk("h", hour(poll_hour), Oid.VLAN_SESSIONS, [("7.0.100", "5")])
    for poll_hour, lines in descriptions_by_hour.items():
        network.text("h", hour(poll_hour), Kind.DESCRIPTION_FILE, lines)
    return network


def test_classifies_captures_before_and_after_cutoff(spark, source):
    network = Network()
    network.mikrotik_poll("m", hour(1), ["ana"])
    network.mikrotik_poll("m", hour(2), ["ana", "bia"], landed=hour(10))
    network.mikrotik_poll("m", hour(3), [])
    network.mikrotik_poll("m", hour(4), ["cut off"], ok=False)
    network.mikrotik_poll("m", hour(10), [], ok=None)
    network.rows["capture_lines"] += [
        ("m", hour(5), Kind.PPPOE_TERSE, "", 1, "unlisted")
    ] * 2
    for poll_hour in (1, 2):
        network.huawei_poll("h", hour(poll_hour), {1: "ana"})
    network.values("h", hour(3), Oid.SESSION_LOGIN, [])
    retention_df = capture_retention(spark, network.write(source), cutoff=str(hour(10)))
    assert collect_sorted_rows(
        retention_df, "device", "poll_ts", "verdict", "output_rows"
    ) == [
        *[("h", hour(1), "expired", 1)] * 4,
        *[("h", hour(2), "baseline", 1)] * 4,
        ("h", hour(3), "baseline", 0),
        ("m", hour(1), "expired", 1),
        ("m", hour(2), "recent", 2),
        ("m", hour(3), "baseline", 0),
        ("m", hour(4), "expired", 1),
        ("m", hour(5), "expired", 1),
        ("m", hour(10), "recent", 0),
    ]


def test_retention_writes_all_retained_captures_and_is_idempotent(
    spark, odd_source, target
):
    retained_rows = collect_sorted_rows(
        capture_retention(spark, odd_source, target).where("verdict != 'expired'")
    )
    retained_keys = {row[:4] for row in retained_rows}
    for table_name in ("captures", "capture_lines"):
        input_rows = make_edge_case_network(seed=1).rows[table_name]
        assert collect_sorted_rows(
            Telemetry(spark, target).read(table_name)
        ) == sort_rows(row for row in input_rows if row[:4] in retained_keys)
    assert collect_sorted_rows(capture_retention(spark, target)) == retained_rows


def test_rerun_after_interruption_rewrites_only_changed_partitions(
    spark, source, target, stop_before_publishing
):
    capture_retention(
        spark, make_walk_network([1, 25, 49, 73], {}).write(source), target
    )
    partitions_before = set(Database(spark, target).folders["capture_lines"])
    stop_before_publishing(
        lambda: capture_retention(
            spark, make_walk_network([97], {}).write(source), target, str(hour(72))
        )
    )
    capture_retention(spark, source, target, str(hour(72)))
    assert collect_sorted_rows(Telemetry(spark, target).lines, "poll_ts") == [
        (hour(49),),
        (hour(73),),
        (hour(97),),
    ]
    assert (
        len(partitions_before & set(Database(spark, target).folders["capture_lines"]))
        == 2
    )


def test_sync_resumes_from_retained_captures_with_late_poll(spark, source, target):
    on_time_batch, late_batch = Network(), Network()
    for poll_hour in (1, 2, 49, 51):
        on_time_batch.mikrotik_poll("m", hour(poll_hour), ["ana", f"u{poll_hour}"])
    late_batch.mikrotik_poll("m", hour(50), ["bia"])
    session_sync_mikrotik(spark, on_time_batch.write(source), f"{target}/state")
    capture_retention(spark, late_batch.write(source), f"{target}/kept")
    result_df = session_sync_mikrotik(spark, f"{target}/kept", f"{target}/state")
    assert (
        assert_matches_sql(result_df, plain_sql("session_sync_mikrotik"), source) == 6
    )


def test_descriptions_persist_after_capture_expiry_until_replaced(
    spark, source, target
):
    batches = [
        make_walk_network([2, 30], {1: ["7 = uplink"]}),
        make_walk_network([30, 50, 70], {60: []}),
        make_walk_network([], {40: ["7 = core"]}),
    ]
    expected = [
        ["uplink"] * 2,
        ["uplink", "uplink", "uplink", ""],
        ["uplink", "uplink", "core", ""],
    ]
    for batch_index, (batch, aliases) in enumerate(zip(batches, expected)):
        rows = collect_sorted_rows(
            vlans.vlan_discovery_load(
                spark, batch.write(f"{source}/{batch_index}"), target
            )
        )
        assert [row[4] for row in rows] == [f'"{alias}"' for alias in aliases]
    documents = collect_sorted_rows(
        Database(spark, target).read(vlans.WALK_DOCUMENTS), "poll_ts", "document"
    )
    assert [
        json.loads(document)["data"][0]["{#IFALIAS}"].strip('"')
        for _, document in documents
    ] == expected[-1]


def test_chunked_export_matches_single_json_document(table, target, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    schema = "device string, poll_ts timestamp_ntz, line_no int, snmp_index_vla string, if_alias string, vlan string"
    entries_df = table(
        schema,
        [
            ("big", hour(-n // 3), 9 - n % 3, str(n), '"a,\n]"', None)
            for n in range(300)
        ],
    )
    devices_df = table("device string", [("big",), ("bare",)])
    export_documents(
        build_document_lines(
            entries_df, devices_df, VLAN_MACROS, "data", entries_per_section=40
        ),
        target,
    )
    expected_df = build_discovery_json(
        entries_df, devices_df, ["poll_ts", "line_no"], VLAN_MACROS, "data"
    )
    for device, entry_count, document in collect_sorted_rows(expected_df):
        part_files = sorted(Path(target, f"device={device}").glob("part-*"))
        assert json.loads(
            "".join(file.read_text() for file in part_files)
        ) == json.loads(document)
        assert (len(part_files) > 3) == (entry_count > 0)
