import csv
from itertools import groupby
from pathlib import Path

from linewatch.network import Oid
from linewatch.plans.interfaces import description_export, description_import
from linewatch.plans.sessions import session_csv_export
from tests.compare import collect_sorted_rows
from tests.network import Network, hour

EDGE_CASE_LOGINS = [
    'a,"b"',
    " spaced ",
    "back\\slash\\",
    "",
    '""',
    "two\nlines\r\n",
    "#hash",
    "josé",
    "null",
    "007",
]


def device_file(export_dir: str, device: str) -> Path:
    (path,) = Path(export_dir, f"device={device}").glob("part-*")
    return path


def test_csv_round_trips_through_spark_and_stdlib_reader(spark, source, target):
    network = Network()
    network.huawei_poll("h", hour(1), dict(enumerate(EDGE_CASE_LOGINS)))
    exported_df = session_csv_export(spark, network.write(source), target)
    assert collect_sorted_rows(exported_df, "snmp_index", "login") == list(
        enumerate(EDGE_CASE_LOGINS)
    )
    with device_file(target, "h").open(encoding="utf-8", newline="") as file:
        assert [
            record[1] for record in sorted(csv.reader(file, strict=True))
        ] == EDGE_CASE_LOGINS


def test_overwrites_csv_of_polled_device_even_when_poll_is_empty(spark, source, target):
    first, second = Network(), Network()
    for device in ("changed", "emptied", "silent"):
        first.huawei_poll(device, hour(1), {1: "ana"})
    second.huawei_poll("changed", hour(2), {2: "bia"})
    second.huawei_poll("emptied", hour(2), {})
    session_csv_export(spark, first.write(f"{source}/1"), target)
    exported_df = session_csv_export(spark, second.write(f"{source}/2"), target)
    assert collect_sorted_rows(exported_df, "device", "login") == [
        ("changed", "bia"),
        ("silent", "ana"),
    ]
    assert [
        device_file(target, device).suffix for device in ("changed", "emptied")
    ] == [".csv", ".csv"]
    assert device_file(target, "emptied").read_bytes() == b""


def test_splits_large_device_partition_into_multiple_files(
    spark, source, target, monkeypatch
):
    monkeypatch.setattr("linewatch.sources.exports.RECORDS_PER_FILE", 10)
    network = Network()
    network.huawei_poll("h", hour(1), {index: f"u{index}" for index in range(100)})
    exported_df = session_csv_export(spark, network.write(source), target)
    assert collect_sorted_rows(exported_df, "snmp_index") == [
        (index,) for index in range(100)
    ]
    assert len(exported_df.inputFiles()) > 1


def test_description_files_preserve_walk_order(spark, sample_source, target):
    lines = collect_sorted_rows(
        description_export(spark, sample_source, target),
        "device",
        "line_no",
        "file_line",
    )
    assert lines
    for device, rows in groupby(lines, key=lambda row: row[0]):
        assert device_file(target, device).read_bytes().decode() == "".join(
            f"{line}\n" for _, _, line in rows
        )


def test_description_files_reflect_latest_successful_walk(spark, source, target):
    first, second = Network(), Network()
    for device in ("changed", "emptied", "failing"):
        first.walk(device, hour(1), Oid.IF_ALIAS, [(1, "old")])
    second.walk(
        "changed",
        hour(2),
        Oid.IF_ALIAS,
        [(9, "São João"), (2, ""), (10, "first"), (10, "a = b")],
    )
    second.walk("emptied", hour(2), Oid.IF_ALIAS, [(1, "")])
    second.walk("failing", hour(2), Oid.IF_ALIAS, [(1, "cut off")], ok=False)
    description_export(spark, first.write(f"{source}/1"), target)
    description_export(spark, second.write(f"{source}/2"), target)

    assert (
        device_file(target, "changed").read_text("utf-8")
        == "9 = São João\n10 = first\n10 = a = b\n"
    )
    assert device_file(target, "emptied").read_bytes() == b""
    entries = [
        ("changed", "10", "a = b"),
        ("changed", "9", "São João"),
        ("failing", "1", "old"),
    ]
    assert collect_sorted_rows(description_import(spark, target)) == entries
