"""Test the incrementally updated tables: the traffic summary, hourly trends, VLANs and alias versions."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from linewatch.network import Kind, Oid
from linewatch.plain_sql import plain_sql
from linewatch.plans import history, interfaces, traffic, vlans
from linewatch.plans.alerts import alert_context
from linewatch.sources.database import Database
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.network import START_CLOCK, Network, add_corrupt_file, add_file, hour
from tests.odd_network import make_edge_case_network


@pytest.fixture
def metered(source) -> str:
    network = Network()
    network.item("bng", "Cliente ana: Bits received", [(0, 900), (60, 100)])
    network.item("bng", "Cliente ana: Bits sent", [(60, 20), (60, 30)])
    network.item("bng", "Cliente ana - 3 Horas", [(0, 5000)])
    network.item("bng", "Cliente ana: Status", [(1800, 1)])
    network.item("other", "Interface Cliente bia-x - 24 Horas", [(3600, 7)])
    network.item("bng", "Interface <pppoe- caio >: Bits sent", [(0, 8)])
    network.rows["stored_traffic"] = [
        ("bng", "huawei", login, *[5] * 7, hour(99)) for login in ("ana", "davi")
    ]
    return network.write(source)


def test_summary_uses_latest_sample_per_item_and_sorts_newest_first(spark, metered):
    assert [
        tuple(row) for row in traffic.traffic_summary_huawei(spark, metered).collect()
    ] == [
        ("other", "bia-x", None, None, None, 7, None, None, None, hour(4)),
        ("bng", "ana", 100, 30, 5000, None, None, None, None, hour(3.5)),
    ]


def test_summary_applies_time_zone_and_hour_offset(spark, metered):
    summary_df = traffic.traffic_summary_mikrotik(
        spark, metered, zone="America/Sao_Paulo", shift_hours=1
    )
    assert collect_sorted_rows(
        summary_df, "subscriber", "upload_bps", "latest_timestamp"
    ) == [("caio", 8, hour(-2))]


def test_traffic_loads_overwrite_only_their_own_rows(
    spark, metered, target, stop_before_publishing
):
    columns = "subscriber", "download_bps", "usage_7d"
    traffic.traffic_load_mikrotik(spark, metered, target)
    single_host_df = traffic.traffic_load_huawei(
        spark, metered, target, hosts=["other"]
    )
    assert collect_sorted_rows(single_host_df, *columns) == [
        ("ana", 5, 5),
        ("bia-x", None, None),
        ("davi", 5, 5),
    ]

    stop_before_publishing(lambda: traffic.traffic_load_huawei(spark, metered, target))
    for _ in range(2):
        traffic.traffic_load_huawei(spark, metered, target)
        stored_rows = collect_sorted_rows(
            Database(spark, target).read(traffic.SUMMARY), *columns
        )
        assert stored_rows == [
            ("ana", 100, None),
            ("bia-x", None, None),
            ("caio", None, None),
            ("davi", 5, 5),
        ]


def test_late_load_updates_trends_and_rewrites_only_affected_partitions(
    spark, source, target, tmp_path
):
    network = Network()
    network.item("bng", "CPU", [(10, 4), (20, 8), (4000, 1), (90_000, 2)])
    network.item("bng", "Memory", [(10, 3)])
    history.hourly_trends(spark, network.write(source), target)
    unaffected_files = (
        Database(spark, target).read(history.TRENDS, [date(2025, 3, 9)]).inputFiles()
    )

    late_samples = [
        (1, START_CLOCK + 20, 8),
        (1, START_CLOCK + 15, 60),
        (3, START_CLOCK + 7200, 1),
    ]
    for folder in (source, tmp_path):
        add_file(folder, "metric_history", late_samples)
    for _ in range(2):
        trends_df = history.hourly_trends(
            spark, source, target, load=f"{tmp_path}/metric_history.parquet"
        )
        assert assert_matches_sql(trends_df, plain_sql("hourly_trends"), source) == 5
    assert (
        Database(spark, target).read(history.TRENDS, [date(2025, 3, 9)]).inputFiles()
        == unaffected_files
    )


def test_initial_trends_load_scans_and_deduplicates_once(
    spark, metered, target, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []

    def with_plan_capture(action):
        return lambda df: plans.append(
            df._jdf.queryExecution().optimizedPlan().toString()
        ) or action(df)

    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(
        dataframe_cls, "collect", with_plan_capture(dataframe_cls.collect)
    )
    history.hourly_trends(spark, metered, target)
    assert [
        (plan.count("Relation ["), plan.count("Aggregate [")) for plan in plans
    ] == [(1, 1), (1, 1)]


@pytest.mark.parametrize(
    ("samples", "expected"),
    [
        ([], []),
        ([(1, None, 5)], [(1, None, 1, 5, 5, 5.0, 5)]),
        (
            [(1, START_CLOCK, 5), (1, START_CLOCK, None), (None, START_CLOCK, 2)],
            [(None, hour(0), 1, 2, 2, 2.0, 2), (1, hour(0), 2, 5, 5, 2.5, 5)],
        ),
    ],
)
def test_trends_keep_null_fields_and_deduplicate_across_partitions(
    spark, source, target, samples, expected
):
    add_file(f"{source}/one", "metric_history", samples)
    for site in "ab":
        shutil.copytree(
            f"{source}/one/metric_history.parquet",
            f"{source}/metric_history.parquet/site={site}",
        )
    assert collect_sorted_rows(history.hourly_trends(spark, source, target)) == expected
    assert Database(spark, target).version == (2 if samples else 1)


def test_trends_are_retained_after_source_history_expires(spark, source, target):
    for name, seconds in (("before", 10), ("after", 4000)):
        network = Network()
        network.item("bng", "CPU", [(seconds, 1)])
        trends_df = history.hourly_trends(
            spark, network.write(f"{source}/{name}"), target
        )
    assert collect_sorted_rows(trends_df, "hour_start") == [(hour(0),), (hour(1),)]


def test_hourly_trend_retains_samples_from_earlier_loads_and_expired_history(
    spark, source, target
):
    def load_sample(history_folder: str, seconds: int, value: int) -> list[tuple]:
        add_file(
            f"{source}/load{value}",
            "metric_history",
            [(1, START_CLOCK + seconds, value)],
        )
        trends_df = history.hourly_trends(
            spark,
            history_folder,
            target,
            f"{source}/load{value}/metric_history.parquet",
        )
        return collect_sorted_rows(
            trends_df, "samples", "min_value", "max_value", "last_value"
        )

    network = Network()
    network.item("bng", "CPU", [(10, 4), (20, 8)])
    full_source = network.write(f"{source}/full")
    expired_source = Network().write(f"{source}/aged")
    assert load_sample(full_source, 30, 100) == [(3, 4, 100, 100)]
    assert load_sample(full_source, 5, 1) == [(4, 1, 100, 100)]
    assert load_sample(expired_source, 40, 2) == [(5, 1, 100, 2)]
    version = Database(spark, target).version
    assert load_sample(expired_source, 40, 2) == [(5, 1, 100, 2)]
    assert Database(spark, target).version == version


def test_history_reads_prune_unneeded_day_partitions(spark, source):
    network = Network()
    network.alert(hour(30), "Item ID: 1")
    add_file(source, "alerts", network.rows["alerts"])
    add_file(f"{source}/load", "metric_history", [(1, START_CLOCK + 30 * 3600, 7)])
    history_path = Path(source, "metric_history.parquet")
    shutil.copytree(
        f"{source}/load/metric_history.parquet", history_path / "day=2025-03-09"
    )
    add_corrupt_file(history_path / "day=2025-03-08")

    assert collect_sorted_rows(alert_context(spark, source), "value") == [(7,)]
    trends_df = history.hourly_trends(
        spark, source, load=f"{source}/load/metric_history.parquet"
    )
    assert collect_sorted_rows(trends_df, "samples") == [(1,)]


def test_late_description_file_updates_already_loaded_walk(spark, source, target):
    initial_batch, late_batch = Network(), Network()
    initial_batch.rows["vlan_allow_list"] = [("h", "7.0.100")]
    for hours in (1, 3):
        initial_batch.walk("h", hour(hours), Oid.VLAN_SESSIONS, [("7.0.100", "5")])
    late_batch.text("h", hour(2), Kind.DESCRIPTION_FILE, ["7 = uplink"])
    late_batch.walk("h", hour(26), Oid.VLAN_SESSIONS, [("7.0.100", "5")])
    vlans.vlan_discovery_load(spark, initial_batch.write(source), target)
    ((document,),) = collect_sorted_rows(
        vlans.vlan_discovery_documents(spark, late_batch.write(source), target),
        "document",
    )
    assert [entry["{#IFALIAS}"] for entry in json.loads(document)["data"]] == [
        '""',
        '"uplink"',
        '"uplink"',
    ]
    walk_documents = collect_sorted_rows(
        Database(spark, target).read(vlans.WALK_DOCUMENTS), "poll_ts", "document"
    )
    assert ["uplink" in document for _, document in walk_documents] == [
        False,
        True,
        True,
    ]


def test_validation_preserves_all_rows_and_traffic_summary(spark, source, target):
    network = make_edge_case_network(seed=4)
    history.history_validation(spark, network.write(f"{source}/raw"), target)
    database = Database(spark, target)
    clean_rows = collect_sorted_rows(
        database.read(history.CLEAN), "itemid", "clock", "value"
    )
    quarantined_rows = [
        tuple(row[:3])
        for row in database.read(history.QUARANTINE).collect()
        for _ in range(row.copies)
    ]
    assert sorted(clean_rows + quarantined_rows) == sorted(
        network.rows["metric_history"]
    )
    assert len({sample[:2] for sample in clean_rows}) == len(clean_rows)

    network.rows["metric_history"] = clean_rows
    summary_df = traffic.traffic_summary_huawei(spark, network.write(f"{source}/clean"))
    assert_matches_sql(summary_df, plain_sql("traffic_summary_huawei"), f"{source}/raw")


def test_validation_counts_handle_null_fields_and_duplicate_items(
    spark, source, target
):
    add_file(source, "hosts", [(7, "bng")])
    add_file(
        source,
        "metric_items",
        [(1, 7, "CPU"), (2, 7, "Memory"), (2, 7, "Memory"), (3, None, "Fan")],
    )
    cpu_samples = [
        (1, 0, None),
        (1, 0, 5),
        (1, 0, 5),
        (1, 9, None),
        (1, None, 1),
        (1, None, 2),
    ]
    add_file(
        source,
        "metric_history",
        [*cpu_samples, (2, 0, 1), (3, 0, 1), (None, 0, 1), (None, 0, 1)],
    )
    for _ in range(2):
        counts_df = history.history_validation(spark, source, target)
    day = date(1970, 1, 1)
    assert set(collect_sorted_rows(counts_df)) == {
        (day, "clean", 4, 2),
        (day, "outranked", 1, 1),
        (day, "repeat", 1, 1),
        (day, "unknown_item", 3, 1),
        (None, "clean", 1, 1),
        (None, "outranked", 1, 1),
    }
    assert Database(spark, target).read(history.CLEAN).count() == 5


def test_alias_versions_match_full_rebuild_after_new_and_late_walks(
    spark, source, target
):
    network = make_edge_case_network(seed=5)
    network.write(source, without=["captures"])
    for start, end in ((0, 30), (30, 38), (45, 99), (38, 45), (0, 0)):
        add_file(
            source,
            "captures",
            [
                row
                for row in network.rows["captures"]
                if hour(start) <= row[1] < hour(end)
            ],
        )
        versions_df = interfaces.interface_alias_history(spark, source, target)
        assert (
            assert_matches_sql(
                versions_df, plain_sql("interface_alias_history"), source
            )
            > 0
        )
