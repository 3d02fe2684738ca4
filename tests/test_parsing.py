"""Tests for parsing router output, using synthetic input and hand-computed expected results."""

import json
from pathlib import Path

import pytest

from linewatch.network import Kind, Oid
from linewatch.plans import interfaces, optical, services, sessions, vlans
from linewatch.sources.database import Database
from tests.compare import collect_sorted_rows
from tests.network import Network, hour

TERSE_LISTING = [
    " 0 DR name=<pppoe-ana> user=ana service=svc1 interface=vlan100 uptime=1d2h mtu=1480",
    " 1 DR name=<pppoe-bia> user=bia service=svc1-b interface=vlan200 uptime=5m mtu=1480 actual-mtu=1492",
    "",
    ' 2 DR name="<pppoe-caio>" user=caio service=svc10 interface=vlan100',
    "Flags: D - dynamic",
]


def documents(spark, target, table_name, *key_columns) -> list[tuple]:
    rows = collect_sorted_rows(
        Database(spark, target).read(table_name), *key_columns, "document"
    )
    return [(*row[:-1], json.loads(row[-1])) for row in rows]


@pytest.mark.parametrize("ending", ["", "\r"])
def test_parses_terse_listing(spark, source, ending):
    network = Network()
    network.text(
        "m", hour(1), Kind.PPPOE_TERSE, [line + ending for line in TERSE_LISTING]
    )
    service_names = ["svc1", "svc10", "svc9", "svc."]
    network.text(
        "m",
        hour(0),
        Kind.PPPOE_SERVERS,
        [f"service-name={name} interface=v max-mtu=1" for name in service_names],
    )
    network.write(source)
    assert collect_sorted_rows(
        sessions.mikrotik_session_history(spark, source),
        "line_no",
        "login",
        "vlan",
        "uptime",
        "mtu",
    ) == [
        (1, "ana", "vlan100", "1d2h", "1480"),
        (2, "bia", "vlan200", "5m", "1492"),
        (4, '"<pppoe-caio>"', "vlan100", "", ""),
        (5, "", "", "", ""),
    ]
    assert (
        sessions.mikrotik_session_history(spark, source, drop_unnamed=True).count() == 3
    )
    counts = collect_sorted_rows(
        services.sessions_per_service(spark, source),
        "service",
        "sessions",
        "exact_sessions",
    )
    assert counts == [("svc.", 0, 0), ("svc1", 2, 1), ("svc10", 1, 1), ("svc9", 0, 0)]


def test_active_listing_is_overwritten_per_device(spark, source, target):
    listing = [
        "Flags: R - RADIUS",
        "Columns: NAME, SERVICE, CALLER-ID, ADDRESS",
        "0 R ana pppoe 02:00:00:00:00:01 192.0.2.10\r",
        "1   bia pppoe 02:00:00:00:00:02 192.0.2.11",
        "2 R caio pppoe",
    ]
    first_batch, second_batch = Network(), Network()
    for device in ("emptied", "failing"):
        first_batch.text(device, hour(1), Kind.PPP_ACTIVE, listing)
        second_batch.text(device, hour(2), Kind.PPP_ACTIVE, [], ok=device == "emptied")
    assert (
        sessions.active_address_load(
            spark, first_batch.write(f"{source}/1"), target
        ).count()
        == 4
    )
    for _ in range(2):
        addresses_df = sessions.active_address_load(
            spark, second_batch.write(f"{source}/2"), target
        )
        expected = [
            ("failing", "ana", "192.0.2.10"),
            ("failing", "pppoe", "192.0.2.11"),
        ]
        assert (
            collect_sorted_rows(addresses_df, "device", "name", "address") == expected
        )


def test_service_discovery_writes_document_per_successful_poll(spark, source, target):
    listing = [
        ' 0   service-name="Fibra Norte" interface=vlan100 max-mtu=1480',
        ' 1 X service-name="old" interface=vlan9 max-mtu=1480',
        ' 2   service-name="zona-I" interface=vlan300 max-mtu=1480',
        ' 3   service-name="wrapped"',
        ' 4   service-name="radio" interface=vlan100 max-mtu=1480',
    ]
    network = Network()
    network.text("m", hour(1), Kind.PPPOE_SERVERS, listing)
    network.text("m", hour(2), Kind.PPPOE_SERVERS, [])
    network.text("m", hour(3), Kind.PPPOE_SERVERS, listing, ok=False)
    services.service_discovery(
        spark, network.write(source), target, ordinal_macro="{#N}"
    )
    expected_entries = [
        {"{#N}": "1", "{#SERVICENAME}": "FibraNorte", "{#SERVICEINTERFACE}": "vlan100"},
        {"{#N}": "3", "{#SERVICENAME}": "radio", "{#SERVICEINTERFACE}": "vlan100"},
    ]
    assert documents(spark, target, services.SERVICE_DOCUMENTS, "poll_ts") == [
        (hour(1), expected_entries),
        (hour(2), []),
    ]


def test_matches_optical_ports_by_position_and_by_name(spark, source, target):
    network = Network()
    network.walk(
        "h",
        hour(1),
        Oid.IF_NAME,
        enumerate(["GigabitEthernet0/1", "Vlanif10", "100GE0/1", "10GE1/0"], 1),
    )
    network.walk("h", hour(1), Oid.IF_ALIAS, enumerate(["uplink", "mgmt", ""], 1))
    network.walk(
        "h", hour(1), Oid.ENTITY_NAME, [(501, "100GE0/1"), (502, "GigabitEthernet0/1")]
    )
    for oid in (Oid.IF_NAME, Oid.IF_ALIAS, Oid.ENTITY_NAME):
        network.walk("h", hour(2), oid, [])
    network.write(source)

    by_name_df = optical.optical_ports_by_name(spark, source)
    assert collect_sorted_rows(by_name_df, "if_index", "if_alias", "ent_index") == [
        ("1", "uplink", "502"),
        ("3", "", "501"),
    ]
    by_position_df = optical.optical_port_discovery(spark, source, line_limit=3)
    assert collect_sorted_rows(by_position_df, "if_index", "if_alias", "ent_index") == [
        ("1", "uplink", "501"),
        ("3", "", "502"),
    ]

    optical.optical_port_discovery(spark, source, target, line_limit=2)
    expected_port = {
        "{#SNMPINDEXOLD}": "1",
        "{#ENTPHYSICALNAME}": "GigabitEthernet0/1",
        "{#IFALIAS}": "uplink",
        "{#SNMPINDEX}": "501",
        "{#IFALIASOLD}": "100GE0/1",
    }
    assert documents(spark, target, optical.PORT_DOCUMENTS, "poll_ts") == [
        (hour(1), [expected_port]),
        (hour(2), []),
    ]


def test_optical_power_rounds_half_to_even_and_reports_errors(spark, source):
    cases = {
        ("INTEGER", "-1234"): (-12.34, None),
        ("STRING", "+250.5"): (2.5, None),
        ("STRING", "251.5"): (2.52, None),
        ("Counter64", "18446744073709551615"): (184467440737095516.15, None),
        ("STRING", "-210,-220"): (None, "value"),
        ("Gauge32", None): (None, "value"),
        ("Timeticks", "5"): (None, "type"),
    }
    network = Network()
    network.values(
        "h",
        hour(1),
        Oid.OPTICAL_TX,
        [(index, *response) for index, response in enumerate(cases)],
    )
    actual = collect_sorted_rows(
        optical.optical_power(spark, network.write(source)),
        "ent_index",
        "direction",
        "power",
        "error",
    )
    assert actual == [
        (str(index), "TX", *expected) for index, expected in enumerate(cases.values())
    ]


def test_interface_totals_are_not_summed(spark, source):
    network = Network()
    network.text(
        "h",
        hour(1),
        Kind.PPPOE_STATS,
        ["TOTAL : 120", "Total : 5", "TOTAL 7", "\tSUBTOTAL : 3\r"],
        "Eth1",
    )
    totals_df = interfaces.interface_pppoe_totals(spark, network.write(source))
    assert collect_sorted_rows(totals_df, "interface", "line_no", "total") == [
        ("Eth1", 1, 120),
        ("Eth1", 3, None),
        ("Eth1", 4, 3),
    ]


def test_vlan_discovery_appends_each_walk_exactly_once(
    spark, source, target, stop_before_publishing
):
    first_batch, second_batch = Network(), Network()
    first_batch.rows["vlan_allow_list"] = [("h", "7.0.100"), ("h", "8.0.200")]
    first_batch.text(
        "h", hour(0), Kind.DESCRIPTION_FILE, ["7 = old", "7 = a = b", "junk"]
    )
    first_batch.walk(
        "h", hour(1), Oid.VLAN_SESSIONS, [("7.0.100", "4"), ("9.0.300", "1")]
    )
    second_batch.walk("h", hour(2), Oid.VLAN_SESSIONS, [("7.0.100", "4")], ok=False)
    second_batch.walk(
        "h", hour(3), Oid.VLAN_SESSIONS, [("8.0.200", "5"), ("7.0.100", "4")]
    )
    second_batch.walk("bare", hour(3), Oid.VLAN_SESSIONS, [])

    assert (
        vlans.vlan_discovery_load(spark, first_batch.write(source), target).count() == 1
    )
    stop_before_publishing(
        lambda: vlans.vlan_discovery_load(spark, second_batch.write(source), target)
    )
    assert vlans.vlan_discovery_load(spark, source, target).count() == 3
    vlans.vlan_discovery_documents(spark, source, target)

    with_alias = {
        "{#SNMPINDEXVLA}": "7.0.100",
        "{#IFALIAS}": '"a = b"',
        "{#VLAN}": "100",
    }
    without_alias = {"{#SNMPINDEXVLA}": "8.0.200", "{#IFALIAS}": '""', "{#VLAN}": "200"}
    assert documents(spark, target, vlans.WALK_DOCUMENTS, "device", "poll_ts") == [
        ("bare", hour(3), {"data": []}),
        ("h", hour(1), {"data": [with_alias]}),
        ("h", hour(2), {"data": [], "error": "The VLAN walk did not succeed."}),
        ("h", hour(3), {"data": [without_alias, with_alias]}),
    ]
    part_files = Path(target, vlans.DEVICE_DOCUMENTS).glob("*/part-*")
    expected_per_device = [
        ("device=bare", {"data": []}),
        ("device=h", {"data": [with_alias, without_alias, with_alias]}),
    ]
    assert [
        (file.parent.name, json.loads(file.read_text())) for file in sorted(part_files)
    ] == expected_per_device
