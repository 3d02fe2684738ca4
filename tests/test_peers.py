"""Tests for the BGP peer jobs, using synthetic WHOIS responses."""

import json
from ipaddress import ip_address

from pyspark.sql.functions import col

from linewatch.functions.addresses import ip_to_oid_suffix
from linewatch.network import Oid
from linewatch.plans import peers
from linewatch.sources.database import Database
from tests.compare import collect_sorted_rows
from tests.network import Network, hour


def test_as_name_falls_back_from_asn_lookup_to_ip_lookup(spark, source):
    cases = [
        (["EXAMPLE-NET, BR"], ["owner: Ignored"], "EXAMPLE-NET, BR", "as"),
        (
            ["NO_NAME"],
            ["owner:   Alfa  Ltda", "owner: Beta"],
            "Alfa Ltda Beta",
            "owner",
        ),
        (
            [],
            ["owner:", "netname: G", "network:Org-Name:Gamma: West"],
            "Gamma",
            "org_name",
        ),
        ([], ["netname: DELTA\r"], "DELTA", "netname"),
        ([], ["NetName: EPSILON"], "NO_NAME", "none"),
    ]
    network = Network()
    for asn, (asn_response, ip_response, _, _) in enumerate(cases):
        network.rows["bgp_peers"].append(("bng", f"192.0.2.{asn}", asn))
        for key, lines in (
            (f"AS{asn}", ["AS Name", *asn_response]),
            (f"192.0.2.{asn}", ip_response),
        ):
            network.rows["whois_lines"] += [
                (key, line_no, line) for line_no, line in enumerate(lines, 1)
            ]
    actual = collect_sorted_rows(
        peers.peer_as_names(spark, network.write(source)), "asn", "as_name", "source"
    )
    assert actual == [(asn, *case[2:]) for asn, case in enumerate(cases)]


def test_peer_discovery_writes_document_per_router_and_address_family(
    spark, source, target
):
    network = Network()
    network.rows["bgp_peers"] = [("bng", "2001:db8::1", None)] * 2
    peers.bgp_peer_discovery(spark, network.write(source), target)
    documents = collect_sorted_rows(
        Database(spark, target).read(peers.PEER_DOCUMENTS), "family", "document"
    )
    expected_entries = [
        {"{#PEERADDR}": "2001:db8::1", "{#PEERAS}": "", "{#ASNAME}": "NO_NAME"}
    ]
    assert {family: json.loads(document) for family, document in documents} == {
        "ipv4": [],
        "ipv6": expected_entries,
    }


def test_peer_status_uses_only_successful_walks(spark, source):
    network = Network()
    network.rows["bgp_peers"] = [
        ("bng", "192.0.2.1", 64512),
        ("bng", "192.0.2.2", 64513),
    ]
    for poll_hour, state in enumerate(
        ["6", "idle(1)", "established(6)", "3", "3", "99"]
    ):
        network.peer_walk(
            "bng", hour(poll_hour), Oid.BGP_PEER_STATE, {"192.0.2.1": state}
        )
    network.peer_walk("bng", hour(9), Oid.BGP_PEER_STATE, {"192.0.2.2": "6"}, ok=False)
    assert collect_sorted_rows(peers.bgp_peer_status(spark, network.write(source))) == [
        ("bng", "192.0.2.1", "active", hour(3), hour(4), 2, None, hour(5)),
        ("bng", "192.0.2.2", "unknown", None, None, 0, "not_listed", hour(5)),
    ]


def test_peer_status_reports_reason_for_unknown_state(spark, source):
    expected = [
        ("a", "192.0.2.01", "unknown", "invalid_address", hour(1)),
        ("a", "192.0.2.1", "unknown", "unusable_answers", hour(1)),
        ("a", "2001:DB8::1a", "established", None, hour(2)),
        ("b", "192.0.2.1", "unknown", "walks_failed", None),
        ("b", "2001:db8::1a", "unknown", "not_walked", None),
    ]
    network = Network()
    network.rows["bgp_peers"] = [
        (device, address, 64512) for device, address, *_ in expected
    ]
    network.peer_walk(
        "a", hour(1), Oid.BGP_PEER_STATE, {"192.0.2.1": "6"}, kind="Gauge32"
    )
    network.peer_walk(
        "a", hour(2), Oid.BGP_IPV6_PEER_STATE, {"32.1.13.184" + ".0" * 11 + ".26": "6"}
    )
    network.peer_walk("b", hour(1), Oid.BGP_PEER_STATE, {"192.0.2.1": "6"}, ok=None)
    status_df = peers.bgp_peer_status(spark, network.write(source))
    assert (
        collect_sorted_rows(
            status_df, "device", "peer_ip", "state", "reason", "last_good_poll"
        )
        == expected
    )


def test_ip_to_oid_suffix_converts_only_valid_addresses(table):
    valid = [
        "0.10.200.255",
        "::",
        "::1",
        "fe80::",
        "1:2:3:4:5:6:7::",
        "1:2:3:4:5:6:7:FFFF",
        "2001:db8:1::1a",
    ]
    invalid = [
        "",
        "1.2.3",
        "1.2.3.256",
        " 1.2.3.4",
        "1::2::3",
        ":::",
        "1:2:3",
        "1:2:3:4::5:6:7:8",
        "::12345",
        "::1%e",
    ]
    addresses_df = table(
        "address string",
        [(address,) for address in [*valid, *invalid, "::1.2.3.4", "::1/128"]],
    )
    result_df = addresses_df.select(
        "address", ip_to_oid_suffix(col("address")).alias("arcs")
    ).dropna()
    assert dict(result_df.collect()) == {
        address: ".".join(map(str, ip_address(address).packed)) for address in valid
    }


def test_as_outage_starts_only_when_last_session_goes_down(spark, source):
    network = Network()
    network.rows["bgp_peers"] = [(device, "192.0.2.1", 64512) for device in "abcc"] + [
        ("a", "192.0.2.2", 64513)
    ]
    # At hour 3, a goes down as b comes up, which is not an outage. Router c is first polled during the outage.
    states_by_device = {
        "a": {1: "6", 3: "1", 30: "1"},
        "b": {2: "1", 3: "6", 23: "2", 24: "9", 26: "6", 31: "3"},
        "c": {25: "1"},
    }
    for device, states in states_by_device.items():
        for poll_hour, state in states.items():
            network.peer_walk(
                device,
                hour(poll_hour),
                Oid.BGP_PEER_STATE,
                {"192.0.2.1": state, "192.0.2.2": "1"},
            )
    network.peer_walk("a", hour(24), Oid.BGP_PEER_STATE, {"192.0.2.1": "6"}, ok=False)
    assert collect_sorted_rows(peers.peer_as_outages(spark, network.write(source))) == [
        (64512, hour(23), hour(26), 10_800, 2, 2),
        (64512, hour(31), None, None, 3, 3),
    ]


def test_as_outages_ignore_states_with_enum_labels(spark, source):
    network = Network()
    network.rows["bgp_peers"] = [("h", "192.0.2.1", 64512)]
    for poll_hour, state in enumerate(["6", "idle(1)", "1", "established(6)"]):
        network.peer_walk(
            "h", hour(poll_hour), Oid.BGP_PEER_STATE, {"192.0.2.1": state}
        )
    assert collect_sorted_rows(
        peers.peer_as_outages(spark, network.write(source)), "lost_at", "restored_at"
    ) == [(hour(2), None)]
