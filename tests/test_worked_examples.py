"""Boundary-condition tests for each job, with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from linewatch.network import Kind, Oid
from linewatch.plans import alerts, history, optical, presence, state, traffic, vlans
from linewatch.sources.database import Database
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.network import START_CLOCK, Network, hour

SECOND = timedelta(seconds=1)
MARCH_8, MARCH_9, MARCH_11 = (date(2025, 3, day) for day in (8, 9, 11))


def make_mikrotik_network(**routers: dict[float, str]) -> Network:
    """Build a network of MikroTik routers, each given as a mapping of poll hour to online logins (one letter each)."""
    network = Network()
    for device, polls in routers.items():
        for hours, logins in polls.items():
            network.mikrotik_poll(device, hour(hours), logins)
    return network


def add_download_item(network: Network, login: str, samples) -> int:
    return network.item("m", f"Interface <pppoe-{login}>: Bits received", samples)


@pytest.fixture(scope="module")
def two_routers(tmp_path_factory) -> str:
    """Write polls around midnight: `a` stays online, `b` moves to another router and back, `c` drops. One poll fails."""
    network = make_mikrotik_network(
        m={21: "abc", 23: "a", 25: "aab"}, n={23: "b", 25: "b"}
    )
    network.mikrotik_poll("m", hour(22), "", ok=False)
    return network.write(tmp_path_factory.mktemp("two_routers"))


def test_failed_poll_does_not_split_presence_interval(spark, two_routers):
    intervals_df = presence.presence_intervals(spark, two_routers).where("device = 'm'")
    assert collect_sorted_rows(
        intervals_df, "login", "first_seen", "last_seen", "polls", "ended_at"
    ) == [
        ("a", hour(21), hour(25), 3, None),
        ("b", hour(21), hour(21), 1, hour(23)),
        ("b", hour(25), hour(25), 1, None),
        ("c", hour(21), hour(21), 1, hour(23)),
    ]


def test_presence_log_deduplicates_logins_within_a_poll(spark, two_routers):
    log_df = presence.presence_log(spark, two_routers).where("sessions > 1")
    assert collect_sorted_rows(log_df) == [
        ("mikrotik", "m", hour(25), "a", 2, "vlan100", 7200)
    ]


def test_move_to_another_router_is_zero_duration_outage(spark, two_routers):
    outages_df = presence.subscriber_outages(spark, two_routers)
    assert collect_sorted_rows(
        outages_df, "login", "dropped_at", "returned_device", "outage_s"
    ) == [
        ("b", hour(23), "n", 0),
        ("c", hour(23), None, None),
    ]


def test_availability_excludes_failed_polls_and_includes_offline_days(
    spark, two_routers
):
    availability_df = presence.subscriber_availability(spark, two_routers).where(
        "login = 'c'"
    )
    assert collect_sorted_rows(
        availability_df, "day", "polls", "availability", "drops"
    ) == [(MARCH_8, 2, 0.5, 1), (MARCH_9, 1, 0.0, 0)]


def test_churn_distinguishes_new_from_returning_logins(spark, two_routers):
    churn_df = presence.poll_churn(spark, two_routers).where("device = 'm'")
    assert collect_sorted_rows(
        churn_df, "poll_ts", "online", "first_time", "returned", "dropped", "offline"
    ) == [
        (hour(21), 3, 3, 0, 0, 0),
        (hour(23), 1, 0, 0, 2, 2),
        (hour(25), 2, 0, 1, 0, 1),
    ]


def test_rollup_counts_distinct_logins_across_routers(spark, two_routers):
    totals_df = presence.online_count_rollup(spark, two_routers).where(
        "level in ('router', 'network')"
    )
    assert collect_sorted_rows(totals_df, "device", "sessions", "logins") == [
        (None, 4, 2),
        ("m", 3, 2),
        ("n", 1, 1),
    ]


def test_adjacent_intervals_are_not_concurrent_logins(spark, source):
    network = make_mikrotik_network(
        m={1: "ab", 2: "ab", 3: "b"}, n={2: "ab", 4: "ab"}, o={2: "b", 3: "b"}
    )
    assert collect_sorted_rows(
        presence.concurrent_logins(spark, network.write(source))
    ) == [("b", 3, 1, 3600)]


def test_drops_exactly_six_hours_apart_are_not_flapping(spark, source):
    network = make_mikrotik_network(m={0: "abc", 1: "bc", 2: "a", 3: "abc", 7: ""})
    flapping_df = presence.flapping_subscribers(spark, network.write(source))
    assert collect_sorted_rows(
        flapping_df, "place", "login", "peak_drops", "peak_at"
    ) == [(1, "b", 2, hour(7)), (2, "c", 2, hour(7))]


def test_uptime_equal_to_poll_gap_is_not_a_reconnect(spark, source):
    network = make_mikrotik_network(m={0: "a", 2: "a"})
    network.mikrotik_poll("m", hour(4) + SECOND, "a")
    assert collect_sorted_rows(
        presence.hidden_reconnects(spark, network.write(source)), "started_at"
    ) == [(hour(2) + SECOND,)]


def test_mass_drop_recovery_requires_three_of_five_online_in_same_poll(spark, source):
    # Five of ten logins drop. Four of them reconnect over the next twenty polls, but at most two are online at once.
    polls = (
        {0: "abcdefghij", 1: "fghij"}
        | {n: "fghij" + ["ab", "cd"][n % 2] for n in range(2, 22)}
        | {22: "fghijcde"}
    )
    network = make_mikrotik_network(
        m=polls,
        under_half={0: "abcdefg", 1: "defg"},
        for_good={0: "abc", 1: "", 2: "a"},
    )
    incidents_df = presence.vlan_mass_drops(spark, network.write(source))
    assert collect_sorted_rows(
        incidents_df, "device", "dropped_at", "online_before", "dropped", "recovered_at"
    ) == [
        ("for_good", hour(1), 3, 3, None),
        ("m", hour(1), 10, 5, hour(22)),
    ]


def test_leases_overlapping_at_a_single_timestamp_conflict(spark, source):
    network = Network()
    for device, hours, logins in [
        ("g", 1, "ab"),
        ("g", 2, "ab"),
        ("g", 3, ""),
        ("h", 2, "cb"),
        ("h", 3, "cd"),
    ]:
        network.huawei_poll(device, hour(hours), dict(enumerate(logins, 1)))
    leases_df = presence.address_lease_history(spark, network.write(source)).where(
        "address = '192.0.2.1'"
    )
    assert collect_sorted_rows(
        leases_df, "login", "first_seen", "last_seen", "released_at"
    ) == [
        ("a", hour(1), hour(2), hour(3)),
        ("c", hour(2), hour(3), None),
    ]
    assert collect_sorted_rows(presence.address_conflicts(spark, source)) == [
        ("192.0.2.1", 2, 2, 2, hour(2), hour(2))
    ]


def test_offline_age_on_boundary_falls_in_older_bucket(spark, source):
    network = Network()
    network.capture("h", hour(0), Kind.PPPOE_STATS, ok=False)
    timestamps = [hour(5)] + [
        hour(-24 * days) + offset
        for days in (1, 7, 30)
        for offset in (SECOND, 0 * SECOND)
    ]
    network.rows["stored_sessions"] = [
        (n, "huawei", "h", "offline", None, f"u{n}", None, None, None, None, None, ts)
        for n, ts in enumerate(timestamps)
    ]
    assert collect_sorted_rows(state.offline_aging(spark, network.write(source))) == [
        ("huawei", "h", 7, 2, 2, 2, 1, hour(-720))
    ]


def test_alerts_exactly_900_seconds_apart_are_in_same_burst(spark, source):
    network = Network()
    for seconds, title in [(0, "first"), (900, None), (1801, "later")]:
        network.alert(hour(23.9) + seconds * SECOND, "Item ID: 1", title)
    network.alert(hour(23.9), "Item ID: 01")
    bursts = collect_sorted_rows(
        alerts.alert_bursts(spark, network.write(source)),
        "first_alert_id",
        "alert_count",
        "last_title",
    )
    assert bursts == [(1, 2, None), (3, 1, "later"), (4, 1, "Link down")]


def test_alert_state_uses_latest_poll_at_or_before_alert_time(spark, source):
    network = make_mikrotik_network(m={1: "a", 2: "b"})
    item_a = add_download_item(network, "a", [])
    item_b = add_download_item(network, "b", [])
    for ts, item_id in [
        (hour(1) - SECOND, item_a),
        (hour(1), item_a),
        (hour(2), item_a),
        (hour(2) - SECOND, item_b),
        (hour(2), 404),
    ]:
        network.alert(ts, f"Item ID: {item_id}")
    states = collect_sorted_rows(
        alerts.alert_subscriber_state(spark, network.write(source)), "alert_id", "state"
    )
    assert [alert_state for _, alert_state in states] == [
        "no_poll",
        "online",
        "offline",
        "unseen",
        "no_subscriber",
    ]


def test_vlan_lookup_includes_poll_exactly_7200_seconds_old(spark, source):
    network = make_mikrotik_network(m={0: "a"})
    add_download_item(network, "a", [(7200, 10), (7201, 20), (7202, 40)])
    loads_df = traffic.traffic_per_vlan(spark, network.write(source))
    assert collect_sorted_rows(loads_df, "vlan", "readings", "load_bps") == [
        (None, 2, 30.0),
        ("vlan100", 1, 10.0),
    ]


def test_three_hour_window_excludes_reading_exactly_three_hours_old(spark, source):
    network = Network()
    add_download_item(network, "a", [(0, 999), (20_000, 8), (30_800, 16)])
    usage_df = traffic.usage_windows(spark, network.write(source))
    assert collect_sorted_rows(usage_df, "bytes_3h", "bytes_24h") == [
        (21_600.0, 32_400.0)
    ]


def test_95th_percentile_rank_is_rounded_up(spark, source):
    network = Network()
    for login, count in (("a", 20), ("b", 21)):
        add_download_item(network, login, [(n, n) for n in range(1, count + 1)])
    billing_df = traffic.percentile_billing(spark, network.write(source))
    assert collect_sorted_rows(
        billing_df, "subscriber", "upload_p95", "billable_bps"
    ) == [("a", None, 19), ("b", None, 20)]


def test_spike_must_exceed_eight_times_baseline_of_twelve_readings(spark, source):
    network = Network()
    for login, last_sample in (
        ("a", (86_400, 81)),
        ("b", (86_400, 80)),
        ("c", (86_401, 81)),
    ):
        add_download_item(network, login, [*((n, 10) for n in range(12)), last_sample])
    spikes_df = traffic.traffic_spikes(spark, network.write(source))
    assert collect_sorted_rows(
        spikes_df, "subscriber", "baseline_readings", "baseline_mean"
    ) == [("a", 12, 10.0)]


def test_means_are_rounded_down_before_ties_are_broken(spark, source):
    network = Network()
    add_download_item(network, "b", [(3600, 3), (3601, 4)])
    add_download_item(network, "a", [(0, 3)])
    top_talkers_df = traffic.top_talkers(spark, network.write(source))
    assert collect_sorted_rows(
        top_talkers_df, "place", "subscriber", "mean_bps", "share"
    ) == [(1, "a", 3, 0.5), (2, "b", 3, 0.5)]
    assert collect_sorted_rows(
        traffic.host_busy_hour(spark, source), "busy_hour", "load_bps"
    ) == [(hour(0), 3.0)]


def test_latest_samples_keeps_all_values_at_latest_timestamp(spark, source):
    network = Network()
    network.item("m", "CPU", [(5, 2), (5, 2), (5, 1), (4, 9)])
    assert collect_sorted_rows(
        history.latest_samples(spark, network.write(source)), "value", "copies"
    ) == [(1, 1), (2, 2)]


def test_exactly_three_sampling_intervals_is_not_a_gap(spark, source):
    network = Network()
    network.item("m", "CPU", [(seconds, 0) for seconds in (0, 10, 20, 50, 81)])
    gaps_df = history.sample_gaps(spark, network.write(source))
    assert collect_sorted_rows(gaps_df) == [
        (1, START_CLOCK + 50, START_CLOCK + 81, 31, 10)
    ]


def test_vlan_counters_use_last_response_and_report_validation_errors(spark, source):
    responses = [
        (1, "INTEGER", "5"),
        (1, "INTEGER", "-9999999999"),
        (2, "Gauge32", "5"),
        (3, "INTEGER", "10000000000"),
        (4, "INTEGER", " 5"),
        (5, "INTEGER", None),
    ]
    network = Network()
    network.values("h", hour(1), Oid.VLAN_SESSIONS, responses)
    totals = collect_sorted_rows(
        vlans.vlan_session_totals(spark, network.write(source)),
        "vlan_index",
        "sessions",
        "error",
    )
    assert totals == [
        ("1", -9_999_999_999, None),
        ("2", None, "type"),
        *((index, None, "value") for index in "345"),
    ]


def test_daily_peak_is_compared_only_with_previous_calendar_day(spark, source):
    network = Network()
    for hours, sessions in {1: 5, 2: 5, 24: 8, 72: 9}.items():
        network.values(
            "h", hour(hours), Oid.VLAN_SESSIONS, [("1.0.100", "INTEGER", str(sessions))]
        )
    peaks = collect_sorted_rows(
        vlans.vlan_daily_peaks(spark, network.write(source)),
        "day",
        "peak_at",
        "peak_change",
    )
    assert peaks == [
        (MARCH_8, hour(1), None),
        (MARCH_9, hour(24), 3),
        (MARCH_11, hour(72), None),
    ]


def test_fade_trend_requires_twelve_readings_with_optical_signal(spark, source):
    network = Network()
    for n in range(12):
        rx_powers = [
            (1, "INTEGER", str(-1000 - 10 * n)),
            (2, "INTEGER", "-3999" if n else "-4000"),
        ]
        network.values("h", hour(n), Oid.OPTICAL_RX, rx_powers)
    trends_df = optical.optical_fade_trend(spark, network.write(source))
    assert_same_rows(trends_df.collect(), [("h", "1", 12, -10.55, -2.4, -11.1)])


@pytest.mark.parametrize("limit", [80, None])
def test_aliases_follow_port_order_with_and_without_line_limit(spark, source, limit):
    network = Network()
    network.walk(
        "h",
        hour(1),
        Oid.IF_NAME,
        [(3, "Gi3"), (9, "Vlanif9"), (2, "Gi2"), (1, "Gi1"), (3, "Gi3b")],
    )
    network.walk(
        "h", hour(1), Oid.IF_ALIAS, [(1, "one"), (3, ""), (9, "nine"), (3, "three")]
    )
    network.walk(
        "h",
        hour(1),
        Oid.ENTITY_NAME,
        [(50, "Fan"), (53, "XG3"), (51, "XG1"), (52, "XG2")],
    )
    network.rows["capture_lines"] *= 2
    ports_df = optical.optical_port_discovery(
        spark, network.write(source), line_limit=limit
    )
    assert collect_sorted_rows(ports_df.drop("device", "poll_ts")) == [
        (1, "3", "Gi3", "", "53", "XG3"),
        (2, "3", "Gi2", "three", "51", "XG1"),
        (3, "1", "Gi1", "one", "52", "XG2"),
    ]


@pytest.mark.parametrize(
    ("limit", "ports", "lines_cut"), [(80, 80, [120] * 3), (None, 200, [])]
)
def test_discovery_applies_line_limit_and_reports_truncation(
    spark, source, target, monkeypatch, limit, ports, lines_cut
):
    monkeypatch.setattr("linewatch.operators.optical.LINES_PER_BLOCK", 32)
    network = Network()
    for oid, first_index, prefix in (
        (Oid.IF_NAME, 0, "Gi"),
        (Oid.IF_ALIAS, 0, "to "),
        (Oid.ENTITY_NAME, 500, "XG"),
    ):
        network.walk(
            "h",
            hour(1),
            oid,
            [(first_index + n, f"{prefix}{n}") for n in range(1, 201)],
        )
    ports_df = optical.optical_port_discovery(
        spark, network.write(source), target, line_limit=limit
    )
    assert collect_sorted_rows(ports_df) == [
        ("h", hour(1), n, str(n), f"Gi{n}", f"to {n}", str(500 + n), f"XG{n}")
        for n in range(1, ports + 1)
    ]
    assert [
        row.lines_cut
        for row in Database(spark, target).read(optical.TRUNCATED_WALKS).collect()
    ] == lines_cut
