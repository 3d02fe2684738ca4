"""Test gateway outage detection against hand-computed results, using synthetic gateway replies."""

from datetime import timedelta

from linewatch.plans.alerts import gateway_outages
from tests.compare import collect_sorted_rows
from tests.network import START, Network, hour


def test_outages_at_duration_and_alert_count_thresholds(spark, source):
    attempts = [
        # Exactly the minimum duration, before the first success. Status 204 and no response also count as failures.
        *[
            (1, 0, 500),
            (2, 1, 204),
            (99, 2, None),
            (1, 600, 502),
            (3, 3_600, 500),
            (1, 3_600, 200),
        ],
        # Half a second below the minimum duration.
        *[(1, 4_000, 500), (2, 4_001, 500), (3, 4_599.5, 500), (98, 5_000, 200)],
        # Below the minimum alert count, because the third failure has the same timestamp as the success.
        *[(1, 6_000, 500), (2, 7_000, 500), (3, 7_100, 500), (98, 7_100, 200)],
        # A multi-day outage that never recovers.
        *[(1, 7_200, 500), (3, 90_000, 500), (4, 200_000, 500)],
    ]
    network = Network()
    for chat in ("noc", "noc", "", None):
        network.alert(hour(0), "Link down", chat=chat)
    network.rows["alerts"] *= 2
    network.rows["gateway_replies"] = 2 * [
        (alert_id, attempt_no, START + timedelta(seconds=seconds), status, None)
        for attempt_no, (alert_id, seconds, status) in enumerate(attempts, 1)
    ]
    assert collect_sorted_rows(gateway_outages(spark, network.write(source))) == [
        (hour(0), hour(1), None, 1, 1, 1),
        (hour(0), hour(1), "noc", 3, 2, 1),
        (hour(2), None, None, 1, 1, 1),
        (hour(2), None, "", 1, 1, 1),
        (hour(2), None, "noc", 1, 1, 0),
    ]
