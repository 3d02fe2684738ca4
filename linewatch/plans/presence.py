"""Reports on subscriber presence and IP addresses across both vendors."""

from pyspark.sql import DataFrame, SparkSession

from linewatch.functions.columns import latest_non_null
from linewatch.functions.times import HOUR
from linewatch.network import ROUTER_KEYS, ROUTER_LOGIN_KEYS, SUBSCRIBER_KEYS
from linewatch.operators import presence
from linewatch.operators.addresses import address_leases, find_lease_conflicts
from linewatch.operators.captures import get_latest_polls
from linewatch.operators.rates import DIRECTIONS, rate_series
from linewatch.operators.sessions import session_polls
from linewatch.operators.sketches import distinct_login_estimates, login_sketches
from linewatch.operators.traffic import current_values
from linewatch.plans import inputs
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.sources.database import Table, publish_table
from linewatch.sources.telemetry import Telemetry

LOGIN_SKETCHES = Table(
    "login_sketches",
    "vendor string, device string, day date, presence_rows bigint, sketch binary",
    divided_by=("day",),
)


def presence_log(spark: SparkSession, source: str) -> DataFrame:
    """Return the logins online on each router at every successful poll."""
    return inputs.load_presence(Telemetry(spark, source))


def presence_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Return each subscriber's continuous online intervals. Collector outages do not split an interval."""
    return presence.online_spans(inputs.load_timeline(Telemetry(spark, source)))


def subscriber_outages(spark: SparkSession, source: str) -> DataFrame:
    """Return each subscriber outage with its duration and the router the subscriber reconnected to."""
    return presence.find_login_outages(inputs.load_timeline(Telemetry(spark, source)))


def subscriber_availability(spark: SparkSession, source: str) -> DataFrame:
    """Compute each subscriber's daily availability, excluding failed polls."""
    tables = Telemetry(spark, source)
    return presence.daily_availability(
        inputs.load_timeline(tables), inputs.load_numbered_polls(tables)
    )


def flapping_subscribers(
    spark: SparkSession,
    source: str,
    window_s: int = 6 * HOUR,
    min_drops: int = 2,
    count: int = 10,
) -> DataFrame:
    """Return each router's most unstable subscribers, ranked by peak drop count within a `window_s` window."""
    drops = presence.login_drops(inputs.load_timeline(Telemetry(spark, source)))
    return presence.top_flapping_logins(drops, window_s, min_drops, count)


def poll_churn(spark: SparkSession, source: str) -> DataFrame:
    """Count online, new, reconnected, newly dropped and offline subscribers for each successful poll."""
    tables = Telemetry(spark, source)
    return presence.compute_churn(
        inputs.load_timeline(tables), inputs.load_numbered_polls(tables)
    )


def vlan_mass_drops(
    spark: SparkSession, source: str, min_dropped: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Detect access outages, where a large share of a VLAN's subscribers drop at once, and when each ended."""
    return presence.detect_mass_drops(
        inputs.load_timeline(Telemetry(spark, source)), min_dropped, min_share
    )


def hidden_reconnects(spark: SparkSession, source: str) -> DataFrame:
    """Find reconnects that happened between consecutive polls and so were not recorded as drops."""
    return presence.reconnects_between_polls(
        inputs.load_timeline(Telemetry(spark, source))
    )


def concurrent_logins(spark: SparkSession, source: str) -> DataFrame:
    """Find logins with concurrent sessions, on the same router or across the network."""
    return presence.find_concurrent_logins(
        inputs.load_timeline(Telemetry(spark, source))
    )


def online_count_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count current sessions and subscribers by VLAN, with subtotals per router and vendor and a network total."""
    tables = Telemetry(spark, source)
    polls = checkpointed(get_latest_polls(session_polls(tables.captures), ROUTER_KEYS))
    return presence.online_totals(
        presence.login_presence(inputs.load_sessions_for_polls(tables, polls))
    )


def subscriber_overview(spark: SparkSession, source: str) -> DataFrame:
    """Join each subscriber's session state with their latest traffic rates, for the support desk."""
    tables = Telemetry(spark, source)
    traffic = (
        rate_series(current_values(tables.history), inputs.load_item_labels(tables))
        .groupBy(*SUBSCRIBER_KEYS)
        .agg(*(latest_non_null(name, "clock").alias(name) for name in DIRECTIONS))
        .withColumnsRenamed({"host": "device", "subscriber": "login"})
    )
    status = presence.login_status(inputs.load_timeline(tables))
    return status.join(traffic, ROUTER_LOGIN_KEYS, "full").fillna(
        {"status": "unseen", "drops": 0}
    )


def address_lease_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the history of IP address leases by login, for answering abuse reports and legal requests."""
    tables = Telemetry(spark, source)
    return address_leases(tables.captures, tables.lines, tables.varbinds)


def address_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find IP addresses leased to two different logins at the same time, across all routers."""
    return find_lease_conflicts(address_lease_history(spark, source))


def approx_distinct_logins(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Save a compact login sketch per router and day, and estimate distinct subscribers from the sketches alone."""
    sketches = login_sketches(inputs.load_presence(Telemetry(spark, source)))
    return distinct_login_estimates(
        publish_table(sketches, resolve_output_folder(spark, target), LOGIN_SKETCHES)
    )
