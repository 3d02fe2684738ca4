"""Jobs on subscriber traffic: the summary table and reports on the rate time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linewatch.functions.times import HOUR
from linewatch.network import HUAWEI, MIKROTIK, SUBSCRIBER_KEYS
from linewatch.operators import rates
from linewatch.operators.keyed import matching, upsert_by_key
from linewatch.operators.sketches import daily_rate_quantiles
from linewatch.operators.traffic import (
    VENDOR_METRICS,
    current_values,
    label_items,
    order_by_recency,
    traffic_summary,
)
from linewatch.plans import inputs
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.sources.database import Change, Database, Table, publish_table
from linewatch.sources.telemetry import SCHEMAS, Telemetry

SUMMARY = Table(
    "traffic_summary",
    SCHEMAS["stored_traffic"],
    bucket="concat_ws('-', vendor, pmod(xxhash64(host), 8))",
)
DAILY_SNAPSHOTS = Table(
    "traffic_daily_snapshots",
    "vendor string, host string, subscriber string, day date, "
    "download_bps bigint, upload_bps bigint, last_clock bigint, new_rows bigint",
    divided_by=("day",),
)


def traffic_summary_huawei(
    spark: SparkSession,
    source: str,
    hosts: list[str] | None = None,
    zone: str = "UTC",
    shift_hours: int = 3,
) -> DataFrame:
    """Return each Huawei subscriber's latest traffic readings, most recent first."""
    summary = _compute_latest_summary(
        Telemetry(spark, source), HUAWEI, hosts, zone, shift_hours
    )
    return order_by_recency(_vendor_view(summary, HUAWEI))


def traffic_summary_mikrotik(
    spark: SparkSession,
    source: str,
    hosts: list[str] | None = None,
    zone: str = "UTC",
    shift_hours: int = 3,
) -> DataFrame:
    """Return each MikroTik subscriber's latest traffic readings, most recent first."""
    summary = _compute_latest_summary(
        Telemetry(spark, source), MIKROTIK, hosts, zone, shift_hours
    )
    return order_by_recency(_vendor_view(summary, MIKROTIK))


def traffic_load_huawei(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    hosts: list[str] | None = None,
    zone: str = "UTC",
    shift_hours: int = 3,
) -> DataFrame:
    """Upsert the Huawei subscribers' latest readings into the summary table that dashboards read."""
    tables = Telemetry(spark, source)
    return _vendor_view(
        _write_summary(
            tables,
            target,
            _compute_latest_summary(tables, HUAWEI, hosts, zone, shift_hours),
        ),
        HUAWEI,
    )


def traffic_load_mikrotik(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    hosts: list[str] | None = None,
    zone: str = "UTC",
    shift_hours: int = 3,
) -> DataFrame:
    """Upsert the MikroTik subscribers' latest readings into the summary table that dashboards read."""
    tables = Telemetry(spark, source)
    return _vendor_view(
        _write_summary(
            tables,
            target,
            _compute_latest_summary(tables, MIKROTIK, hosts, zone, shift_hours),
        ),
        MIKROTIK,
    )


def subscriber_items(spark: SparkSession, source: str) -> DataFrame:
    """Map metric items to their subscriber and the metric that they measure."""
    return inputs.load_item_labels(Telemetry(spark, source))


def subscriber_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return a cleaned time series of download and upload rates per subscriber."""
    return inputs.load_rates(Telemetry(spark, source))


def traffic_daily_snapshots(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill each subscriber's last known rates as of the end of every day."""
    snapshots = rates.daily_snapshots(inputs.load_rates(Telemetry(spark, source)))
    return publish_table(
        snapshots, resolve_output_folder(spark, target), DAILY_SNAPSHOTS
    )


def usage_windows(
    spark: SparkSession, source: str, max_step_s: int = 3 * HOUR
) -> DataFrame:
    """Compute the bytes that each subscriber downloaded in the last 3 hours, 24 hours, 7, 15 and 30 days.

    A reading that follows a gap in the series covers at most `max_step_s` seconds.
    """
    tables = Telemetry(spark, source)
    history = tables.history
    labels = inputs.load_item_labels(tables)
    latest_clock = rates.latest_download_clock(history, labels)
    return rates.downloaded_volume(
        rates.download_series(history, labels), latest_clock, max_step_s
    )


def top_talkers(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Return the top `count` downloaders per host and day."""
    return rates.top_downloaders(inputs.load_downloads(Telemetry(spark, source)), count)


def percentile_billing(spark: SparkSession, source: str) -> DataFrame:
    """Compute each subscriber's exact monthly 95th-percentile rate, used for bandwidth billing."""
    return rates.monthly_p95(inputs.load_rates(Telemetry(spark, source)))


def host_busy_hour(spark: SparkSession, source: str) -> DataFrame:
    """Find each host's busiest hour per day, by its subscribers' total download rate."""
    return rates.busy_hours(inputs.load_downloads(Telemetry(spark, source)))


def traffic_per_vlan(
    spark: SparkSession, source: str, stale_after_s: int = 2 * HOUR
) -> DataFrame:
    """Aggregate hourly download load per VLAN, using each subscriber's VLAN as of the reading."""
    tables = Telemetry(spark, source)
    downloads = inputs.load_downloads(tables)
    polls = inputs.load_numbered_polls(tables)
    return rates.hourly_vlan_load(
        downloads, inputs.load_presence(tables), polls, stale_after_s
    )


def traffic_spikes(
    spark: SparkSession, source: str, factor: float = 8, min_readings: int = 12
) -> DataFrame:
    """Detect download readings far above the subscriber's trailing 24-hour mean."""
    return rates.detect_download_spikes(
        inputs.load_downloads(Telemetry(spark, source)), factor, min_readings
    )


def approx_rate_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of download rates per day, by host and overall."""
    return daily_rate_quantiles(inputs.load_downloads(Telemetry(spark, source)))


def upsert_summary(database: Database, change: Change, updates: DataFrame) -> None:
    """Upsert subscriber rows into the summary table, reading and rewriting only their hosts' buckets."""
    updates = checkpointed(updates)
    buckets = database.buckets_of(SUMMARY, updates)
    change.replace(
        SUMMARY,
        upsert_by_key(database.read(SUMMARY, buckets), updates, SUBSCRIBER_KEYS),
        buckets,
    )


def _compute_latest_summary(
    tables: Telemetry, vendor: str, hosts: list[str] | None, zone: str, shift_hours: int
) -> DataFrame:
    labels = label_items(tables.items, tables.hosts, [vendor], hosts)
    # For a few hosts it is cheaper to filter the history first; for all hosts, to aggregate to one row per item first.
    history = (
        tables.history
        if hosts is None
        else matching(tables.history, labels, ["itemid"])
    )
    return traffic_summary(current_values(history), labels, zone, shift_hours)


def _write_summary(
    tables: Telemetry, target: str | None, updates: DataFrame
) -> DataFrame:
    """Upsert `updates` and return the summary table, seeding it from the source's `stored_traffic` if it is missing."""
    database = Database(tables.spark, resolve_output_folder(tables.spark, target))
    with database.change() as change:
        if SUMMARY.name in database.tables:
            upsert_summary(database, change, updates)
        else:
            change.replace(
                SUMMARY,
                upsert_by_key(
                    tables.stored_traffic, checkpointed(updates), SUBSCRIBER_KEYS
                ),
            )
    return database.read(SUMMARY)


def _vendor_view(summary: DataFrame, vendor: str) -> DataFrame:
    vendor_summary = summary.where(col("vendor") == vendor)
    return vendor_summary.select(
        "host", "subscriber", *VENDOR_METRICS[vendor], "latest_timestamp"
    )
