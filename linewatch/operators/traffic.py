"""Derive subscribers' latest traffic readings from the monitoring system's items and their history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    desc,
    lit,
    struct,
    trim,
    when,
)

from linewatch.functions.text import substring_after_last, before
from linewatch.functions.times import HOUR, add_seconds, from_epoch
from linewatch.network import HUAWEI, MIKROTIK, SUBSCRIBER_KEYS, VENDORS
from linewatch.operators.keyed import union_all

# The substring that identifies a subscriber item, and the name suffixes that identify its metric.
ITEM_MARKERS = {HUAWEI: "Cliente", MIKROTIK: "pppoe"}
METRIC_SUFFIXES = {
    "download_bps": ": Bits received",
    "upload_bps": ": Bits sent",
    "usage_3h": "- 3 Horas",
    "usage_24h": "- 24 Horas",
    "usage_7d": "- 7 Dias",
    "usage_15d": "- 15 Dias",
    "usage_30d": "- 30 Dias",
}
VENDOR_METRICS = {
    HUAWEI: list(METRIC_SUFFIXES),
    MIKROTIK: [metric for metric in METRIC_SUFFIXES if metric != "usage_24h"],
}


def subscriber_key(name: Column, vendor: str) -> Column:
    """Extract the login from an item name: `Cliente LOGIN: ...` for Huawei, `<pppoe-LOGIN>` for MikroTik."""
    if vendor == HUAWEI:
        return before(substring_after_last(before(name, " -"), "Cliente "), ":")
    return trim(before(substring_after_last(name, "pppoe-"), ">"))


def label_items(
    items: DataFrame,
    hosts: DataFrame,
    vendors: Sequence[str] = VENDORS,
    host_names: Sequence[str] | None = None,
) -> DataFrame:
    """(itemid, vendor, host, subscriber, metric) of subscribers' items. `metric` is null for other endings."""
    name = col("name")

    def label_vendor_items(vendor: str) -> DataFrame:
        metric = coalesce(
            *(
                when(name.endswith(METRIC_SUFFIXES[m]), m)
                for m in VENDOR_METRICS[vendor]
            )
        )
        labels = {
            "vendor": lit(vendor),
            "subscriber": subscriber_key(name, vendor),
            "metric": metric,
        }
        return items.where(name.contains(ITEM_MARKERS[vendor])).withColumns(labels)

    if host_names is not None:
        hosts = hosts.where(col("host").isin(list(host_names)))
    return (
        union_all(*map(label_vendor_items, vendors))
        .join(hosts, "hostid")
        .select("itemid", *SUBSCRIBER_KEYS, "metric")
    )


def label_samples(history: DataFrame, labels: DataFrame, *metrics: str) -> DataFrame:
    """Inner join samples to their item labels, optionally filtered to `metrics`."""
    return history.join(
        labels.where(col("metric").isin(*metrics)) if metrics else labels, "itemid"
    )


def current_values(history: DataFrame) -> DataFrame:
    """Return each item's latest sample, with ties broken by highest value. Prior results can be merged in as history."""
    latest_sample = F.max(struct("clock", "value")).alias("newest")
    return history.groupBy("itemid").agg(latest_sample).select("itemid", "newest.*")


def traffic_summary(
    latest_samples: DataFrame,
    labels: DataFrame,
    zone: str = "UTC",
    shift_hours: int = 3,
) -> DataFrame:
    """Pivot `current_values` to one row per subscriber.

    `latest_timestamp` is the maximum clock across the subscriber's items, converted to local time in `zone`
    and then offset by `shift_hours`, as the downstream dashboards expect.
    """
    metrics = [
        F.max(when(col("metric") == name, col("value"))).alias(name)
        for name in METRIC_SUFFIXES
    ]
    local_ts = convert_timezone(lit("UTC"), lit(zone), from_epoch(F.max("clock")))
    latest_ts = add_seconds(local_ts, lit(shift_hours * HOUR)).alias("latest_timestamp")
    return (
        label_samples(latest_samples, labels)
        .groupBy(*SUBSCRIBER_KEYS)
        .agg(*metrics, latest_ts)
    )


def order_by_recency(summary: DataFrame) -> DataFrame:
    return summary.orderBy(desc("latest_timestamp"), "host", "subscriber")
