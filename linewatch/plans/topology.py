"""Jobs that infer network topology: links between routers and groups of related subscribers."""

from pyspark.sql import DataFrame, SparkSession

from linewatch.operators.presence import login_drops
from linewatch.operators.sessions import parse_successful_listings
from linewatch.operators.topology import (
    group_logins_by_mac,
    group_logins_by_joint_drops,
    shortest_paths_to_hub,
    router_links,
)
from linewatch.plans import inputs
from linewatch.plans.interfaces import current_descriptions
from linewatch.sources.telemetry import Telemetry


def shared_equipment_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group MikroTik logins linked by shared MAC addresses, to trace swapped or cloned customer equipment."""
    tables = Telemetry(spark, source)
    return group_logins_by_mac(parse_successful_listings(tables.captures, tables.lines))


def shared_fate_groups(
    spark: SparkSession, source: str, min_joint_drops: int = 3
) -> DataFrame:
    """Group subscribers who repeatedly disconnect together and so probably share a faulty network segment."""
    return group_logins_by_joint_drops(
        login_drops(inputs.load_timeline(Telemetry(spark, source))), min_joint_drops
    )


def router_link_hops(spark: SparkSession, source: str) -> DataFrame:
    """Derive each router's shortest path to its hub, and its downstream routers, from the port descriptions."""
    tables = Telemetry(spark, source)
    devices = tables.captures.select("device").distinct()
    descriptions, _ = current_descriptions(tables)
    return shortest_paths_to_hub(devices, router_links(descriptions, devices))
