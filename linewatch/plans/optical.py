"""Jobs that report on physical ports and their optical power levels."""

import logging

from pyspark.sql import DataFrame, SparkSession

from linewatch.network import Kind, Oid
from linewatch.operators import optical
from linewatch.operators.captures import (
    find_truncated_captures,
    successful_polls,
    successful_capture_varbinds,
    filter_lines_by_kind,
    get_latest_polls,
    filter_by_polls,
)
from linewatch.operators.discovery import (
    POLL_DOCUMENT_SCHEMA,
    PORT_MACROS,
    build_discovery_json,
)
from linewatch.operators.optical import INVENTORY_WALKS, PHYSICAL_PORT_PATTERN
from linewatch.operators.snmp import parse_varbinds, extract_string_varbinds
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.sources.database import Database, Table
from linewatch.sources.telemetry import Telemetry

log = logging.getLogger(__name__)

PORT_DOCUMENTS = Table("port_documents", POLL_DOCUMENT_SCHEMA)
TRUNCATED_WALKS = Table(
    "cut_walks", "device string, poll_ts timestamp_ntz, target string, lines_cut bigint"
)
DISCOVERY_LINE_LIMIT = 80


def optical_power(spark: SparkSession, source: str) -> DataFrame:
    """Return the RX and TX power in dBm for each port and poll. Invalid readings have `error` set."""
    tables = Telemetry(spark, source)
    return optical.power_readings(
        successful_capture_varbinds(
            tables.captures, tables.varbinds, Oid.OPTICAL_RX, Oid.OPTICAL_TX
        )
    )


def optical_port_discovery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    line_limit: int | None = DISCOVERY_LINE_LIMIT,
    pattern: str = PHYSICAL_PORT_PATTERN,
) -> DataFrame:
    """Match ports, aliases and entities by position, and publish a discovery document per poll.

    Only the first `line_limit` lines of each walk are used, to cap the number of monitored items.
    Pass None to use all lines. Truncated walks are logged and recorded in the `cut_walks` table.
    Use `optical_ports_by_name` to list every port regardless of walk order.
    """
    tables = Telemetry(spark, source)
    polls = checkpointed(_successful_inventory_polls(tables))
    ports = checkpointed(
        optical.truncated_inventory_by_position(
            _parse_inventory_varbinds(tables.lines, polls), line_limit, pattern
        )
    )
    truncated_walks = filter_by_polls(
        find_truncated_captures(
            filter_lines_by_kind(tables.lines, Kind.SNMP_WALK, *INVENTORY_WALKS),
            line_limit,
        ),
        polls,
    )
    with Database(spark, resolve_output_folder(spark, target)).change() as transaction:
        transaction.replace_all(
            {
                PORT_DOCUMENTS: build_discovery_json(
                    ports, polls, ["ordinal"], PORT_MACROS
                ),
                TRUNCATED_WALKS: truncated_walks,
            }
        )
    if truncated_count := transaction.written(TRUNCATED_WALKS).count():
        log.warning(
            "%d walks were cut after line %d; see the table %s.",
            truncated_count,
            line_limit,
            TRUNCATED_WALKS.name,
        )
    return ports


def optical_ports_by_name(
    spark: SparkSession, source: str, pattern: str = PHYSICAL_PORT_PATTERN
) -> DataFrame:
    """Return all physical ports for each poll, with their alias and the hardware entity matched by name."""
    tables = Telemetry(spark, source)
    return optical.inventory_by_name(
        _parse_inventory_varbinds(tables.lines, _successful_inventory_polls(tables)),
        pattern,
    )


def port_pairing_audit(
    spark: SparkSession,
    source: str,
    line_limit: int | None = DISCOVERY_LINE_LIMIT,
    pattern: str = PHYSICAL_PORT_PATTERN,
) -> DataFrame:
    """Find current ports that discovery misses or matches to the wrong module, and so to another port's readings."""
    tables = Telemetry(spark, source)
    polls = checkpointed(get_latest_polls(_successful_inventory_polls(tables)))
    varbinds = checkpointed(
        _parse_inventory_varbinds(tables.during(polls).lines, polls)
    )
    ports_by_position = optical.truncated_inventory_by_position(
        varbinds, line_limit, pattern
    )
    return optical.find_pairing_errors(
        optical.inventory_by_name(varbinds, pattern), ports_by_position
    )


def optical_port_levels(
    spark: SparkSession, source: str, pattern: str = PHYSICAL_PORT_PATTERN
) -> DataFrame:
    """Return each current physical port with its alias, latest power levels and worst RX power."""
    tables = Telemetry(spark, source)
    polls = checkpointed(get_latest_polls(_successful_inventory_polls(tables)))
    ports = optical.inventory_by_name(
        _parse_inventory_varbinds(tables.during(polls).lines, polls), pattern
    )
    return optical.with_power_levels(ports, optical_power(spark, source))


def optical_fade_trend(
    spark: SparkSession, source: str, min_readings: int = 12
) -> DataFrame:
    """Fit a trend to each port's RX power to detect slowly degrading fibres."""
    tables = Telemetry(spark, source)
    rx_readings = optical.power_readings(
        successful_capture_varbinds(tables.captures, tables.varbinds, Oid.OPTICAL_RX)
    )
    return optical.fit_rx_power_trends(rx_readings, min_readings)


def _successful_inventory_polls(tables: Telemetry) -> DataFrame:
    return successful_polls(tables.captures, Kind.SNMP_WALK, *INVENTORY_WALKS)


def _parse_inventory_varbinds(lines: DataFrame, polls: DataFrame) -> DataFrame:
    return extract_string_varbinds(
        parse_varbinds(
            filter_by_polls(
                filter_lines_by_kind(lines, Kind.SNMP_WALK, *INVENTORY_WALKS), polls
            )
        )
    )
