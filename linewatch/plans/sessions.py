"""Jobs on polled sessions: session history, departure detection and exports of the latest sessions."""

from pyspark.sql import DataFrame, SparkSession

from linewatch.network import HUAWEI, MIKROTIK, Kind
from linewatch.operators import reconcile
from linewatch.operators.captures import (
    successful_capture_lines,
    get_latest_polls,
    filter_by_polls,
)
from linewatch.operators.keyed import replace_snapshot
from linewatch.operators.sessions import (
    active_addresses,
    assemble_sessions,
    parse_successful_listings,
    cast_assembled_sessions,
    session_polls,
)
from linewatch.plans import inputs
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.sources.database import Table, ensure_tables
from linewatch.sources.exports import export_sessions_csv, read_sessions_csv
from linewatch.sources.telemetry import Telemetry

ACTIVE_ADDRESSES = Table(
    "active_addresses",
    "device string, line_no int, name string, address string, created_at timestamp_ntz",
)


def huawei_session_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the sessions of every Huawei poll in which all four SNMP walks succeeded."""
    tables = Telemetry(spark, source)
    return cast_assembled_sessions(
        filter_by_polls(
            assemble_sessions(tables.varbinds), session_polls(tables.captures, [HUAWEI])
        )
    )


def mikrotik_session_history(
    spark: SparkSession, source: str, drop_unnamed: bool = False
) -> DataFrame:
    """Return the sessions of every successful MikroTik listing. `drop_unnamed` filters out header and wrapped lines."""
    tables = Telemetry(spark, source)
    sessions = (
        parse_successful_listings(tables.captures, tables.lines).drop("mac").distinct()
    )
    return sessions.where("login != ''") if drop_unnamed else sessions


def session_csv_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export each Huawei router's current sessions as CSV, and return the rows read back from the files."""
    tables = Telemetry(spark, source)
    output_folder = resolve_output_folder(spark, target)
    latest_polls = checkpointed(
        get_latest_polls(session_polls(tables.captures, [HUAWEI]))
    )
    sessions = checkpointed(
        assemble_sessions(
            filter_by_polls(tables.during(latest_polls).varbinds, latest_polls)
        )
    )
    export_sessions_csv(sessions, latest_polls, output_folder)
    return read_sessions_csv(spark, output_folder)


def departures_by_index(spark: SparkSession, source: str) -> DataFrame:
    """Return all Huawei departures, detected by comparing session indexes between consecutive polls."""
    departures = reconcile.departures_by_index(
        *_sessions_and_polls(Telemetry(spark, source), HUAWEI)
    )
    return departures.selectExpr(
        "device",
        "detected_at",
        "snmp_index",
        "login",
        "vlan",
        "created_at as offline_start",
    )


def departures_by_name(spark: SparkSession, source: str) -> DataFrame:
    """Return all MikroTik departures, detected by comparing logins. `on_roster` flags those not yet reconnected."""
    departures = reconcile.departures_by_name(
        *_sessions_and_polls(Telemetry(spark, source), MIKROTIK)
    )
    return departures.selectExpr(
        "device",
        "created_at",
        "login",
        "vlan",
        "uptime",
        "mtu",
        "is_final as on_roster",
    )


def index_departure_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find cases where comparing Huawei polls by index misses a real departure or reports a false one."""
    return reconcile.find_index_mismatches(
        *_sessions_and_polls(Telemetry(spark, source), HUAWEI)
    )


def active_address_history(
    spark: SparkSession, source: str, name_position: int = 3
) -> DataFrame:
    """Return the logins and addresses of every successful MikroTik listing. Use `name_position=2` if it has no flags."""
    tables = Telemetry(spark, source)
    return active_addresses(
        successful_capture_lines(tables.captures, tables.lines, Kind.PPP_ACTIVE),
        name_position,
    ).distinct()


def active_address_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace each MikroTik router's active logins and addresses with those of its latest successful listing."""
    lines, polls = inputs.load_latest_lines(Telemetry(spark, source), Kind.PPP_ACTIVE)
    latest_addresses = (
        active_addresses(lines).distinct().withColumnRenamed("poll_ts", "created_at")
    )
    database = ensure_tables(
        spark, resolve_output_folder(spark, target), [ACTIVE_ADDRESSES]
    )
    with database.change() as change:
        updated_addresses = replace_snapshot(
            database.read(ACTIVE_ADDRESSES), latest_addresses, polls.select("device")
        )
        change.replace(ACTIVE_ADDRESSES, updated_addresses)
    return database.read(ACTIVE_ADDRESSES)


def _sessions_and_polls(tables: Telemetry, vendor: str) -> tuple[DataFrame, DataFrame]:
    return inputs.load_vendor_sessions(tables, vendor), session_polls(
        tables.captures, [vendor]
    )
