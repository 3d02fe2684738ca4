"""Jobs on the VLANs of Huawei routers: discovery, session counters and reconciliation checks."""

import json
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, when

from linewatch.functions.times import day_of
from linewatch.network import POLL_KEYS, Kind, Oid
from linewatch.operators import vlans
from linewatch.operators.captures import (
    successful_capture_lines,
    successful_polls,
    successful_capture_varbinds,
    filter_lines_by_kind,
    filter_by_polls,
    with_as_of_poll,
)
from linewatch.operators.discovery import (
    VLAN_MACROS,
    build_discovery_json,
    build_document_lines,
)
from linewatch.operators.interfaces import parse_description_entries
from linewatch.operators.keyed import replace_snapshot, union_all
from linewatch.operators.sessions import (
    HUAWEI_WALKS,
    assemble_sessions,
    cast_assembled_sessions,
)
from linewatch.operators.snmp import parse_varbinds
from linewatch.plans.inputs import load_latest_lines
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.session import run_concurrently
from linewatch.sources.database import (
    Change,
    Database,
    Table,
    distinct_days,
    ensure_tables,
)
from linewatch.sources.exports import export_documents
from linewatch.sources.telemetry import Telemetry

DISCOVERED_VLANS = Table(
    "discovered_vlans",
    "device string, poll_ts timestamp_ntz, line_no int, snmp_index_vla string, if_alias string, vlan string, day date",
    divided_by=("day",),
)
WALK_DOCUMENTS = Table(
    "vlan_walk_documents",
    "device string, poll_ts timestamp_ntz, ok boolean, file_ts timestamp_ntz, document string, day date",
    divided_by=("day",),
)
# Version history of each router's description file, including empty versions, and the entries of each version.
FILE_VERSIONS = Table("description_files", "device string, poll_ts timestamp_ntz")
DESCRIPTIONS = Table(
    "description_versions",
    "device string, poll_ts timestamp_ntz, if_index string, description string, day date",
    divided_by=("day",),
)
DEVICE_DOCUMENTS = "vlan_documents"
FAILED_WALK_DOCUMENT = json.dumps(
    {"data": [], "error": "The VLAN walk did not succeed."}
)


def vlan_discovery_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the monitored VLANs of each new walk, with their descriptions, and publish a document per walk.

    A failed walk appends no VLANs and gets an error document. The target keeps every version of the descriptions, and
    each walk is as-of joined to the latest version at or before its timestamp. Captures can therefore be deleted from
    the source once loaded: stored aliases don't change, and new walks use the last known descriptions. A late-arriving
    description file corrects the rows and documents of the walks that it applies to.
    """
    tables = Telemetry(spark, source)
    location = resolve_output_folder(spark, target)
    database = ensure_tables(
        spark, location, [DISCOVERED_VLANS, WALK_DOCUMENTS, FILE_VERSIONS, DESCRIPTIONS]
    )
    stored_files = database.read(FILE_VERSIONS)
    new_files = successful_polls(tables.captures, Kind.DESCRIPTION_FILE).join(
        stored_files, POLL_KEYS, "left_anti"
    )
    source_walks = tables.captures.where(
        (col("kind") == Kind.SNMP_WALK) & (col("target") == Oid.VLAN_SESSIONS)
    )
    pending_walks = _find_pending_walks(
        source_walks,
        _read_affected_documents(database, source_walks, new_files),
        union_all(stored_files, new_files),
    )
    with database.change() as change:
        walks, _ = run_concurrently(
            spark,
            partial(checkpointed, pending_walks),
            partial(_store_description_files, tables, change, new_files),
        )
        _store_walks(tables, database, change, walks)
    return database.read(DISCOVERED_VLANS).drop("day")


def vlan_discovery_documents(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the discovery table, and export all its rows as one JSON document per router.

    Files are streamed entry by entry to the target's `vlan_documents` folder, so they can be any size. The returned
    DataFrame holds each document as a single value, which must fit in a task's memory only if that column is evaluated.
    """
    location = resolve_output_folder(spark, target)
    discovered_vlans = vlan_discovery_load(spark, source, location)
    devices = (
        Database(spark, location).read(WALK_DOCUMENTS).where("ok").select("device")
    )
    export_documents(
        build_document_lines(discovered_vlans, devices, VLAN_MACROS, "data"),
        f"{location}/{DEVICE_DOCUMENTS}",
    )
    return build_discovery_json(
        discovered_vlans,
        devices.distinct(),
        ["line_no"],
        VLAN_MACROS,
        "data",
        parts=["poll_ts"],
    )


def vlan_session_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the router-reported session count per VLAN and poll. Invalid responses have `error` set."""
    tables = Telemetry(spark, source)
    return vlans.session_counters(
        successful_capture_varbinds(tables.captures, tables.varbinds, Oid.VLAN_SESSIONS)
    )


def vlan_count_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each router's per-VLAN counters against the sessions that it listed in the same poll."""
    tables = Telemetry(spark, source)
    varbinds = tables.varbinds
    polls = successful_polls(
        tables.captures, Kind.SNMP_VALUES, *HUAWEI_WALKS.values(), Oid.VLAN_SESSIONS
    )
    counters = vlans.session_counters(
        varbinds.where(col("target") == Oid.VLAN_SESSIONS)
    )
    return filter_by_polls(
        vlans.compare_counts(
            cast_assembled_sessions(assemble_sessions(varbinds)), counters
        ),
        polls,
    )


def vlan_daily_peaks(spark: SparkSession, source: str) -> DataFrame:
    """Compute each VLAN's daily session load and growth, for capacity planning."""
    return vlans.daily_peaks(vlan_session_totals(spark, source))


def allow_list_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Find unmonitored VLANs and allow-list entries that match no VLAN."""
    tables = Telemetry(spark, source)
    lines, polls = load_latest_lines(tables, Kind.SNMP_WALK, Oid.VLAN_SESSIONS)
    return vlans.list_coverage(
        vlans.vlan_indexes(parse_varbinds(lines)), tables.allow_list, polls
    )


def _read_affected_documents(
    database: Database, walks: DataFrame, new_files: DataFrame
) -> DataFrame:
    """Read only the document partitions for the days of `walks` and the days that `new_files` may correct."""
    if not database.folders[WALK_DOCUMENTS.name]:
        return database.read(WALK_DOCUMENTS)
    walk_days, file_days = (
        distinct_days(polls.withColumn("day", day_of("poll_ts")))
        for polls in (walks, new_files)
    )
    return database.read(
        WALK_DOCUMENTS,
        [*walk_days, *database.days(WALK_DOCUMENTS, min(file_days, default=date.max))],
    )


def _find_pending_walks(
    walks: DataFrame, documents: DataFrame, files: DataFrame
) -> DataFrame:
    """Return new VLAN walks, and stored walks that a newer description file now applies to, each with its `file_ts`."""
    new_walks = walks.selectExpr(
        *POLL_KEYS, "ok is true as ok", "false as is_stored"
    ).join(documents, POLL_KEYS, "left_anti")
    stored_walks = documents.where("ok").selectExpr(
        *POLL_KEYS, "ok", "true as is_stored", "file_ts as stored_file_ts"
    )
    walks_with_file_ts = with_as_of_poll(
        union_all(new_walks.distinct(), stored_walks), files, "file_ts"
    )
    pending_walks = walks_with_file_ts.where(
        "not is_stored or coalesce(file_ts > stored_file_ts, file_ts is not null)"
    )
    return pending_walks.select(*POLL_KEYS, "ok", "file_ts", "is_stored")


def _store_description_files(
    tables: Telemetry, change: Change, files: DataFrame
) -> None:
    change.append(FILE_VERSIONS, files)
    files = change.written(FILE_VERSIONS)
    pruned_tables = tables.during(files)
    entries = parse_description_entries(
        successful_capture_lines(
            filter_by_polls(pruned_tables.captures, files),
            pruned_tables.lines,
            Kind.DESCRIPTION_FILE,
        ),
        POLL_KEYS,
    )
    change.append(DESCRIPTIONS, entries.withColumn("day", day_of("poll_ts")))


def _store_walks(
    tables: Telemetry, database: Database, change: Change, walks: DataFrame
) -> None:
    """Write VLANs and documents, reading new walks from the source and re-enriching corrected ones from stored rows."""
    successful_walks = walks.where("ok")
    corrected_walks = walks.where("is_stored").select(*POLL_KEYS)
    day_aggs = (
        collect_set(when(col("is_stored") == is_stored, day_of("poll_ts")))
        for is_stored in (False, True)
    )
    new_days, corrected_days, file_days = successful_walks.agg(
        *day_aggs, collect_set(day_of("file_ts"))
    ).first()

    def write_rows(table: Table, df: DataFrame) -> None:
        existing_df = database.read(table, corrected_days)
        df = df.withColumn("day", day_of("poll_ts")).select(*existing_df.columns)
        if corrected_days:
            change.replace(
                table,
                replace_snapshot(existing_df, df, corrected_walks),
                corrected_days,
            )
        else:
            change.append(table, df)

    lines = filter_lines_by_kind(
        Telemetry(tables.spark, tables.folder, new_days).lines,
        Kind.SNMP_WALK,
        Oid.VLAN_SESSIONS,
    )
    walk_vlans = vlans.monitored_vlans(
        vlans.vlan_indexes(parse_varbinds(lines)), tables.allow_list
    )
    if corrected_days:
        stored_vlans = database.read(DISCOVERED_VLANS, corrected_days).selectExpr(
            *POLL_KEYS, "line_no", "snmp_index_vla as vlan_index"
        )
        walk_vlans = replace_snapshot(
            walk_vlans, filter_by_polls(stored_vlans, corrected_walks), corrected_walks
        )
    descriptions = union_all(
        database.read(DESCRIPTIONS, file_days), change.written(DESCRIPTIONS)
    ).drop("day")
    write_rows(
        DISCOVERED_VLANS,
        vlans.describe_vlans(
            walk_vlans, successful_walks.select(*POLL_KEYS, "file_ts"), descriptions
        ),
    )
    documents = build_discovery_json(
        change.written(DISCOVERED_VLANS),
        successful_walks.select(*POLL_KEYS),
        ["line_no"],
        VLAN_MACROS,
        "data",
    )
    write_rows(
        WALK_DOCUMENTS,
        walks.join(documents, POLL_KEYS, "left").fillna(
            {"document": FAILED_WALK_DOCUMENT}
        ),
    )
