"""Jobs that process captured SNMP walks and interface metadata."""

from pyspark.sql import DataFrame, SparkSession

from linewatch.network import POLL_KEYS, Kind, Oid
from linewatch.operators.captures import (
    collection_health,
    successful_capture_lines,
    successful_polls,
    successful_capture_varbinds,
    get_latest_polls,
    filter_by_polls,
)
from linewatch.operators.interfaces import (
    compare_descriptions,
    parse_description_entries,
    extend_alias_history,
    interface_descriptions,
    parse_pppoe_totals,
)
from linewatch.operators.snmp import (
    deduplicate_varbinds,
    parse_varbinds,
    parse_successful_walks,
)
from linewatch.plans.inputs import load_latest_lines
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.sources.database import Table, ensure_tables
from linewatch.sources.exports import export_descriptions, read_descriptions
from linewatch.sources.telemetry import Telemetry

ALIAS_HISTORY = Table(
    "alias_history",
    "device string, if_index string, version int, if_alias string, valid_from timestamp_ntz, valid_to timestamp_ntz",
)
ALIAS_POLLS = Table("alias_polls", "device string, poll_ts timestamp_ntz")


def capture_health(
    spark: SparkSession, source: str, late_after_s: int = 600
) -> DataFrame:
    """Count successful, failed, empty, late and unlisted captures for each router's commands."""
    tables = Telemetry(spark, source)
    return collection_health(
        tables.captures, tables.lines, tables.varbinds, late_after_s
    )


def snmp_walk_values(spark: SparkSession, source: str) -> DataFrame:
    """Parse all successful SNMP walks into rows of OID, type and value."""
    tables = Telemetry(spark, source)
    return parse_successful_walks(tables.captures, tables.lines).distinct()


def snmp_column(
    spark: SparkSession, source: str, oids: list[str] | None = None
) -> DataFrame:
    """Return decoded varbinds for the given SNMP columns (all by default), deduplicated per poll and index."""
    tables = Telemetry(spark, source)
    return deduplicate_varbinds(
        successful_capture_varbinds(tables.captures, tables.varbinds, *(oids or []))
    ).drop("line_no")


def description_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Parse the entries from every capture of the operator-maintained `index = text` files."""
    tables = Telemetry(spark, source)
    return parse_description_entries(
        successful_capture_lines(tables.captures, tables.lines, Kind.DESCRIPTION_FILE),
        POLL_KEYS,
    )


def description_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each router's `index = text` file from its latest successful alias walk, and return the lines."""
    descriptions, polls = current_descriptions(Telemetry(spark, source))
    descriptions = checkpointed(descriptions)
    export_descriptions(descriptions, polls, resolve_output_folder(spark, target))
    return descriptions


def description_import(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files written by `description_export`, including any later edits, into a lookup table."""
    return read_descriptions(spark, folder)


def description_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find mismatches between each router's latest description file and latest aliases, which mislabel VLANs."""
    tables = Telemetry(spark, source)
    descriptions, walk_polls = current_descriptions(tables)
    file_polls = get_latest_polls(
        successful_polls(tables.captures, Kind.DESCRIPTION_FILE)
    )
    differences = compare_descriptions(
        filter_by_polls(description_lookup(spark, source), file_polls), descriptions
    )
    return differences.join(
        file_polls.join(walk_polls, "device", "left_semi"), "device", "left_semi"
    )


def interface_alias_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain a versioned (SCD Type 2) history of each interface's alias.

    New walks are processed incrementally. If a walk arrives out of order, that device's history is rebuilt.
    """
    tables = Telemetry(spark, source)
    database = ensure_tables(
        spark, resolve_output_folder(spark, target), [ALIAS_HISTORY, ALIAS_POLLS]
    )
    applied_polls = database.read(ALIAS_POLLS)
    new_polls = successful_polls(tables.captures, Kind.SNMP_WALK, Oid.IF_ALIAS).join(
        applied_polls, POLL_KEYS, "left_anti"
    )
    with_applied_ts = new_polls.join(
        get_latest_polls(applied_polls).withColumnRenamed("poll_ts", "applied_ts"),
        "device",
    )
    devices_to_rebuild = with_applied_ts.where("poll_ts < applied_ts").select("device")
    polls = checkpointed(
        new_polls.unionByName(
            applied_polls.join(devices_to_rebuild, "device", "left_semi")
        )
    )
    aliases = parse_successful_walks(
        tables.captures, tables.during(polls).lines, Oid.IF_ALIAS
    )
    history = extend_alias_history(
        database.read(ALIAS_HISTORY).join(devices_to_rebuild, "device", "left_anti"),
        aliases,
        polls,
    )
    with database.change() as transaction:
        transaction.append(
            ALIAS_POLLS, polls.join(applied_polls, POLL_KEYS, "left_anti")
        )
        transaction.replace(ALIAS_HISTORY, history)
    return database.read(ALIAS_HISTORY)


def interface_pppoe_totals(spark: SparkSession, source: str) -> DataFrame:
    """Parse the PPPoE session totals from each Huawei interface's statistics output."""
    tables = Telemetry(spark, source)
    return parse_pppoe_totals(
        successful_capture_lines(tables.captures, tables.lines, Kind.PPPOE_STATS)
    )


def current_descriptions(tables: Telemetry) -> tuple[DataFrame, DataFrame]:
    """Return `(descriptions, polls)` for each device's latest successful alias walk."""
    lines, polls = load_latest_lines(tables, Kind.SNMP_WALK, Oid.IF_ALIAS)
    return interface_descriptions(parse_varbinds(lines)), polls
