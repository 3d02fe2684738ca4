"""Streaming jobs that incrementally update optical alarms and the VLAN registry from captures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from linewatch.functions.times import day_of
from linewatch.network import POLL_KEYS, Kind, Oid
from linewatch.operators.captures import (
    successful_polls,
    get_latest_polls,
    filter_by_polls,
)
from linewatch.operators.keyed import union_all
from linewatch.operators.optical import ENTITY_KEYS, low_light_alarms, power_readings
from linewatch.operators.vlans import session_counters, update_registry
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.sources.database import (
    Change,
    Database,
    Table,
    distinct_days,
    ensure_tables,
)
from linewatch.sources.telemetry import Telemetry
from linewatch.streaming.batches import run_table_stream

SEEN_POLLS = Table(
    "seen_polls", "device string, poll_ts timestamp_ntz, day date", divided_by=("day",)
)
SEEN_PORTS = Table(
    "read_ports", "device string, ent_index string, poll_ts timestamp_ntz"
)
READINGS = Table(
    "rx_readings",
    "device string, ent_index string, poll_ts timestamp_ntz, power double, day date",
    divided_by=("day",),
)
# Alarms are partitioned by the day they cleared. Open alarms go in the `date.max` partition.
ALARMS = Table(
    "optical_alarms",
    "device string, ent_index string, raised_at timestamp_ntz, cleared_at timestamp_ntz, readings bigint, "
    "min_power double, day date",
    divided_by=("day",),
)
VLAN_REGISTRY = Table(
    "vlan_registry",
    "device string, vlan_index string, first_seen timestamp_ntz, last_seen timestamp_ntz, polls bigint, "
    "sessions bigint, counted_at timestamp_ntz, peak_sessions bigint, monitored boolean",
)


def stream_optical_alarms(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    raise_below: float = -27,
    clear_from: float = -25,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of low-light alarms per port. Hysteresis between the two thresholds (dBm) prevents flapping.

    New readings are merged into their port's open alarm. Stored readings are read only for ports where a late
    reading could raise or clear an alarm, and only from the start of the alarm that was open at that time.
    """
    tables = Telemetry(spark, source)
    database = ensure_tables(
        spark,
        resolve_output_folder(spark, target),
        [SEEN_POLLS, SEEN_PORTS, READINGS, ALARMS],
    )

    def process_batch(batch: DataFrame, change: Change) -> None:
        valid_readings = power_readings(
            _new_varbinds(batch, Oid.OPTICAL_RX, tables, database, change)
        ).where("error is null")
        change.append(READINGS, valid_readings.withColumn("day", day_of("poll_ts")))
        new_readings = change.written(READINGS)
        seen_ports = database.read(SEEN_PORTS)
        if not (new_days := distinct_days(new_readings)):
            return
        alarm_days = database.days(ALARMS, new_days[0])
        alarms = database.read(ALARMS, alarm_days)
        ports_to_recompute = checkpointed(
            _find_ports_to_recompute(new_readings, seen_ports, alarms, clear_from)
        )
        first_day = (
            ports_to_recompute.agg(day_of(F.min("since"))).first()[0] or date.max
        )
        stored_readings = database.read(
            READINGS, database.days(READINGS, first_day)
        ).join(ports_to_recompute, ENTITY_KEYS)
        alarms = alarms.join(ports_to_recompute, ENTITY_KEYS, "left")
        open_alarms = alarms.where("since is null and cleared_at is null")
        readings = union_all(
            union_all(
                new_readings, stored_readings.where("poll_ts >= since")
            ).withColumn("readings", lit(1)),
            open_alarms.selectExpr(
                *ENTITY_KEYS, "raised_at as poll_ts", "min_power as power", "readings"
            ),
        )
        unchanged_alarms = alarms.where(
            "if(since is null, cleared_at is not null, raised_at < since)"
        )
        updated_alarms = union_all(
            unchanged_alarms, low_light_alarms(readings, raise_below, clear_from)
        )
        alarms_with_day = updated_alarms.withColumn(
            "day", coalesce(day_of("cleared_at"), lit(date.max))
        )
        change.replace(ALARMS, alarms_with_day, alarm_days)
        change.replace(
            SEEN_PORTS,
            get_latest_polls(union_all(seen_ports, new_readings), ENTITY_KEYS),
        )

    run_table_stream(
        tables, ["captures"], database, process_batch, files_per_batch, every
    )
    return database.read(ALARMS).drop("day")


def stream_vlan_registry(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one row per VLAN with first and last seen times, latest and peak session counts and a monitored flag."""
    tables = Telemetry(spark, source)
    database = ensure_tables(
        spark, resolve_output_folder(spark, target), [SEEN_POLLS, VLAN_REGISTRY]
    )

    def process_batch(batch: DataFrame, change: Change) -> None:
        counters = session_counters(
            _new_varbinds(batch, Oid.VLAN_SESSIONS, tables, database, change)
        )
        change.replace(
            VLAN_REGISTRY,
            update_registry(
                database.read(VLAN_REGISTRY),
                counters,
                Telemetry(spark, source).allow_list,
            ),
        )

    run_table_stream(
        tables, ["captures"], database, process_batch, files_per_batch, every
    )
    return database.read(VLAN_REGISTRY).drop("counted_at")


def _find_ports_to_recompute(
    new_readings: DataFrame, seen_ports: DataFrame, alarms: DataFrame, clear_from: float
) -> DataFrame:
    """Return the ports whose late readings cannot be merged exactly, with the time to recompute from (`since`)."""
    earliest_per_port = new_readings.groupBy(*ENTITY_KEYS).agg(
        F.min("poll_ts").alias("first_new"),
        F.min(when(col("power") >= clear_from, col("poll_ts"))).alias("first_clearing"),
    )
    return (
        earliest_per_port.join(
            seen_ports.withColumnRenamed("poll_ts", "last_read"), ENTITY_KEYS
        )
        .where("first_new < last_read")
        .join(alarms, ENTITY_KEYS, "left")
        .groupBy(*ENTITY_KEYS)
        .agg(
            expr(
                "min(if(cleared_at < first_new, first_new, least(raised_at, first_new))) as since"
            ),
            expr(
                "count_if(cleared_at is null and raised_at < first_new) > 0 as is_in_open_alarm"
            ),
            expr("count_if(first_clearing < last_read) > 0 as clears_late"),
        )
        .where("clears_late or not is_in_open_alarm")
        .select(*ENTITY_KEYS, "since")
    )


def _new_varbinds(
    batch: DataFrame, target: str, tables: Telemetry, database: Database, change: Change
) -> DataFrame:
    """Return the varbinds of the batch's successful, previously unseen polls of `target`, and mark those polls seen."""
    batch_polls = successful_polls(batch, Kind.SNMP_VALUES, target).withColumn(
        "day", day_of("poll_ts")
    )
    change.append(
        SEEN_POLLS,
        batch_polls.join(
            database.read(SEEN_POLLS, distinct_days(batch_polls)),
            POLL_KEYS,
            "left_anti",
        ),
    )
    new_polls = change.written(SEEN_POLLS)
    return filter_by_polls(
        tables.during(new_polls).varbinds.where(col("target") == target), new_polls
    )
