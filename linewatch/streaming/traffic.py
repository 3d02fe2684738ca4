"""Streaming jobs that incrementally update the traffic tables from metric samples."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linewatch.functions.columns import to_wide_decimal
from linewatch.functions.times import (
    HOUR,
    MINUTE,
    clock_day,
    day_of,
    floor_to_multiple,
    from_epoch,
)
from linewatch.network import SUBSCRIBER_KEYS
from linewatch.operators.history import SAMPLE
from linewatch.operators.keyed import (
    join_lookup,
    get_latest_per_key,
    matching,
    union_all,
)
from linewatch.operators.traffic import current_values, label_items, traffic_summary
from linewatch.plans.inputs import load_item_labels
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.sources.database import (
    Change,
    Database,
    Table,
    distinct_days,
    ensure_tables,
)
from linewatch.sources.logs import CompactedLog
from linewatch.sources.telemetry import SCHEMAS, Telemetry
from linewatch.streaming.batches import BatchStream, run_table_stream, run_streams

CURRENT_VALUES = CompactedLog(
    Table("current_values", SCHEMAS["metric_history"]), current_values
)
SUMMARY_UPSERTS = CompactedLog(
    Table("traffic_summary_upserts", f"{SCHEMAS['stored_traffic']}, version bigint"),
    lambda upserts: get_latest_per_key(upserts, SUBSCRIBER_KEYS, "version"),
)
COUNTED_SAMPLES = Table(
    "counted_samples",
    f"{SCHEMAS['metric_history']}, host string, day date",
    divided_by=("day",),
)
WINDOWS = Table(
    "host_rate_windows",
    "host string, window_start timestamp_ntz, samples bigint, total_bps decimal(38,0), peak_bps bigint, day date",
    divided_by=("day",),
)
WINDOW_S = HOUR
SLIDE_S = 15 * MINUTE


def stream_traffic_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain both vendors' traffic summaries. An older sample never overwrites a newer one.

    Spark's state store holds one row per item, and each micro-batch emits only the items it has samples for. The
    affected subscribers are re-pivoted from all their items and upserted by appending a newer version of their rows.
    """
    database = ensure_tables(
        spark,
        resolve_output_folder(spark, target),
        [CURRENT_VALUES.table, SUMMARY_UPSERTS.table],
    )

    def process_batch(batch: DataFrame, change: Change) -> None:
        CURRENT_VALUES.append(database, change, batch)
        tables = Telemetry(spark, source)
        changed_values = change.written(CURRENT_VALUES.table)
        changed_items = label_items(
            tables.items.join(changed_values, "itemid", "left_semi"), tables.hosts
        )
        subscriber_items = matching(
            load_item_labels(tables), changed_items, SUBSCRIBER_KEYS
        )
        values = union_all(
            database.read(CURRENT_VALUES.table).join(
                subscriber_items, "itemid", "left_semi"
            ),
            changed_values,
        )
        updated_summary = traffic_summary(current_values(values), subscriber_items)
        SUMMARY_UPSERTS.append(
            database, change, updated_summary.withColumn("version", lit(change.version))
        )

    samples = Telemetry(spark, source).stream_files("metric_history", files_per_batch)
    updates = current_values(samples.where("itemid is not null"))
    run_streams(
        BatchStream(updates, database, process_batch, is_aggregated=True), every=every
    )
    return read_summary(database)


def stream_host_rate_windows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each host's download statistics over one-hour windows that slide every 15 minutes.

    Samples are deduplicated against those already counted, so each is added to its windows' exact totals only once.
    """
    database = ensure_tables(
        spark, resolve_output_folder(spark, target), [COUNTED_SAMPLES, WINDOWS]
    )

    def process_batch(batch: DataFrame, change: Change) -> None:
        labels = load_item_labels(Telemetry(spark, source))
        item_hosts = (
            labels.where("metric = 'download_bps'").select("itemid", "host").distinct()
        )
        batch_samples = checkpointed(
            join_lookup(batch, item_hosts, ["itemid"])
            .distinct()
            .withColumn("day", clock_day("clock"))
        )
        change.append(
            COUNTED_SAMPLES,
            batch_samples.join(
                database.read(COUNTED_SAMPLES, distinct_days(batch_samples)),
                SAMPLE,
                "left_anti",
            ),
        )
        window_deltas = checkpointed(window_totals(change.written(COUNTED_SAMPLES)))
        days = distinct_days(window_deltas)
        windows = union_all(database.read(WINDOWS, days), window_deltas).groupBy(
            "host", "window_start", "day"
        )
        change.replace(WINDOWS, _merge_window_totals(windows), days)

    run_table_stream(
        Telemetry(spark, source),
        ["metric_history"],
        database,
        process_batch,
        files_per_batch,
        every,
    )
    windows = database.read(WINDOWS)
    return windows.selectExpr(
        "host",
        "window_start",
        "samples",
        "double(total_bps) / samples as mean_bps",
        "peak_bps",
    )


def read_summary(database: Database) -> DataFrame:
    """Read the current traffic summary that `stream_traffic_summary` maintains in `database`."""
    return SUMMARY_UPSERTS.compacted(database.read(SUMMARY_UPSERTS.table)).drop(
        "version"
    )


def window_totals(samples: DataFrame) -> DataFrame:
    """Return partial totals per sliding window for (host, clock, value) samples.

    Samples are pre-aggregated per slide interval before being expanded into overlapping windows.
    """
    partial_totals = samples.withColumns(
        {
            "samples": lit(1),
            "total_bps": to_wide_decimal("value"),
            "peak_bps": col("value"),
        }
    )
    slide_totals = _merge_window_totals(
        partial_totals.groupBy(
            "host", floor_to_multiple("clock", SLIDE_S).alias("slide")
        )
    )
    window = F.window(from_epoch("slide"), f"{WINDOW_S} seconds", f"{SLIDE_S} seconds")
    return (
        slide_totals.withColumn("window_start", window["start"])
        .withColumn("day", day_of("window_start"))
        .drop("slide")
    )


def _merge_window_totals(grouped_totals: GroupedData) -> DataFrame:
    return grouped_totals.agg(
        F.sum("samples").alias("samples"),
        F.sum("total_bps").alias("total_bps"),
        F.max("peak_bps").alias("peak_bps"),
    )
