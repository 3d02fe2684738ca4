"""Incrementally update alert messages and alert context from the alert and sample streams."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from linewatch.functions.times import clock_day, day_of
from linewatch.operators import alerts
from linewatch.operators.alerts import DEFAULT_BASE_URL, DEFAULT_DESTINATION, LOOKBACK_S
from linewatch.operators.keyed import join_lookup, replace_snapshot, union_all
from linewatch.plans.alerts import PAYLOAD_SCHEMA
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.sources.database import Change, Table, distinct_days, ensure_tables
from linewatch.sources.telemetry import SCHEMAS, Telemetry
from linewatch.streaming.batches import run_table_stream

ROUTES = {
    "send": Table("outbox", f"{PAYLOAD_SCHEMA}, day date", divided_by=("day",)),
    "hold": Table("held", f"{PAYLOAD_SCHEMA}, day date", divided_by=("day",)),
}
SAMPLES = Table(
    "samples", f"{SCHEMAS['metric_history']}, day date", divided_by=("day",)
)
ALERT_CONTEXT = Table(
    "alert_context",
    "alert_id bigint, item_id bigint, fired_at bigint, samples bigint, min_value bigint, max_value bigint, "
    "last_clock bigint, last_value bigint, day date",
    divided_by=("day",),
)
FIRED_ALERT_COLUMNS = ["alert_id", "item_id", "fired_at"]


def stream_alert_outbox(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    base_url: str = DEFAULT_BASE_URL,
    destination: str = DEFAULT_DESTINATION,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each alert's chat message to the outbox exactly once, even with repeated or late retries.

    Messages without a recipient go to a separate table. Retries keep the original alert timestamp, so
    deduplication only needs to read that day's partition.
    """
    database = ensure_tables(
        spark, resolve_output_folder(spark, target), list(ROUTES.values())
    )

    def read_messages(days: list[date] | None = None) -> DataFrame:
        return union_all(
            *(
                database.read(table, days).withColumn("route", lit(r))
                for r, table in ROUTES.items()
            )
        )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        incoming_alerts = checkpointed(
            batch_df.distinct().withColumn("day", day_of("alert_ts"))
        )
        new_alerts = incoming_alerts.join(
            read_messages(distinct_days(incoming_alerts)), "alert_id", "left_anti"
        )
        messages = alerts.with_payloads(new_alerts, base_url, destination)
        for route, table in ROUTES.items():
            change.append(table, messages.where(alerts.route() == route))

    run_table_stream(
        Telemetry(spark, source),
        ["alerts"],
        database,
        process_batch,
        files_per_batch,
        every,
    )
    return read_messages().select(
        "alert_id",
        "route",
        "item_id",
        "number",
        "caption",
        "filepath",
        "destination",
        "chart_url",
    )


def stream_alert_context(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a summary of the hour before each alert, whether the samples arrive before or after the alert.

    Spark's stream-stream outer join requires watermarks, which would drop late rows. Instead, both streams
    feed one query, and each batch upserts summaries for new alerts and for existing alerts with new samples.
    """
    tables = Telemetry(spark, source)
    database = ensure_tables(
        spark, resolve_output_folder(spark, target), [SAMPLES, ALERT_CONTEXT]
    )

    def process_batch(
        new_alerts: DataFrame, new_samples: DataFrame, change: Change
    ) -> None:
        incoming_samples = new_samples.withColumn("day", clock_day("clock"))
        change.append(SAMPLES, incoming_samples)
        periods = checkpointed(
            alerts.bucket_samples_by_period(incoming_samples)
            .select("item_id", "period")
            .distinct()
        )
        existing_alerts = alerts.bucket_alerts_by_period(
            database.read(
                ALERT_CONTEXT, _days_with_offset(periods, "period", LOOKBACK_S)
            )
        )
        stale_alerts = join_lookup(
            existing_alerts, periods, periods.columns, "left_semi"
        )
        affected_alerts = checkpointed(
            union_all(stale_alerts, alerts.parse_alert_items(new_alerts))
            .select(*FIRED_ALERT_COLUMNS)
            .distinct()
        )
        samples = union_all(
            database.read(
                SAMPLES, _days_with_offset(affected_alerts, "fired_at", -LOOKBACK_S)
            ),
            incoming_samples,
        )
        summaries = alerts.last_hour_summary(affected_alerts, samples).withColumn(
            "day", clock_day("fired_at")
        )
        days = _days_with_offset(affected_alerts, "fired_at", 0)
        merged_df = replace_snapshot(
            database.read(ALERT_CONTEXT, days),
            summaries,
            affected_alerts.select("alert_id"),
        )
        change.replace(ALERT_CONTEXT, merged_df, days)

    run_table_stream(
        tables,
        ["alerts", "metric_history"],
        database,
        process_batch,
        files_per_batch,
        every,
    )
    return database.read(ALERT_CONTEXT).drop("fired_at", "day")


def _days_with_offset(df: DataFrame, clock_col: str, offset_s: int) -> list[date]:
    """Return the distinct days of `clock_col` and of `clock_col` shifted by `offset_s` seconds."""
    day_pair = array(clock_day(clock_col), clock_day(col(clock_col) + offset_s))
    return distinct_days(df.select(explode(day_pair).alias("day")))
