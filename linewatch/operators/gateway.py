"""Detect chat gateway outages from the gateway's responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct

from linewatch.functions.times import HOUR, seconds_between
from linewatch.operators.keyed import join_lookup
from linewatch.operators.ordered import as_of_join
from linewatch.scratch import checkpointed

DELIVERED_STATUS = 200


def outage_failures(
    replies: DataFrame, min_alerts: int, min_duration_s: int
) -> DataFrame:
    """Return (started_at, restored_at, alert_id, failures) for each outage and each alert that failed during it.

    Failures are grouped into intervals by the next successful attempt. An interval is an outage if at least
    `min_alerts` alerts fail in it and the failures span at least `min_duration_s`. The as-of join is bucketed by
    hour to avoid a global sort.
    """
    attempts = replies.withColumn("gateway", lit(0))
    is_success = col("status_code").eqNullSafe(DELIVERED_STATUS)
    failures = (
        attempts.where(~is_success)
        .select("gateway", "alert_id", "attempt", "attempt_ts")
        .distinct()
    )
    successes = attempts.where(is_success).selectExpr(
        "gateway", "attempt_ts as restored_at"
    )
    failures_with_recovery = as_of_join(
        failures,
        successes,
        ["gateway"],
        "attempt_ts",
        "restored_at",
        forward=True,
        block_s=HOUR,
    )
    # Wrap `restored_at` in a struct to make the join key null-safe: it is null for the last, open-ended interval.
    failures_by_alert = checkpointed(
        failures_with_recovery.where("not attempt_ts <=> restored_at")
        .groupBy(struct("restored_at").alias("stretch"), "alert_id")
        .agg(
            count("*").alias("failures"),
            F.min("attempt_ts").alias("first"),
            F.max("attempt_ts").alias("last"),
        )
    )
    is_outage = (count("*") >= min_alerts) & (
        seconds_between(F.min("first"), F.max("last")) >= min_duration_s
    )
    intervals = failures_by_alert.groupBy("stretch").agg(
        F.min("first").alias("started_at"), is_outage.alias("is_outage")
    )
    outage_alerts = join_lookup(
        failures_by_alert, intervals.where("is_outage"), ["stretch"]
    )
    return outage_alerts.select(
        "started_at", "stretch.restored_at", "alert_id", "failures"
    )


def summarize_failures_by_chat(
    failures: DataFrame, replies: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Aggregate `outage_failures` by outage and chat (null for unknown alerts), counting undelivered alerts."""
    delivered = (
        replies.where(col("status_code") == DELIVERED_STATUS)
        .selectExpr("alert_id", "true as arrived")
        .distinct()
    )
    return (
        failures.join(
            alerts.select("alert_id", "chat_id").distinct(), "alert_id", "left"
        )
        .join(delivered, "alert_id", "left")
        .groupBy("started_at", "restored_at", "chat_id")
        .agg(
            F.sum("failures").alias("failures"),
            count("*").alias("alert_count"),
            count_if(isnull("arrived")).alias("undelivered"),
        )
    )
