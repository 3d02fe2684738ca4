"""Retention rules that determine which captures can be deleted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from linewatch.network import CAPTURE_KEYS, Kind
from linewatch.operators.keyed import union_all
from linewatch.operators.optical import INVENTORY_WALKS
from linewatch.operators.sessions import HUAWEI_WALKS

# Per capture kind, the targets that are only usable together: all must succeed for a poll to be complete.
REQUIRED_POLL_TARGETS = {
    Kind.SNMP_VALUES: tuple(HUAWEI_WALKS.values()),
    Kind.SNMP_WALK: INVENTORY_WALKS,
}


def capture_sizes(
    captures: DataFrame, lines: DataFrame, varbinds: DataFrame
) -> DataFrame:
    """Return one row per capture with `ok`, `landed_ts` and its distinct output row count, `output_rows`.

    Captures that appear only in `lines` or `varbinds` are included.
    """
    outputs = (
        df.select(*CAPTURE_KEYS, "line_no").distinct()
        for df in (lines, with_kind(varbinds))
    )
    return (
        union_all(captures, *outputs)
        .groupBy(*CAPTURE_KEYS)
        .agg(
            F.max("ok").alias("ok"),
            F.max("landed_ts").alias("landed_ts"),
            count("line_no").alias("output_rows"),
        )
    )


def classify_capture_retention(captures: DataFrame, cutoff: Column) -> DataFrame:
    """Add a `verdict` column: `recent`, `baseline` or `expired`. Expects one row per capture.

    A capture is recent if it was taken, or landed, at or after the cutoff. Among successful captures taken before
    the cutoff, the baselines are the latest for each command and those in the latest complete poll, as defined by
    `REQUIRED_POLL_TARGETS`.
    """
    is_candidate = col("ok") & (col("poll_ts") < cutoff)
    poll_sizes = (
        when((col("kind") == kind) & col("target").isin(*targets), len(targets))
        for kind, targets in REQUIRED_POLL_TARGETS.items()
    )
    group_keys = ["device", "kind", "poll_size"]

    def is_latest(condition: Column, *keys: str) -> Column:
        return condition & (
            col("poll_ts")
            == F.max(when(condition, col("poll_ts"))).over(Window.partitionBy(*keys))
        )

    is_complete = count_if(is_candidate).over(
        Window.partitionBy(*group_keys, "poll_ts")
    ) == col("poll_size")
    verdict = (
        when(greatest("poll_ts", "landed_ts") >= cutoff, "recent")
        .when(
            is_latest(is_candidate, *group_keys, "target")
            | is_latest(col("is_whole"), *group_keys),
            "baseline",
        )
        .otherwise("expired")
    )
    partitioned = captures.withColumn("poll_size", coalesce(*poll_sizes)).repartition(
        *group_keys
    )
    return partitioned.withColumn("is_whole", is_complete).select(
        *captures.columns, verdict.alias("verdict")
    )


def with_kind(varbinds: DataFrame) -> DataFrame:
    return varbinds.withColumn("kind", lit(Kind.SNMP_VALUES))
