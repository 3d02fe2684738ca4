"""Jobs that process the full metric history, regardless of item type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewatch.functions.times import HOUR, clock_day, day_of, floor_to_multiple
from linewatch.operators.history import (
    SAMPLE,
    between_clocks,
    hourly_rollup,
    judge_samples,
    newest_samples,
    reporting_gaps,
    verdict_counts,
)
from linewatch.operators.keyed import (
    matching,
    range_repartition_by_input_size,
    union_all,
    upsert_by_key,
)
from linewatch.operators.sketches import find_heavy_hitter_items
from linewatch.scratch import resolve_output_folder, written
from linewatch.sources.database import Database, Table, distinct_days, ensure_tables
from linewatch.sources.telemetry import SCHEMAS, Telemetry

TRENDS = Table(
    "hourly_trends",
    "itemid bigint, hour_start timestamp_ntz, samples bigint, min_value bigint, max_value bigint, "
    "mean_value double, last_value bigint, day date",
    divided_by=("day",),
)
TREND_SAMPLES = Table(
    "trend_samples", f"{SCHEMAS['metric_history']}, day date", divided_by=("day",)
)
CLEAN = Table(
    "clean_history", f"{SCHEMAS['metric_history']}, day date", divided_by=("day",)
)
QUARANTINE = Table(
    "quarantine", f"{SCHEMAS['metric_history']}, verdict string, copies bigint"
)


def latest_samples(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest sample for each item, keeping all conflicting values at that timestamp."""
    return newest_samples(Telemetry(spark, source).history)


def hourly_trends(
    spark: SparkSession, source: str, target: str | None = None, load: str | None = None
) -> DataFrame:
    """Maintain a table of hourly minimum, mean, maximum and last values per item, for long-range charts.

    `load` is the path to a Parquet batch of new samples, which may include late data. If omitted, the full
    history is loaded. The target stores every distinct sample aggregated so far. Hours with new samples are
    recomputed from the stored samples, so earlier batches and samples that have expired from the history are
    still included. Only day partitions with new samples are rewritten.
    """
    incoming = Telemetry(spark, source).dated_history
    if load:
        batch = (
            spark.read.schema(SCHEMAS["metric_history"]).parquet(load).select(*SAMPLE)
        )
        start_clock, end_clock = batch.agg(
            F.min("clock") - HOUR, F.max("clock") + HOUR
        ).first()
        incoming = union_all(
            batch,
            _filter_by_item_hours(
                between_clocks(incoming, start_clock, end_clock), batch
            ),
        )
    incoming = incoming.withColumn("day", clock_day("clock"))
    database = ensure_tables(
        spark, resolve_output_folder(spark, target), [TRENDS, TREND_SAMPLES]
    )
    # On the initial load every sample is new, so write directly: there are no existing partitions to read or preserve.
    is_initial_load = not (
        database.folders[TREND_SAMPLES.name] or database.folders[TRENDS.name]
    )
    new_samples = incoming.select(*SAMPLE, "day").distinct()
    days = None
    if not is_initial_load:
        new_samples = written(
            new_samples.join(
                database.read(TREND_SAMPLES, distinct_days(incoming)),
                SAMPLE,
                "left_anti",
            )
        )
        days = distinct_days(new_samples)
    if days or (is_initial_load and not incoming.isEmpty()):
        existing_samples = _filter_by_item_hours(
            database.read(TREND_SAMPLES, days), new_samples
        )
        with database.change() as transaction:
            transaction.append(TREND_SAMPLES, new_samples)
            samples = union_all(transaction.written(TREND_SAMPLES), existing_samples)
            updates = hourly_rollup(samples, is_distinct=is_initial_load).withColumn(
                "day", day_of("hour_start")
            )
            transaction.replace(
                TRENDS,
                upsert_by_key(
                    database.read(TRENDS, days), updates, ["itemid", "hour_start"]
                ),
                days,
            )
    return database.read(TRENDS).drop("day")


def sample_gaps(spark: SparkSession, source: str, factor: float = 3) -> DataFrame:
    """Find reporting gaps relative to each item's usual sampling interval, including ongoing gaps."""
    return reporting_gaps(Telemetry(spark, source).history, factor)


def history_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split the history into clean and quarantined samples, and return row counts per day and verdict.

    Quarantined rows are deduplicated, with the number of occurrences stored in `copies`.
    """
    tables = Telemetry(spark, source)
    validated = written(judge_samples(tables.history, tables.items, tables.hosts))
    clean = range_repartition_by_input_size(
        validated.where("verdict = 'clean'"), "day", "itemid", "clock"
    )
    with Database(spark, resolve_output_folder(spark, target)).change() as transaction:
        # Truncate and append to preserve the range partitioning of the clean rows. Rebalancing would cause much larger sorts.
        transaction.replace_all(
            {CLEAN: clean.limit(0), QUARANTINE: validated.where("verdict != 'clean'")}
        )
        transaction.append(CLEAN, clean, rebalance=False)
    return verdict_counts(validated)


def approx_flooding_items(
    spark: SparkSession, source: str, min_share: float = 0.01
) -> DataFrame:
    """Find items that produce at least `min_share` of a day's samples, using bounded memory."""
    return find_heavy_hitter_items(Telemetry(spark, source).history, min_share)


def _filter_by_item_hours(
    samples: DataFrame, reference_samples: DataFrame
) -> DataFrame:
    """Return the samples whose item and hour appear in `reference_samples`."""
    with_hours = (
        df.withColumn("hour", floor_to_multiple("clock", HOUR))
        for df in (samples, reference_samples)
    )
    return matching(*with_hours, ["itemid", "hour"]).drop("hour")
