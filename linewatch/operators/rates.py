"""Analyses of subscribers' rate series.

*Rates* have one row per subscriber and clock, with `download_bps` and `upload_bps`. *Downloads* are
the rows with a download reading. A wholesale subscriber may report every second, so to limit skew no window
partition holds a subscriber's whole series: it holds one day of readings, or one row per day.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from linewatch.functions.columns import floor_mean, latest_non_null, to_wide_decimal
from linewatch.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    clock_day,
    epoch_micros,
    floor_to_multiple,
    from_epoch,
)
from linewatch.network import SUBSCRIBER_KEYS
from linewatch.operators.keyed import repartition_by_input_size, top_n_per_key
from linewatch.operators.quantiles import exact_percentile
from linewatch.operators.traffic import label_samples
from linewatch.scratch import checkpointed, written

DIRECTIONS = ("download_bps", "upload_bps")
USAGE_WINDOWS = {
    "bytes_3h": 3 * HOUR,
    "bytes_24h": DAY,
    "bytes_7d": 7 * DAY,
    "bytes_15d": 15 * DAY,
    "bytes_30d": 30 * DAY,
}


def rate_series(
    history: DataFrame, labels: DataFrame, directions: tuple[str, ...] = DIRECTIONS
) -> DataFrame:
    """Return one row per subscriber and clock, with the maximum value across its items for each direction.

    A shuffle hash join with the labels avoids sorting the samples. Few samples share a subscriber and a clock,
    so they are aggregated only after the shuffle, where each task has a bounded share of them.
    """
    direction_cols = {
        name: when(col("metric") == name, col("value")) for name in directions
    }
    labelled = label_samples(history, labels.hint("shuffle_hash"), *directions)
    samples = labelled.withColumns(
        {"day": floor_to_multiple("clock", DAY), **direction_cols}
    )
    max_rates = [F.max(name).alias(name) for name in directions]
    return (
        repartition_by_input_size(samples, *SUBSCRIBER_KEYS, "day")
        .groupBy(*SUBSCRIBER_KEYS, "day", "clock")
        .agg(*max_rates)
        .drop("day")
    )


def download_series(history: DataFrame, labels: DataFrame) -> DataFrame:
    return rate_series(history, labels, ("download_bps",))


def latest_download_clock(history: DataFrame, labels: DataFrame) -> Column:
    """Return the latest clock of all download readings, as a scalar subquery that shuffles one row per item."""
    latest_per_item = history.groupBy("itemid").agg(F.max("clock").alias("clock"))
    return (
        label_samples(latest_per_item, labels, "download_bps")
        .agg(F.max("clock"))
        .scalar()
    )


def daily_snapshots(rates: DataFrame) -> DataFrame:
    """Return each subscriber's end-of-day rates, forward-filled from its first day to the network's latest day."""
    daily = written(
        rates.groupBy(*SUBSCRIBER_KEYS, clock_day("clock").alias("reported_on")).agg(
            *(latest_non_null(name, "clock").alias(name) for name in DIRECTIONS),
            F.max("clock").alias("last_clock"),
            count("*").alias("new_rows"),
        )
    )
    subscriber_window = Window.partitionBy(*SUBSCRIBER_KEYS).orderBy("reported_on")
    final_day = daily.agg(F.max("reported_on")).scalar()
    forward_filled = repartition_by_input_size(daily, *SUBSCRIBER_KEYS).withColumns(
        {
            **{
                name: last(name, ignorenulls=True).over(subscriber_window)
                for name in DIRECTIONS
            },
            "next_report": lead("reported_on").over(subscriber_window),
        }
    )
    return (
        forward_filled.withColumn(
            "holds_until", coalesce(date_sub("next_report", 1), final_day)
        )
        .withColumn("day", explode(sequence("reported_on", "holds_until")))
        .withColumn(
            "new_rows",
            when(col("day") == col("reported_on"), col("new_rows")).otherwise(0),
        )
        .select(*SUBSCRIBER_KEYS, "day", *DIRECTIONS, "last_clock", "new_rows")
    )


def downloaded_volume(
    downloads: DataFrame,
    now: Column,
    max_interval_s: int,
    windows: Mapping[str, int] = USAGE_WINDOWS,
) -> DataFrame:
    """Compute the bytes downloaded per subscriber in each trailing window.

    Each reading covers the interval since the previous one, capped at `max_interval_s`. A series is split
    into blocks by age, at whole days and at window boundaries. Each block is integrated independently,
    and the interval of its first reading is then taken from the end of the previous block.
    """

    def to_bits(rate_col: str, seconds: Column) -> Column:
        return to_wide_decimal(rate_col) * least(
            coalesce(seconds, lit(0)), lit(max_interval_s)
        ).cast("int")

    age = col("age")
    block_min_age = greatest(
        floor_to_multiple(age, DAY),
        *(when(age >= window_s, window_s) for window_s in windows.values()),
    )
    block_window = Window.partitionBy(*SUBSCRIBER_KEYS, "least_age").orderBy("clock")
    with_age = downloads.withColumn("age", now - col("clock")).withColumn(
        "least_age", block_min_age
    )
    blocks = (
        repartition_by_input_size(with_age, *SUBSCRIBER_KEYS, "least_age")
        .withColumn(
            "bits",
            to_bits("download_bps", col("clock") - lag("clock").over(block_window)),
        )
        .groupBy(*SUBSCRIBER_KEYS, "least_age")
        .agg(
            F.sum("bits").alias("bits"),
            min_by("download_bps", "clock").alias("first_bps"),
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
        )
    )
    block_gap_s = col("first_clock") - lag("last_clock").over(
        Window.partitionBy(*SUBSCRIBER_KEYS).orderBy("first_clock")
    )
    totals = [
        (
            F.sum(when(col("least_age") < window_s, col("bits")).otherwise(0)).cast(
                "double"
            )
            / 8
        ).alias(name)
        for name, window_s in windows.items()
    ]
    adjusted_blocks = repartition_by_input_size(blocks, *SUBSCRIBER_KEYS).withColumn(
        "bits", col("bits") + to_bits("first_bps", block_gap_s)
    )
    return adjusted_blocks.groupBy(*SUBSCRIBER_KEYS).agg(*totals)


def top_downloaders(downloads: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` subscribers by mean rate per host and day, with their share of the host's total."""
    daily = checkpointed(
        downloads.groupBy(*SUBSCRIBER_KEYS, clock_day("clock").alias("day")).agg(
            count("*").alias("readings"),
            floor_mean("download_bps").alias("mean_bps"),
            F.max("download_bps").alias("peak_bps"),
        )
    )
    totals = daily.groupBy("host", "day").agg(
        F.sum(to_wide_decimal("mean_bps")).cast("double").alias("total_bps")
    )
    return (
        top_n_per_key(
            daily, ["host", "day"], [desc("mean_bps"), "subscriber", "vendor"], top_n
        )
        .join(totals, ["host", "day"])
        .withColumn("share", try_divide("mean_bps", "total_bps"))
        .select(
            "host",
            "day",
            "place",
            "vendor",
            "subscriber",
            "readings",
            "mean_bps",
            "peak_bps",
            "share",
        )
    )


def monthly_p95(rates: DataFrame) -> DataFrame:
    """Compute the exact 95th percentile of each direction per subscriber and month; the higher one is billable."""
    month = trunc(clock_day("clock"), "month").alias("month")
    readings = rates.unpivot(
        [*SUBSCRIBER_KEYS, month], list(DIRECTIONS), "direction", "bps"
    )

    def pivot_value(direction: str, col_name: str) -> Column:
        return F.max(when(col("direction") == direction, col(col_name)))

    return (
        exact_percentile(readings, [*SUBSCRIBER_KEYS, "month", "direction"], "bps", 95)
        .groupBy(*SUBSCRIBER_KEYS, "month")
        .agg(
            zeroifnull(pivot_value("download_bps", "n")).alias("download_readings"),
            zeroifnull(pivot_value("upload_bps", "n")).alias("upload_readings"),
            pivot_value("download_bps", "bps").alias("download_p95"),
            pivot_value("upload_bps", "bps").alias("upload_p95"),
            F.max("bps").alias("billable_bps"),
        )
    )


def busy_hours(downloads: DataFrame) -> DataFrame:
    """Return each host's peak-load hour per day. Rates are averaged per subscriber first, so each has equal weight."""
    hourly_loads = (
        repartition_by_input_size(
            downloads.withColumn("hour", floor_to_multiple("clock", HOUR)),
            "host",
            "hour",
        )
        .groupBy(*SUBSCRIBER_KEYS, "hour")
        .agg(floor_mean("download_bps").alias("rate"))
        .groupBy("host", "hour")
        .agg(
            F.sum(to_wide_decimal("rate")).alias("load"),
            count("*").alias("subscribers"),
        )
    )
    daily = hourly_loads.groupBy("host", clock_day("hour").alias("day")).agg(
        max_by(
            struct("hour", "load", "subscribers"), struct("load", -col("hour"))
        ).alias("busiest"),
        (F.sum("load").cast("double") / count("*")).alias("mean_load_bps"),
    )
    return daily.select(
        "host",
        "day",
        from_epoch("busiest.hour").alias("busy_hour"),
        col("busiest.load").cast("double").alias("load_bps"),
        "busiest.subscribers",
        "mean_load_bps",
    )


def hourly_vlan_load(
    downloads: DataFrame, presence: DataFrame, polls: DataFrame, stale_after_s: int
) -> DataFrame:
    """Compute hourly load per VLAN, using each subscriber's VLAN as of the router's latest non-stale poll.

    `polls` must be numbered. Each poll is exploded into the few hours in which it is valid, so readings
    can be matched with an equi-join. They are pre-aggregated per poll before the join to the presence log.
    """
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    poll_intervals = (
        polls.withColumn("valid_from", epoch_micros("poll_ts"))
        .withColumn(
            "valid_to",
            least(
                epoch_micros("next_ts"),
                valid_from + (stale_after_s + 1) * MICROS_PER_SECOND,
            )
            - 1,
        )
        .select(
            col("vendor").alias("poll_vendor"),
            "device",
            "poll_ts",
            "valid_from",
            "valid_to",
            explode(
                sequence(
                    floor_to_multiple(valid_from, HOUR * MICROS_PER_SECOND),
                    valid_to,
                    lit(HOUR * MICROS_PER_SECOND),
                )
            ).alias("poll_hour"),
        )
        .withColumn("poll_hour", expr(f"poll_hour div {MICROS_PER_SECOND}"))
    )
    join_condition = [
        col("vendor") == col("poll_vendor"),
        col("host") == col("device"),
        col("hour") == col("poll_hour"),
        (col("clock") * MICROS_PER_SECOND).between(valid_from, valid_to),
    ]
    vlans = presence.selectExpr(
        "vendor", "device as host", "login as subscriber", "poll_ts", "vlan"
    )
    host_hour_keys = ["vendor", "host", "hour"]
    per_poll = (
        repartition_by_input_size(
            downloads.withColumn("hour", floor_to_multiple("clock", HOUR)),
            *host_hour_keys,
        )
        .join(poll_intervals, join_condition, "left")
        .groupBy(*SUBSCRIBER_KEYS, "poll_ts", "hour")
        .agg(
            count("*").alias("readings"),
            F.sum(col("download_bps").cast("double")).alias("total"),
        )
    )
    join_keys = [*SUBSCRIBER_KEYS, "poll_ts"]
    with_vlan = repartition_by_input_size(per_poll, *join_keys).join(
        repartition_by_input_size(vlans, *join_keys), join_keys, "left"
    )
    return (
        repartition_by_input_size(with_vlan, *host_hour_keys)
        .groupBy(*SUBSCRIBER_KEYS, "vlan", "hour")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("total") / F.sum("readings")).alias("rate"),
        )
        .groupBy(*host_hour_keys, "vlan")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("subscribers"),
            F.sum("rate").alias("load_bps"),
        )
        .select(
            "vendor",
            "host",
            "vlan",
            from_epoch("hour").alias("hour_start"),
            "readings",
            "subscribers",
            "load_bps",
        )
    )


def detect_download_spikes(
    downloads: DataFrame, factor: float, min_readings: int, baseline_s: int = DAY
) -> DataFrame:
    """Find readings above `factor` times the subscriber's mean over the preceding `baseline_s` seconds.

    Each reading is assigned to its own block of that length and copied to the next block as history. The baseline
    is the difference of two running sums, because Spark would recompute a sliding frame's sum for every row.
    """
    own_block = floor_to_multiple("clock", baseline_s)
    block_window = Window.partitionBy(*SUBSCRIBER_KEYS, "block").orderBy("clock")
    preceding_window = block_window.rangeBetween(Window.unboundedPreceding, -1)
    pre_baseline_window = block_window.rangeBetween(
        Window.unboundedPreceding, -baseline_s - 1
    )

    def aggregate_over_baseline(aggregate: Column) -> Column:
        return aggregate.over(preceding_window) - coalesce(
            aggregate.over(pre_baseline_window), lit(0)
        )

    baseline_count = col("baseline_readings")
    baseline_total = col("baseline_total")
    with_block = downloads.withColumn(
        "block", explode(array(own_block, own_block + baseline_s))
    )
    return (
        repartition_by_input_size(with_block, *SUBSCRIBER_KEYS, "block")
        .withColumns(
            {
                "baseline_readings": aggregate_over_baseline(count("*")),
                "baseline_total": aggregate_over_baseline(
                    F.sum(to_wide_decimal("download_bps"))
                ),
            }
        )
        .where(
            (col("block") == own_block)
            & (baseline_count >= min_readings)
            & (baseline_total > 0)
        )
        .where(
            to_wide_decimal("download_bps") * baseline_count.cast("int")
            > baseline_total * lit(Decimal(str(factor)))
        )
        .select(
            *SUBSCRIBER_KEYS,
            "clock",
            "download_bps",
            baseline_count,
            (baseline_total.cast("double") / baseline_count).alias("baseline_mean"),
        )
    )
