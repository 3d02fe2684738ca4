"""Day-ahead forecast of each subscriber's hourly download rate.

Rates vary multiplicatively, so the model is additive in ln(1 + rate): the subscriber's median level plus an
hour-of-day effect. The effect is a kernel-weighted mean of the residuals at nearby hours, shrunk towards
zero where data is sparse. Residuals are clipped to limit the influence of outages and spikes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    log1p,
    median,
    posexplode,
    sort_array,
    struct,
)

from linewatch.functions.columns import to_wide_decimal
from linewatch.functions.times import DAY, HOUR, floor_to_multiple, from_epoch
from linewatch.network import SUBSCRIBER_KEYS
from linewatch.operators.keyed import repartition_by_input_size

MODEL_SCHEMA = "vendor string, host string, subscriber string, baseline_bps double, level double, effects array<double>"
EVALUATION_SCHEMA = "hours bigint, forecast_error double, baseline_error double"

RESIDUAL_LIMIT = 2.5
KERNEL_HOURS = 3
PRIOR_WEIGHT = 0.5


def hourly_rates(downloads: DataFrame) -> DataFrame:
    """Compute each subscriber's mean `rate` per `hour`, where `hour` is the start of the hour in epoch seconds."""
    mean_rate = F.sum(to_wide_decimal("download_bps")).cast("double") / count("*")
    partitioned = repartition_by_input_size(
        downloads.withColumn("hour", floor_to_multiple("clock", HOUR)),
        *SUBSCRIBER_KEYS,
        "hour",
    )
    return partitioned.groupBy(*SUBSCRIBER_KEYS, "hour").agg(mean_rate.alias("rate"))


def fit_forecast(rates: DataFrame, min_hours: int) -> DataFrame:
    """Fit one model row per subscriber with at least `min_hours` hourly rates, using a single shuffle.

    The window holds one row per hour in a fixed order, so floating-point sums are reproducible across runs.
    """
    subscriber_window = Window.partitionBy(*SUBSCRIBER_KEYS)
    history_window = subscriber_window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    residual = greatest(
        least(log1p("rate") - col("level"), lit(RESIDUAL_LIMIT)), lit(-RESIDUAL_LIMIT)
    )
    weight_sql = f"greatest(0D, 1 - least(abs(h - seen.hour_of_day), 24 - abs(h - seen.hour_of_day)) / {KERNEL_HOURS})"
    effects_sql = f"""
        transform(sequence(0, 23), h ->
            aggregate(by_hour, 0D, (total, seen) -> total + {weight_sql} * seen.residuals)
            / aggregate(by_hour, {PRIOR_WEIGHT}D, (total, seen) -> total + {weight_sql} * seen.hours))
    """
    return (
        repartition_by_input_size(rates, *SUBSCRIBER_KEYS)
        .withColumn("level", median(log1p("rate")).over(subscriber_window))
        .withColumn("baseline_bps", avg("rate").over(history_window))
        .groupBy(
            *SUBSCRIBER_KEYS,
            "baseline_bps",
            "level",
            expr(f"hour % {DAY} div {HOUR}").alias("hour_of_day"),
        )
        .agg(count("*").alias("hours"), F.sum(residual).alias("residuals"))
        .groupBy(*SUBSCRIBER_KEYS, "baseline_bps", "level")
        .agg(
            F.sum("hours").alias("hours"),
            sort_array(collect_list(struct("hour_of_day", "hours", "residuals"))).alias(
                "by_hour"
            ),
        )
        .where(col("hours") >= min_hours)
        .select(
            *SUBSCRIBER_KEYS,
            "baseline_bps",
            "level",
            expr(effects_sql).alias("effects"),
        )
    )


def forecast_day(model: DataFrame, day_start: int) -> DataFrame:
    """Return 24 hourly `forecast_bps` rows per subscriber for the day beginning at `day_start` (epoch seconds)."""
    return (
        model.select(
            *SUBSCRIBER_KEYS,
            "baseline_bps",
            "level",
            posexplode("effects").alias("hour_of_day", "effect"),
        )
        .withColumn("hour", col("hour_of_day").cast("bigint") * HOUR + day_start)
        .select(
            *SUBSCRIBER_KEYS,
            "hour",
            from_epoch("hour").alias("hour_start"),
            "baseline_bps",
            expr("greatest(expm1(level + effect), 0D)").alias("forecast_bps"),
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the forecast and baseline mean absolute errors in ln(1 + rate), over hours with an actual rate."""
    errors = [
        avg(F.abs(log1p(f"{name}_bps") - log1p("actual_bps"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return forecasts.agg(count("actual_bps").alias("hours"), *errors)
