"""Jobs that train a model, save it, and run inference with the saved model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit

from linewatch.functions.times import DAY, day_of, floor_to_multiple
from linewatch.models import drop_risk, forecast, profiles
from linewatch.network import ROUTER_POLL_KEYS, SUBSCRIBER_KEYS
from linewatch.plans import inputs
from linewatch.scratch import checkpointed, resolve_output_folder, written
from linewatch.sources.database import Table, publish_table
from linewatch.sources.telemetry import Telemetry

log = logging.getLogger(__name__)

PROFILE_CENTRES = Table("profile_centres", profiles.CENTRES_SCHEMA)
FORECAST_MODEL = Table("forecast_model", forecast.MODEL_SCHEMA)
FORECAST_EVALUATION = Table("forecast_evaluation", forecast.EVALUATION_SCHEMA)
RISK_MODEL = Table("drop_risk_model", drop_risk.MODEL_SCHEMA)
RISK_EVALUATION = Table("drop_risk_evaluation", drop_risk.EVALUATION_SCHEMA)


def traffic_profile_clusters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clusters: int = 4,
    restarts: int = 8,
) -> DataFrame:
    """Cluster subscribers by their time-of-day usage profile.

    Pass the saved centres to `profiles.assign_clusters` to assign new subscribers without retraining.
    """
    subscriber_profiles = checkpointed(
        profiles.daily_profiles(inputs.load_downloads(Telemetry(spark, source)))
    )
    centres = profiles.fit_centres(subscriber_profiles, clusters, restarts)
    assignments = profiles.assign_clusters(
        subscriber_profiles,
        publish_table(centres, resolve_output_folder(spark, target), PROFILE_CENTRES),
    )
    return assignments.select(
        *SUBSCRIBER_KEYS,
        "readings",
        array_max("profile").alias("peak_share"),
        "cluster",
        "distance"
    )


def traffic_forecast(
    spark: SparkSession, source: str, target: str | None = None, least_hours: int = 24
) -> DataFrame:
    """Forecast each subscriber's hourly download rate for the latest day, training on the preceding days.

    The holdout error is saved and logged for both the forecast and a constant-mean baseline.
    """
    location = resolve_output_folder(spark, target)
    rates = written(
        forecast.hourly_rates(inputs.load_downloads(Telemetry(spark, source)))
    )
    holdout_start = rates.agg(floor_to_multiple(F.max("hour"), DAY)).first()[0] or 0
    is_held_out = col("hour") >= holdout_start
    model = publish_table(
        forecast.fit_forecast(rates.where(~is_held_out), least_hours),
        location,
        FORECAST_MODEL,
    )
    predictions = (
        forecast.forecast_day(model, holdout_start)
        .join(rates.where(is_held_out), [*SUBSCRIBER_KEYS, "hour"], "left")
        .selectExpr(
            *SUBSCRIBER_KEYS,
            "hour_start",
            "rate as actual_bps",
            "baseline_bps",
            "forecast_bps"
        )
    )
    _save_and_log_evaluation(
        forecast.forecast_errors(predictions), location, FORECAST_EVALUATION
    )
    return predictions


def drop_risk_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a model to predict which subscribers drop by the next poll, and score the held-out latest day.

    The holdout ROC AUC is saved and logged for both the model and a historical drop rate baseline.
    """
    location = resolve_output_folder(spark, target)
    timeline = inputs.load_timeline(Telemetry(spark, source))
    examples = checkpointed(
        drop_risk.build_drop_examples(timeline).where("next_ts is not null")
    )
    test_day = lit(examples.agg(day_of(F.max("poll_ts"))).first()[0])
    model = publish_table(
        drop_risk.fit_drop_risk(examples.where(day_of("next_ts") < test_day)),
        location,
        RISK_MODEL,
    )
    scored = drop_risk.with_risk(examples.where(day_of("poll_ts") == test_day), model)
    _save_and_log_evaluation(
        drop_risk.compute_roc_auc(scored, "risk", "past_rate"),
        location,
        RISK_EVALUATION,
    )
    return scored.select(*ROUTER_POLL_KEYS, "login", "dropped", "past_rate", "risk")


def _save_and_log_evaluation(
    evaluation: DataFrame, location: str, table: Table
) -> None:
    """Save and log evaluation metrics, which have one row per model or baseline."""
    for row in publish_table(evaluation, location, table).collect():
        log.info("%s: %s", table.name, row.asDict())
