"""Logistic regression model that predicts whether an online subscriber will be offline at the router's next poll."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    expr,
    floor,
    inline,
    lit,
    row_number,
    struct,
)

from linewatch.functions.times import DAY, MINUTE, epoch_seconds
from linewatch.network import ROUTER_LOGIN_KEYS, ROUTER_POLL_KEYS
from linewatch.operators.ordered import running_total
from linewatch.operators.presence import with_drop_flag
from linewatch.operators.timelines import poll_order_window

MODEL_SCHEMA = "feature string, weight double"
EVALUATION_SCHEMA = "score string, examples bigint, drops bigint, area_under_roc double"

INTERCEPT = "intercept"
FEATURES = {
    "past_rate": "past_rate",
    "smoothed_log_rate": "ln((past_drops + 0.25) / (sightings + 5))",
    "log_sightings": "ln(sightings)",
    "recent_drops": "recent_drops",
    "dropped_a_day_ago": "least(drops_a_day_ago, 1)",
    "log_session_hours": "coalesce(log1p(age_s / 3600), 0)",
    "age_is_unknown": "int(age_s is null)",
    "time_of_day_sine": "sin(2 * pi() * clock / 86400)",
    "time_of_day_cosine": "cos(2 * pi() * clock / 86400)",
}
RECENT_SIGHTINGS = 6
TIME_OF_DAY_TOLERANCE_S = 30 * MINUTE


def build_drop_examples(timeline: DataFrame) -> DataFrame:
    """Build one example per presence row, with `past_rate`, `features` and the label `dropped`.

    To avoid label leakage, features use only the outcomes of a login's earlier observations, which are known
    by this poll. Rows without a `next_ts` are still unlabelled and are the ones to score in production.
    """
    prior_window = poll_order_window(ROUTER_LOGIN_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    recent_window = poll_order_window(ROUTER_LOGIN_KEYS).rowsBetween(
        -RECENT_SIGHTINGS, -1
    )
    day_ago_window = (
        Window.partitionBy(*ROUTER_LOGIN_KEYS)
        .orderBy("clock")
        .rangeBetween(-DAY - TIME_OF_DAY_TOLERANCE_S, -DAY + TIME_OF_DAY_TOLERANCE_S)
    )
    history_cols = {
        "sightings": row_number().over(poll_order_window(ROUTER_LOGIN_KEYS)),
        "past_drops": count_if("dropped").over(prior_window),
        "recent_drops": count_if("dropped").over(recent_window),
        "drops_a_day_ago": count_if("dropped").over(day_ago_window),
    }
    features = array(*(expr(feature).cast("double") for feature in FEATURES.values()))
    return (
        with_drop_flag(timeline)
        .withColumn("clock", epoch_seconds("poll_ts"))
        .withColumns(history_cols)
        .withColumn("past_rate", col("past_drops") / col("sightings"))
        .select(
            *ROUTER_POLL_KEYS,
            "login",
            "next_ts",
            "dropped",
            "past_rate",
            features.alias("features"),
        )
    )


def fit_drop_risk(examples: DataFrame) -> DataFrame:
    """Fit the model and return (feature, weight) rows.

    If either class is missing, fall back to an intercept-only model of the smoothed drop rate.
    """
    positive_count, negative_count = examples.agg(
        count_if("dropped"), count_if(~col("dropped"))
    ).first()
    if positive_count and negative_count:
        labelled = examples.select(
            array_to_vector("features").alias("features"),
            expr("double(dropped) as label"),
        )
        # With so few features, Newton's method needs far fewer passes over the data than gradient descent.
        model = GeneralizedLinearRegression(family="binomial", regParam=1e-3).fit(
            labelled
        )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
        }
    else:
        weights = {INTERCEPT: math.log((positive_count + 0.5) / (negative_count + 0.5))}
    # Round the weights because their last digits depend on task completion order.
    rows = [
        struct(lit(name), lit(float(f"{weight:.6f}")))
        for name, weight in weights.items()
    ]
    return examples.sparkSession.range(1, numPartitions=1).select(
        inline(array(*rows)).alias("feature", "weight")
    )


def with_risk(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add `risk`, the predicted probability of a drop."""
    weights = dict(model.select("feature", "weight").collect())
    terms = (
        col("features")[index] * weights.get(name, 0.0)
        for index, name in enumerate(FEATURES)
    )
    return examples.withColumn(
        "risk", 1 / (1 + exp(-sum(terms, lit(weights[INTERCEPT]))))
    )


def compute_roc_auc(scored: DataFrame, *score_cols: str) -> DataFrame:
    """Compute the exact ROC AUC of each of `score_cols`, whose values must be between 0 and 1. Ties count as half."""
    counts_by_threshold = (
        scored.unpivot("dropped", list(score_cols), "score", "level")
        .groupBy("score", "level")
        .agg(
            count_if("dropped").alias("drops"), count_if(~col("dropped")).alias("stays")
        )
    )
    cumulative_counts = running_total(
        counts_by_threshold,
        ["score"],
        "level",
        floor(col("level") * 10_000),
        col("stays"),
        "stays_so_far",
    )
    return cumulative_counts.groupBy("score").agg(
        expr("sum(drops + stays)").alias("examples"),
        F.sum("drops").alias("drops"),
        expr(
            "try_divide(sum(drops * (stays_so_far - stays / 2)), double(sum(drops)) * sum(stays))"
        ).alias("area_under_roc"),
    )
