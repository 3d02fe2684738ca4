"""Evaluate the ML models on held-out data and against independent reference calculations."""

import math
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from linewatch.models.profiles import assign_clusters
from linewatch.plans import learning
from linewatch.sources.database import Database
from tests.compare import assert_same_rows, collect_sorted_rows, query_reference_rows
from tests.network import START_CLOCK, Network, add_file, hour

SOURCES = pytest.mark.parametrize("tables", ["sample_source", "odd_source"])
JOBS = [
    learning.traffic_profile_clusters,
    learning.traffic_forecast,
    learning.drop_risk_model,
]


def mean_readings(source: str, bucket_fn) -> dict[tuple, dict]:
    """Return each subscriber's mean download rate per time bucket, as assigned by `bucket_fn`."""
    readings = defaultdict(lambda: defaultdict(list))
    for row in query_reference_rows("download_readings", source):
        readings[row["vendor"], row["host"], row["subscriber"]][
            bucket_fn(row["read_at"])
        ].append(row["download_bps"])
    return {
        key: {bucket: float(mean(values)) for bucket, values in buckets.items()}
        for key, buckets in readings.items()
    }


def best_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest within-cluster sum of squares over many random restarts of standard k-means."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(200):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(20):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_distances.argmin(axis=1) == n].mean(axis=0)
                    for n in set(sq_distances.argmin(axis=1))
                ]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def area_under_roc(rows, score_col: str) -> float:
    positives, negatives = (
        np.array([row[score_col] for row in rows if row.dropped == label])
        for label in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives) + 1).mean() / 2)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []


@pytest.mark.parametrize("job", JOBS)
def test_results_are_independent_of_shuffle_partitions(
    spark, odd_source, settings, job
):
    first_run_rows = collect_sorted_rows(job(spark, odd_source))
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert collect_sorted_rows(job(spark, odd_source)) == first_run_rows != []


@SOURCES
def test_clusters_are_near_optimal(request, spark, tables):
    source = request.getfixturevalue(tables)
    profiles = {
        key: np.array([slots[n] for n in range(8)]) / sum(slots.values())
        for key, slots in mean_readings(source, lambda ts: ts.hour // 3).items()
        if len(slots) == 8 and any(slots.values())
    }

    assignments = learning.traffic_profile_clusters(spark, source).collect()

    assert sorted(row[:3] for row in assignments) == sorted(profiles)
    points = np.array([profiles[row[:3]] for row in assignments])
    clusters = np.array([row.cluster for row in assignments])
    assert set(clusters) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        points[:, None] - [points[clusters == n].mean(axis=0) for n in range(4)], axis=2
    )
    assigned_distances = distances[np.arange(len(assignments)), clusters]
    assert [row.distance for row in assignments] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert [row.peak_share for row in assignments] == pytest.approx(points.max(axis=1))
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 1.25 * best_kmeans_cost(points, 4)


def test_few_distinct_profiles_yield_fewer_clusters_and_usable_model(
    spark, source, target
):
    network = Network()
    for login, peak_slot in (("ana", 1), ("bia", 1), ("caio", 6)):
        network.item(
            "bng",
            f"Cliente {login}: Bits received",
            [(n * 10_800, 9 * (n == peak_slot)) for n in range(8)],
        )
    clusters_df = learning.traffic_profile_clusters(
        spark, network.write(source), target
    )
    assert collect_sorted_rows(clusters_df, "subscriber", "cluster", "distance") == [
        ("ana", 1, 0),
        ("bia", 1, 0),
        ("caio", 0, 0),
    ]

    new_profile_df = spark.sql(
        "select array(0D, 0.1D, 0D, 0D, 0D, 0D, 0.9D, 0D) as profile"
    )
    assert (
        assign_clusters(
            new_profile_df, Database(spark, target).read(learning.PROFILE_CENTRES)
        )
        .first()
        .cluster
        == 0
    )


def test_forecast_beats_mean_baseline_on_held_out_day(spark, sample_source, target):
    rates = mean_readings(sample_source, lambda ts: ts.replace(minute=0, second=0))
    test_start = max(max(hours) for hours in rates.values()).replace(hour=0)
    train_rates = {
        key: [rate for ts, rate in hours.items() if ts < test_start]
        for key, hours in rates.items()
    }
    expected = [
        (*key, ts, rates[key].get(ts), mean(train_rates[key]))
        for key in rates
        for ts in (test_start.replace(hour=n) for n in range(24))
        if len(train_rates[key]) >= 24
    ]

    forecasts = learning.traffic_forecast(spark, sample_source, target).collect()

    assert_same_rows([row[:-1] for row in forecasts], expected)
    assert all(0 <= row.forecast_bps < math.inf for row in forecasts)
    forecast_error, baseline_error = (
        mean(
            abs(math.log1p(row[name]) - math.log1p(row.actual_bps))
            for row in forecasts
            if row.actual_bps is not None
        )
        for name in ("forecast_bps", "baseline_bps")
    )
    assert forecast_error <= 0.85 * baseline_error
    metrics = Database(spark, target).read(learning.FORECAST_EVALUATION).first()
    assert metrics[1:] == pytest.approx((forecast_error, baseline_error))


def test_held_out_day_does_not_leak_into_forecast(spark, source):
    network = Network()
    network.item(
        "bng",
        "Cliente ana: Bits received",
        [(n * 3600, 100 + n % 24 * 50) for n in range(49)],
    )
    original_forecast = collect_sorted_rows(
        learning.traffic_forecast(spark, network.write(source)),
        "hour_start",
        "forecast_bps",
    )
    add_file(
        source,
        "metric_history",
        [(1, START_CLOCK + n * 3600, 10**12) for n in range(48, 72)],
    )
    assert (
        collect_sorted_rows(
            learning.traffic_forecast(spark, source), "hour_start", "forecast_bps"
        )
        == original_forecast
        != []
    )


@SOURCES
def test_drop_risk_on_held_out_day(request, spark, target, tables):
    source = request.getfixturevalue(tables)
    next_poll = {
        (p["vendor"], p["device"], p["poll_ts"]): p["next_ts"]
        for p in query_reference_rows("router_polls", source)
    }
    presence = {
        (r["vendor"], r["device"], r["poll_ts"], r["login"])
        for r in query_reference_rows("presence_log", source)
    }
    examples = []
    observation_counts = Counter()
    drop_counts = Counter()
    for vendor, device, poll_ts, login in sorted(
        row for row in presence if next_poll[row[:3]]
    ):
        key = (vendor, device, login)
        dropped = (
            vendor,
            device,
            next_poll[vendor, device, poll_ts],
            login,
        ) not in presence
        observation_counts[key] += 1
        examples.append(
            (
                vendor,
                device,
                poll_ts,
                login,
                dropped,
                drop_counts[key] / observation_counts[key],
            )
        )
        drop_counts[key] += dropped
    test_day = max(example[2] for example in examples).date()
    train_drop_rate = mean(
        example[4] for example in examples if next_poll[example[:3]].date() < test_day
    )

    predictions = learning.drop_risk_model(spark, source, target).collect()

    assert_same_rows(
        [row[:-1] for row in predictions],
        [example for example in examples if example[2].date() == test_day],
    )
    auc_by_score = {
        score_col: area_under_roc(predictions, score_col)
        for score_col in ("risk", "past_rate")
    }
    metrics_df = Database(spark, target).read(learning.RISK_EVALUATION)
    assert dict(
        collect_sorted_rows(metrics_df, "score", "area_under_roc")
    ) == pytest.approx(auc_by_score)
    assert all(0 < row.risk < 1 for row in predictions)
    if tables == "sample_source":
        assert auc_by_score["risk"] >= auc_by_score["past_rate"] - 0.03
        assert (
            train_drop_rate / 2
            <= mean(row.risk for row in predictions)
            <= 2 * train_drop_rate
        )


def test_risk_is_low_when_training_data_has_no_drops(spark, source):
    network = Network()
    for hours in range(12, 27):
        network.mikrotik_poll("m", hour(hours), ["ana"])
    risks = [
        row.risk
        for row in learning.drop_risk_model(spark, network.write(source)).collect()
    ]
    assert risks == pytest.approx([0.5 / 12] * 2, rel=1e-4)
