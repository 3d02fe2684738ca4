"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from linewatch.functions.times import clock_day, day_of
from linewatch.network import ROUTER_KEYS

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_PRECISION = 14
# About 100 KB per sketch at most, for a rank error below 0.1%.
KLL_SIZE = 4_096
QUANTILES = {"p50_bps": 0.5, "p95_bps": 0.95, "p99_bps": 0.99}


def login_sketches(presence: DataFrame) -> DataFrame:
    """Compute a HyperLogLog `sketch` of the logins and the exact row count per router and day."""
    return presence.groupBy(*ROUTER_KEYS, day_of("poll_ts").alias("day")).agg(
        count("*").alias("presence_rows"),
        hll_sketch_agg("login", HLL_PRECISION).alias("sketch"),
    )


def distinct_login_estimates(sketches: DataFrame) -> DataFrame:
    """Merge `login_sketches` into distinct count estimates per router and day, per router, per day and network-wide."""
    has_router = isnotnull("device")
    has_day = isnotnull("day")
    level = (
        when(has_router & has_day, "router_day")
        .when(has_router, "router")
        .when(has_day, "day")
        .otherwise("network")
    )
    merged = sketches.groupingSets(
        [[*ROUTER_KEYS, "day"], ROUTER_KEYS, ["day"], []], *ROUTER_KEYS, "day"
    ).agg(
        F.sum("presence_rows").alias("presence_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("logins"),
    )
    return merged.select(
        level.alias("level"), *ROUTER_KEYS, "day", "presence_rows", "logins"
    )


def daily_rate_quantiles(downloads: DataFrame) -> DataFrame:
    """Estimate download rate quantiles per host and day. A null host marks the rollup across all hosts.

    A KLL sketch preserves all 64 bits of a reading, whereas `percentile_approx` would round it to a double.
    """
    estimates = [
        kll_sketch_get_quantile_bigint("sketch", lit(q)).alias(name)
        for name, q in QUANTILES.items()
    ]
    return (
        downloads.select("host", clock_day("clock").alias("day"), "download_bps")
        .groupingSets([["host", "day"], ["day"]], "host", "day")
        .agg(
            count("*").alias("readings"),
            kll_sketch_agg_bigint("download_bps", KLL_SIZE).alias("sketch"),
        )
        .select("host", "day", "readings", *estimates)
    )


def find_heavy_hitter_items(history: DataFrame, share: float) -> DataFrame:
    """Return every item with at least `share` of a day's rows, and no item with less than half of that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows, regardless of row order.
    With 40 / share counters, a threshold of 0.75 * share therefore satisfies both bounds.
    """
    top_k = int(2 / share)
    num_counters = int(40 / share)
    return (
        history.groupBy(clock_day("clock").alias("day"))
        .agg(
            count("*").alias("day_samples"),
            expr(f"approx_top_k(itemid, {top_k}, {num_counters})").alias("top"),
        )
        .select("day", inline("top").alias("itemid", "samples"), "day_samples")
        .where(col("samples") >= col("day_samples") * (0.75 * share))
    )
