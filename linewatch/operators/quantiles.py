"""Exact order statistics of groups that may be too large to sort in one task."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    isnotnull,
    log1p,
    struct,
    when,
    zeroifnull,
)

from linewatch.operators.keyed import repartition_by_input_size

BUCKETS_PER_LOG_UNIT = 32
UNBANDED_ROWS = 50_000


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, percentile: int
) -> DataFrame:
    """Return each key's row count `n` and the value at sorted position ceil(percentile * n / 100).

    Values must be non-negative. Rows with a null key or value are excluded. A key's values are split into
    logarithmic buckets (the `band` column), each about 3% wide. The bucket counts, at most 1,400 per key,
    identify the bucket that contains the position, and only its distinct values are sorted. A key with up to
    `UNBANDED_ROWS` rows uses a single bucket, as it would otherwise shuffle a count for nearly every value.
    The few larger keys are broadcast.
    """
    # The generator blocks predicate pushdown, so all consumers reuse the shuffles upstream of `df`.
    pushdown_barrier = df.select(inline(array(struct(*keys, value_col))))
    non_null = pushdown_barrier.where(reduce(and_, map(isnotnull, [*keys, value_col])))
    large_keys = (
        non_null.groupBy(*keys)
        .agg((count("*") > UNBANDED_ROWS).alias("is_large"))
        .where("is_large")
    )
    bucket = zeroifnull(
        when(col("is_large"), floor(log1p(value_col) * BUCKETS_PER_LOG_UNIT))
    ).alias("band")
    bucketed = repartition_by_input_size(
        non_null.join(broadcast(large_keys), [*keys], "left").select(
            *keys, value_col, bucket
        ),
        *keys,
        "band",
    )
    key_window = Window.partitionBy(*keys)
    # Both consumers of `bucketed` use all of its columns, so they share one shuffle.
    bucket_counts = bucketed.groupBy(*keys, "band").agg(
        count_if(col(value_col) >= 0).alias("in_band")
    )
    target_buckets = (
        repartition_by_input_size(bucket_counts, *keys)
        .withColumns(
            {
                "n": F.sum("in_band").over(key_window),
                "through": F.sum("in_band").over(key_window.orderBy("band")),
            }
        )
        .withColumn(
            "position", expr(f"({percentile:d} * n + 99) div 100 - (through - in_band)")
        )
        .where("position between 1 and in_band")
        .select(*keys, "band", "n", "position")
    )
    return (
        bucketed.join(target_buckets.hint("shuffle_hash"), [*keys, "band"])
        .groupBy(*keys, "band", "n", "position", value_col)
        .agg(count("*").alias("copies"))
        .withColumn(
            "through",
            F.sum("copies").over(Window.partitionBy(*keys, "band").orderBy(value_col)),
        )
        .where("position between through - copies + 1 and through")
        .select(*keys, "n", value_col)
    )
