"""Cumulative computations over ordered series that may be too large for a single task.

A plain window sends all of a key's rows to one task. These operators split each series into blocks,
such as days, evaluate the window within each block, and combine the result with the aggregate of the
preceding blocks, taken from a summary with one row per block. `block` must be non-decreasing along
the series, and keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from linewatch.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    day_of,
    epoch_micros,
    floor_to_multiple,
)
from linewatch.operators.keyed import join_lookup, repartition_by_input_size, union_all

LINES_PER_BLOCK = 4_096


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the cumulative sum of the non-null `value` per key, including the current row."""
    scanned = _blockwise_prefix_scan(rows, keys, order, block, value, F.sum)
    total = col("_within") + coalesce("_earlier", lit(0))
    return scanned.select(*rows.columns, total.alias(name))


def running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the cumulative maximum of `value` per key, including the current row."""
    scanned = _blockwise_prefix_scan(rows, keys, order, block, value, F.max)
    return scanned.select(*rows.columns, greatest("_within", "_earlier").alias(name))


def with_ordinal(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `ordinal`, the 1-based row number within each key, ordered by `line_no`."""
    numbered = running_total(
        rows,
        keys,
        "line_no",
        floor(col("line_no") / LINES_PER_BLOCK),
        lit(1),
        "ordinal",
    )
    return numbered.withColumn("ordinal", col("ordinal").cast("int"))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    forward: bool = False,
    block_s: int = DAY,
) -> DataFrame:
    """Left-join each `left` row to the latest `right` row with the same key at or before its timestamp.

    With `forward`, match the earliest row at or after that timestamp instead. Both sides are first reduced to
    one row per key and timestamp, so the cost is linear regardless of key skew. Ties between `right` rows are
    broken by the smallest values in the other columns. A task holds `block_s` seconds of a key's data at a time.
    """

    def to_sort_key(time_col: str) -> Column:
        return (epoch_micros(time_col) * (-1 if forward else 1)).alias("_place")

    left_with_sort_key = left.select("*", to_sort_key(left_time_col))
    right_cols = [name for name in right.columns if name not in keys]
    timeline = (
        union_all(
            right.select(
                *keys, to_sort_key(right_time_col), struct(*right_cols).alias("_fact")
            ),
            left_with_sort_key.select(*keys, "_place", lit(True).alias("_asked")),
        )
        .groupBy(*keys, "_place")
        .agg(F.min("_fact").alias("_fact"), F.max("_asked").alias("_asked"))
    )
    candidate = when(isnotnull("_fact"), struct("_place", "_fact"))
    matches = running_max(
        timeline,
        keys,
        "_place",
        floor_to_multiple("_place", block_s * MICROS_PER_SECOND),
        candidate,
        "_nearest",
    )
    matches = matches.where("_asked").select(*keys, "_place", "_nearest._fact.*")
    return join_lookup(left_with_sort_key, matches, [*keys, "_place"], "left").drop(
        "_place"
    )


def spans_to_deltas(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Convert spans to (keys, at, change) deltas: +1 at each start and -1 at each end."""
    deltas = [
        struct(col(time_col).alias("at"), lit(change).alias("change"))
        for time_col, change in ((start_col, 1), (end_col, -1))
    ]
    return spans.select(*keys, inline(array(*deltas)))


def find_overlap_deltas(
    deltas: DataFrame, keys: Sequence[str], min_overlap: int
) -> DataFrame:
    """Return the periods covered by at least `min_overlap` spans. Input and output use the `spans_to_deltas` schema.

    Uses a sweep line, which avoids a self-join of the spans. A `min_overlap` of 1 merges overlapping spans.
    """
    net_deltas = deltas.groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    open_counts = running_total(
        net_deltas, keys, "at", day_of("at"), col("change"), "open"
    )
    is_overlapping = col("open") >= min_overlap
    was_overlapping = col("open") - col("change") >= min_overlap
    transitions = open_counts.where(is_overlapping != was_overlapping)
    return transitions.select(
        *keys, "at", when(is_overlapping, 1).otherwise(-1).alias("change")
    )


def _blockwise_prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    value: Column,
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    """Add `_within`, the running aggregate within the block, and `_earlier`, the aggregate of all preceding blocks."""
    with_block = rows.withColumn("_block", block)
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        with_block.groupBy(*keys, "_block")
        .agg(agg_func(value).alias("_whole"))
        .select(
            *keys,
            "_block",
            agg_func("_whole").over(preceding_blocks_window).alias("_earlier"),
        )
    )
    scanned = repartition_by_input_size(with_block, *keys, "_block").withColumn(
        "_within", agg_func(value).over(block_window)
    )
    return scanned.join(block_prefixes, [*keys, "_block"])
