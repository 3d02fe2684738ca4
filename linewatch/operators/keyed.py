"""Key-based DataFrame operations: deduplication, upserts, skew-aware joins and repartitioning."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from linewatch.functions.columns import optimizer_barrier
from linewatch.scratch import checkpointed

ROWS_PER_SHARE = 500
# Rows take about 30 times more space in a sort or a hash table than in a Parquet file.
FILE_BYTES_PER_TASK = 4 << 20


def union_all(*tables: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the greatest `order_col` for each key, using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), order_col).alias("last")
    return rows.groupBy(*keys).agg(latest_row).select(*keys, "last.*")


def upsert_by_key(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `stored`. Matching rows are replaced in full, even where the update has nulls."""
    return replace_snapshot(stored, updates, updates.select(*keys))


def replace_snapshot(
    stored: DataFrame, snapshot: DataFrame, scope: DataFrame
) -> DataFrame:
    """Replace the stored rows that match a row of `scope`, such as a polled device, with `snapshot`.

    Keys that are in `scope` but absent from `snapshot` are deleted.
    """
    return (
        stored.join(scope, scope.columns, "left_anti")
        .unionByName(snapshot)
        .select(*stored.columns)
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, ranked in `place`. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(col("place") <= n)


def with_unique_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """Add a unique integer ID to each row. The result is checkpointed so that task retries can't change the IDs."""
    return checkpointed(rows.withColumn(id_col, monotonically_increasing_id()))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup` so that adaptive query execution (AQE) can split a skewed key across tasks.

    AQE can't optimize a skewed join that reuses the partitioning of an aggregated `lookup`. Unless forced,
    it also skips the optimization if a downstream aggregation would reuse the join's partitioning. The
    partitioning is therefore hidden from the optimizer at both points.
    """
    joined = rows.join(_without_partitioning(lookup, keys), list(keys), how)
    is_skew_join_forced = (
        rows.sparkSession.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "true"
    )
    return joined if is_skew_join_forced else _without_partitioning(joined, keys)


def matching(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose keys occur in `wanted`, using a semi-join that tolerates skew on either side."""
    return join_lookup(rows, wanted.select(*keys).distinct(), keys, "left_semi").select(
        *rows.columns
    )


def fan_out_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Run a salted many-to-many join on `keys` and `condition`, where a key may be skewed on both sides.

    AQE sizes tasks by their input, which greatly underestimates the cost of such a join. Each key's `rows`
    are therefore salted into buckets of bounded size, its `partners` are replicated to every bucket, and
    the buckets are distributed over a fixed number of partitions.
    """
    bucket_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_SHARE).alias("_shares")
    )
    row_hash = xxhash64(*rows.columns)
    salt = coalesce(pmod(row_hash, "_shares"), row_hash).alias("_salt")
    all_salts = explode(sequence(lit(0), col("_shares") - 1)).alias("_salt")
    key_aliases = {key: f"_partner_{key}" for key in (*keys, "_salt")}
    left = repartition_by_keys(
        join_lookup(rows, bucket_counts, keys, "left").select(*rows.columns, salt),
        *key_aliases,
    )
    right = (
        join_lookup(partners, bucket_counts, keys)
        .select(*partners.columns, all_salts)
        .withColumnsRenamed(key_aliases)
    )
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return left.join(
        repartition_by_keys(right, *key_aliases.values()),
        [*key_conditions, condition],
        how,
    ).drop("_salt", *key_aliases.values())


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into exactly `spark.sql.shuffle.partitions` partitions, which AQE won't coalesce."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_input_size(
    rows: DataFrame, *keys: str, bytes_per_task: int | None = None
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the size of the source files.

    This keeps the rows per task constant in a subsequent sort or aggregation on those keys. Spark's default shuffles
    never exceed `spark.sql.shuffle.partitions` and coalesce by compressed size, so they are used only for small inputs.
    """
    spark = rows.sparkSession
    num_partitions = _input_size_bytes(rows) // (bytes_per_task or FILE_BYTES_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions < min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows.repartition(*keys)
    return rows.repartition(max(num_partitions, shuffle_partitions), *keys)


def range_repartition_by_input_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by `keys`, with one partition per `FILE_BYTES_PER_TASK` of source files.

    Before a write partitioned by the first key, this bounds each task's sort while keeping its output file count low.
    Sampling the range boundaries costs an extra pass over `rows`, which should therefore be a plain scan.
    """
    return rows.repartitionByRange(
        _input_size_bytes(rows) // FILE_BYTES_PER_TASK + 1, *keys
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, without moving each group to a single task as a window would."""
    return join_lookup(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def _input_size_bytes(df: DataFrame) -> int:
    """Return the total size of the tables `df` scans. Spark's own estimate for `df` multiplies at every join."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    # Count each table once, even if the plan scans it several times.
    return sum({scan.relation().sizeInBytes() for scan in scans})


def _without_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn(keys[-1], optimizer_barrier(col(keys[-1])))
