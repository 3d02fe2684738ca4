"""Count duplicates in a column of mostly unique hashes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, expr, lit, pmod, sort_array

HASHES_PER_SLICE = 1 << 18


def find_duplicate_hashes(
    hashes: DataFrame, n_hashes: int, hot_hashes: DataFrame
) -> DataFrame:
    """Return the hashes that occur more than once, with their count as `size`.

    `hashes` must have a single non-null column and about `n_hashes` rows.

    A plain groupBy would build two hash tables and shuffle one row for nearly every hash. Instead, hashes are bucketed
    and shuffled as arrays, each bucket is sorted, and only adjacent duplicates are grouped. `hot_hashes` would skew
    their buckets, so they are broadcast and counted directly. The result is exact for any choice of `hot_hashes`.
    """
    (hash_col,) = hashes.columns
    n_buckets = max(
        n_hashes // HASHES_PER_SLICE,
        int(hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_rows, cold_rows = (
        hashes.join(broadcast(hot_hashes), hash_col, how)
        for how in ("left_semi", "left_anti")
    )
    buckets = cold_rows.groupBy(pmod(hash_col, lit(n_buckets))).agg(
        sort_array(collect_list(hash_col)).alias("sorted")
    )
    adjacent_pairs = buckets.selectExpr(
        "inline(arrays_zip(sorted, slice(sorted, 2, size(sorted)))) as (this, next)"
    )
    duplicates = adjacent_pairs.where("this = next").selectExpr(
        "next", "1 as uncounted"
    )
    occurrences = hot_rows.withColumn("uncounted", lit(0)).union(duplicates)
    return (
        occurrences.groupBy(hash_col)
        .agg(expr("count(*) + max(uncounted) as size"))
        .where("size > 1")
    )
