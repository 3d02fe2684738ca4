"""An exact prefix filter for large groups of sets that are similar but below the threshold, such as templated text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count


def find_isolated_sets(shingles: DataFrame, min_percent: int) -> DataFrame:
    """Return the ids of sets that cannot match each other, given rows of (set id, set size, distinct shingle).

    At a Jaccard similarity of t, the smaller of two sets shares at least 2t / (1 + t) of its shingles (Xiao, Wang, Lin
    and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). An isolated set has too many unique
    shingles to reach that bound, so it can only match a non-isolated set. Frequent shingles are partially aggregated
    before the shuffle.
    """
    id_column = shingles.columns[0]
    by_shingle = shingles.toDF("holder", "size", "shingle").groupBy("shingle")
    shingle_counts = by_shingle.agg(
        count("*").alias("holders"),
        F.min("holder").alias(id_column),
        F.min("size").alias("size"),
    )
    unique_counts = (
        shingle_counts.where("holders = 1").groupBy(id_column, "size").count()
    )
    return unique_counts.where(
        f"(size - count) * {100 + min_percent} < bigint(size) * {2 * min_percent}"
    ).select(id_column)
