"""A Bloom filter built from native Spark functions, used to drop unmatched rows before a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

# With three bits set per key, the false positive rate is about 1 in 25.
KEYS_PER_WORD = 8
WORDS_PER_PAGE = 512
# The filter is broadcast, so its size is capped at 32 MB. The false positive rate rises beyond 33 million keys.
MAX_PAGES = 8_192


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose `key` occurs in `keys_df`, plus a few false positives.

    The `key` column must hold a 64-bit hash. `keys_df` is scanned twice.
    """
    n_words = (
        min(keys_df.count() // (KEYS_PER_WORD * WORDS_PER_PAGE) + 1, MAX_PAGES)
        * WORDS_PER_PAGE
    )
    word_index = shiftrightunsigned(key, 18) % n_words
    bitmask = expr(
        " | ".join(f"(1L << int((`{key}` >>> {shift}) & 63))" for shift in (0, 6, 12))
    )

    def page_index(word_index: Column) -> Column:
        return floor(word_index / WORDS_PER_PAGE)

    zeros_df = df.sparkSession.range(n_words).select(
        col("id").alias("word"), lit(0).alias("bits")
    )
    words_df = (
        zeros_df.union(keys_df.select(word_index, bitmask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    sorted_words = sort_array(collect_list(struct("word", "bits")))["bits"]
    pages_df = words_df.groupBy(page_index(col("word")).alias("_page")).agg(
        sorted_words.alias("_words")
    )
    might_contain = (
        col("_words")[(word_index % WORDS_PER_PAGE).cast("int")].bitwiseAND(bitmask)
        == bitmask
    )
    return df.join(
        broadcast(pages_df),
        (page_index(word_index) == col("_page")) & might_contain,
        "left_semi",
    )
