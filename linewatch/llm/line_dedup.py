"""Corpus-wide near-duplicate line removal using native Spark functions."""

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_size,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from linewatch.functions.columns import optimizer_barrier
from linewatch.llm.expressions import WORD, let, unique_column_name, expand_struct
from linewatch.llm.loners import find_isolated_sets
from linewatch.llm.repeats import find_duplicate_hashes
from linewatch.llm.sieve import bloom_prefilter
from linewatch.llm.steps import staged
from linewatch.llm.union_find import union_find, with_roots
from linewatch.operators.keyed import (
    join_lookup,
    repartition_by_keys,
    union_all,
    with_group_aggregates,
)

SHINGLE_CHARS = 8
MIN_PERCENT = 80
# Two lines collide in at least one LSH band with probability 0.995 at a similarity of 0.8, and 0.99998 at 0.9.
BANDS = 10
ROWS_PER_BAND = 4
BINS = BANDS * ROWS_PER_BAND
DENSIFICATION_ATTEMPTS = 6
SHINGLES_PER_ROW = 4
BITMAP_WORDS = 32
# The bitmap filter needs two bits per shingle to prune effectively, so longer lines use multiple bitmaps.
SHINGLES_PER_BITMAP = BITMAP_WORDS * 32
LARGE_BUCKET_THRESHOLD = 16
# Sample size for detecting very large buckets. Bucket counts still include every line.
PILOT_LINES = 20_000
LINES_PER_BLOCK = 256
FINGERPRINT_COLUMNS = ["print1", "print2"]
BUCKET_COLUMNS = [f"bucket{band}" for band in range(BANDS)]


def dedup_lines(
    docs: DataFrame, shingle_chars: int = SHINGLE_CHARS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Remove exact and near-duplicate lines from `text`, and add `n_lines` and `n_lines_removed`.

    Each line is represented as a set of 64-bit hashes of its `shingle_chars`-character shingles; a shorter line is
    a single shingle. Lines that share a MinHash band are linked if their exact Jaccard similarity is at least
    `min_percent`; the bands are tuned for 80. Each connected component of linked or identical lines keeps only its
    first occurrence in the lowest `doc_id`. Bucket sizes are not capped, and identical lines are compared only once.

    Text is split on line feeds. Lines with no words are neither counted nor removed, so null and empty texts are
    unchanged. A document keeps its row even if all its lines are removed. Rows with the same id and text are treated
    as one document and get the same result; null ids sort last. Lines are never truncated. Empty input returns an
    empty result. Existing columns with an output column's name are overwritten, and all others are preserved.
    """
    lines = _explode_lines(docs)
    distinct_lines = staged(_assign_lsh_buckets(lines, shingle_chars))
    shared_buckets = staged(_find_shared_buckets(distinct_lines))
    key_columns = [*FINGERPRINT_COLUMNS, "line_id"]
    candidate_rows = union_all(
        shared_buckets.select(*key_columns, "size"),
        distinct_lines.where("copies > 1").select(*key_columns),
    )
    candidates = staged(
        candidate_rows.groupBy(*key_columns).agg(F.max("size").alias("size"))
    )
    occurrences = staged(
        bloom_prefilter(lines, candidates, FINGERPRINT_COLUMNS[0])
        .join(candidates, FINGERPRINT_COLUMNS)
        .selectExpr(
            "struct(document, line_no) as place",
            "line_id",
            "size",
            "if(size > 1, line, null) as line",
        )
    )
    texts = staged(
        occurrences.where("size > 1").select("line_id", "size", "line").distinct()
    )
    # Two-line buckets are verified directly. In larger buckets, the bitmap filter prunes most pairs first.
    direct_pairs = (
        shared_buckets.where("size = 2")
        .groupBy("bucket")
        .agg(F.min("line_id"), F.max("line_id"))
        .drop("bucket")
    )
    line_buckets = _collect_line_buckets(shared_buckets.where("size > 2"))
    profiles = staged(
        _build_bitmaps(texts.where("size > 2"), shingle_chars).join(
            line_buckets, "line_id"
        )
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _verified(
            repartition_by_keys(pairs, "first", "second").distinct(),
            texts.drop("size"),
            shingle_chars,
            min_percent,
        )

    # A few edges per line connect most of a large bucket, which avoids comparing those lines pairwise.
    forest = union_find(verify_pairs(_initial_candidate_pairs(profiles, min_percent)))
    large_bucket_lines = profiles.where(
        array_max("buckets.size") > LARGE_BUCKET_THRESHOLD
    )
    members = (
        _explode_bucket_members(
            with_roots(large_bucket_lines, "line_id", forest, "component")
        )
        .where("is_crowded")
        .drop("standing")
    )
    mixed_members = _find_mixed_bucket_members(
        members.withColumn("party", col("component"))
    )
    if not (multi_block_members := mixed_members.where("rows > 1")).isEmpty():
        shingles = _explode_distinct_shingles(
            texts.join(multi_block_members, "line_id", "left_semi"), shingle_chars
        )
        isolated = staged(find_isolated_sets(shingles, min_percent)).withColumn(
            "party", lit(-1)
        )
        mixed_members = _find_mixed_bucket_members(
            members.join(isolated, "line_id", "left").withColumn(
                "party", coalesce("party", "component")
            )
        )
    forest = union_find(
        forest.union(
            verify_pairs(
                _remaining_candidate_pairs(mixed_members, min_percent).union(
                    direct_pairs
                )
            )
        )
    )

    labeled = with_roots(
        occurrences.select("place", "line_id"), "line_id", forest, "component"
    )
    # With `!=`, Spark would add a null filter to one of the two scans of `labeled`, preventing shuffle reuse.
    duplicates = with_group_aggregates(
        labeled, ["component"], F.min("place").alias("first")
    ).where("not place <=> first")
    return _remove_lines(
        docs,
        staged(duplicates.groupBy("place.document").agg(collect_set("place.line_no"))),
    )


def _document_key() -> Column:
    """Return a document's join and sort key. Wrapping the id in a struct makes the join null-safe."""
    return struct(
        isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        xxhash64("text").alias("content"),
    )


def _has_word(line: Column) -> Column:
    return (F.ascii(line) > ord(" ")) | line.rlike(WORD)


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(_document_key().alias("document"), "text")
    lines = keyed_docs.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    fingerprints = {
        name: xxhash64(lit(seed), "line")
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    }
    return lines.where(_has_word(col("line"))).withColumns(fingerprints)


def _encode_fixed_width(line: str) -> Column:
    """Encode as four bytes per character, so a shingle can be sliced by offset without scanning the line."""
    return encode(line, "UTF-32")


def _last_shingle_start(encoded_line: Column, shingle_chars: int) -> Column:
    return greatest(length(encoded_line) - 4 * shingle_chars + 1, lit(1))


def _hash_shingle(encoded_line: Column, start: Column, shingle_chars: int) -> Column:
    return xxhash64(substring(encoded_line, start, 4 * shingle_chars))


def _shingle_hashes(line: str, shingle_chars: int) -> Column:
    def hash_shingles(encoded_line: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_start(encoded_line, shingle_chars), lit(4)
        )
        return transform(
            starts, lambda start: _hash_shingle(encoded_line, start, shingle_chars)
        )

    return let(_encode_fixed_width(line), hash_shingles)


def _compute_bin_minhashes(lines: DataFrame, shingle_chars: int) -> DataFrame:
    """Return one row per distinct line with its fingerprint, number of `copies`, and minimum hash per bin.

    Each exploded row carries several shingles to amortize the group lookup; the final row is padded with the line's
    last shingle. An entry packs the bin index above the hash value, so XOR with a bin makes its entries the smallest.
    """
    encoded_line = col("characters")
    slots = range(SHINGLES_PER_ROW)
    encoded = lines.select(
        *FINGERPRINT_COLUMNS, _encode_fixed_width("line").alias("characters")
    )
    shingle_rows = encoded.withColumn(
        "last", _last_shingle_start(encoded_line, shingle_chars)
    )
    shingle_rows = shingle_rows.withColumn(
        "start", explode(sequence(lit(1), "last", lit(4 * SHINGLES_PER_ROW)))
    )
    starts = [least(col("start") + 4 * slot, "last") for slot in slots]
    hashed = shingle_rows.withColumns(
        {
            f"hash{slot}": _hash_shingle(encoded_line, starts[slot], shingle_chars)
            for slot in slots
        }
    )
    binned = hashed.selectExpr(
        *FINGERPRINT_COLUMNS,
        "start",
        *(
            f"(coalesce((hash{n} & 16777215) % {BINS}, 0) << 32) | (hash{n} >>> 32) as entry{n}"
            for n in slots
        ),
    )
    binned = binned.withColumn(
        "bins", expr(" | ".join(f"(1L << int(entry{slot} >>> 32))" for slot in slots))
    )

    def min_hash_for_bin(bin_id: int) -> Column:
        entries = ", ".join(f"entry{slot} ^ {bin_id << 32}L" for slot in slots)
        return expr(
            f"min(least({entries})) filter (where bins & {1 << bin_id}L != 0) as min{bin_id}"
        )

    copy_count = expr("count(*) filter (where start = 1) as copies")
    return binned.groupBy(*FINGERPRINT_COLUMNS).agg(
        copy_count, *map(min_hash_for_bin, range(BINS))
    )


def _assign_lsh_buckets(lines: DataFrame, shingle_chars: int) -> DataFrame:
    """Return one row per distinct line with its fingerprint, `line_id`, `copies`, and `BUCKET_COLUMNS` (one per band).

    Uses one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once into a single bin, and each
    bin keeps its minimum. Empty bins are densified from other bins in a fixed random order (Shrivastava, 2017).
    """

    def densify(bin_id: int) -> str:
        fallback_bins = random.Random(bin_id).sample(
            range(BINS), DENSIFICATION_ATTEMPTS
        )
        return f"coalesce({', '.join(f'min{source}' for source in (bin_id, *fallback_bins))}, least)"

    bands = [
        range(first_bin, first_bin + ROWS_PER_BAND)
        for first_bin in range(0, BINS, ROWS_PER_BAND)
    ]
    band_hashes = [
        expr(f"xxhash64({band[0]}, {', '.join(map(densify, band))})") for band in bands
    ]
    buckets = [bucket.alias(name) for bucket, name in zip(band_hashes, BUCKET_COLUMNS)]
    return (
        _compute_bin_minhashes(lines, shingle_chars)
        .withColumn("least", least(*(f"min{bin_id}" for bin_id in range(BINS))))
        .select("*", *buckets[: BANDS // 2])
        # Computing all bands in one projection would generate a method too large for the JVM to compile.
        .withColumn("copies", optimizer_barrier(col("copies")))
        .select("*", *buckets[BANDS // 2 :])
        .select(
            *FINGERPRINT_COLUMNS,
            monotonically_increasing_id().alias("line_id"),
            "copies",
            *BUCKET_COLUMNS,
        )
    )


def _find_shared_buckets(distinct_lines: DataFrame) -> DataFrame:
    """Return the `bucket`, its `size`, and each member's fingerprint and `line_id`, for buckets with multiple lines."""
    members = distinct_lines.select(
        *FINGERPRINT_COLUMNS,
        "line_id",
        "copies",
        explode(array(*BUCKET_COLUMNS)).alias("bucket"),
    )
    n_lines = distinct_lines.count()
    sample = members.where(
        col(FINGERPRINT_COLUMNS[0]) % (n_lines // PILOT_LINES + 1) == 0
    )
    hot_buckets = sample.groupBy("bucket").count().where("count > 1").select("bucket")
    shared_buckets = staged(
        find_duplicate_hashes(members.select("bucket"), n_lines * BANDS, hot_buckets)
    )
    return bloom_prefilter(members, shared_buckets, "bucket").join(
        shared_buckets, "bucket"
    )


def _explode_distinct_shingles(texts: DataFrame, shingle_chars: int) -> DataFrame:
    shingle_sets = texts.select(
        "line_id",
        array_distinct(_shingle_hashes("line", shingle_chars)).alias("shingles"),
    )
    with_sizes = shingle_sets.select(
        "line_id", size("shingles").alias("n_shingles"), "shingles"
    )
    return with_sizes.select(
        "line_id", "n_shingles", explode_outer("shingles").alias("hash")
    )


def _build_bitmaps(texts: DataFrame, shingle_chars: int) -> DataFrame:
    """Return each line's `n_shingles` and a `bitmap` in which every distinct shingle toggles one bit.

    A long line's shingles are hash-partitioned across a power-of-two number of `finer` bitmaps; `bitmap` is their XOR.
    """
    n_parts = f"if(n_shingles <= {SHINGLES_PER_BITMAP}, 1, 1 << ceil(log2(n_shingles / {SHINGLES_PER_BITMAP})))"
    hashes = _explode_distinct_shingles(texts, shingle_chars).withColumn(
        "part", expr(f"(hash >>> 8) & ({n_parts} - 1)")
    )
    word_exprs = (
        f"coalesce(bit_xor(1L << (hash >>> 58)) filter (where hash & {BITMAP_WORDS - 1} = {word}), 0)"
        for word in range(BITMAP_WORDS)
    )
    part_bitmaps = hashes.groupBy("line_id", "n_shingles", "part").agg(
        array(*map(expr, word_exprs)).alias("words")
    )
    line_bitmaps = part_bitmaps.groupBy("line_id", "n_shingles").agg(
        expr("sort_array(collect_list((part, words))).words as finer")
    )
    xor_expr = "aggregate(slice(finer, 2, size(finer)), finer[0], (sum, words) -> zip_with(sum, words, (a, b) -> a ^ b))"
    return line_bitmaps.selectExpr(
        "line_id",
        "n_shingles",
        f"{xor_expr} as bitmap",
        "if(size(finer) > 1, finer, null) as finer",
    )


def _collect_line_buckets(members: DataFrame) -> DataFrame:
    """Return each line's `buckets` and a `standing` score for how representative the line is of its cluster.

    A representative line matches the majority in every band and often has exact duplicates.
    """
    return members.groupBy("line_id").agg(
        expr("collect_list(struct(size, bucket)) as buckets"),
        expr("struct(sum(size) as neighbours, max(copies) as copies) as standing"),
    )


def _explode_bucket_members(profiles: DataFrame) -> DataFrame:
    """Return one row per (line, bucket), with the line's `earlier` buckets: those that precede it by descending size."""
    earlier_buckets = F.filter(
        "buckets", lambda other: other > struct("size", "bucket")
    )["bucket"]
    members = profiles.select("*", inline("buckets"))
    return members.withColumns(
        {"earlier": earlier_buckets, "is_crowded": col("size") > LARGE_BUCKET_THRESHOLD}
    ).drop("buckets")


def _is_first_shared_bucket() -> Column:
    return ~arrays_overlap("a.earlier", "b.earlier")


def _initial_candidate_pairs(profiles: DataFrame, min_percent: int) -> DataFrame:
    """Return all candidate pairs that share only small buckets, plus a few candidates per line of a large bucket.

    Each line of a large bucket is compared with the bucket's hub, its most representative line. An outlier rarely
    matches a random member but still matches a fixed fraction of the bucket, so without the hub its edge count would
    grow with bucket size. A line that is far from all its hubs falls back to about one random candidate per bucket.
    """
    members = _explode_bucket_members(profiles)
    salt = "if(is_crowded, pmod(xxhash64(bucket, line_id), size), 0)"
    salted = members.withColumn("tile", expr(f"xxhash64(bucket, {salt})"))
    is_sampled = expr("a.is_crowded and b.is_crowded and a.line_id != b.line_id")
    tile_pairs = _join_with_bitmap_filter(
        salted,
        salted,
        is_sampled | (expr("a.line_id < b.line_id") & _is_first_shared_bucket()),
        min_percent,
    )
    large_buckets = members.where("is_crowded").drop("earlier")
    large_buckets = large_buckets.selectExpr(
        "*", "1L as rows", f"ceil(size / {LINES_PER_BLOCK}) as columns"
    )
    hub_expr = "max_by(struct(*), (standing, -n_shingles, line_id)) as hub"
    hubs = large_buckets.groupBy("bucket").agg(expr(hub_expr)).select("hub.*")
    hub_pairs = _join_with_bitmap_filter(
        *_replicate_to_tiles(hubs, large_buckets),
        expr("a.line_id != b.line_id"),
        min_percent,
    )
    endpoints = struct("a.line_id").alias("a"), struct("b.line_id").alias("b")
    pairs = union_all(
        tile_pairs.select(*endpoints, "a.is_crowded"),
        hub_pairs.select(*endpoints, lit(True).alias("is_spoke")),
    )
    pairs = pairs.withColumn(
        "spokes", count("is_spoke").over(Window.partitionBy("b.line_id"))
    )
    return _ordered_pair_ids(pairs.where("is_spoke or spokes = 0 or not is_crowded"))


def _find_mixed_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple `party` groups. Lines in the same group need no comparison.

    `is_outside` marks lines outside the bucket's largest group. `rows` and `columns` give the size of its tile grid.
    """
    group_sizes = (
        members.groupBy("bucket", "size", "party").count().where("count < size")
    )
    largest_groups = group_sizes.groupBy("bucket").agg(
        F.max(struct("count", "party")).alias("main")
    )
    mixed_members = join_lookup(members, largest_groups, ["bucket"]).selectExpr(
        "* except (main, size, party)",
        "party != main.party as is_outside",
        f"ceil((size - main.count) / {LINES_PER_BLOCK}) as rows",
        f"ceil(size / {LINES_PER_BLOCK}) as columns",
    )
    return staged(mixed_members)


def _replicate_to_tiles(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Hash each bucket into `rows` left and `columns` right blocks, replicated so every block pair shares a `tile`."""

    def assign_tiles(
        lines: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        blocked = lines.withColumn(
            hash_axis, pmod(xxhash64("line_id"), f"{hash_axis}s")
        )
        replicated = blocked.withColumn(
            replicate_axis, explode(sequence(lit(0), col(f"{replicate_axis}s") - 1))
        )
        return replicated.withColumn("tile", xxhash64("bucket", "row", "column"))

    return assign_tiles(left, "row", "column"), assign_tiles(right, "column", "row")


def _remaining_candidate_pairs(mixed_members: DataFrame, min_percent: int) -> DataFrame:
    """Return the large-bucket pairs that could still merge two components, each from its first shared bucket.

    At least one line of such a pair is outside the bucket's largest group, so blocks of those lines are joined with
    blocks of all the bucket's lines, one tile per block pair. Buckets that are already a single component, or that
    contain only isolated lines, need no comparisons.
    """
    is_unresolved = expr(
        "a.component != b.component and (a.line_id < b.line_id or not b.is_outside)"
    )
    return _candidate_pairs(
        *_replicate_to_tiles(mixed_members.where("is_outside"), mixed_members),
        is_unresolved & _is_first_shared_bucket(),
        min_percent,
    )


def _candidate_pairs(
    left: DataFrame, right: DataFrame, condition: Column, min_percent: int
) -> DataFrame:
    return _ordered_pair_ids(
        _join_with_bitmap_filter(left, right, condition, min_percent)
    )


def _ordered_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(a.line_id, b.line_id) as first",
        "greatest(a.line_id, b.line_id) as second",
    )


def _join_with_bitmap_filter(
    left: DataFrame, right: DataFrame, condition: Column, min_percent: int
) -> DataFrame:
    """Join lines `a` and `b` on `tile`, materializing only the pairs that pass `condition` and the bitmap filter.

    The Hamming distance of two bitmaps is at most the size of the sets' symmetric difference, so the filter has no
    false negatives (Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise
    Operations", 2020).
    """

    def is_within_bound(distance: str) -> Column:
        total_size = "(bigint(a.n_shingles) + b.n_shingles)"
        return expr(
            f"bigint({distance}) * {100 + min_percent} <= {total_size} * {100 - min_percent}"
        )

    def fold_word(side: str) -> str:
        return f"{side}.finer[part][word] ^ coalesce(get({side}.finer, part + {n_parts})[word], 0)"

    # If one line has twice as many `finer` bitmaps as the other, its second half is XORed into its first.
    n_parts = "least(size(a.finer), size(b.finer))"
    word_distances = f"transform(sequence(0, {BITMAP_WORDS - 1}), word -> bit_count({fold_word('a')} ^ {fold_word('b')}))"
    fine_distance = f"aggregate(flatten(transform(sequence(0, {n_parts} - 1), part -> {word_distances})), 0, (sum, bits) -> sum + bits)"
    is_comparable = "size(a.finer) between 2 and 2 * size(b.finer) and size(b.finer) between 2 and 2 * size(a.finer)"
    coarse_distance = " + ".join(
        f"bit_count(a.bits{word} ^ b.bits{word})" for word in range(BITMAP_WORDS)
    )
    word_columns = [
        f"coalesce(bitmap[{word}], 0) as bits{word}" for word in range(BITMAP_WORDS)
    ]
    left, right = (
        repartition_by_keys(side.selectExpr("*", *word_columns), "tile")
        for side in (left, right)
    )
    # The lambdas exclude the join from whole-stage codegen, whose method would be too large for the JVM to compile.
    is_candidate = (
        is_within_bound(coarse_distance)
        & condition
        & is_within_bound(f"if({is_comparable}, {fine_distance}, 0)")
    )
    return left.alias("a").join(right.alias("b"), "tile").where(is_candidate)


def _verified(
    pairs: DataFrame, texts: DataFrame, shingle_chars: int, min_percent: int
) -> DataFrame:
    for side in ("first", "second"):
        pairs = join_lookup(pairs, texts.toDF(side, f"{side}_line"), [side])
    # Separate columns let generated code compare the sets. Inside `let`, every hash would be boxed.
    with_sets = pairs.withColumns(
        {
            f"{side}_set": _shingle_hashes(f"{side}_line", shingle_chars)
            for side in ("first", "second")
        }
    )
    left = col("first_set")
    right = col("second_set")
    overlap = col("common")
    with_overlap = with_sets.withColumn(
        "common", size(array_intersect(left, right)).cast("long")
    )
    # The first size is an upper bound (repeated shingles inflate it), so most matches skip computing the exact union.
    union_sizes = size(left) + size(right) - overlap, size(
        array_union(left, right)
    ).cast("long")
    is_similar = (100 * overlap >= min_percent * union_sizes[0]) | (
        100 * overlap >= min_percent * union_sizes[1]
    )
    return (
        with_overlap.withColumn("is_similar", optimizer_barrier(is_similar))
        .where("is_similar")
        .select("first", "second")
    )


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the lines listed in `removals`, whose rows are (document key, line numbers)."""
    key_column = unique_column_name(docs)
    keyed_docs = docs.withColumn(key_column, _document_key())
    removals_column = unique_column_name(keyed_docs)
    removed_indices = col(removals_column)

    def build_result(lines: Column) -> Column:
        retained_lines = transform(
            array_except(sequence(lit(0), size(lines) - 1), removed_indices),
            lambda i: lines[i],
        )
        return struct(
            when(removed_indices.isNull(), col("text"))
            .otherwise(array_join(retained_lines, "\n"))
            .alias("text"),
            size(F.filter(lines, _has_word)).cast("long").alias("n_lines"),
            coalesce(array_size(removed_indices), lit(0))
            .cast("long")
            .alias("n_lines_removed"),
        )

    joined = keyed_docs.join(
        removals.toDF(key_column, removals_column).hint("shuffle_hash"),
        key_column,
        "left",
    ).drop(key_column)
    return expand_struct(
        joined, let(split(coalesce("text", lit("")), "\n"), build_result)
    ).drop(removals_column)
