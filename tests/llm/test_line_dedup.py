import random
import re

from pyspark.sql.functions import expr, lit

from linewatch.llm import jobs, line_dedup
from linewatch.llm.line_dedup import dedup_lines
from linewatch.llm.steps import staged
from linewatch.llm.union_find import union_find
from tests.compare import sort_rows, collect_sorted_rows
from tests.conftest import WITH_CODE_GENERATION
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    brute_force_components,
    make_near_duplicates,
    family,
    is_similar,
    get_executed_plan,
    random_prose,
    make_templated_texts,
    with_conflicting_columns,
)

JIT_METHOD_SIZE_LIMIT = 8_000


def test_union_find_handles_chain_star_and_cycle_graphs(table):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(200, 260)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
    ]
    components_df = union_find(
        table("a bigint, b bigint", [*edges, (500, 500), (501, None)])
    )
    nodes_by_root = {-3: [-2, -1], 0: range(1, 100), 200: [*range(201, 260), 999]}
    assert collect_sorted_rows(components_df) == [
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    ]


def test_union_find_shrinks_large_component_between_passes(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        "linewatch.llm.union_find.staged",
        lambda df: staged_dfs.append(staged(df)) or staged_dfs[-1],
    )
    edges_df = spark.range(1, 2_000, numPartitions=2).selectExpr(
        "id", "explode(sequence(1, 5)) as draw"
    )
    components_df = union_find(
        edges_df.selectExpr("xxhash64(id)", "xxhash64(pmod(xxhash64(id, draw), id))")
    )
    assert collect_sorted_rows(components_df.groupBy("root").count(), "count") == [
        (1_999,)
    ]
    assert min(df.count() for df in staged_dfs) < 200


def test_large_buckets_match_brute_force_components(table, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 16)
    lines = (
        family(0, 30, 150)
        + family(1, 60, 20) * 2
        + [random_prose(seed, 20) for seed in range(2, 22)]
    )
    random.Random(0).shuffle(lines)
    docs = [range(start, start + 3) for start in range(0, len(lines), 3)]
    shingle_sets = dict(enumerate(map(character_set, lines)))
    component_ids = brute_force_components(shingle_sets, is_similar)

    result_df = dedup_lines(
        table(
            DOCUMENT_SCHEMA, enumerate("\n".join(lines[n] for n in doc) for doc in docs)
        ).coalesce(2)
    )

    expected_texts = [
        "\n".join(lines[n] for n in doc if component_ids[n] == n) for doc in docs
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        enumerate(expected_texts)
    )
    assert 30 < len(set(component_ids.values())) < 150


def character_set(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(len(line) - 7)}


def test_long_templated_lines_are_deduplicated_with_few_verified_pairs(
    table, monkeypatch
):
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 4)
    original_verify = line_dedup._verified
    candidate_dfs = []
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda pairs_df, *args: candidate_dfs.append(pairs_df)
        or original_verify(pairs_df, *args),
    )
    # These lines have around 4,096 shingles, so some get four bitmaps and others eight.
    lines = make_templated_texts(0, 630, 80)
    component_ids = brute_force_components(
        dict(enumerate(map(character_set, lines))), is_similar
    )
    result_df = dedup_lines(table(DOCUMENT_SCHEMA, enumerate(lines)).coalesce(2))
    assert (
        collect_sorted_rows(result_df.where("text = ''"), "doc_id")
        == [(n,) for n in component_ids if component_ids[n] != n]
        != []
    )
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < len(lines)


def test_job_has_high_recall_at_similarity_threshold(spark, table, tmp_path):
    lines = [random_prose(seed, 40)[:107] for seed in range(500)]
    pairs = [
        (line, line[:87])
        for line in lines
        if is_similar(character_set(line), character_set(line[:87]))
    ]
    table(DOCUMENT_SCHEMA, enumerate(map("\n".join, pairs))).coalesce(2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        jobs.fuzzy_line_dedup(spark, str(tmp_path)).where("n_lines_removed = 1").count()
        >= 0.98 * len(pairs)
        > 400
    )


def test_handles_edge_cases_and_similarity_threshold_boundary(table):
    # These lines and their prefixes below have 100, 80 and 79 shingles, made of four-byte characters.
    first, second = (
        "".join(map(chr, range(start, start + 107))) for start in (0x1F300, 0x1F400)
    )
    long_line = random_prose(0, 5_000)
    cases = [
        (None, "tie\nown", "own", 1),
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "tie\n\n \ntie\nties", "tie\n\n \nties", 1),
        (3, "tie\n\n \ntie\nties", "tie\n\n \nties", 1),
        (4, f"{first}\n{second}\n{long_line}", f"{first}\n{second}\n{long_line}", 0),
        (5, f"{first[:87]}\n{second[:86]}\n", f"{second[:86]}\n", 1),
        (6, f"{long_line} more", "", 1),
    ]
    docs_df = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, [case[:2] for case in cases]),
        "document",
        "line",
        "n_lines_removed",
    )
    actual = collect_sorted_rows(
        dedup_lines(docs_df.coalesce(2)),
        "doc_id",
        "text",
        "n_lines_removed",
        "document",
        "`odd.name`",
    )
    assert actual == sort_rows(
        (doc_id, expected_text, n_removed, "own", "own")
        for doc_id, _, expected_text, n_removed in cases
    )


def test_empty_input_returns_no_rows(table):
    assert dedup_lines(table(DOCUMENT_SCHEMA, [])).collect() == []


def test_bin_minhashes_match_reference_across_line_lengths(table):
    texts = [random_prose(length, 100)[:length] for length in (*range(1, 30), 300)]
    lines_df = line_dedup._explode_lines(
        table(DOCUMENT_SCHEMA, enumerate(texts * 2)).coalesce(2)
    )
    bins = range(line_dedup.BINS)

    def compute_minhash(hashes: list[int], bin_id: int) -> int | None:
        return min(
            (h % 2**64 >> 32 for h in hashes if h % 2**24 % len(bins) == bin_id),
            default=None,
        )

    shingle_rows = (
        lines_df.select("print1", line_dedup._shingle_hashes("line", 8))
        .distinct()
        .collect()
    )
    expected = sort_rows(
        (fingerprint, 2, *(compute_minhash(hashes, bin_id) for bin_id in bins))
        for fingerprint, hashes in shingle_rows
    )
    assert (
        collect_sorted_rows(
            line_dedup._compute_bin_minhashes(lines_df, 8),
            "print1",
            "copies",
            *(f"min{bin_id}" for bin_id in bins),
        )
        == expected
    )


def test_bitmap_comparison_codegen_stays_within_jit_method_size_limit(
    table, settings, capsys
):
    lines = [random_prose(0, 40), f"{random_prose(0, 40)} more", random_prose(1, 40)]
    bitmaps_df = line_dedup._build_bitmaps(
        table("line_id bigint, line string", enumerate(lines)), 8
    )
    tile_df = staged(bitmaps_df.withColumn("tile", lit(0)))
    settings(WITH_CODE_GENERATION | {"spark.sql.adaptive.enabled": "false"})
    pairs_df = line_dedup._candidate_pairs(
        tile_df, tile_df, expr("a.line_id < b.line_id"), 80
    )
    pairs_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= JIT_METHOD_SIZE_LIMIT
    )
    assert collect_sorted_rows(pairs_df) == [(0, 1)]


def test_bitmap_filter_is_evaluated_in_join_condition(table):
    lines_df = table(
        "line_id bigint, line string", enumerate(make_near_duplicates(0, 60, 20))
    )
    tile_df = staged(line_dedup._build_bitmaps(lines_df, 8).withColumn("tile", lit(0)))
    plan = get_executed_plan(
        line_dedup._candidate_pairs(tile_df, tile_df, expr("a.line_id < b.line_id"), 80)
    )
    assert not re.search("Generate|Filter", plan[: plan.index("Join")])


def test_large_near_duplicate_cluster_is_deduplicated_with_few_verified_pairs_per_line(
    table, monkeypatch
):
    original_verify = line_dedup._verified
    candidate_dfs = []
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda pairs_df, *args: candidate_dfs.append(pairs_df)
        or original_verify(pairs_df, *args),
    )
    lines = make_near_duplicates(0, 60, 1_500) + make_near_duplicates(1, 60, 20)
    component_ids = brute_force_components(
        dict(enumerate(map(character_set, lines))), is_similar
    )
    result_df = dedup_lines(table(DOCUMENT_SCHEMA, enumerate(lines)).coalesce(2))
    assert collect_sorted_rows(result_df.where("text != ''"), "doc_id") == [
        (n,) for n in component_ids if component_ids[n] == n
    ]
    assert len(set(component_ids.values())) > 1
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 3 * len(lines)
