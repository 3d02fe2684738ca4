import random
from collections import Counter

import pytest

from linewatch.llm import line_dedup, repeats
from linewatch.llm.repeats import find_duplicate_hashes
from linewatch.llm.steps import staged
from tests.compare import sort_rows, collect_sorted_rows


@pytest.mark.parametrize("frequent", [[], [7, 8, 9]])
def test_duplicate_counts_are_exact_regardless_of_frequent_hashes(
    table, monkeypatch, frequent
):
    monkeypatch.setattr(repeats, "HASHES_PER_SLICE", 10)
    values = [
        *random.Random(0).choices(range(-3_000, 0), k=3_000),
        *[7] * 500,
        8,
        *[-(2**63), 0, 2**63 - 1] * 2,
    ]
    hashes_df, frequent_df = (
        table("hash bigint", [(value,) for value in column])
        for column in (values, frequent)
    )
    expected = sort_rows(
        (value, count) for value, count in Counter(values).items() if count > 1
    )
    assert (
        collect_sorted_rows(find_duplicate_hashes(hashes_df, len(values), frequent_df))
        == expected
    )


def test_singleton_buckets_are_not_shuffled_as_individual_rows(
    spark, monkeypatch, settings
):
    captured_dfs = []
    monkeypatch.setattr(
        line_dedup, "staged", lambda df: captured_dfs.append(df) or staged(df)
    )
    monkeypatch.setattr(line_dedup, "PILOT_LINES", 100, raising=False)
    settings({"spark.sql.adaptive.enabled": "false"})
    bucket_exprs = [
        f"xxhash64(if(id < 2, 0, id), '{name}') as {name}"
        for name in line_dedup.BUCKET_COLUMNS
    ]
    line_exprs = (
        "xxhash64(id) as print1",
        "id as print2",
        "id as line_id",
        "1 as copies",
    )
    shared_buckets_df = line_dedup._find_shared_buckets(
        spark.range(5_000, numPartitions=2).selectExpr(*line_exprs, *bucket_exprs)
    )
    assert collect_sorted_rows(
        shared_buckets_df.groupBy("line_id", "size").count()
    ) == [(0, 2, 10), (1, 2, 10)]
    captured_dfs[0].collect()
    assert (
        count_shuffled_rows(captured_dfs[0]._jdf.queryExecution().executedPlan())
        < 5_000
    )


def count_shuffled_rows(plan) -> int:
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )
