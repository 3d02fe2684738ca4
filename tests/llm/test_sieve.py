import pytest

from linewatch.llm import sieve
from linewatch.llm.sieve import bloom_prefilter


@pytest.fixture
def hashed(spark):
    return spark.range(40_000, numPartitions=2).selectExpr("id", "xxhash64(id) as key")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(hashed):
    passed_ids = [
        row.id
        for row in bloom_prefilter(hashed, hashed.where("id < 10000"), "key").collect()
    ]
    assert sorted(passed_ids)[:10_000] == list(range(10_000))
    assert len(passed_ids) < 11_500


def test_saturated_bloom_filter_has_no_false_negatives(hashed, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_PAGES", 1)
    assert bloom_prefilter(hashed, hashed, "key").count() == 40_000


def test_empty_bloom_filter_rejects_all_rows(hashed):
    assert bloom_prefilter(hashed, hashed.limit(0), "key").isEmpty()
