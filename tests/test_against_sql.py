"""Check every job that has a reference SQL query against that query, on sample, edge-case and empty tables.

The sample tables run with code generation enabled, as in production. Each job's final plan is checked for operators
that don't scale, as is every intermediate plan that it writes or checkpoints on the sample tables.
"""

import re

import pytest
from pyspark.sql import DataFrame

from linewatch.cli import jobs
from linewatch.plain_sql import plain_sql, statements
from tests.compare import assert_matches_sql
from tests.conftest import WITH_CODE_GENERATION

JOBS_WITH_REFERENCE_SQL = [name for name in jobs() if name in statements()]
UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    assert not re.search(
        UNSCALABLE_OPERATORS, df._jdf.queryExecution().sparkPlan().toString()
    )
    return df


@pytest.fixture(scope="module")
def comparisons(request, spark, pool):
    """Submit all selected test cases concurrently and yield their futures, keyed by (name, tables)."""
    codegen_spark = spark.newSession()
    for key, value in WITH_CODE_GENERATION.items():
        codegen_spark.conf.set(key, value)

    def compare(name: str, tables: str) -> int:
        result_df = jobs()[name](
            codegen_spark if tables == "sample_source" else spark, source_dirs[tables]
        )
        return assert_matches_sql(
            assert_scalable_plan(result_df), plain_sql(name), source_dirs[tables]
        )

    def with_plan_check(method):
        return lambda df: method(
            assert_scalable_plan(df) if df.sparkSession is codegen_spark else df
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    source_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }
    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
        )
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_check(dataframe_cls.checkpoint)
        )
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in cases
        }


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["sample_source", "odd_source", "empty_source"])
def test_job_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert row_count > 0 or tables == "empty_source"
