from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, make_date, raise_error

from linewatch.plans.maintenance import compact_tables, read_table
from linewatch.sources.database import Database, Table, ensure_tables, publish_table
from tests.compare import collect_sorted_rows

LEFT = Table("left_side", "n int")
RIGHT = Table("right_side", "n int")
DAILY_TABLE = Table("daily", "n int, day date", divided_by=("day",))
BUCKETED_TABLE = Table("by_tens", "n int", bucket="n div 10")


@pytest.fixture
def numbers(table):
    """Return a factory for DataFrames of integers `n`, whose tens digit sets `day` within March 2025."""
    day = make_date(lit(2025), lit(3), expr("int(n / 10)"))
    return lambda *values: table("n int", [(n,) for n in values]).withColumn("day", day)


def values(database: Database, table: Table, parts=None) -> list[int]:
    return [n for (n,) in collect_sorted_rows(database.read(table, parts), "n")]


def test_creates_only_missing_tables(spark, target, numbers):
    ensure_tables(spark, target, [LEFT], {LEFT: numbers(11)})
    database = ensure_tables(spark, target, [LEFT, RIGHT], {LEFT: numbers(12)})
    assert (values(database, LEFT), values(database, RIGHT)) == ([11], [])
    assert database.read(RIGHT).dtypes == [("n", "int")]


def test_failed_transaction_leaves_all_tables_unchanged(spark, target, numbers):
    database = ensure_tables(
        spark, target, [LEFT, RIGHT], {LEFT: numbers(11), RIGHT: numbers(11)}
    )
    with pytest.raises(Exception, match="broken input"), database.change() as txn:
        txn.replace(LEFT, numbers(12))
        txn.replace(RIGHT, numbers(12).where(raise_error("broken input").isNull()))
    reopened = Database(spark, target)
    assert (values(reopened, LEFT), values(reopened, RIGHT)) == ([11], [11])


def test_ignores_partially_written_commit_marker(spark, target, numbers):
    Path(target, "_versions").mkdir(parents=True)
    Path(target, "_versions", ".draft-1").write_text('{"vers')
    assert Database(spark, target).version == 0
    publish_table(numbers(11), target, LEFT)
    assert values(Database(spark, target), LEFT) == [11]


def test_reader_has_snapshot_isolation(spark, target, numbers):
    publish_table(numbers(11), target, LEFT)
    reader = Database(spark, target)
    publish_table(numbers(12), target, LEFT)
    assert (values(reader, LEFT), values(Database(spark, target), LEFT)) == ([11], [12])


def test_rejects_commit_from_stale_writer(spark, target, numbers):
    stale_writer = ensure_tables(spark, target, [LEFT])
    publish_table(numbers(11), target, LEFT)
    with pytest.raises(FileExistsError), stale_writer.change() as txn:
        txn.replace(LEFT, numbers(12))
    assert values(Database(spark, target), LEFT) == [11]


def test_overwrites_selected_partitions_even_without_new_rows(spark, target, numbers):
    database = ensure_tables(
        spark, target, [DAILY_TABLE], {DAILY_TABLE: numbers(11, 21, 31)}
    )
    with database.change() as txn:
        txn.replace(DAILY_TABLE, numbers(12), [date(2025, 3, 1), date(2025, 3, 2)])
        txn.append(DAILY_TABLE, numbers(32))
    assert values(database, DAILY_TABLE) == [12, 31, 32]
    assert values(database, DAILY_TABLE, [date(2025, 3, 3)]) == [31, 32]


def test_overwrites_only_affected_buckets_after_compaction(spark, target, numbers):
    ensure_tables(
        spark, target, [BUCKETED_TABLE], {BUCKETED_TABLE: numbers(11, 21, 31)}
    )
    compact_tables(spark, target)
    database = Database(spark, target)
    buckets = database.buckets_of(BUCKETED_TABLE, numbers(12, 22))
    assert values(database, BUCKETED_TABLE, buckets) == [11, 21]
    with database.change() as txn:
        txn.replace(BUCKETED_TABLE, numbers(12), buckets)
    assert values(database, BUCKETED_TABLE) == [12, 31]


@pytest.mark.parametrize("first_bucket", [None, "n % 2"])
def test_table_keeps_original_bucket_expression(spark, target, numbers, first_bucket):
    publish_table(
        numbers(11, 22, 31),
        target,
        Table(BUCKETED_TABLE.name, BUCKETED_TABLE.schema, bucket=first_bucket),
    )
    database = Database(spark, target)
    buckets = database.buckets_of(BUCKETED_TABLE, numbers(12))
    with database.change() as txn:
        txn.replace(
            BUCKETED_TABLE,
            database.read(BUCKETED_TABLE, buckets).union(numbers(12).select("n")),
            buckets,
        )
        txn.append(BUCKETED_TABLE, numbers(13))
    assert values(database, BUCKETED_TABLE) == [11, 12, 13, 22, 31]
    assert database.tables[BUCKETED_TABLE.name].bucket == first_bucket


def test_compacts_repeated_appends_to_same_partition(
    spark, target, numbers, monkeypatch
):
    monkeypatch.setattr("linewatch.sources.database.APPENDS_BEFORE_MERGE", 3)
    database = ensure_tables(
        spark, target, [DAILY_TABLE], {DAILY_TABLE: numbers(11, 21)}
    )
    for number in (22, 23, 24):
        with database.change() as txn:
            txn.append(DAILY_TABLE, numbers(number))
            assert collect_sorted_rows(txn.written(DAILY_TABLE), "n") == [(number,)]
    assert values(database, DAILY_TABLE) == [11, 21, 22, 23, 24]
    assert len(database.folders[DAILY_TABLE.name]) == 3


def test_compaction_preserves_rows_and_deletes_no_files(spark, target, numbers):
    database = ensure_tables(
        spark, target, [DAILY_TABLE, LEFT], {DAILY_TABLE: numbers(11)}
    )
    with database.change(batch_id=4) as txn:
        txn.append(DAILY_TABLE, numbers(11, 21))
    unused_paths_df = compact_tables(spark, target)
    assert collect_sorted_rows(read_table(spark, target, "daily"), "n") == [
        (11,),
        (11,),
        (21,),
    ]
    assert Database(spark, target).last_batch == 4
    paths = [Path(path) for (path,) in collect_sorted_rows(unused_paths_df)]
    assert [path.parent.name for path in paths if path.exists()] == [
        "_versions",
        "_versions",
        "daily",
        "daily",
    ]
