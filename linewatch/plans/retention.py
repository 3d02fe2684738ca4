"""Job that applies the retention policy to captures and their output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linewatch.functions.times import day_of
from linewatch.network import CAPTURE_KEYS
from linewatch.operators.keyed import join_lookup, union_all
from linewatch.operators.retention import (
    capture_sizes,
    classify_capture_retention,
    with_kind,
)
from linewatch.scratch import resolve_output_folder
from linewatch.session import run_concurrently
from linewatch.sources.database import Database, Parts, Table, distinct_days
from linewatch.sources.telemetry import SCHEMAS, Telemetry

DEFAULT_CUTOFF = "2025-03-10 00:00:00"
VERDICTS = Table(
    "capture_verdicts", f"{SCHEMAS['captures']}, verdict string, output_rows bigint"
)
# Tables that the session and VLAN jobs read in addition to the captures.
AUXILIARY_TABLES = ("stored_sessions", "vlan_allow_list")


def capture_retention(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Publish the unexpired captures and their output, and return the retention verdict for every capture.

    Captures polled or ingested at or after `cutoff` (UTC) are `recent`. Each router's last successful output before
    the cutoff is retained as its `baseline`, even if it is empty. All other captures are `expired`.

    The source is not modified, and `target` can be used as the source folder for other jobs. Each capture is committed
    atomically with all its output. Later runs rewrite only the day partitions whose retained captures have changed.
    """
    tables = Telemetry(spark, source)
    database = Database(spark, resolve_output_folder(spark, target))
    source_dfs = {
        "captures": tables.captures,
        "capture_lines": tables.lines,
        "varbinds": with_kind(tables.varbinds),
    }
    with database.change() as transaction:
        transaction.replace(
            VERDICTS,
            classify_capture_retention(
                capture_sizes(*source_dfs.values()), lit(cutoff).cast("timestamp_ntz")
            ),
        )
        retained = _retained_captures(transaction.written(VERDICTS))
        days = _changed_days(database, retained)
        retained, write_tasks = (
            retained if days is None else retained.where(col("day").isin(days))
        ), []
        for name, df in source_dfs.items():
            table = Table(name, f"{SCHEMAS[name]}, day date", divided_by=("day",))
            retained_rows = join_lookup(
                df, retained.select(*CAPTURE_KEYS, "day"), CAPTURE_KEYS
            )
            write_tasks.append(partial(transaction.replace, table, retained_rows, days))
        for name in AUXILIARY_TABLES:
            if tables.has(name) and not database.files.exists(
                f"{database.location}/{name}.parquet"
            ):
                write_tasks.append(
                    partial(
                        transaction.replace,
                        Table(name, SCHEMAS[name]),
                        tables.read(name),
                    )
                )
        run_concurrently(spark, *write_tasks)
    return database.read(VERDICTS).select(*CAPTURE_KEYS, "verdict", "output_rows")


def _retained_captures(verdicts: DataFrame) -> DataFrame:
    return (
        verdicts.where("verdict != 'expired'")
        .drop("verdict")
        .withColumn("day", day_of("poll_ts"))
    )


def _changed_days(database: Database, retained: DataFrame) -> Parts:
    """Return the day partitions where a retained capture was added or removed, or its outcome or output was updated."""
    if VERDICTS.name not in database.tables:
        return None
    combined = union_all(_retained_captures(database.read(VERDICTS)), retained)
    return distinct_days(combined.groupBy(*combined.columns).count().where("count = 1"))
