"""Jobs that inspect and compact the tables in a target folder."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linewatch.plans.session_store import read_online, read_state
from linewatch.sources.database import Database
from linewatch.streaming.traffic import read_summary

# Tables resolved at read time, because a target may store them as a log or only as part of its initial state.
RESOLVED_ON_READING = {
    "online": read_online,
    "offline": lambda database: read_state(database).offline,
    "traffic_summary": read_summary,
}


def read_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Read the current snapshot of a table in `target`."""
    database = Database(spark, target)
    return (
        database.read(table)
        if table in database.tables
        else RESOLVED_ON_READING[table](database)
    )


def compact_tables(spark: SparkSession, target: str) -> DataFrame:
    """Compact a target's tables into fewer files, and return the paths that are no longer referenced.

    Nothing is deleted. The returned paths are safe to remove once no reader has an older version open.
    """
    database = Database(spark, target)
    with database.change() as transaction:
        for name, table in database.tables.items():
            transaction.merge(table, database.folders[name])
    return spark.createDataFrame(
        pa.table({"unused_path": pa.array(database.unused_paths(), pa.string())})
    )
