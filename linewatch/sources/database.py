"""Versioned Parquet tables with atomic multi-table commits.

Parquet files are immutable, and overwriting a table in place loses data if the job fails midway.
Each change therefore writes new folders, then commits a small JSON manifest listing every table's folders.
Readers use the latest manifest, so they see either all of a change or none of it, and never read
uncommitted folders. A database supports only one writer at a time.

    <location>/_versions/00000007.json
    <location>/<table>/change=00000007-<random>/[day=2025-03-08/ or bucket=huawei-3/]part-*.parquet
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linewatch.session import run_concurrently
from linewatch.sources.files import FileSystemClient

APPENDS_BEFORE_MERGE = 32
MERGED_SUFFIX = "-merged"
# Partition values (days or buckets) to select, or None for the whole table.
type Parts = Collection[date | str] | None


@dataclass(frozen=True)
class Table:
    """A table's name, schema and optional partitioning by day or bucket, used for partial reads and overwrites.

    `divided_by` lists the partition columns, starting with `day`. Alternatively, `bucket` is a SQL expression with
    bounded cardinality. An existing table keeps the bucket expression it was created with.
    """

    name: str
    schema: str
    divided_by: tuple[str, ...] = ()
    bucket: str | None = None


class Database:
    """A snapshot of the tables at `location`, at the latest version as of opening or this instance's last commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.files = FileSystemClient(spark, self.location)
        self.markers = f"{self.location}/_versions"
        latest = max(self.files.names(self.markers), default="")
        self._follow(
            json.loads(self.files.read_text(f"{self.markers}/{latest}"))
            if latest.endswith(".json")
            else {}
        )

    def read(self, table: Table | str, partitions: Parts = None) -> DataFrame:
        """Read the given `partitions` of a table, specified as a `Table` or by name."""
        table = self.tables[table] if isinstance(table, str) else table
        return self.scan(
            table, _filter_by_partitions(self.folders[table.name], partitions)
        )

    def buckets_of(self, table: Table, df: DataFrame) -> Parts:
        """Return the buckets that `df` maps to, or None (the whole table) if the table is empty or not bucketed."""
        if not (
            self.folders.get(table.name)
            and (bucket_expr := self.tables[table.name].bucket)
        ):
            return None
        return [
            name
            for (name,) in df.selectExpr(f"string({bucket_expr})").distinct().collect()
        ]

    def days(self, table: Table, since: date) -> list[date]:
        """Return the table's day partitions on or after `since`."""
        stored_days = {
            date.fromisoformat(_partition_value(folder))
            for folder in self.folders[table.name]
        }
        return sorted(day for day in stored_days if day >= since)

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table."""
        if not folders:
            return empty_table(self.spark, table.schema)
        base_path = f"{self.location}/{table.name}"
        reader = self.spark.read.schema(table.schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        ).selectExpr(*_column_types(table.schema))

    @contextmanager
    def change(
        self, batch_id: int | None = None, stream_id: str | None = None
    ) -> Iterator["Change"]:
        """Commit all writes in the block as one version, unless the block raises.

        Streams pass their stream and batch IDs so that retried batches can be detected with `last_batch`.
        """
        change = Change(self)
        yield change
        manifest = {
            "version": change.version,
            "last_batch": self.last_batch if batch_id is None else batch_id,
            "stream_id": stream_id or self.stream_id,
            "added": change.added,
            "tables": {
                name: vars(table) | {"folders": change.folders[name]}
                for name, table in change.tables.items()
            },
        }
        self.files.create_text(
            f"{self.markers}/{change.version:08d}.json", json.dumps(manifest)
        )
        self._follow(manifest)

    def unused_paths(self) -> list[str]:
        """Return the files and folders of earlier or aborted changes that this version doesn't reference."""
        unused = [
            f"{self.markers}/{name}"
            for name in self.files.names(self.markers)
            if name < f"{self.version:08d}"
        ]
        for name, folders in self.folders.items():
            base_path = f"{self.location}/{name}"
            candidates = {
                f
                for f in self.files.names(base_path)
                if "change=" < f < f"change={self.version + 1:08d}"
            }
            unused += [
                f"{base_path}/{folder}"
                for folder in sorted(
                    candidates - {folder.split("/")[0] for folder in folders}
                )
            ]
        return unused

    def _follow(self, manifest: dict) -> None:
        entries = manifest.get("tables", {})
        self.version: int = manifest.get("version", 0)
        self.last_batch: int = manifest.get("last_batch", -1)
        self.stream_id: str | None = manifest.get("stream_id")
        self.tables = {
            n: Table(n, e["schema"], tuple(e["divided_by"]), e.get("bucket"))
            for n, e in entries.items()
        }
        self.folders: dict[str, list[str]] = {
            name: entry["folders"] for name, entry in entries.items()
        }


class Change:
    """A transaction whose writes are committed as one version."""

    def __init__(self, database: Database):
        self._database = database
        self.added: dict[str, list[str]] = {}
        self.version = database.version + 1
        self.tables = dict(database.tables)
        self.folders = dict(database.folders)

    def create(self, table: Table) -> None:
        self.tables[table.name] = replace(
            table, bucket=self.tables.get(table.name, table).bucket
        )
        self.folders.setdefault(table.name, [])

    def replace(self, table: Table, df: DataFrame, partitions: Parts = None) -> None:
        """Overwrite the given `partitions` with `df`. Those with no rows in `df` become empty."""
        self.added[table.name] = self._write(
            table,
            df,
            replacing=_filter_by_partitions(
                self.folders.get(table.name, []), partitions
            ),
        )

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self._database.spark,
            *(partial(self.replace, *item) for item in dfs_by_table.items()),
        )

    def append(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows, compacting a table's or partition's appends into one folder once enough have accumulated.

        With `rebalance=False`, each task writes its own rows as one file per table partition.
        """
        self.added[table.name] = self._write(
            table, df, replacing=[], rebalance=rebalance
        )
        unmerged = [
            folder for folder in self.folders[table.name] if MERGED_SUFFIX not in folder
        ]
        folder_counts = Counter(map(_partition_value, unmerged))
        if to_merge := [
            folder
            for folder in unmerged
            if folder_counts[_partition_value(folder)] >= APPENDS_BEFORE_MERGE
        ]:
            self.merge(table, to_merge)

    def merge(self, table: Table, folders: Sequence[str]) -> None:
        """Compact the given folders of a table into one, rebalancing to avoid small files."""
        self._write(
            table,
            self._database.scan(table, folders).hint("rebalance"),
            replacing=folders,
            suffix=MERGED_SUFFIX,
        )

    def written(self, table: Table) -> DataFrame:
        """Read back the rows from this change's latest append or overwrite of a table."""
        return self._database.scan(table, self.added[table.name])

    def days(self, table: Table) -> list[date]:
        """Return the day partitions written by this change's latest append or overwrite of a table."""
        return sorted(
            date.fromisoformat(_partition_value(folder))
            for folder in self.added[table.name]
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        replacing: Sequence[str],
        suffix: str = "",
        rebalance: bool = True,
    ) -> list[str]:
        self.create(table)
        folder = f"change={self.version:08d}-{uuid.uuid4().hex[:12]}{suffix}"
        path = f"{self._database.location}/{table.name}/{folder}"
        df, partition_cols = (
            df.selectExpr(*_cast_expressions(table.schema)),
            table.divided_by,
        )
        if bucket_expr := self.tables[table.name].bucket:
            df, partition_cols = df.selectExpr("*", f"{bucket_expr} as bucket"), [
                "bucket"
            ]
        if partition_cols:
            # Rebalancing splits a skewed partition across tasks, whereas repartitioning would send it to a single task.
            (
                df.hint("rebalance", *partition_cols) if rebalance else df
            ).write.partitionBy(*partition_cols).parquet(path)
            added = [
                f"{folder}/{name}"
                for name in self._database.files.names(path)
                if name.startswith(f"{partition_cols[0]}=")
            ]
        else:
            df.write.parquet(path)
            added = [folder]
        self.folders[table.name] = (
            sorted(set(self.folders[table.name]) - set(replacing)) + added
        )
        return added


def ensure_tables(
    spark: SparkSession,
    location: str,
    tables: Sequence[Table],
    initial_rows: Mapping[Table, DataFrame] | None = None,
) -> Database:
    """Open or create a database and create any missing tables, seeding them from `initial_rows` if provided."""
    database = Database(spark, location)
    missing = [table for table in tables if table.name not in database.tables]
    if missing:
        with database.change() as change:
            for table in missing:
                change.create(table)
            change.replace_all(
                {
                    table: df
                    for table, df in (initial_rows or {}).items()
                    if table in missing
                }
            )
    return database


def publish_table(df: DataFrame, location: str, table: Table) -> DataFrame:
    """Create or overwrite a table and read back the committed rows."""
    database = Database(df.sparkSession, location)
    with database.change() as change:
        change.replace(table, df)
    return database.read(table)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame whose plan lets the optimizer eliminate joins and unions with it."""
    return spark.range(1).selectExpr(*_cast_expressions(schema, "null")).limit(0)


def distinct_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct values of the `day` partition column."""
    return sorted(row.day for row in df.select("day").distinct().collect())


@cache
def _column_types(schema: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def _cast_expressions(schema: str, value: str | None = None) -> list[str]:
    """Build a SQL cast for each column in `schema`, applied to `value` if given or else to the column itself."""
    return [
        f"cast({value or name} as {data_type}) as {name}"
        for name, data_type in _column_types(schema).items()
    ]


def _partition_value(folder: str) -> str:
    """Extract the day or bucket from a folder path, or return '' for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


def _filter_by_partitions(folders: Sequence[str], partitions: Parts) -> list[str]:
    selected = set(
        map(_partition_value, folders) if partitions is None else map(str, partitions)
    )
    return [folder for folder in folders if _partition_value(folder) in selected]
