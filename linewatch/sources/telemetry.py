"""Read the input tables in a source folder using explicit schemas.

A table is either a `<name>.parquet` file or folder, or a table published to the source folder by an ingest
job. Partition large tables into `day=` folders so incremental jobs scan only the days they need.
"""

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, xxhash64
from pyspark.sql.types import StructType

from linewatch.functions.times import day_of
from linewatch.sources.database import Database, distinct_days, empty_table
from linewatch.sources.files import file_stream, escape_glob_path

SCHEMAS = {
    "hosts": "hostid bigint, host string",
    "metric_items": "itemid bigint, hostid bigint, name string",
    "metric_history": "itemid bigint, clock bigint, value bigint",
    "captures": "device string, poll_ts timestamp_ntz, kind string, target string, ok boolean, landed_ts timestamp_ntz",
    "capture_lines": "device string, poll_ts timestamp_ntz, kind string, target string, line_no int, line string",
    "varbinds": (
        "device string, poll_ts timestamp_ntz, target string, line_no int, oid string, value_type string, value string"
    ),
    "stored_sessions": (
        "row_id bigint, vendor string, device string, status string, snmp_index int, login string, "
        "ip_address string, vlan string, connection_time bigint, uptime string, mtu string, created_at timestamp_ntz"
    ),
    "stored_traffic": (
        "host string, vendor string, subscriber string, download_bps bigint, upload_bps bigint, usage_3h bigint, "
        "usage_24h bigint, usage_7d bigint, usage_15d bigint, usage_30d bigint, latest_timestamp timestamp_ntz"
    ),
    "vlan_allow_list": "device string, vlan_index string",
    "bgp_peers": "device string, peer_ip string, asn bigint",
    "whois_lines": "lookup_key string, line_no int, line string",
    "alerts": "alert_id bigint, alert_ts timestamp_ntz, message string, title string, chat_id string",
    "gateway_replies": "alert_id bigint, attempt int, attempt_ts timestamp_ntz, status_code int, body string",
}
SCHEMAS |= {"bgp_captures": SCHEMAS["captures"], "bgp_varbinds": SCHEMAS["varbinds"]}
# Maps each command output table to its captures table.
OUTPUT_TABLES = {
    "capture_lines": "captures",
    "varbinds": "captures",
    "bgp_varbinds": "bgp_captures",
}


def is_in_files(file_ids: Collection[int]) -> Column:
    """Build a file-pruning predicate for `Telemetry.with_files`, as one SQL string because the list may be long."""
    return expr(
        f"file in ({', '.join(f'{file_id}L' for file_id in file_ids)})"
        if file_ids
        else "false"
    )


def _table_property(name: str) -> property:
    return property(lambda self: self.read(name), doc=f"The `{name}` table.")


class Telemetry:
    """The tables in a source folder, with poll tables filtered to `poll_days` if provided.

    Collectors may add files concurrently, so each table's files are listed only once, and `captures` is listed
    before the output tables. Otherwise, a capture read without its output would look like an empty poll.
    """

    hosts = _table_property("hosts")
    items = _table_property("metric_items")
    history = _table_property("metric_history")
    captures = _table_property("captures")
    lines = _table_property("capture_lines")
    varbinds = _table_property("varbinds")
    allow_list = _table_property("vlan_allow_list")
    peers = _table_property("bgp_peers")
    whois_lines = _table_property("whois_lines")
    alerts = _table_property("alerts")
    replies = _table_property("gateway_replies")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        poll_days: Collection[date] | None = None,
        skipped_files: Collection[int] = (),
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._poll_days = poll_days
        self._skipped_files = list(skipped_files)
        self._listed: dict[str, DataFrame] = {}

    def during(self, polls: DataFrame) -> "Telemetry":
        """Return the same source with a fresh file listing, filtered to the days in `polls`."""
        return Telemetry(
            self.spark,
            self.folder,
            distinct_days(polls.select(day_of("poll_ts").alias("day"))),
        )

    def read(self, name: str) -> DataFrame:
        source_df = self._list(name)
        days = self._days_of(name)
        df = (
            self.with_files(name).where(~is_in_files(self._skipped_files))
            if self._skipped_files
            else source_df
        )
        if days is not None and "day" not in source_df.columns:
            df = df.where(day_of("poll_ts").isin(list(days)))
        return df.drop("file", "day")

    def with_files(self, name: str) -> DataFrame:
        """Read all rows in a table's listed files, regardless of day, adding a `file` ID that changes with the file."""
        df = self._list(name)
        file_id = xxhash64(
            *(
                f"_metadata.file_{field}"
                for field in ("path", "size", "modification_time")
            )
        )
        return df.withColumn(
            "file", file_id if len(df._jdf.inputFiles()) else lit(0).cast("long")
        ).drop("day")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table, oldest files first. Use `arrived` to get the rows of each micro-batch.

        For a published table, this streams the version manifests, so uncommitted files are never read.
        """
        if name in self._published.tables:
            reader = file_stream(
                self.spark, "added map<string, array<string>>", files_per_batch
            )
            manifests = reader.json(escape_glob_path(self._published.markers))
            return manifests.select(explode(col("added")[name]).alias("folder"))
        return self.stream_files(name, files_per_batch)

    def stream_files(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's data files. Rows of a published table may appear before commit, and again after a rewrite."""
        if not self.has(name):
            raise FileNotFoundError(f"{self.folder} has no table {name} to follow.")
        path = name if name in self._published.tables else f"{name}.parquet"
        # File streams only accept a single file when its path is a glob pattern.
        reader = file_stream(self.spark, SCHEMAS[name], files_per_batch)
        return reader.parquet(f"{escape_glob_path(self.folder)}/{{{path}}}")

    def arrived(self, name: str, batch_df: DataFrame) -> DataFrame:
        """Return the table's new rows for a micro-batch from `stream`."""
        if name in self._published.tables:
            batch_df = self._published.scan(
                self._published.tables[name], [row.folder for row in batch_df.collect()]
            )
        return batch_df.select(*StructType.fromDDL(SCHEMAS[name]).names)

    def has(self, name: str) -> bool:
        return name in self._published.tables or self._published.files.exists(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def dated_history(self) -> DataFrame:
        """The metric history with its `day` partition column, if any, so `between_clocks` can prune partitions."""
        return self._open("metric_history")

    @property
    def bgp_walks(self) -> tuple[DataFrame, DataFrame]:
        """The captures and varbinds of peer state walks, from the BGP tables if present or else the shared tables."""
        prefix = "bgp_" if self.has("bgp_captures") else ""
        return self.read(f"{prefix}captures"), self.read(f"{prefix}varbinds")

    @property
    def stored_sessions(self) -> DataFrame:
        """The initial session state, or an empty DataFrame if the table doesn't exist."""
        return self._read_if_present("stored_sessions")

    @property
    def stored_traffic(self) -> DataFrame:
        """The initial traffic summaries, or an empty DataFrame if the table doesn't exist."""
        return self._read_if_present("stored_traffic")

    @cached_property
    def _published(self) -> Database:
        return Database(self.spark, self.folder)

    def _list(self, name: str) -> DataFrame:
        if name in OUTPUT_TABLES:
            self._list(OUTPUT_TABLES[name])
        if name not in self._listed:
            self._listed[name] = self._open(name)
        return self._listed[name]

    def _days_of(self, name: str) -> Collection[date] | None:
        return self._poll_days if name in ("captures", *OUTPUT_TABLES) else None

    def _open(self, name: str) -> DataFrame:
        days = self._days_of(name)
        if name in self._published.tables:
            return self._published.read(name, days)
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
        return (
            df
            if days is None or "day" not in df.columns
            else df.where(col("day").isin(list(days)))
        )

    def _read_if_present(self, name: str) -> DataFrame:
        return (
            self.read(name)
            if self.has(name)
            else empty_table(self.spark, SCHEMAS[name])
        )
