"""Text exports partitioned by device, for tools that read plain files."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    url_decode,
    url_encode,
    xxhash64,
)

from linewatch.functions.text import coalesce_empty
from linewatch.network import POLL_KEYS
from linewatch.operators.interfaces import parse_description_entries
from linewatch.operators.keyed import join_lookup, repartition_by_keys, union_all
from linewatch.scratch import checkpointed

CSV_FIELDS = ["snmp_index", "login", "ip_address", "vlan", "connection_time"]
SESSION_CSV_SCHEMA = "snmp_index int, login string, ip_address string, vlan string, connection_time string"
RECORDS_PER_FILE = 20_000

# RFC 4180: quotes are escaped by doubling; spaces and backslashes are preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_sessions_csv(sessions: DataFrame, polls: DataFrame, folder: str) -> None:
    """Overwrite each device's headerless CSV with the sessions of its single poll in `polls`.

    Large exports are split into multiple files. Sessions from other polls are ignored. `sessions` is scanned
    twice: once to count and once to write.
    """
    tagged_keys = union_all(
        sessions.selectExpr(*POLL_KEYS, "true as is_session"),
        polls.selectExpr(*POLL_KEYS, "true as is_wanted"),
    )
    num_files = ceil(count("is_session") / RECORDS_PER_FILE).alias("files")
    file_counts = checkpointed(
        tagged_keys.groupBy(*POLL_KEYS)
        .agg(num_files, F.max("is_wanted").alias("is_wanted"))
        .where("is_wanted")
    )
    joined_df = join_lookup(sessions, file_counts, POLL_KEYS)
    salted_df = repartition_by_keys(
        _encoded(joined_df).withColumn("file", pmod(xxhash64(*CSV_FIELDS), "files")),
        "device",
        "file",
    )
    _partition_overwrite_writer(salted_df.select("device", *CSV_FIELDS)).options(
        **CSV_DIALECT
    ).csv(folder)
    _write_empty_files(file_counts.where("files = 0"), folder, "csv")


def read_sessions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `export_sessions_csv`, returning '' for empty fields."""
    reader = spark.read.schema(f"{SESSION_CSV_SCHEMA}, device string").options(
        **CSV_DIALECT
    )
    records = reader.csv(folder, multiLine=True, mode="FAILFAST")
    return records.select(
        _device_name(),
        "snmp_index",
        *(coalesce_empty(name).alias(name) for name in CSV_FIELDS[1:]),
    )


def export_descriptions(
    descriptions: DataFrame, devices: DataFrame, folder: str
) -> None:
    """Overwrite the `index = text` file of each device in `devices` with its `file_line` values, ordered by `line_no`."""
    lines = repartition_by_keys(_encoded(descriptions), "device").sortWithinPartitions(
        "device", "line_no"
    )
    _partition_overwrite_writer(lines.select("device", "file_line")).text(folder)
    _write_empty_files(
        devices.join(descriptions.select("device").distinct(), "device", "left_anti"),
        folder,
        "txt",
    )


def read_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `export_descriptions`, including hand-edited files, as (device, if_index, description)."""
    text_df = spark.read.schema("value string, device string").text(
        folder, lineSep="\n"
    )
    sort_key = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = text_df.select(
        _device_name(), sort_key.alias("line_no"), col("value").alias("line")
    )
    return parse_description_entries(lines, ["device"])


def export_documents(lines: DataFrame, folder: str) -> None:
    """Overwrite each device's JSON document with its lines from `build_document_lines`.

    Lines are streamed to disk, never concatenated in memory. A single-section document is written as one file.
    Longer documents may span several files, to be read in file name order.
    """
    partitioned_df = _encoded(checkpointed(lines)).repartitionByRange(
        "device", "section"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "device", "section", "poll_ts", "line_no"
    )
    _partition_overwrite_writer(sorted_df.select("device", "line")).text(folder)


def _write_empty_files(devices: DataFrame, folder: str, extension: str) -> None:
    """Write a zero-byte file for each device, relying on the CSV writer emitting nothing for a single null."""
    placeholder_df = _encoded(devices.select("device")).withColumn(
        "nothing", lit(None).cast("string")
    )
    _partition_overwrite_writer(placeholder_df).option("extension", extension).csv(
        folder
    )


def _encoded(df: DataFrame) -> DataFrame:
    """URL-encode device names so they are valid folder names on any file system."""
    return df.withColumn("device", url_encode("device"))


def _partition_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    return (
        df.write.partitionBy("device")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def _device_name() -> Column:
    return url_decode(coalesce_empty("device")).alias("device")
