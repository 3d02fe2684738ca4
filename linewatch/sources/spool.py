"""Read raw command output spooled by collectors: text files, plus labels that map line ranges to captures.

    <spool>/text/bundle=<name>/*     UTF-8 text; a bundle's files form one sequence of lines, in name order
    <spool>/labels/*                 JSON Lines, one record per capture, written after its text

A label contains the `captures` columns, the `bundle`, the 1-based `first_line` within it, and the `line_count`.
Bundling keeps the file count far below the capture count, and supports captures of any size.
Prefix bundle names with a timestamp: each run scans only the range of bundle names covered by its new labels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    monotonically_increasing_id,
    sequence,
    struct,
)

from linewatch.network import CAPTURE_KEYS
from linewatch.operators.keyed import repartition_by_input_size
from linewatch.operators.ordered import running_total
from linewatch.scratch import written
from linewatch.sources.files import file_stream, escape_glob_path
from linewatch.sources.telemetry import SCHEMAS

LABEL_SCHEMA = (
    f"{SCHEMAS['captures']}, bundle string, first_line bigint, line_count bigint"
)
LINES_PER_PAGE = 256
TEXT_BYTES_PER_TASK = 32 << 20


def read_label_stream(
    spark: SparkSession, spool: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the labels as a stream, so each label file is parsed only once."""
    return file_stream(spark, LABEL_SCHEMA, files_per_batch).json(
        escape_glob_path(f"{spool}/labels"), mode="FAILFAST"
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per capture, keeping the earliest delivery."""
    earliest_label = F.min(
        struct("landed_ts", "ok", "bundle", "first_line", "line_count")
    ).alias("label")
    return (
        labels.groupBy(*CAPTURE_KEYS)
        .agg(earliest_label)
        .select(*CAPTURE_KEYS, "label.*")
    )


def read_labelled_lines(
    spark: SparkSession, spool: str, labels: DataFrame
) -> DataFrame:
    """Read the lines of each labelled capture, numbering them from 1 and stripping one trailing carriage return.

    Lines are joined to labels on bundle and page number, which turns the range join into an equi-join.
    """
    first_bundle, last_bundle = labels.agg(F.min("bundle"), F.max("bundle")).first()
    last_line = col("first_line") + col("line_count") - 1
    pages = sequence(
        floor(col("first_line") / LINES_PER_PAGE), floor(last_line / LINES_PER_PAGE)
    )
    lines = _read_bundle_lines(spark, spool, first_bundle, last_bundle)
    paged_lines = lines.withColumn("page", floor(col("position") / LINES_PER_PAGE))
    return (
        repartition_by_input_size(
            paged_lines, "bundle", "page", bytes_per_task=TEXT_BYTES_PER_TASK
        )
        .join(
            labels.where("line_count > 0").withColumn("page", explode(pages)),
            ["bundle", "page"],
        )
        .where(col("position").between(col("first_line"), last_line))
        .select(
            *CAPTURE_KEYS,
            (col("position") - col("first_line") + 1).cast("int").alias("line_no"),
            expr(
                r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
            ).alias("line"),
        )
    )


def _read_bundle_lines(
    spark: SparkSession, spool: str, first_bundle: str, last_bundle: str
) -> DataFrame:
    """Read each line with its position in the bundle, regardless of how files are split across tasks.

    `monotonically_increasing_id` is only used to count lines within a split; splits are ordered by file and byte
    offset. A broadcast table with one row per split maps IDs to positions without shuffling or sorting the lines.
    """
    text_df = spark.read.schema("value string, bundle string").text(
        f"{spool}/text", lineSep="\n"
    )
    lines = text_df.where(col("bundle").between(first_bundle, last_bundle)).select(
        "bundle",
        "value",
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
    )
    split_keys = ["bundle", "file_name", "file_block_start"]
    split_stats = written(
        lines.groupBy(*split_keys).agg(
            count("*").alias("size"), F.max("read_order").alias("last_read")
        )
    )
    split_offsets = running_total(
        split_stats,
        ["bundle"],
        "file_block_start",
        col("file_name"),
        col("size"),
        "last_position",
    )
    offset_from_end = col("last_read") - col("read_order")
    return (
        lines.join(broadcast(split_offsets), split_keys)
        .where(offset_from_end.between(0, col("size") - 1))
        .select(
            "bundle",
            "value",
            (col("last_position") - offset_from_end).alias("position"),
        )
    )
