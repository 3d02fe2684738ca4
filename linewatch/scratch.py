"""Intermediate results, materialized in the cluster's shared checkpoint directory so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="linewatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output folder: `target`, or a new scratch path for a trial run without one."""
    return str(target).rstrip("/") if target else new_scratch_path(spark, "output")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` eagerly, so that a plan that reads them several times computes them only once."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize `rows` as Parquet with the given writer `options`, and read them back.

    Unlike `checkpointed`, this allows column pruning and gives the optimizer accurate size statistics. Iterative
    algorithms need the latter: a checkpoint inherits its plan's size estimate, which every further join would
    square. The directory is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**options or {}).parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(path)
