"""Helpers for mapping Python functions over Arrow batches and viewing their text columns as numpy arrays."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linewatch.scratch import new_scratch_path

BYTES_PER_SLICE = 4 << 20
LIBRARY_ARCHIVE = "linewatch-code.zip"

_distribution_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to the Python workers, once per application, as a zip in the shared scratch directory."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _distribution_lock:
        if not package_dir.is_dir() or any(
            name.endswith(LIBRARY_ARCHIVE) for name in sc.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        path = sc._jvm.org.apache.hadoop.fs.Path(
            f"{new_scratch_path(spark, 'code')}/{LIBRARY_ARCHIVE}"
        )
        stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(path.toString())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a `func` that yields lists of columns, converting them to the types in `schema`."""
    spark = df.sparkSession
    distribute_library(spark)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(apply_and_cast, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `size` bytes of `column` to bound the size of intermediate arrays."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = to_flat_buffers(batch[column])[0][:-1] // (
                size or BYTES_PER_SLICE
            )
            for start, stop in pairwise(
                [0, *np.flatnonzero(np.diff(slice_ids)) + 1, batch.num_rows]
            ):
                yield batch[start:stop]


def to_flat_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array as (offsets, data), where value i is `data[offsets[i]:offsets[i + 1]]`."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_flat_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Invert `to_flat_buffers` into a binary array without copying `data`. Offsets count elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace into (distinct words, each word's dictionary index, each text's word offset)."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(word_lists.values, "")
    words = word_lists.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        word_lists.offsets.to_numpy()
    ]
    return words.dictionary, words.indices.to_numpy(), offsets


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across machines."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
