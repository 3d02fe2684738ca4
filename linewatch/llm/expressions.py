"""Helpers for operators that are written as one large column expression."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it repeatedly or inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by the empty string and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = unique_column_name(df)
    with_struct = df.withColumn(temp_name, struct_col)
    return with_struct.withColumns(
        {
            field: col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `operator`, taking the rows and `text` from its result and preserving all other columns of `docs`.

    If there is an `n_chars` column, it is recomputed for rows whose text changed.
    """
    result = operator(docs.select("doc_id", "text", struct("*").alias("given")))
    original = col("given")
    columns = {name: original[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(
            col("text") != original["text"], text_length
        ).otherwise(original["n_chars"])
    return result.select(*(column.alias(name) for name, column in columns.items()))
