"""General column helpers and aggregates."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, max_by, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(name: str) -> Column:
    """Replace nulls with 0 in the named column, such as a count after an outer join."""
    return coalesce(name, lit(0)).alias(name)


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast a 64-bit integer to decimal so that sums and products are exact and don't overflow."""
    return as_column(value).cast("decimal(19,0)")


def floor_mean(name: str) -> Column:
    """Aggregate function: return the exact mean of non-negative integers, rounded down."""
    return expr(f"sum(cast(`{name}` as decimal(19,0))) div count(`{name}`)")


def latest_non_null(value: ColumnOrName, time: ColumnOrName) -> Column:
    """Aggregate function: return the non-null `value` with the latest `time`."""
    return max_by(value, when(as_column(value).isNotNull(), as_column(time)))


def optimizer_barrier(value: Column) -> Column:
    """Return `value` as a new column that is opaque to the optimizer.

    Filter pushdown would otherwise inline an expensive expression into every filter on its result.
    """
    return explode(array(value))
