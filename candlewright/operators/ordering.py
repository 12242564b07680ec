"""Scalable row numbering and cumulative aggregates for large or skewed series.

A window function sends all rows for a key to one task, and a single day or symbol can account for
a third of the tape. These operators split a series into ordered *slices*, scan each slice
independently, then apply an offset from the preceding slices, using one summary row per slice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from candlewright.functions.columns import ColumnOrName
from candlewright.operators.joins import join_dimension
from candlewright.sources.workspace import checkpoint_dataframe

SLICE_COLUMN = "_slice"

# Maximum series length to process in a single task.
MAX_ROWS_IN_TASK = 100_000


def sort_into_balanced_partitions(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort rows into roughly equal-sized partitions, even if most rows are duplicates.

    Ties are broken by row position. Positions are assigned after a local sort on all columns,
    so a retried task sends every row to the same partition.
    """
    return (
        df.sortWithinPartitions(*order_by, *df.columns)
        .withColumn("_position", monotonically_increasing_id())
        .repartitionByRange(*order_by, "_position")
        .sortWithinPartitions(*order_by)
        .drop("_position")
    )


def sort_with_slice_id(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort rows into balanced partitions and add the partition ID as ``_slice``.

    Range boundaries are sampled from the data, so they adapt to skew. The result is checkpointed
    because resampling would produce different boundaries.
    """
    return checkpoint_dataframe(
        sort_into_balanced_partitions(df, *order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def with_row_number(df: DataFrame, name: str, *keys: str) -> DataFrame:
    """Add a 1-based row number per key across slices, without repartitioning the rows.

    Within a slice, each key's rows must be contiguous and sorted. The input is read twice, so its
    partitioning must be stable, as in :func:`sort_with_slice_id` output or a streaming micro-batch.
    """
    slice_keys = [SLICE_COLUMN, *keys]
    indexed = df.withColumn("_place", monotonically_increasing_id())
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
    offsets = (
        indexed.groupBy(*slice_keys)
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last_place"))
        .select(*slice_keys, (running_count - col("_last_place")).alias("_shift"))
    )
    return (
        join_dimension(indexed, checkpoint_dataframe(offsets), slice_keys)
        .withColumn(name, col("_place") + col("_shift"))
        .drop(SLICE_COLUMN, "_place", "_shift")
    )


def with_global_row_number(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add a global ``row_no``. Counts the input first, and slices it if too large for one task."""
    df = checkpoint_dataframe(df)
    row_count = df.count()
    if row_count <= MAX_ROWS_IN_TASK:
        return get_top_n(df, row_count, *order_by)
    numbered = with_row_number(sort_with_slice_id(df, *order_by), "row_no")
    return numbered.withColumn("row_no", col("row_no").cast("int"))


def get_top_n(df: DataFrame, n: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first ``n`` sorted rows with ``row_no``. Each task emits only its local top N."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("row_no", row_number().over(Window.orderBy(*order_by)))
    )


def with_preceding_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows for each key, or 0 for the first row.

    ``df`` needs a ``_slice`` column that is non-decreasing in ``order_by`` order, either from
    :func:`sort_with_slice_id` or from a rule that bounds slice size, such as a range of line
    numbers. Keys must not be null.
    """

    def null_safe_add(offset: Column, local_sum: Column) -> Column:
        return coalesce(offset, lit(0)) + coalesce(local_sum, lit(0))

    return _with_prefix_scan(df, keys, order_by, value, name, F.sum, null_safe_add)


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows for each key, or null for the first row.

    ``df`` has the same requirements as in :func:`with_preceding_sum`.
    """
    return _with_prefix_scan(df, keys, order_by, value, name, F.max, greatest)


def _with_prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    slice_keys = [*keys, SLICE_COLUMN]
    frame = (Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(*slice_keys).orderBy(*order_by).rowsBetween(*frame)
    )
    slice_prefixes = (
        df.groupBy(*slice_keys)
        .agg(aggregate(value).alias("_piece"))
        .select(
            *slice_keys, aggregate("_piece").over(preceding_slices).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    return (
        df.withColumn("_inside", aggregate(value).over(preceding_rows))
        .join(slice_prefixes, slice_keys, "left")
        .withColumn(name, combine(col("_carried"), col("_inside")))
        .drop("_carried", "_inside")
    )
