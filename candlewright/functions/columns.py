"""Small helpers for working with columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    desc_nulls_last,
    inline,
    row_number,
    struct,
    when,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Check whether all named columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient of numbers or intervals, truncated towards zero."""
    return call_function("div", dividend, divisor)


def first_matching_label(checks: Iterable[tuple[str, Column]]) -> Column:
    """Return the label of the first matching condition, or null if none match."""
    return coalesce(*(when(condition, label) for label, condition in checks))


def all_matching_labels(checks: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of labels for all matching conditions, in input order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in checks))
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_cols``, treating nulls as lowest.

    Spark also applies the limit before the shuffle, so each task emits only one row per key.
    """
    window_spec = Window.partitionBy(*key_cols).orderBy(
        *map(desc_nulls_last, order_cols)
    )
    ranked_df = df.withColumn("_from_last", row_number().over(window_spec))
    return ranked_df.filter("_from_last = 1").drop("_from_last")


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns with expensive expressions, evaluating each only once.

    Predicate pushdown inlines a projected expression into every filter pushed below the
    projection, so a parsed column would be reparsed for each predicate on it. Generator output
    is never inlined this way.
    """
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(struct_col)))
