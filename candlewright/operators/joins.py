"""Joins and global aggregates that handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
)

from candlewright.functions.columns import ColumnOrName, all_not_null, to_column
from candlewright.sources.workspace import checkpoint_dataframe

BROADCAST_BYTES = 64 * 2**20

# Target number of rows per salt bucket for a hot key.
ROWS_PER_SALT = 100_000
# Maximum number of keys to salt. Any other key holds less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000
# Key counts are not known in advance for a stream, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 16

_SAMPLE_ROWS_PER_SALT = 100


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join batch or streaming facts to a dimension table with one row per join key.

    The dimension is scanned to estimate its size, so it should be stored or checkpointed. A small
    one is broadcast to avoid shuffling the facts. A larger one uses :func:`salted_join`.
    """
    size_bytes = (
        dimension.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return facts.join(broadcast(dimension), list(on), how)
    return salted_join(facts, dimension, on, how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys to spread them across tasks.

    Only the dimension rows of hot keys are replicated. Hot keys are detected by sampling, which
    affects load balancing but never the result.
    """
    on = list(on)
    if facts.isStreaming:
        sides = [
            side.withColumn("_salts", lit(STREAM_SALT_BUCKETS))
            for side in (facts, dimension)
        ]
    else:
        hot_keys = broadcast(_estimate_hot_key_salts(facts, on, rows_per_salt))
        sides = [
            side.join(hot_keys, on, "left").fillna(1, "_salts")
            for side in (facts, dimension)
        ]
    facts, dimension = sides
    num_salts = col("_salts")
    partition_id = spark_partition_id()
    # Null join keys never match, so their rows can take any salt.
    salted_facts = facts.withColumn(
        "_salt",
        when(all_not_null(*on), partition_id % num_salts).otherwise(partition_id),
    )
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_facts.drop("_salts")
        .join(salted_dimension.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _estimate_hot_key_salts(
    facts: DataFrame, on: list[str], rows_per_salt: int
) -> DataFrame:
    fraction = min(1.0, _SAMPLE_ROWS_PER_SALT / rows_per_salt)
    num_salts = ceil(count("*") / (fraction * rows_per_salt)).cast("int")
    salts_per_key = (
        facts.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .agg(num_salts.alias("_salts"))
    )
    return checkpoint_dataframe(
        salts_per_key.filter("_salts > 1").orderBy(desc("_salts")).limit(HOT_KEYS)
    )


def process_by_key_size(
    df: DataFrame,
    oversized_keys: DataFrame,
    single_task_fn: Callable[[DataFrame], DataFrame],
    distributed_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply the costlier ``distributed_fn`` to oversized keys and ``single_task_fn`` to the rest.

    ``oversized_keys`` must contain only the key columns. Both functions must give the same result.
    """
    keys = checkpoint_dataframe(oversized_keys)
    if keys.isEmpty():
        return single_task_fn(df)
    regular_rows, oversized_rows = (
        join_dimension(df, keys, keys.columns, how)
        for how in ("left_anti", "left_semi")
    )
    return single_task_fn(regular_rows).unionByName(distributed_fn(oversized_rows))


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery."""
    return df.agg(agg_expr).scalar()


def share_of_total(df: DataFrame, value: ColumnOrName) -> Column:
    """Return each row's fraction of the column total, or null if the total is 0.

    The total requires a second pass over ``df``, so checkpoint it if it is expensive to compute.
    """
    return try_divide(
        to_column(value).cast("double"),
        global_aggregate(df, F.sum(value).cast("double")),
    )
