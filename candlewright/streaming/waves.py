"""Split a trade tape into chunks (waves) that are sent sequentially, each by parallel tasks.

Tasks send independently, so ordering is guaranteed only between chunks. Limiting a chunk's time
span prevents late ticks, and limiting its row count avoids overloading a hot symbol's task.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, greatest, lit, unix_seconds

from candlewright.functions import clock
from candlewright.operators import ordering
from candlewright.sources.workspace import new_workspace_path

MAX_WAVE_ROWS = 500_000


def split_into_chunks(
    df: DataFrame,
    order_by: Sequence[str],
    max_rows: int,
    time: Column,
    max_span: timedelta | None = None,
) -> Iterator[tuple[DataFrame, int]]:
    """Yield consecutive chunks in ``order_by`` order, each with its row count.

    A chunk has at most ``max_rows``, and within it the running maximum of ``time`` advances by less
    than ``max_span``. Chunks are staged as workspace partitions so each can be read independently.
    """
    spark = df.sparkSession
    time_bucket = (
        clock.floor_to(time, max_span) if max_span else clock.timestamp_literal(None)
    )
    seconds = unix_seconds(clock.to_event_time(time_bucket))
    sorted_df = ordering.sort_with_slice_id(
        df.withColumns({"_one": lit(1), "_seconds": seconds}), *order_by
    )
    indexed_df = ordering.with_preceding_sum(sorted_df, [], order_by, "_one", "_before")
    chunked_df = ordering.with_preceding_max(
        indexed_df, [], order_by, "_seconds", "_newest"
    ).select(
        *df.columns,
        floor(col("_before") / max_rows).alias("wave_part"),
        greatest("_seconds", "_newest", lit(0)).alias("wave_time"),
    )
    path = new_workspace_path(spark, "waves")
    partition_cols = ["wave_part", "wave_time"]
    chunked_df.write.parquet(path, partitionBy=partition_cols)
    counts_df = (
        spark.read.schema(chunked_df.schema)
        .parquet(path)
        .groupBy(*partition_cols)
        .count()
    )
    for part, start, row_count in counts_df.orderBy(*partition_cols).toLocalIterator():
        partition_path = f"{path}/wave_part={part}/wave_time={start}"
        yield spark.read.schema(df.schema).parquet(partition_path), row_count
