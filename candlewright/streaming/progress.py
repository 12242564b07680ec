"""Persist streaming query progress, since Spark retains only the most recent batches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, nullif, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from candlewright.functions import clock
from candlewright.sources.files import Folder

_PROGRESS_DDL = """
    batchId bigint, timestamp timestamp, numInputRows bigint, processedRowsPerSecond double,
    durationMs struct<triggerExecution: bigint, addBatch: bigint>,
    eventTime struct<watermark: timestamp>,
    sources array<struct<metrics: struct<maxOffsetsBehindLatest: string>>>,
    stateOperators array<struct<
        numRowsTotal: bigint, numRowsUpdated: bigint,
        memoryUsedBytes: bigint, numRowsDroppedByWatermark: bigint>>
"""


class ProgressLog:
    """Stores a streaming query's progress as one JSON file per completed micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()
        self._last_batch = -1

    def record(self, query: StreamingQuery) -> None:
        """Write the progress reports of batches completed since the last call."""
        for report in query.recentProgress:
            # Idle queries also report progress, using the ID of a batch that has not run yet.
            if report.batchId > self._last_batch and "addBatch" in report.durationMs:
                file_name = f"batch-{report.batchId:010d}.json"
                if not self._folder.exists(file_name):
                    self._folder.write_text(file_name, report.json)
                self._last_batch = report.batchId

    def read(self, total_messages: int | None = None) -> DataFrame:
        """Return one row of progress metrics per batch.

        ``backlog`` is the number of unread messages after the batch. For a recorded topic, pass its
        size as ``total_messages``; Kafka reports the maximum lag across partitions. ``late_drops``
        counts updates dropped by the watermark, each of which may represent several ticks.
        """

        def sum_state_metric(metric: str) -> Column:
            values = col("stateOperators")[metric]
            zero = lit(0).cast("bigint")
            return aggregate(values, zero, lambda total, value: total + value)

        if total_messages is None:
            backlog = get("sources", 0)["metrics"]["maxOffsetsBehindLatest"].try_cast(
                "bigint"
            )
        else:
            # With one row per replayed batch, an unpartitioned window is small enough.
            backlog = total_messages - F.sum("numInputRows").over(
                Window.orderBy("batchId")
            )
        watermark = nullif(col("eventTime.watermark"), timestamp_millis(lit(0)))
        reports = self._spark.read.schema(_PROGRESS_DDL).json(self._folder.path)
        return reports.select(
            col("batchId").alias("batch_id"),
            clock.to_exchange_time("timestamp").alias("started_at"),
            col("durationMs.triggerExecution").alias("duration_ms"),
            col("numInputRows").alias("input_rows"),
            col("processedRowsPerSecond").alias("rows_per_second"),
            backlog.alias("backlog"),
            sum_state_metric("numRowsUpdated").alias("bars_updated"),
            sum_state_metric("numRowsTotal").alias("state_rows"),
            sum_state_metric("memoryUsedBytes").alias("state_bytes"),
            sum_state_metric("numRowsDroppedByWatermark").alias("late_drops"),
            clock.from_event_time(watermark).alias("watermark"),
        )
