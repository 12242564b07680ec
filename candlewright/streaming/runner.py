"""Shared streaming utilities: triggers, watermarks, and query startup and shutdown."""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from math import ceil
from threading import Event
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlewright import market
from candlewright.functions import clock
from candlewright.operators.ticks import read_ticks, deduplicate_within_batches
from candlewright.session import (
    is_single_machine,
    get_recommended_settings,
    using_defaults,
    using_settings,
)
from candlewright.sources.topics import Topic

POLL_SECONDS = 2
STOP_GRACE_SECONDS = 10

# Coalesce small batches to avoid writing one file per state partition.
MIN_ROWS_PER_TASK = 10_000

# A query copies the session config at startup. These defaults apply only to unset keys.
_CLUSTER_DEFAULTS = {
    # Keep window state on local disk instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_DEFAULTS = {
    # On a local disk the default manager starts several shell processes for every file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop already writes a checksum for every local file.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_COMMON_DEFAULTS = {"spark.sql.streaming.metricsEnabled": "true"}
_UPDATE_MODE_SETTINGS = {
    # No-data batches emit no updates; expired windows are evicted when the next input arrives.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# These determine which ticks are late, so they override the session config.
_WATERMARK_SETTINGS = {
    # Use one watermark per query, based on all previous batches; otherwise it lags by a batch.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # When a stream branches, the latest trade in either branch advances the watermark.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval, batch size limit and allowed lateness for a streaming query.

    With an ``interval`` the query runs until stopped. Without one it processes the available data
    and terminates. ``batch_size`` limits each batch's input: messages for Kafka, deliveries for a
    folder. The watermark comes from previous batches, so a single-batch run drops no late rows.
    """

    interval: timedelta | None = None
    batch_size: int | None = None
    lateness: timedelta = market.ALLOWED_LATENESS


BACKLOG_TRIGGER = Pace()
LIVE_TRIGGER = Pace(
    interval=market.BATCH_INTERVAL, batch_size=market.MAX_MESSAGES_PER_BATCH
)


@dataclass(frozen=True)
class MicroBatch:
    """The cached rows of a micro-batch. ``token`` is an idempotency key, stable across retries."""

    rows: DataFrame
    size: int
    token: str


def with_watermark(ticks: DataFrame, pace: Pace) -> DataFrame:
    """Add a watermarked ``event_time`` column for windowing and late-data handling."""
    # The initial watermark is the Unix epoch, which would drop older ticks even in the first batch.
    event_time = greatest(clock.to_event_time("trade_time"), timestamp_seconds(lit(1)))
    timestamped_df = ticks.withColumn("event_time", event_time)
    return timestamped_df.withWatermark(
        "event_time", clock.format_duration(pace.lateness)
    )


def read_tick_stream(source: Topic, pace: Pace, fields: Iterable[str]) -> DataFrame:
    """Stream ticks from the beginning of a topic, with a watermarked ``event_time``."""
    return with_watermark(read_ticks(source.stream(pace.batch_size), fields), pace)


def deduplicate_ticks(ticks: DataFrame, pace: Pace) -> DataFrame:
    """Deduplicate rows across batches and restarts, adding a watermarked ``event_time``.

    A row stays in state until the watermark passes it; later duplicates are dropped as late data.
    """
    return with_watermark(deduplicate_within_batches(ticks), pace).dropDuplicates()


def start_foreach_batch_query(
    updates_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    name: str,
    checkpoint: str,
    pace: Pace,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start an update-mode query that applies ``prepare`` to each batch and calls ``handler``.

    Spark commits a batch only after the handler returns. If it fails, the same batch is
    replayed on restart, so handlers must be idempotent.
    """
    spark = updates_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Cache the batch so that multiple writes do not re-read the source or update state again.
        prepared_df = prepare(batch_df).persist()
        try:
            if row_count := prepared_df.count():
                num_tasks = ceil(row_count / MIN_ROWS_PER_TASK)
                with _using_adaptive_execution(prepared_df.sparkSession):
                    handler(
                        MicroBatch(
                            prepared_df.coalesce(num_tasks),
                            row_count,
                            f"{query_id}-{batch_id}",
                        )
                    )
        finally:
            prepared_df.unpersist()

    writer = updates_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(
        spark, writer, name, checkpoint, pace, _COMMON_DEFAULTS | _UPDATE_MODE_SETTINGS
    )


@contextmanager
def _using_adaptive_execution(stream_session: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE: stateful queries disable it, but batch writes need it to size files."""
    config_key = "spark.sql.adaptive.enabled"
    previous_value = stream_session.conf.get(config_key)
    stream_session.conf.set(config_key, "true")
    try:
        yield
    finally:
        stream_session.conf.set(config_key, previous_value)


def start_append_query(
    df: DataFrame, path: str, name: str, checkpoint: str, pace: Pace
) -> StreamingQuery:
    """Append each row exactly once to Parquet files, partitioned by ``trade_date``."""
    writer = (
        df.writeStream.format("parquet")
        .partitionBy("trade_date")
        .option("path", str(path))
    )
    return _start_query(
        df.sparkSession, writer, name, checkpoint, pace, _COMMON_DEFAULTS
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str,
    checkpoint: str,
    pace: Pace,
    settings: Mapping[str, str],
) -> StreamingQuery:
    if pace.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=clock.format_duration(pace.interval))
    # Active query names must be unique within a session.
    unique_name = f"{name}-{crc32(str(checkpoint).encode()):08x}"
    deployment_defaults = (
        _LOCAL_DEFAULTS if is_single_machine(spark) else _CLUSTER_DEFAULTS
    )
    defaults = {**get_recommended_settings(spark), **deployment_defaults, **settings}
    with using_defaults(spark, defaults), using_settings(spark, _WATERMARK_SETTINGS):
        return (
            writer.queryName(unique_name)
            .option("checkpointLocation", str(checkpoint))
            .start()
        )


def wait(
    *queries: StreamingQuery,
    on_poll: Callable[[StreamingQuery], None] = lambda query: None,
    stop: Event | None = None,
) -> None:
    """Block until all queries terminate or ``stop`` is set. If one fails, stop them all.

    ``on_poll`` is called for each query every few seconds, and once more after it terminates.
    """
    active_queries = list(queries)
    try:
        while active_queries:
            query = active_queries.pop(0)
            if stop and stop.is_set():
                _stop_between_batches(query)
            if not query.awaitTermination(POLL_SECONDS):
                active_queries.append(query)
            on_poll(query)
    finally:
        for query in queries:
            query.stop()


def _stop_between_batches(query: StreamingQuery) -> None:
    """Stop gracefully. A batch that exceeds the grace period is aborted and replayed on restart."""
    deadline = time.monotonic() + STOP_GRACE_SECONDS
    while query.status["isTriggerActive"] and time.monotonic() < deadline:
        time.sleep(0.1)
    query.stop()
