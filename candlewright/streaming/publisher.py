"""Publish trades from tape files to the trade topic."""

import json
import logging
import time
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    from_json,
    lit,
    sequence,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from candlewright.functions import clock
from candlewright.operators import ordering, tape_lines
from candlewright.operators.ticks import encode_trades
from candlewright.session import run_concurrently
from candlewright.sources.table import Table
from candlewright.sources.tape_files import TapeSource
from candlewright.sources.topics import Topic
from candlewright.streaming import runner, waves

log = logging.getLogger(__name__)

LINE_ORDER_SCHEMA = {"file_name": "string", "line_no": "bigint"}

# Number of messages between a file's progress records.
MILESTONE = 50_000
# Maximum number of chunks a batch is split into solely for progress reporting.
MAX_REPORTS = 100
# Range partition size as a multiple of the minimum task size, so about 1% of keys are sampled.
RANGE_SIZE_FACTOR = 3

# A batch's cumulative message count and the elapsed seconds after each chunk.
ProgressMarks = list[dict[str, float]]


@dataclass
class TapePublisher:
    """Publishes the valid lines of new tape files as messages keyed by symbol.

    Lines that fail type validation are quarantined. Each batch is written to a folder topic as one
    delivery, or to Kafka as chunks in tape order. Percent complete and throughput are logged after
    each write. If a ``progress`` table is set, writes to folder topics are chunked too, and each
    file's milestones and final summary are recorded in it. Counters cover the current run only.
    """

    target: Topic
    quarantine: Table
    progress: Table | None = None
    sent: int = 0
    failed: int = 0
    delivery_errors: int = 0

    def start(
        self,
        source: TapeSource,
        checkpoint: str,
        pace: runner.Pace = runner.BACKLOG_TRIGGER,
    ) -> StreamingQuery:
        """Start publishing new files in file name order, resuming from the checkpoint."""

        def validate_files(files: DataFrame) -> DataFrame:
            # Only quarantined rows need the raw text; null out the rest to shrink the cached batch.
            rejected_text = when(col("reason").isNotNull(), col("line_text"))
            validated_df = tape_lines.validate_all_lines(source.lines(files))
            return validated_df.withColumn("line_text", rejected_text)

        self.target.create()
        files = source.stream()
        publish_batch = partial(self._publish, pace.lateness, time.monotonic())
        return runner.start_foreach_batch_query(
            files, publish_batch, "publish-tape", checkpoint, pace, validate_files
        )

    def summary(self) -> str:
        """Return a one-line summary of the counters, which exclude headers and empty lines."""
        counts = f"read {self.sent + self.failed} records, sent {self.sent}, failed {self.failed}"
        return f"{counts}, delivery errors {self.delivery_errors}"

    def _publish(
        self, lateness: timedelta, start_time: float, batch: runner.MicroBatch
    ) -> None:
        count_exprs = [
            count_if(col("reason").isNull()).alias("sound"),
            count_if(col("reason") != tape_lines.NO_RECORD_REASON).alias("failed"),
        ]
        valid_count, failed_count = batch.rows.agg(*count_exprs).first()
        chunks = self._waves(
            tape_lines.filter_valid_lines(batch.rows), valid_count, lateness
        )
        writes = [partial(self._send, chunks, valid_count, batch.token, start_time)]
        if failed_count:
            writes.append(
                partial(self.quarantine.upsert, tape_lines.rejected_lines(batch.rows))
            )
        marks, *_ = run_concurrently(batch.rows.sparkSession, writes)
        if self.progress:
            file_counts = batch.rows.groupBy("file_name").agg(
                F.count("*").alias("lines"), *count_exprs
            )
            self.progress.upsert(_compute_milestones(file_counts, marks))
        self.sent += valid_count
        self.failed += failed_count
        log.info(self.summary())

    def _waves(
        self, lines: DataFrame, size: int, lateness: timedelta
    ) -> Iterable[tuple[DataFrame, int]]:
        max_rows = max(MILESTONE, size // MAX_REPORTS) if self.progress else size
        trade_time = clock.parse_trade_time(col("trade_time"))
        if not self.target.delivers_whole:
            # Reserve half the allowed lateness for out-of-order trades in the tape itself.
            max_rows = min(max_rows, waves.MAX_WAVE_ROWS)
            max_span = max(lateness / 2, clock.SECOND)
            return waves.split_into_chunks(
                lines, list(LINE_ORDER_SCHEMA), max_rows, trade_time, max_span
            )
        if size > max_rows:
            return waves.split_into_chunks(
                lines, list(LINE_ORDER_SCHEMA), max_rows, trade_time
            )
        return [(lines, size)]

    def _send(
        self,
        chunks: Iterable[tuple[DataFrame, int]],
        size: int,
        token: str,
        start_time: float,
    ) -> ProgressMarks:
        marks = [{"sent": 0, "seconds": time.monotonic() - start_time}]
        for chunk_index, (lines, count) in enumerate(chunks if size else []):
            max_ranges = ceil(count / (RANGE_SIZE_FACTOR * runner.MIN_ROWS_PER_TASK))
            sorted_df = self.target.arrange(
                lines, "symbol", *LINE_ORDER_SCHEMA, max_ranges=max_ranges
            )
            messages = encode_trades(sorted_df).select(
                "msg_key", "msg_value", *LINE_ORDER_SCHEMA
            )
            try:
                self.target.publish(messages, f"{token}-{chunk_index}")
            except Exception:
                self.delivery_errors += 1
                log.error("a delivery of %d messages failed; %s", count, self.summary())
                raise
            sent = marks[-1]["sent"] + count
            elapsed = time.monotonic() - start_time
            marks.append({"sent": sent, "seconds": elapsed})
            rate = (self.sent + sent) / elapsed
            log.info(
                "sent %d of %d (%.1f%%), %.0f messages/s",
                sent,
                size,
                100 * sent / size,
                rate,
            )
        return marks


def _compute_milestones(file_counts: DataFrame, marks: ProgressMarks) -> DataFrame:
    """Compute each file's milestones and final total, timed by the first chunk to reach them."""
    sorted_df = ordering.sort_with_slice_id(file_counts, "file_name")
    cumulative_df = ordering.with_preceding_sum(
        sorted_df, [], ["file_name"], "sound", "earlier"
    )
    is_finished = col("step") == 0
    total_rows = col("lines") - 1
    sent = when(is_finished, col("sound")).otherwise(col("step") * MILESTONE)
    timeline = from_json(
        lit(json.dumps(marks)), "array<struct<sent:bigint,seconds:double>>"
    )
    elapsed = F.filter(timeline, lambda mark: mark["sent"] >= col("earlier") + sent)[0][
        "seconds"
    ]
    steps = sequence(lit(0), floor(col("sound") / MILESTONE))
    return cumulative_df.withColumn("step", explode(steps)).select(
        "file_name",
        sent.alias("messages_sent"),
        is_finished.alias("finished"),
        total_rows.alias("total_rows"),
        try_divide(100 * sent, total_rows).alias("percent_done"),
        when(is_finished, col("failed")).alias("failed_lines"),
        elapsed.alias("elapsed_seconds"),
        (sent / elapsed).alias("messages_per_second"),
    )
