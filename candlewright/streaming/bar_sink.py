"""Stream messages from the bar topic into the bar table."""

import json
import logging
import time
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from candlewright import schemas
from candlewright.functions import clock
from candlewright.jobs.rollup import refresh_buckets
from candlewright.operators import bar_messages
from candlewright.session import run_concurrently
from candlewright.sources.files import Folder
from candlewright.sources.table import Snapshot, Table
from candlewright.sources.topics import Topic
from candlewright.streaming import runner

log = logging.getLogger(__name__)

_CONSUMER_FILE = "consumer.json"


class ForeignCheckpointError(ValueError):
    """Raised when a checkpoint is reused with a different topic."""


@dataclass
class BarSink:
    """Upserts valid bar messages into the bar table and quarantines invalid ones.

    The last write wins per symbol and minute. Offsets are only comparable within a topic, so sinks
    that share a table acquire writer epochs (``turn_no``). The highest epoch wins, then the highest
    offset, regardless of batch order. If ``rollup`` is set, each batch also recomputes the
    five-minute buckets it affects. Counters cover the current run only.
    """

    table: Table
    quarantine: Table
    rollup: Table | None = None
    upserted: int = 0
    rejected: int = 0
    rows_per_second: float = 0.0

    def start(
        self, source: Topic, checkpoint: str, pace: runner.Pace = runner.BACKLOG_TRIGGER
    ) -> StreamingQuery:
        """Start upserting messages, resuming from the checkpoint."""
        decoded_df = bar_messages.decode_messages(source.stream(pace.batch_size))
        # Only quarantined rows need the raw payload; null out the rest to shrink the cached batch.
        pruned_df = decoded_df.withColumn(
            "msg_value", when(~col("valid"), col("msg_value"))
        )
        process_batch = partial(
            self._apply,
            _resolve_checkpoint_folder(source, checkpoint),
            time.monotonic(),
        )
        return runner.start_foreach_batch_query(
            pruned_df, process_batch, "bar-sink", checkpoint, pace
        )

    def summary(self) -> str:
        """Return a one-line summary of the counters."""
        rate = f"{self.rows_per_second:.0f} rows/s"
        return (
            f"upserted {self.upserted} bar messages ({rate}), rejected {self.rejected}"
        )

    def _turn_no(self, checkpoint: Folder, batch: runner.MicroBatch) -> int:
        """Return the epoch first assigned to a batch, so a replay cannot overwrite newer writes."""
        marker_path = f"applied/{batch.token}"
        if not checkpoint.exists(marker_path):
            checkpoint.write_text(
                marker_path, str(self._take_turn(checkpoint.absolute_path))
            )
        return int(checkpoint.read_text(marker_path))

    def _take_turn(self, consumer_id: str) -> int:
        """Return the latest epoch if this consumer owns it; otherwise acquire the next one."""
        folder = self.table.folder
        while True:
            latest_epoch = folder.last_name("turns/[0-9]*")
            if (
                latest_epoch
                and folder.read_text(f"turns/{latest_epoch}") == consumer_id
            ):
                return int(latest_epoch)
            with suppress(FileExistsError):
                folder.write_text(
                    f"turns/{int(latest_epoch or 0) + 1:010d}", consumer_id
                )

    def _apply(
        self, checkpoint: Folder, start_time: float, batch: runner.MicroBatch
    ) -> None:
        valid_df = batch.rows.filter("valid")
        epoch = self._turn_no(checkpoint, batch)
        writes = [
            partial(self._store, valid_df, epoch),
            partial(self._set_aside, batch.rows),
        ]
        valid_count, *_ = run_concurrently(
            valid_df.sparkSession, [valid_df.count, *writes]
        )
        self.upserted += valid_count
        self.rejected += batch.size - valid_count
        self.rows_per_second = self.upserted / (time.monotonic() - start_time)
        log.info(self.summary())

    def _store(self, valid_df: DataFrame, epoch: int) -> None:
        metadata_columns = {"ingested_at": clock.now(), "turn_no": lit(epoch)}
        self.table.upsert(valid_df.withColumns(metadata_columns))
        if self.rollup:
            refresh_buckets(self.table, self.rollup, valid_df)

    def _set_aside(self, decoded_df: DataFrame) -> None:
        if not decoded_df.filter("not valid").isEmpty():
            self.quarantine.upsert(bar_messages.get_rejected_messages(decoded_df))


def _resolve_checkpoint_folder(source: Topic, checkpoint: str) -> Folder:
    folder = Folder(source.spark, checkpoint)
    if not folder.exists(_CONSUMER_FILE):
        folder.write_text(_CONSUMER_FILE, json.dumps({"topic": source.address}))
    topic = json.loads(folder.read_text(_CONSUMER_FILE))["topic"]
    if topic != source.address:
        raise ForeignCheckpointError(f"{checkpoint} is for {topic}; name a new one")
    return folder


def with_change_type(before: Snapshot, after: Snapshot) -> DataFrame:
    """Label each bar in ``after`` as kept, updated or inserted relative to ``before``."""
    changed_days = after.days_changed_since(before)
    version = struct("turn_no", "msg_offset")
    previous_df = before.read(changed_days).select(
        *schemas.BAR_KEY, version.alias("earlier")
    )
    change_type = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") == version, "kept")
        .otherwise("updated")
    )
    joined_df = after.read(changed_days).join(
        previous_df, list(schemas.BAR_KEY), "left"
    )
    unchanged_df = after.read(set(after.folders) - changed_days).select(
        *schemas.BAR, lit("kept")
    )
    return joined_df.select(*schemas.BAR, change_type.alias("origin")).union(
        unchanged_df
    )
