"""Poll the bar table as a dashboard would and log the resulting metrics."""

import time
from datetime import datetime, timedelta
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from candlewright.functions import clock
from candlewright.jobs.dashboard import StoredBarState
from candlewright.operators import dashboard
from candlewright.session import run_concurrently
from candlewright.sources.store import Store
from candlewright.streaming import runner
from candlewright.streaming.bar_sink import BarSink

POLL_INTERVAL = timedelta(seconds=10)


def poll(
    store: Store,
    symbol: str,
    polled_at: datetime | None = None,
    last_offset: int | None = None,
) -> None:
    """Log headline metrics from one snapshot of the bar table. ``polled_at`` defaults to now.

    Commits are atomic, so a poll never sees a partial write from the sink.
    """
    snapshot = StoredBarState(store)
    inputs = run_concurrently(
        store.spark, [lambda: snapshot.activity, lambda: snapshot.recent]
    )
    poll_time = clock.timestamp_literal(polled_at) if polled_at else clock.now()
    metadata_columns = {"polled_at": poll_time, "last_offset": lit(last_offset)}
    store.dashboard_polls.upsert(
        dashboard.compute_headline_metrics(*inputs, symbol).withColumns(
            metadata_columns
        )
    )


def poll_until(
    stop: Event, store: Store, symbol: str, interval: timedelta = POLL_INTERVAL
) -> None:
    """Poll at a fixed interval until ``stop`` is set. A slow poll delays the next one."""
    while not stop.is_set():
        next_poll_time = time.monotonic() + interval.total_seconds()
        poll(store, symbol)
        stop.wait(next_poll_time - time.monotonic())


def replay_with_polls(messages: DataFrame, store: Store, symbol: str) -> None:
    """Replay recorded bar messages into the table, polling after each hour's last message.

    Safe to rerun after an interruption: deliveries carry an idempotency token, the sink resumes
    from its checkpoint, and hours that are already logged are skipped.
    """
    hour = clock.floor_to("sent_at", clock.HOUR).alias("polled_at")
    offset = col("msg_offset")
    # One row per hour, so the result is small enough to collect.
    hourly_offsets = messages.groupBy(hour).agg(F.max(offset).alias("last_offset"))
    logged_polls = store.dashboard_polls.read().select(
        "polled_at", lit(True).alias("is_logged")
    )
    schedule = (
        hourly_offsets.join(logged_polls, "polled_at", "left")
        .orderBy("last_offset")
        .collect()
    )

    topic = store.topic("replayed-bars")
    checkpoint = store.checkpoint("replayed-bars")
    sink = BarSink(store.minute_bars, store.refused_bar_messages)
    pending_df = messages
    for polled_at, last_offset, is_logged in schedule:
        if not is_logged:
            topic.deliver(
                pending_df.filter(offset <= last_offset), token=f"to{last_offset}"
            )
            runner.wait(sink.start(topic, checkpoint))
            poll(store, symbol, polled_at, last_offset)
        pending_df = messages.filter(offset > last_offset)
