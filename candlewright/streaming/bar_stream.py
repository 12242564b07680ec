"""Streaming aggregation of the trade topic into bars."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlewright.functions import clock
from candlewright.operators import bars
from candlewright.operators.bar_messages import encode_bars
from candlewright.operators.rollups import FIVE_MINUTES
from candlewright.operators.ticks import TICK_FIELDS, has_small_bars, read_ticks
from candlewright.sources.files import Folder
from candlewright.sources.table import Table, is_scattered
from candlewright.sources.topics import Topic
from candlewright.streaming import runner

CONSOLE_ROWS = 20

BarOutput = Callable[[DataFrame], None]


def make_topic_output(topic: Topic) -> BarOutput:
    """Create an output that publishes bars as JSON messages keyed by symbol."""
    topic.create()
    return lambda changed: topic.publish(encode_bars(changed))


def make_table_output(table: Table) -> BarOutput:
    """Create an output that upserts bars, repartitioning them only if they span many days."""
    return lambda changed: table.upsert(
        changed, gather=is_scattered(changed, "window_start")
    )


def to_console(changed: DataFrame) -> None:
    """Print some of the changed bars for debugging."""
    changed.show(CONSOLE_ROWS, truncate=False)


def start_minute_bars(
    source: Topic,
    outputs: Sequence[BarOutput],
    checkpoint: str,
    pace: runner.Pace = runner.BACKLOG_TRIGGER,
    drop_repeats: bool = False,
) -> StreamingQuery:
    """Aggregate one-minute bars per symbol and write new or updated bars to every output.

    All outputs share one query, so the topic is read once and state is not duplicated. Each update
    contains the full bar, so redelivery is safe for consumers that keep the latest version per key.

    With ``drop_repeats``, ticks are deduplicated on all nine fields. That shuffle spreads a bar's
    ticks across all tasks and makes partial aggregation ineffective, so a backlog of small bars is
    repartitioned before aggregating.
    """
    if drop_repeats:
        raw_ticks = read_ticks(source.stream(pace.batch_size)).select(*TICK_FIELDS)
        ticks = runner.deduplicate_ticks(raw_ticks, pace)
    else:
        ticks = runner.read_tick_stream(source, pace, bars.BAR_INPUT_COLUMNS)
    should_repartition = drop_repeats and _is_backlog_of_small_bars(
        source, checkpoint, pace
    )
    minute_bars = bars.build_time_bars(ticks, gather=should_repartition)

    def write_batch(changed: runner.MicroBatch) -> None:
        for output in outputs:
            output(changed.rows)

    return runner.start_foreach_batch_query(
        minute_bars, write_batch, "minute-bars", checkpoint, pace
    )


def _is_backlog_of_small_bars(
    source: Topic, checkpoint: str, pace: runner.Pace
) -> bool:
    """Return whether this is a new, bounded query over a topic with few ticks per bar.

    Only a new, bounded query can be checked up front: its input is the topic's current contents.
    """
    is_new = not Folder(source.spark, checkpoint).exists("offsets")
    return is_new and pace.interval is None and has_small_bars(source.read())


def start_finalized_bar_stream(
    source: Topic,
    path: str,
    checkpoint: str,
    pace: runner.Pace = runner.BACKLOG_TRIGGER,
    window_duration: timedelta = FIVE_MINUTES,
) -> StreamingQuery:
    """Append each finalized bar once, after the watermark passes the end of its window."""
    ticks = runner.read_tick_stream(source, pace, bars.BAR_INPUT_COLUMNS)
    finalized_bars = bars.build_time_bars(ticks, window_duration, round_vwap=False)
    output_df = finalized_bars.withColumn("trade_date", clock.to_date("window_start"))
    return runner.start_append_query(output_df, path, "closed-bars", checkpoint, pace)
