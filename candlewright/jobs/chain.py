"""End-to-end pipeline from tape files to the bar table.

::

    tape files -> trade topic -> one-minute bars -> bar topic -> bar table

Each stage is a streaming query with its own checkpoint, and stages communicate only through
topics. Any stage can stop, fail or run independently, and resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from threading import Event

from pyspark.sql.streaming import StreamingQuery

from candlewright.sources.store import Store
from candlewright.sources.tape_files import TapeSource
from candlewright.sources.topics import Topic
from candlewright.streaming import bar_stream, runner
from candlewright.streaming.bar_sink import BarSink
from candlewright.streaming.publisher import TapePublisher

Stage = Callable[[runner.Pace], StreamingQuery]


def build_feed_stages(
    tick_topic: Topic, store: Store, bar_topic: Topic | None = None
) -> list[Stage]:
    """Build the stages from trade topic to bar table, using the store's bar topic by default."""
    bar_topic = bar_topic or store.topic("bars")
    outputs = [bar_stream.make_topic_output(bar_topic)]
    sink = BarSink(store.minute_bars, store.refused_bar_messages)
    return [
        partial(
            bar_stream.start_minute_bars,
            tick_topic,
            outputs,
            store.checkpoint("minute-bars"),
        ),
        partial(sink.start, bar_topic, store.checkpoint("bar-sink")),
    ]


def build_tape_stages(
    source: TapeSource,
    store: Store,
    tick_topic: Topic | None = None,
    bar_topic: Topic | None = None,
) -> list[Stage]:
    """Build the stages from tape files to bar table, using the store's topics by default."""
    tick_topic = tick_topic or store.topic("ticks")
    publisher = TapePublisher(tick_topic, store.rejected_lines)
    publish_stage = partial(publisher.start, source, store.checkpoint("publish-tape"))
    return [publish_stage, *build_feed_stages(tick_topic, store, bar_topic)]


def run_stages(
    stages: Sequence[Stage],
    trigger: runner.Pace = runner.BACKLOG_TRIGGER,
    stop_event: Event | None = None,
    on_poll: Callable[[StreamingQuery], None] = lambda query: None,
) -> None:
    """Run stages sequentially in backlog mode, or concurrently until stopped in live mode."""
    if trigger.interval is None:
        for start_stage in stages:
            if not (stop_event and stop_event.is_set()):
                runner.wait(start_stage(trigger), on_poll=on_poll, stop=stop_event)
        return
    with ExitStack() as stack:
        queries = []
        for start_stage in stages:
            queries.append(start_stage(trigger))
            stack.callback(queries[-1].stop)
        runner.wait(*queries, on_poll=on_poll, stop=stop_event)
