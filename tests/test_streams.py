"""Multi-batch streaming tests: late data, restarts, failure recovery and redelivery."""

import csv
import json
from datetime import timedelta
from itertools import count

import pytest
from building import (
    at,
    bar,
    bar_json,
    make_bars_df,
    make_messages_df,
    tape_line,
    tick_json,
    make_trade,
)
from comparing import assert_same_rows, collect_rows, collect_values
from pyspark.errors import StreamingQueryException

from candlewright import schemas
from candlewright.jobs import bars, chain, rollup
from candlewright.operators import feed_audit, rollups
from candlewright.plans import tape
from candlewright.session import using_defaults
from candlewright.sources import layouts
from candlewright.sources.datasets import MarketData
from candlewright.sources.tape_files import TapeSource
from candlewright.streaming import bar_stream, runner
from candlewright.streaming.bar_sink import BarSink, ForeignCheckpointError
from candlewright.streaming.progress import ProgressLog
from candlewright.streaming.publisher import TapePublisher

IMMEDIATE_TRIGGER = runner.Pace(interval=timedelta())


class TopicFeeder:
    """Sends batches of test messages to a topic, timestamping the batches one minute apart."""

    def __init__(self, store, name):
        self.topic = store.topic(name)
        self.topic.create()
        self._deliveries = count()

    def send(self, *values: bytes) -> None:
        batch_index = next(self._deliveries)
        metadata = {
            "first_offset": 100 * batch_index,
            "sent_at": f"16:{batch_index:02d}",
        }
        self.topic.deliver(
            make_messages_df(self.topic.spark, values, **metadata).coalesce(1)
        )

    def send_trades(self, *trades: dict) -> None:
        self.send(*map(tick_json, trades))


@pytest.fixture
def feed(store) -> TopicFeeder:
    return TopicFeeder(store, "feed")


def _fail_once_after(action):
    """Wrap an action so its first call completes, then raises before Spark commits the batch."""
    failures = [ConnectionError("lost after writing")]

    def flaky_action(*args):
        action(*args)
        if failures:
            raise failures.pop()

    return flaky_action


LATE_DELIVERIES = [
    [
        make_trade("11:00:30", 10.0),
        make_trade("11:00:10", 9.0),
        make_trade("11:01", 5.0),
    ],
    [make_trade("11:11:00", 11.0), make_trade("11:00:05", 8.0)],
    [
        make_trade("11:12:00", 12.0),
        make_trade("11:00:01", 7.0),
        make_trade("11:01:01", 6.0),
    ],
]
LATE_UPDATES = [
    [(at("11:00"), 9.0, 10.0, 2), (at("11:01"), 5.0, 5.0, 1)],
    [(at("11:00"), 8.0, 10.0, 3), (at("11:11"), 11.0, 11.0, 1)],
    [(at("11:01"), 5.0, 6.0, 2), (at("11:12"), 12.0, 12.0, 1)],
]


def _make_collecting_sink(updates: list) -> bar_stream.BarOutput:
    columns = ["window_start", "open", "close", "trade_count"]
    return lambda batch_df: updates.append(
        sorted(collect_rows(batch_df.select(*columns)))
    )


@pytest.mark.parametrize("as_on_a_cluster", [False, True])
def test_bar_state_and_watermark_survive_restart(
    store, feed, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(runner, "is_single_machine", lambda spark: not as_on_a_cluster)
    updates = []
    for trades in [*LATE_DELIVERIES, []]:
        feed.send_trades(*trades)
        outputs = [_make_collecting_sink(updates)]
        runner.wait(
            bar_stream.start_minute_bars(feed.topic, outputs, store.checkpoint("bars"))
        )
    assert updates == LATE_UPDATES


def test_late_data_handling_is_independent_of_session_config(spark, store, feed):
    config_key = "spark.sql.streaming.statefulOperator.allowMultiple"
    updates = []
    for trades in LATE_DELIVERIES:
        feed.send_trades(*trades)
    with using_defaults(spark, {config_key: "true"}):
        outputs = [_make_collecting_sink(updates)]
        trigger = runner.Pace(batch_size=1)
        runner.wait(
            bar_stream.start_minute_bars(
                feed.topic, outputs, store.checkpoint("b"), trigger
            )
        )
        assert spark.conf.get(config_key) == "true"
    assert updates == LATE_UPDATES


def test_dropped_late_ticks_match_audit_and_are_restored_by_repair(spark, store, feed):
    updates, bars_topic = [], store.topic("bars")
    outputs = [_make_collecting_sink(updates), bar_stream.make_topic_output(bars_topic)]
    progress = ProgressLog(spark, store.path("progress"))
    query = bar_stream.start_minute_bars(
        feed.topic, outputs, store.checkpoint("bars"), IMMEDIATE_TRIGGER
    )
    try:
        for trades in LATE_DELIVERIES:
            feed.send_trades(*trades)
            query.processAllAvailable()
    finally:
        query.stop()
    progress.record(query)
    assert updates == LATE_UPDATES
    progress_df = progress.read(total_messages=8).orderBy("batch_id")
    metrics = collect_rows(
        progress_df.select("input_rows", "backlog", "state_rows", "late_drops")
    )
    assert metrics == [(3, 5, 2, 0), (2, 3, 3, 0), (3, 0, 3, 1)]
    late_ticks_df = feed_audit.late_ticks(feed.topic.read())
    assert collect_values(late_ticks_df.select("trade_time")) == [at("11:00:01")]

    bars.repair_late_bars(feed.topic.read(), bars_topic)
    sink = BarSink(store.minute_bars, store.refused_bar_messages)
    runner.wait(sink.start(bars_topic, store.checkpoint("sink")))
    first_bar = store.minute_bars.read().orderBy("window_start").first()
    assert (first_bar.open, first_bar.trade_count) == (7.0, 4)


def test_replayed_batch_is_not_double_counted(store, feed, capsys):
    table = store.table("bars", layouts.UNVALIDATED_BARS)
    outputs = [bar_stream.to_console, _fail_once_after(table.upsert)]
    feed.send_trades(make_trade(), make_trade())
    with pytest.raises(StreamingQueryException, match="lost after writing"):
        runner.wait(
            bar_stream.start_minute_bars(feed.topic, outputs, store.checkpoint("bars"))
        )
    feed.send_trades(make_trade())
    runner.wait(
        bar_stream.start_minute_bars(feed.topic, outputs, store.checkpoint("bars"))
    )
    assert collect_values(table.read().select("trade_count")) == [3]
    assert "AAA" in capsys.readouterr().out


@pytest.mark.parametrize("drop_repeats", [False, True])
@pytest.mark.parametrize("as_on_a_cluster", [False, True])
def test_batch_is_recomputed_identically_after_cache_loss(
    spark, store, feed, monkeypatch, as_on_a_cluster, drop_repeats
):
    monkeypatch.setattr(runner, "is_single_machine", lambda spark: not as_on_a_cluster)
    table = store.table("bars", layouts.UNVALIDATED_BARS)
    checkpoint = store.checkpoint("bars")
    outputs = [lambda batch_df: spark.catalog.clearCache(), table.upsert]
    for rate in (9.0, 10.0):
        feed.send_trades(*(make_trade(rate=rate, symbol=str(i)) for i in range(30)))
        runner.wait(
            bar_stream.start_minute_bars(
                feed.topic, outputs, checkpoint, drop_repeats=drop_repeats
            )
        )
    assert collect_values(table.read().select("trade_count")) == [2] * 30


def test_deduplicates_ticks_across_restart(store, feed):
    table = store.table("bars", layouts.UNVALIDATED_BARS)
    checkpoint = store.checkpoint("bars")
    for trades in (
        [make_trade(), make_trade(), make_trade(buyer=None)],
        [make_trade(buyer=None), make_trade(rate=9.0)],
    ):
        feed.send_trades(*trades)
        runner.wait(
            bar_stream.start_minute_bars(
                feed.topic, [table.upsert], checkpoint, drop_repeats=True
            )
        )
    assert collect_values(table.read().select("trade_count")) == [3]


def test_sink_recovers_from_failure_and_keeps_rollup_consistent(spark, store, feed):
    table = store.minute_bars
    rollup_table = store.five_minute_bars
    bars.load_bars(
        make_bars_df(spark, [bar("11:00"), bar("11:01"), bar("12:00")]), table
    )
    rollup.rebuild_rollup(table.read(), rollup_table)
    sink = BarSink(table, store.refused_bar_messages, rollup_table)
    table.upsert = _fail_once_after(table.upsert)
    feed.send(bar_json(bar("11:01", volume=9)), b"{", bar_json(bar("11:01", volume=3)))
    with pytest.raises(StreamingQueryException, match="lost after writing"):
        runner.wait(sink.start(feed.topic, store.checkpoint("sink")))
    feed.send(bar_json(bar("11:07", volume=5)))
    runner.wait(
        sink.start(feed.topic, store.checkpoint("sink"), runner.Pace(batch_size=1))
    )

    stored_df = table.read().orderBy("window_start")
    actual_rows = collect_rows(
        stored_df.select("volume", stored_df.ingested_at.isNotNull())
    )
    assert actual_rows == [(100, False), (3, True), (5, True), (100, False)]
    assert (sink.upserted, sink.rejected) == (3, 1)
    assert collect_values(store.refused_bar_messages.read().select("msg_value")) == [
        b"{"
    ]
    assert_same_rows(rollup_table.read(), rollups.roll_up(table.read()))


def test_newer_topic_overwrites_older_topic_despite_lower_offsets(store):
    sink = BarSink(store.minute_bars, store.refused_bar_messages)
    for name, volumes in {"old": [1, 2, 3], "new": [4]}.items():
        feed = TopicFeeder(store, name)
        feed.send(*(bar_json(bar(volume=volume)) for volume in volumes))
        runner.wait(sink.start(feed.topic, store.checkpoint(name)))
    assert collect_values(store.minute_bars.read().select("volume")) == [4]
    with pytest.raises(ForeignCheckpointError):
        sink.start(feed.topic, store.checkpoint("old"))


def test_last_write_wins_across_topics_and_replay_is_idempotent(store):
    table = store.minute_bars
    feeds = {name: TopicFeeder(store, name) for name in "AB"}

    def send_and_ingest(name: str, *closes: float) -> list[float]:
        for close in closes:
            feeds[name].send(bar_json(bar(close=close)))
        sink = BarSink(table, store.refused_bar_messages)
        runner.wait(sink.start(feeds[name].topic, store.checkpoint(name)))
        return collect_values(table.read().select("close"))

    assert [
        send_and_ingest("A", 1.0),
        send_and_ingest("B", 2.0),
        send_and_ingest("A", 3.0),
    ] == [[1.0], [2.0], [3.0]]
    table.upsert = _fail_once_after(table.upsert)
    with pytest.raises(StreamingQueryException, match="lost after writing"):
        send_and_ingest("A", 4.0)
    assert send_and_ingest("B", 5.0) == send_and_ingest("A") == [5.0]


def test_highest_offset_wins_within_topic_regardless_of_batch_order(spark, store, feed):
    for offset in (9, 3):
        feed.topic.deliver(
            make_messages_df(spark, [bar_json(bar(volume=offset))], first_offset=offset)
        )
    sink = BarSink(store.minute_bars, store.refused_bar_messages)
    runner.wait(
        sink.start(feed.topic, store.checkpoint("sink"), runner.Pace(batch_size=1))
    )
    assert collect_values(store.minute_bars.read().select("volume")) == [9]


def test_file_is_published_exactly_once_despite_failure(spark, store, tmp_path):
    tape_path = tmp_path / "tape.csv"
    topic = store.topic("ticks")
    tape_path.write_text(
        "\n".join([",".join(schemas.TRADE), tape_line(make_trade()), "Page 1"])
    )
    topic.publish = _fail_once_after(topic.publish)
    publisher = TapePublisher(topic, store.rejected_lines)
    with pytest.raises(StreamingQueryException, match="lost after writing"):
        runner.wait(
            publisher.start(TapeSource(spark, tape_path), store.checkpoint("publish"))
        )
    runner.wait(
        publisher.start(TapeSource(spark, tape_path), store.checkpoint("publish"))
    )
    assert publisher.summary() == "read 2 records, sent 1, failed 1, delivery errors 1"
    assert topic.read().count() == store.rejected_lines.read().count() == 1


@pytest.mark.parametrize("market", ["sample", "awkward"])
def test_published_messages_match_source_lines(spark, markets, market):
    lines = collect_rows(MarketData(spark, markets[market]).tape_files.read())
    rejected_keys = {
        row[:2] for row in collect_rows(tape.tape_line_rejects(spark, markets[market]))
    }
    parsers = [str, str, int, int, int, float, float, str, str]
    expected = []
    for *line_key, text in lines:
        if (
            text
            and not text.startswith("contract_no,")
            and tuple(line_key) not in rejected_keys
        ):
            fields = zip(parsers, next(csv.reader([text])), strict=True)
            expected.append(
                (
                    *line_key,
                    *(parse(field) if field else None for parse, field in fields),
                )
            )
    published = collect_rows(tape.tape_publish(spark, markets[market]))
    assert_same_rows([row[:2] + row[4:] for row in published], expected)
    for _, _, key, value, *fields in published:
        assert key == fields[1]
        assert [json.loads(value).get(name) for name in schemas.TRADE] == fields


def test_pipeline_processes_new_files_incrementally(spark, store, tmp_path):
    tape_dir = tmp_path / "tape"
    tape_dir.mkdir()
    for name, trades in {
        "a": [make_trade(rate=9.0)],
        "b": [make_trade(), make_trade("11:01", None)],
    }.items():
        (tape_dir / f"{name}.csv").write_text("\n".join(map(tape_line, trades)))
        chain.run_stages(chain.build_tape_stages(TapeSource(spark, tape_dir), store))
    stored_df = store.minute_bars.read().select("open", "close", "trade_count")
    assert collect_rows(stored_df) == [(9.0, 10.0, 2)]
    assert collect_values(store.refused_bar_messages.read().select("field_name")) == [
        "open"
    ]


def test_small_batch_size_does_not_drop_tape_ticks_as_late(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MIN_ROWS_PER_TASK", 1)
    trades = [
        make_trade(time, symbol=symbol)
        for time in ("11:00", "14:00")
        for symbol in "ABC"
    ]
    (tmp_path / "tape.csv").write_text("\n".join(map(tape_line, trades)))
    stages = chain.build_tape_stages(TapeSource(spark, tmp_path / "tape.csv"), store)
    with using_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        chain.run_stages(stages, runner.Pace(batch_size=1))
    assert sum("part-" in path for path in store.topic("ticks").read().inputFiles()) > 1
    assert store.minute_bars.read().count() == len(trades)


def test_live_stage_failure_stops_all_queries(spark, store, feed):
    feed.send_trades(make_trade())
    outputs = [_fail_once_after(bar_stream.to_console)]
    checkpoint = store.checkpoint("failing")
    stages = [
        *chain.build_feed_stages(TopicFeeder(store, "idle").topic, store),
        lambda trigger: bar_stream.start_minute_bars(
            feed.topic, outputs, checkpoint, trigger
        ),
    ]
    with pytest.raises(StreamingQueryException, match="lost after writing"):
        chain.run_stages(stages, runner.LIVE_TRIGGER)
    assert not spark.streams.active
