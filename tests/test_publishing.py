"""Tests for tape publishing: atomic folder deliveries, bounded Kafka waves and progress logs."""

import json
import logging
import os
from datetime import timedelta
from itertools import groupby

import pytest
from awkward_market import write_market
from building import at, tape_line, make_trade
from comparing import assert_same_rows, collect_rows
from pyspark.sql.functions import spark_partition_id

from candlewright import schemas
from candlewright.jobs import chain
from candlewright.plans.tape import publish_progress_log
from candlewright.session import using_defaults
from candlewright.sources import layouts
from candlewright.sources.tape_files import TapeSource
from candlewright.sources.topics import DELIVERY_FILES_SETTING, FolderTopic, KafkaTopic
from candlewright.streaming import bar_stream, publisher, runner, waves
from candlewright.streaming.publisher import TapePublisher

MANY_FILES_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    DELIVERY_FILES_SETTING: "8",
}


@pytest.fixture
def publish(spark, store, tmp_path):
    tape_dir = tmp_path / "tape"
    tape_dir.mkdir()

    def publish_file(name: str, trades: list[dict], topic) -> None:
        (tape_dir / name).write_text("\n".join(map(tape_line, trades)))
        tape_publisher = TapePublisher(topic, store.rejected_lines)
        runner.wait(
            tape_publisher.start(
                TapeSource(spark, tape_dir), store.checkpoint("publish")
            )
        )

    return publish_file


def test_rate_limited_stream_reads_whole_deliveries_without_data_loss(
    spark, store, publish, monkeypatch
):
    monkeypatch.setattr(runner, "MIN_ROWS_PER_TASK", 1)
    topic = store.topic("ticks")
    with using_defaults(spark, MANY_FILES_SETTINGS):
        for day, symbols in {
            "2021-01-04": "ABCDE",
            "2021-01-05": "A",
            "2021-01-06": "ABC",
        }.items():
            times = [f"{day} {time}" for time in ("11:00", "14:00", "11:30")]
            publish(
                f"{day}.csv",
                [make_trade(t, symbol=s) for t in times for s in symbols],
                topic,
            )
    assert sum("part-" in path for path in topic.read().inputFiles()) > 8

    def run_stream(name: str, trigger: runner.Pace):
        table = store.table(name, layouts.UNVALIDATED_BARS)
        query = bar_stream.start_minute_bars(
            topic, [table.upsert], store.checkpoint(name), trigger
        )
        runner.wait(query)
        return table.read(), [
            progress.numInputRows for progress in query.recentProgress
        ]

    rate_limited_df, batch_sizes = run_stream("capped", runner.Pace(batch_size=1))
    assert batch_sizes == [15, 3, 9] and rate_limited_df.count() == 27
    assert_same_rows(rate_limited_df, run_stream("uncapped", runner.BACKLOG_TRIGGER)[0])


def test_rate_limited_chain_loses_no_data_when_file_mtimes_are_reversed(
    spark, store, tmp_path
):
    tape_dir = tmp_path / "tape"
    tape_dir.mkdir()
    for age_minutes, time in enumerate(["11:00", "12:00", "13:00"]):
        path = tape_dir / f"part-{age_minutes}.csv"
        path.write_text(tape_line(make_trade(time)))
        os.utime(path, (0, path.stat().st_mtime - 60 * age_minutes))
    stages = chain.build_tape_stages(TapeSource(spark, tape_dir), store)
    chain.run_stages(stages, runner.Pace(batch_size=1))
    assert store.minute_bars.read().count() == 3


class RecordingKafka(KafkaTopic):
    """Fake Kafka topic that records the payloads of each publish call by Spark partition."""

    def __init__(self, spark):
        super().__init__(spark, "unused:9092", "ticks")
        self.sends = []

    def publish(self, messages, token=""):
        rows = collect_rows(messages.select(spark_partition_id(), "msg_value"))
        by_partition = groupby(rows, lambda row: row[0])
        self.sends.append(
            [[json.loads(value) for _, value in group] for _, group in by_partition]
        )


def test_kafka_waves_are_bounded_and_preserve_per_symbol_order(
    spark, publish, monkeypatch
):
    monkeypatch.setattr(waves, "MAX_WAVE_ROWS", 40)
    times = (
        ["11:00"] * 90
        + [f"11:{minute:02d}" for minute in range(1, 19)]
        + [None, "14:00"]
    )
    trades = [
        make_trade(t, symbol="AAABC"[n % 5], contract_no=f"{n:03d}")
        for n, t in enumerate(times)
    ]
    topic = RecordingKafka(spark)
    with using_defaults(spark, MANY_FILES_SETTINGS):
        publish("tape.csv", trades, topic)

    assert [sum(map(len, wave)) for wave in topic.sends] == [40, 40, 14, 5, 5, 5, 1]
    published = [
        tick for wave in topic.sends for partition in wave for tick in partition
    ]
    for symbol in "ABC":
        contract_numbers = (
            [t["contract_no"] for t in rows if t["symbol"] == symbol]
            for rows in (published, trades)
        )
        assert next(contract_numbers) == next(contract_numbers)
    for wave in topic.sends:
        symbols = [
            symbol
            for partition in wave
            for symbol in {tick["symbol"] for tick in partition}
        ]
        timestamps = [
            at(tick["trade_time"])
            for partition in wave
            for tick in partition
            if "trade_time" in tick
        ]
        assert len(symbols) == len(set(symbols))
        assert max(timestamps) - min(timestamps) < timedelta(minutes=5)


def test_publish_progress_is_logged_and_recorded_per_file(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(publisher, "MILESTONE", 2)
    header = ",".join(schemas.TRADE)
    valid = tape_line(make_trade())
    files = {
        "a": [header, valid, "", valid, "Page 1", valid],
        "b": [header, valid, valid],
        "c": [header],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines)
    ]
    with caplog.at_level(logging.INFO, publisher.log.name):
        log_rows = sorted(
            collect_rows(
                publish_progress_log(spark, write_market(tmp_path, tape_lines=lines))
            )
        )
    assert [row[:6] for row in log_rows] == [
        ("a", 2, False, 5, 40.0, None),
        ("a", 3, True, 5, 60.0, 1),
        ("b", 2, False, 2, 100.0, None),
        ("b", 2, True, 2, 100.0, 0),
        ("c", 0, True, 0, None, 0),
    ]
    assert 0 < log_rows[0][6] < log_rows[1][6] < log_rows[2][6] == log_rows[3][6]
    assert [row[7] for row in log_rows] == [row[1] / row[6] for row in log_rows]
    assert all(f"sent {count} of 5" in caplog.text for count in (2, 4, 5))


class RecordingFolder(FolderTopic):
    """Folder topic that records the number of range partitions in each delivery."""

    def __init__(self, spark, path):
        super().__init__(spark, path)
        self.ranges = []

    def publish(self, messages, token=""):
        self.ranges.append(messages.rdd.getNumPartitions())
        super().publish(messages, token)


@pytest.mark.parametrize(("rows_per_task", "ranges"), [(4, [3, 3, 1]), (1, [8, 8, 4])])
def test_range_partition_count_scales_with_wave_size(
    spark, store, tmp_path, monkeypatch, rows_per_task, ranges
):
    monkeypatch.setattr(publisher, "MILESTONE", 30)
    monkeypatch.setattr(runner, "MIN_ROWS_PER_TASK", rows_per_task)
    symbols = "DAAACAAABA" * 7
    tape_path = tmp_path / "tape.csv"
    tape_path.write_text(
        "\n".join(tape_line(make_trade(symbol=symbol)) for symbol in symbols)
    )
    topic = RecordingFolder(spark, tmp_path / "ticks")
    tape_publisher = TapePublisher(topic, store.rejected_lines, store.publish_progress)
    with using_defaults(spark, MANY_FILES_SETTINGS):
        runner.wait(
            tape_publisher.start(
                TapeSource(spark, tape_path), store.checkpoint("publish")
            )
        )

    published = (
        topic.read(publisher.LINE_ORDER_SCHEMA)
        .orderBy("partition_no", "msg_offset")
        .collect()
    )
    assert sorted((m.line_no, m.msg_key.decode()) for m in published) == list(
        enumerate(symbols, 1)
    )
    for partition_no in range(topic.partitions):
        messages = [m for m in published if m.partition_no == partition_no]
        sort_keys = [((m.line_no - 1) // 30, m.msg_key, m.line_no) for m in messages]
        assert sort_keys == sorted(sort_keys)
        assert [m.msg_offset for m in messages] == list(range(len(messages)))
    assert topic.ranges == ranges
