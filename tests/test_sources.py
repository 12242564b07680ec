from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from threading import Barrier
from types import SimpleNamespace

import pytest
from building import at, make_df
from comparing import collect_rows, collect_values
from pyspark.sql.functions import lit

from candlewright import schemas
from candlewright.session import run_concurrently, using_defaults
from candlewright.sources import topics, workspace
from candlewright.sources.datasets import MarketData
from candlewright.sources.files import Folder
from candlewright.sources.tape_files import TapeSource


def _make_keyed_messages_df(spark, *pairs):
    rows = [
        {"msg_key": key, "msg_value": str(seq_no), "place": seq_no}
        for key, seq_no in pairs
    ]
    return make_df(
        spark, rows, {"msg_key": "string", "msg_value": "string", "place": "int"}
    )


def test_folder_topic_partitions_by_key_and_preserves_order(spark, store):
    topic = store.topic("ticks")
    unsorted_df = _make_keyed_messages_df(spark, ("B", 4), ("A", 2), ("B", 3), ("A", 1))
    topic.publish(topic.arrange(unsorted_df, "msg_key", "place"))
    topic.publish(_make_keyed_messages_df(spark))
    topic.publish(_make_keyed_messages_df(spark, ("A", 5)))
    published_df = topic.read().orderBy("msg_key", "msg_offset")
    assert collect_values(published_df.select("msg_value")) == [
        b"1",
        b"2",
        b"5",
        b"3",
        b"4",
    ]
    assert published_df.select("msg_key", "partition_no").distinct().count() == 2


@pytest.mark.parametrize("files", ["2", "16"])
def test_offsets_are_contiguous_across_files_and_deliveries(spark, store, files):
    topic = store.topic("ticks")
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with using_defaults(
        spark, no_coalesce_settings | {topics.DELIVERY_FILES_SETTING: files}
    ):
        for seq_range in (range(200), range(200, 201), range(201, 300)):
            messages_df = _make_keyed_messages_df(
                spark, *(("AAAABCDEFG"[seq_no % 10], seq_no) for seq_no in seq_range)
            )
            topic.publish(topic.arrange(messages_df, "msg_key", "place"))
    published = topic.read({"place": "int"}).orderBy("msg_offset").collect()
    assert sorted(row.place for row in published) == list(range(300))
    for partition_no in range(topic.partitions):
        offsets = [
            row.msg_offset for row in published if row.partition_no == partition_no
        ]
        assert offsets == list(range(len(offsets)))
    hot_key_sequence = [row.place for row in published if row.msg_key == b"A"]
    assert hot_key_sequence == sorted(hot_key_sequence)


def test_only_one_concurrent_writer_creates_each_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    barrier = Barrier(4)
    original_reveal = folder.reveal
    folder.reveal = lambda staged, name: (barrier.wait(), original_reveal(staged, name))

    def try_write(name: str, text: str) -> bool:
        with suppress(FileExistsError):
            folder.write_text(name, text)
            return True
        return False

    for name in map(str, range(20)):
        succeeded = run_concurrently(
            spark, [partial(try_write, name, str(writer_id)) for writer_id in range(4)]
        )
        assert sum(succeeded) == 1 and folder.read_text(name) == str(
            succeeded.index(True)
        )


def test_publish_is_idempotent_per_token(spark, store):
    topic = store.topic("ticks")
    for token in ("run-1", "run-1", "run-11"):
        topic.publish(_make_keyed_messages_df(spark, ("A", 1)), token=token)
    assert topic.read().count() == 2


def test_kafka_uri_is_parsed_into_connector_options(spark):
    topic = topics.open_topic(spark, "kafka://one:9092,two:9092/ticks")
    consumer_opts = topic.consumer_options(500)
    producer_opts = topic.producer_options()
    assert consumer_opts["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert consumer_opts["subscribe"] == producer_opts["topic"] == "ticks"
    assert (
        consumer_opts["startingOffsets"],
        consumer_opts["maxOffsetsPerTrigger"],
    ) == ("earliest", "500")
    assert (producer_opts["kafka.acks"], producer_opts["kafka.enable.idempotence"]) == (
        "all",
        "true",
    )
    with pytest.raises(ValueError):
        topics.open_topic(spark, "kafka://one:9092")


def test_kafka_records_convert_to_messages_in_exchange_time_zone(spark):
    record = {
        "key": b"A",
        "value": b"{}",
        "topic": "ticks",
        "partition": 2,
        "offset": 2**40,
    }
    record["timestamp"] = datetime(2021, 1, 4, 5, 15, tzinfo=UTC)
    records_df = spark.range(1).select(
        *(lit(value).alias(name) for name, value in record.items())
    )
    messages_df = topics.from_kafka_records(records_df)
    assert dict(messages_df.dtypes) == schemas.MESSAGE
    assert collect_rows(messages_df) == [("ticks", 2, 2**40, at("11:00"), b"A", b"{}")]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        name: [f"{name} {n}" * (n % 3) for n in range(1, 400)]
        for name in ("a.csv", "b.csv")
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    with using_defaults(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_lines = collect_rows(TapeSource(spark, tmp_path).read())
    assert sorted(numbered_lines) == [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def test_line_numbers_restart_for_same_file_name_in_different_folders(spark, tmp_path):
    root = tmp_path / "a tape"
    names = ["day=1/tape.csv", "day=2/tape.csv", "é+ 100%/tape.csv"]
    for name in names:
        (root / name).parent.mkdir(parents=True)
        (root / name).write_text("a\nb")
    expected = [(name, *line) for name in names for line in enumerate("ab", 1)]
    assert sorted(collect_rows(TapeSource(spark, root).read())) == expected
    assert TapeSource(spark, root / names[0]).read().first().file_name == "tape.csv"


def test_missing_source_error_includes_path(spark, tmp_path):
    data = MarketData(spark, tmp_path)
    for read in (lambda: data.trades, lambda: data.tape_files, data.tick_topic.stream):
        with pytest.raises(FileNotFoundError, match=tmp_path.name):
            read()


def _make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given settings."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = _make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_workspace_path(configured_session, "test").startswith(
        "hdfs:///shared/candlewright/test-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(_make_fake_cluster_session({}))


def test_using_defaults_preserves_explicit_settings_and_resets_on_exit(spark):
    with using_defaults(
        spark, {"spark.sql.shuffle.partitions": "3", "test.setting": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("test.setting") == "on"
    assert spark.conf.get("test.setting", None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
