"""Keyed message topics, backed by Kafka or by a folder of Parquet files.

Both backends return the :data:`candlewright.schemas.MESSAGE` schema, so jobs can use them
interchangeably.
"""

import json
from contextlib import suppress
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from candlewright import schemas
from candlewright.functions import clock
from candlewright.session import get_recommended_settings, using_defaults
from candlewright.sources.files import Folder, resolve_stream_path
from candlewright.sources.workspace import checkpoint_dataframe

KAFKA_SCHEME = "kafka://"

# Consumers start at the earliest offset, keep running when old messages have expired, and split
# large partitions across several tasks.
KAFKA_CONSUMER_OPTIONS = {
    "startingOffsets": "earliest",
    "failOnDataLoss": "false",
    "maxRecordsPerPartition": "500000",
}

# Producers wait for all replicas, retry idempotently, and send compressed batches.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.retries": "3",
    "kafka.compression.type": "snappy",
    "kafka.linger.ms": "10",
    "kafka.batch.size": "65536",
}

# Maximum write tasks per delivery for a new folder topic. Defaults to the shuffle partition count;
# lower it for topics that receive small live deliveries on a large cluster.
DELIVERY_FILES_SETTING = "spark.candlewright.topic.filesPerDelivery"

_DELIVERY_FILES_MARKER = "_files_per_delivery"
_DELIVERY_NUMBER_GLOB = "[0-9]" * 10
_NEXT_OFFSETS_FILE = "_next_offsets.json"


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    # Publishing is not atomic: consumers see each message as it is sent and may stop at any offset.
    delivers_whole = False

    def __init__(self, spark: SparkSession, servers: str, name: str):
        self.spark = spark
        self.servers = servers
        self.name = name
        self.address = f"{KAFKA_SCHEME}{servers}/{name}"

    def consumer_options(self, batch_size: int | None = None) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        rate_limit = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        return {**source_options, **KAFKA_CONSUMER_OPTIONS, **rate_limit}

    def producer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        sink_options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return {**sink_options, **KAFKA_PRODUCER_OPTIONS}

    def create(self) -> None:
        """No-op: topics are provisioned with the brokers."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        reader = self.spark.read.format("kafka").options(**self.consumer_options())
        return from_kafka_records(reader.load())

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream from the earliest offset, with at most ``batch_size`` messages per micro-batch."""
        reader = self.spark.readStream.format("kafka").options(
            **self.consumer_options(batch_size)
        )
        return from_kafka_records(reader.load())

    @staticmethod
    def arrange(
        df: DataFrame, key: str, *order_by: str, max_ranges: int | None = None
    ) -> DataFrame:
        """Repartition and sort rows so that each key's messages are published in order.

        Kafka only guarantees ordering per producer, so each key is sent by a single task. Pass one
        chunk at a time to bound that task's size. Keys are hash-partitioned, so ``max_ranges`` is
        ignored.
        """
        return df.repartition(key).sortWithinPartitions(*order_by)

    def publish(self, messages: DataFrame, token: str = "") -> None:
        """Publish ``msg_key`` and ``msg_value`` at least once. ``token`` is ignored."""
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.producer_options()).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka's record columns to the message schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        clock.to_exchange_time("timestamp").alias("sent_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


class FolderTopic:
    """A Parquet-backed topic: a recording, or a folder that one producer at a time appends to.

    Each append is a *delivery*: an atomically committed subfolder ``<number>-<token>``. Each
    partition's offsets are contiguous across deliveries.

    Spark's file source limits micro-batches by file count. To align them with delivery boundaries,
    all deliveries in a topic are padded with empty files to the same file count.
    """

    delivers_whole = True

    def __init__(self, spark: SparkSession, path: str, num_partitions: int = 3):
        self.spark = spark
        self.partitions = num_partitions
        self._folder = Folder(spark, path)
        self.address = self._folder.path
        self.name = self._folder.path.rpartition("/")[2].removesuffix(".parquet")

    def create(self) -> None:
        """Create the folder so that consumers can start before the first delivery."""
        if not self._folder.exists(_DELIVERY_FILES_MARKER):
            with using_defaults(self.spark, get_recommended_settings(self.spark)):
                shuffle_partitions = self.spark.conf.get("spark.sql.shuffle.partitions")
            num_files = self.spark.conf.get(DELIVERY_FILES_SETTING, shuffle_partitions)
            # A producer and a consumer may race to create the marker.
            with suppress(FileExistsError):
                self._folder.write_text(_DELIVERY_FILES_MARKER, num_files)

    def read(self, extra_columns: schemas.Schema | None = None) -> DataFrame:
        """Read all messages currently in the topic, optionally with extra stored columns."""
        return self._load(self.spark.read, self._folder.path, extra_columns)

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream from the beginning, with at most ``batch_size`` whole deliveries per micro-batch.

        In a recorded topic, each file counts as one delivery.
        """
        reader = self.spark.readStream
        path = resolve_stream_path(self.spark, self._folder.path)
        if batch_size:
            if not self._folder.is_file() and not self._folder.last_name("*"):
                self.create()
            max_files = min(batch_size * self._files_per_delivery(), 2**31 - 1)
            # Disable the listing cache, whose leftover files could end a batch mid-delivery.
            reader = reader.options(maxFilesPerTrigger=max_files, maxCachedFiles=0)
        return self._load(reader, path)

    @staticmethod
    def arrange(
        df: DataFrame, key: str, *order_by: str, max_ranges: int | None = None
    ) -> DataFrame:
        """Sort rows so that each key's messages are published contiguously and in order.

        Rows are range-partitioned, so a hot key spans several consecutive files. Spark creates one
        range per shuffle partition and collects a few hundred sample keys per range. Set
        ``max_ranges`` for a small delivery, or the sample may include all of its keys.
        """
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        if max_ranges and max_ranges < shuffle_partitions:
            partitioned_df = df.repartitionByRange(max_ranges, key, *order_by)
            return partitioned_df.sortWithinPartitions(key, *order_by)
        return df.orderBy(key, *order_by)

    def publish(self, messages: DataFrame, token: str = "") -> None:
        """Append ``msg_key``, ``msg_value`` and any extra columns as one delivery.

        ``token`` is an idempotency key: the write is skipped if it was already delivered.
        """
        self.create()
        if self._has_delivered(token):
            return
        indexed_df = self._placed(messages)
        # One row per file and partition; the topic's settings bound both, so collecting is safe.
        run_stats = indexed_df.groupBy("_run", "partition_no").agg(
            F.min("_place"), F.count("*")
        )
        offsets = self._next_offsets()
        shifts = [0] * (self._files_per_delivery() * self.partitions)
        for run_id, partition_no, first_position, count in sorted(run_stats.collect()):
            shifts[run_id] = offsets.get(partition_no, 0) - first_position
            offsets[partition_no] = offsets.get(partition_no, 0) + count
        offset_shift = from_json(lit(json.dumps(shifts)), "array<bigint>")[col("_run")]
        delivery_df = indexed_df.select(
            lit(self.name).alias("topic"),
            "partition_no",
            (col("_place") + offset_shift).alias("msg_offset"),
            clock.now().alias("sent_at"),
            col("msg_key").cast("binary"),
            col("msg_value").cast("binary"),
            *(name for name in messages.columns if name not in schemas.MESSAGE),
        )
        self._add_delivery(delivery_df, offsets, token)

    def deliver(self, messages: DataFrame, token: str = "") -> None:
        """Append messages as one delivery, preserving their offsets and arrival times."""
        self.create()
        if self._has_delivered(token):
            return
        end_offsets = (
            messages.groupBy("partition_no").agg(F.max("msg_offset") + 1).collect()
        )
        offsets = dict(
            sorted([*self._next_offsets().items(), *map(tuple, end_offsets)])
        )
        self._add_delivery(
            messages.coalesce(self._files_per_delivery()), offsets, token
        )

    def _placed(self, messages: DataFrame) -> DataFrame:
        """Assign messages to files in order; ``_run`` identifies a (file, topic partition) pair."""
        partition_no = pmod(xxhash64("msg_key"), lit(self.partitions))
        position = monotonically_increasing_id()
        num_files = self._files_per_delivery()
        df = checkpoint_dataframe(
            messages.withColumns({"partition_no": partition_no, "_at": position})
        )
        if df.rdd.getNumPartitions() > num_files:
            df = checkpoint_dataframe(df.repartitionByRange(num_files, "_at"))
        run_id = spark_partition_id() * self.partitions + col("partition_no")
        sorted_df = df.sortWithinPartitions("partition_no", "_at")
        return sorted_df.withColumns({"_run": run_id.cast("int"), "_place": position})

    def _add_delivery(
        self, messages: DataFrame, offsets: dict[int, int], token: str
    ) -> None:
        staging_dir = self._folder.draft_name()
        messages.write.option("maxRecordsPerFile", 0).parquet(
            self._folder / staging_dir
        )
        files_written = len(self._folder.glob(f"{staging_dir}/part-*"))
        for number in range(files_written, self._files_per_delivery()):
            self._folder.touch(f"{staging_dir}/empty-{number:05d}")
        self._folder.write_text(
            f"{staging_dir}/{_NEXT_OFFSETS_FILE}", json.dumps(list(offsets.items()))
        )
        number = int((self._last_delivery() or "0").partition("-")[0]) + 1
        self._folder.reveal(staging_dir, f"{number:010d}-{token or uuid4().hex}")

    def _has_delivered(self, token: str) -> bool:
        return bool(
            token and self._folder.last_name(f"{_DELIVERY_NUMBER_GLOB}-{token}")
        )

    def _last_delivery(self) -> str | None:
        return self._folder.last_name(f"{_DELIVERY_NUMBER_GLOB}-*")

    def _next_offsets(self) -> dict[int, int]:
        latest = self._last_delivery()
        return (
            dict(json.loads(self._folder.read_text(f"{latest}/{_NEXT_OFFSETS_FILE}")))
            if latest
            else {}
        )

    def _files_per_delivery(self) -> int:
        is_recording = self._folder.is_file() or not self._folder.exists(
            _DELIVERY_FILES_MARKER
        )
        return (
            1 if is_recording else int(self._folder.read_text(_DELIVERY_FILES_MARKER))
        )

    @staticmethod
    def _load(
        reader, path: str, extra_columns: schemas.Schema | None = None
    ) -> DataFrame:
        schema_ddl = schemas.to_ddl({**schemas.MESSAGE, **(extra_columns or {})})
        reader = reader.schema(schema_ddl).option("recursiveFileLookup", "true")
        # Recordings of single-partition topics may omit the partition number.
        return reader.parquet(path).fillna(0, "partition_no")


Topic = KafkaTopic | FolderTopic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name`` or at a filesystem path."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/name, got {address}")
    return KafkaTopic(spark, servers, name)
