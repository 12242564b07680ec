"""Reports that audit the recorded trade and bar topics."""

from pyspark.sql import DataFrame, SparkSession

from candlewright.jobs.bars import repair_late_bars
from candlewright.operators import bar_audit, bar_messages, feed_audit, ticks
from candlewright.sources.datasets import MarketData
from candlewright.sources.store import Store


def tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return trade messages that are dropped or only partially parsed.

    The original bytes are preserved so that messages can be fixed and resent.
    """
    quarantine = Store.scratch(spark, "tick-quarantine").faulty_ticks
    quarantine.upsert(
        ticks.find_invalid_messages(MarketData(spark, data_dir).tick_topic.read())
    )
    return quarantine.read().select(
        "partition_no", "msg_offset", "reason", "dropped", "bad_fields"
    )


def bar_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return bar messages that fail the sink's validation.

    A message must have all twelve bar fields with the correct types. Extra fields and implausible
    prices are accepted.
    """
    quarantine = Store.scratch(spark, "bar-quarantine").refused_bar_messages
    decoded = bar_messages.decode_messages(MarketData(spark, data_dir).bar_topic.read())
    quarantine.upsert(bar_messages.get_rejected_messages(decoded))
    return quarantine.read().select("msg_offset", "reason", "field_name")


def topic_key_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each symbol's ticks have the correct message key and are in a single partition.

    Bar aggregation does not depend on this, but consumers that need per-symbol ordering do.
    ``share`` shows the skew.
    """
    return feed_audit.audit_key_partitioning(
        MarketData(spark, data_dir).tick_topic.read()
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition of the trade topic.

    These identify the messages the producer needs to resend.
    """
    return feed_audit.find_offset_gaps(MarketData(spark, data_dir).tick_topic.read())


def topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a partition was idle for over two minutes during market hours.

    On a busy partition this indicates a producer or broker outage. Partitions that start late, stop
    early or are idle for an entire recorded session are also reported.
    """
    return feed_audit.find_idle_periods(MarketData(spark, data_dir).tick_topic.read())


def lateness_limit_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much data a live run would drop with watermark delays from zero to one day.

    Use this to tune the watermark: a longer delay drops fewer ticks but keeps more bars open.
    """
    return feed_audit.compute_losses_by_lateness(
        MarketData(spark, data_dir).tick_topic.read()
    )


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving ticks that a live run would drop.

    A tick is dropped if its one-minute window ended at least ten minutes before the latest trade
    in an earlier ten-second micro-batch.
    """
    return feed_audit.late_ticks(MarketData(spark, data_dir).tick_topic.read())


def late_bar_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and publish bars that a live run left incomplete by dropping late ticks.

    Corrections go through the bar topic like any other update and include all of a bar's ticks.
    """
    corrections_topic = Store.scratch(spark, "repair").topic("bars")
    return repair_late_bars(
        MarketData(spark, data_dir).tick_topic.read(), corrections_topic
    )


def bar_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each one-minute bar.

    Use this to see what a chart showed at a point in time. There is one version per ten-second
    micro-batch that updated the bar.
    """
    return feed_audit.build_bar_versions(MarketData(spark, data_dir).tick_topic.read())


def tape_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts that are missing, extra, changed or duplicated in the topic versus the tape.

    The tape is the source of truth. Only days present in both sources are compared.
    """
    data = MarketData(spark, data_dir)
    return feed_audit.reconcile_trades(data.trades, data.tick_topic.read())


def feed_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between one-minute bars built from the topic and from the official tape.

    These are the candles that a backfill from the tape would change.
    """
    data = MarketData(spark, data_dir)
    return feed_audit.reconcile_bars(data.trades, data.tick_topic.read())


def bar_sink_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sink's inserts, updates and rejects per minute.

    Use this for capacity planning. A message counts as an insert only if its key is in neither the
    table nor an earlier message.
    """
    data = MarketData(spark, data_dir)
    return bar_audit.compute_sink_load(data.bar_topic.read(), data.minute_bars)


def bar_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars where a resent stale version overwrote a more complete one.

    The bar table is last-write-wins, so these bars have silently lost trades.
    """
    return bar_audit.find_stale_overwrites(MarketData(spark, data_dir).bar_topic.read())
