"""Reports that build, maintain and audit the stored bar tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlewright import schemas
from candlewright.jobs import bars as bar_jobs
from candlewright.jobs import chain, rollup
from candlewright.jobs.dashboard import StoredBarState
from candlewright.operators import bar_audit, bar_messages, dashboard, rollups
from candlewright.session import run_concurrently
from candlewright.sources.datasets import MarketData
from candlewright.sources.store import Store
from candlewright.streaming import runner
from candlewright.streaming.bar_sink import BarSink, with_change_type


def _create_store_with_history(data: MarketData, purpose: str) -> Store:
    store = Store.scratch(data.spark, purpose)
    bar_jobs.load_bars(data.minute_bars, store.minute_bars)
    return store


def _create_store_with_history_and_rollup(data: MarketData, purpose: str) -> Store:
    store = Store.scratch(data.spark, purpose)
    load_jobs = [
        partial(bar_jobs.load_bars, data.minute_bars, store.minute_bars),
        partial(rollup.rebuild_rollup, data.minute_bars, store.five_minute_bars),
    ]
    run_concurrently(data.spark, load_jobs)
    return store


def bar_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bar history into a table and summarize its seven-day chunks.

    This is the initial load for a new installation. Any null or duplicate key fails the whole load.
    """
    store = _create_store_with_history(MarketData(spark, data_dir), "load")
    return bar_audit.describe_chunks(store.minute_bars.snapshot().read())


def bar_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bar table's old partitions and summarize each day after compaction.

    Partitions more than thirty days older than the latest are rarely read, so they are marked
    ``cold`` and stored in a few highly compressed files.
    """
    table = _create_store_with_history(
        MarketData(spark, data_dir), "compaction"
    ).minute_bars
    cold_cutoff = bar_jobs.compact_history(table)
    return bar_audit.describe_days(table.snapshot().read(), cold_cutoff)


def minute_bars_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one-minute bars from the full tape and return both stored and quarantined bars.

    This covers days the stream never processed, using the same rules as the stream. A bar with any
    null field is not ``storable``.
    """
    store = Store.scratch(spark, "backfill")
    table = store.minute_bars
    quarantine = store.unstorable_bars
    bar_jobs.backfill_bars(MarketData(spark, data_dir).trades, table, quarantine)
    stored_bars = table.read().select(*schemas.BAR, lit(True).alias("storable"))
    return stored_bars.unionByName(quarantine.read().withColumn("storable", lit(False)))


def bar_sink_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bar topic into the bar table and return every bar with its change type.

    For each symbol and minute, the valid message with the highest offset is kept, even if it
    overwrites a more complete bar. Invalid messages are quarantined.
    """
    data = MarketData(spark, data_dir)
    store = _create_store_with_history(data, "sink")
    table = store.minute_bars
    initial_snapshot = table.snapshot()
    sink = BarSink(table, store.refused_bar_messages)
    runner.wait(sink.start(data.bar_topic, store.checkpoint("bar-sink")))
    return with_change_type(initial_snapshot, table.snapshot())


def tape_to_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from tape files through both topics and return the bar table.

    Invalid lines and bars with null fields are quarantined. Ticks without a valid timestamp are
    dropped.
    """
    store = Store.scratch(spark, "chain")
    chain.run_stages(
        chain.build_tape_stages(MarketData(spark, data_dir).tape_files, store)
    )
    return store.minute_bars.read().select(*schemas.BAR)


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trade topic into the existing bar table and return the top-ten turnover panel.

    This runs one cycle of the streaming pipeline: build bars, upsert them, refresh the last hour of
    the rollup and read the stored table.
    """
    data = MarketData(spark, data_dir)
    store = _create_store_with_history(data, "feed")
    chain.run_stages(chain.build_feed_stages(data.tick_topic, store))
    rollup.refresh_rollup_from_table(store.minute_bars, store.five_minute_bars)
    return dashboard.rank_symbols_by_turnover(StoredBarState(store).recent).drop(
        "turnover_band"
    )


def five_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return five-minute bars for the full history.

    Multi-day charts read these instead of five times as many one-minute bars. VWAP is computed from
    the summed totals and is not rounded.
    """
    table = Store.scratch(spark, "rollup").five_minute_bars
    rollup.rebuild_rollup(MarketData(spark, data_dir).minute_bars, table)
    return table.read()


def five_minute_refresh(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Run one scheduled refresh on an empty rollup table and return the result.

    ``now`` defaults to the time of the latest bar. A refresh covers the complete buckets from one
    hour ago to five minutes ago; newer buckets are still changing.
    """
    table = Store.scratch(spark, "refresh").five_minute_bars
    rollup.refresh_rollup(MarketData(spark, data_dir).minute_bars, table, now)
    return table.read()


def five_minute_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the rollup from the bar topic and return the affected buckets.

    Unlike the scheduled refresh, this applies corrections of any age. ``is_new`` marks the buckets
    that previously had no bar.
    """
    data = MarketData(spark, data_dir)
    store = _create_store_with_history_and_rollup(data, "incremental")
    table = store.minute_bars
    rollup_table = store.five_minute_bars
    initial_snapshot = rollup_table.snapshot()
    sink = BarSink(table, store.refused_bar_messages, rollup=rollup_table)
    runner.wait(sink.start(data.bar_topic, store.checkpoint("bar-sink")))

    join_keys = list(schemas.BAR_KEY)
    changed_days = rollup_table.snapshot().days_changed_since(initial_snapshot)
    affected_buckets = rollups.get_distinct_buckets(
        table.read(changed_days).filter(col("msg_offset").isNotNull())
    )
    existing_buckets = initial_snapshot.read(changed_days).select(
        *join_keys, lit(False).alias("is_new")
    )
    refreshed_buckets = rollup_table.read(changed_days).join(
        affected_buckets, join_keys, "left_semi"
    )
    return refreshed_buckets.join(existing_buckets, join_keys, "left").fillna(
        True, "is_new"
    )


def five_minute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rollup buckets still stale after applying the bar topic backlog and a scheduled refresh.

    These are the buckets that need repair after an outage of over an hour or a correction to an
    old bar.
    """
    data = MarketData(spark, data_dir)
    store = _create_store_with_history_and_rollup(data, "drift")
    table = store.minute_bars
    rollup_table = store.five_minute_bars
    sink = BarSink(table, store.refused_bar_messages)
    runner.wait(sink.start(data.bar_topic, store.checkpoint("bar-sink")))
    rollup.refresh_rollup_from_table(table, rollup_table)
    return rollups.find_rollup_drift(table.read(), rollup_table.read())


def bar_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored bars as messages and read them back as a consumer would.

    Use this to bootstrap a new consumer or rebuild a lost topic. Timestamps include the exchange's
    UTC offset, so they are unambiguous across time zones.
    """
    topic = Store.scratch(spark, "republish").topic("bars")
    bar_jobs.publish_bars(MarketData(spark, data_dir).minute_bars, topic)
    return bar_messages.inspect_messages(topic.read())


def bar_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that violate integrity rules, with one row per violation.

    The sink validates only types. This finds prices outside the bar's high-low range, empty bars,
    incorrect VWAPs, incorrect end times and bars outside market hours.
    """
    return bar_audit.find_rule_violations(MarketData(spark, data_dir).minute_bars)


def bar_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar ingestion lag per hour.

    Lag is measured from the end of a bar's window to its last write. ``alert`` is set for hours
    with any lag above five minutes.
    """
    return bar_audit.compute_ingest_lag(MarketData(spark, data_dir).minute_bars)


def bar_tape_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars from a live run that differ from bars computed from the official tape.

    Run this once a session's tape is published. It lists the mismatched fields, down to a cent,
    and skips dates that have no tape yet.
    """
    data = MarketData(spark, data_dir)
    return bar_audit.reconcile_with_tape(data.audit_bars, data.audit_trades)
