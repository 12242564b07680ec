"""Live metrics from the trade topic, each maintained in a small keyed table.

A monitor keeps state only for open windows and upserts their full current aggregates. Replaying a
batch is therefore idempotent and never double-counts. Metrics that span several windows are
computed at read time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    lag,
    length,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from candlewright.functions import clock, money
from candlewright.operators import bars
from candlewright.operators.estimates import build_hll_sketch
from candlewright.operators.joins import share_of_total
from candlewright.operators.ticks import decode_messages
from candlewright.sources.table import TableLayout, Table
from candlewright.sources.topics import Topic
from candlewright.streaming import runner

SECTOR_WINDOW_DURATION = timedelta(hours=1)
SECTOR_SLIDE_DURATION = timedelta(minutes=5)
BURST_GAP_DURATION = timedelta(minutes=2)


@dataclass(frozen=True)
class Monitor:
    """A stream of updated rows, the layout of its target table, and a view applied on read."""

    name: str
    layout: TableLayout
    changes: Callable[[Topic, runner.Pace], DataFrame]
    view: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(
        self,
        source: Topic,
        path: str,
        checkpoint: str,
        pace: runner.Pace = runner.BACKLOG_TRIGGER,
    ) -> StreamingQuery:
        """Start a query that upserts changes into the table at ``path``."""
        table = Table.create(source.spark, path, self.layout)

        def upsert_batch(batch: runner.MicroBatch) -> None:
            table.upsert(batch.rows)

        return runner.start_foreach_batch_query(
            self.changes(source, pace), upsert_batch, self.name, checkpoint, pace
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Return the current metrics."""
        return self.view(Table(spark, path, self.layout).read())


def _count_messages(source: Topic, pace: runner.Pace) -> DataFrame:
    return (
        decode_messages(source.stream(pace.batch_size), fields=[])
        .groupBy("partition_no")
        .agg(
            count("*").alias("messages"),
            count("trade_time").alias("ticks"),
            F.sum(coalesce(length("msg_value"), lit(0))).alias("value_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def _format_counters(counters: DataFrame) -> DataFrame:
    expected_count = col("last_offset") - col("first_offset") + 1
    return counters.select(
        "partition_no",
        "messages",
        "ticks",
        (col("messages") - col("ticks")).alias("dropped"),
        "value_bytes",
        "first_offset",
        "last_offset",
        (expected_count - col("messages")).alias("missing_offsets"),
        share_of_total(counters, "messages").alias("share"),
    )


_COUNTER_COLUMNS = (
    "partition_no",
    "messages",
    "ticks",
    "value_bytes",
    "first_offset",
    "last_offset",
)

# Counts of read, parsed, dropped and missing messages per topic partition.
INGEST_COUNTERS = Monitor(
    "ingest-counters",
    TableLayout(dict.fromkeys(_COUNTER_COLUMNS, "bigint"), key=("partition_no",)),
    _count_messages,
    _format_counters,
)


def _estimate_health(source: Topic, pace: runner.Pace) -> DataFrame:
    ticks = runner.read_tick_stream(source, pace, ["symbol", "contract_no"])
    return (
        bars.group_by_window(ticks, clock.DAY)
        .agg(
            count("*").alias("ticks"),
            F.max("trade_time").alias("last_update"),
            hll_sketch_estimate(build_hll_sketch("symbol")).alias("active_symbols"),
            hll_sketch_estimate(build_hll_sketch("contract_no")).alias("contracts"),
        )
        .withColumn("trade_date", clock.to_date("window_start"))
    )


# Daily tick counts and approximate distinct counts of symbols and contracts. HLL sketches limit
# the state to a few kilobytes per day.
DAILY_HEALTH = Monitor(
    "daily-health",
    TableLayout(
        {
            "trade_date": "date",
            "ticks": "bigint",
            "last_update": "timestamp_ntz",
            "active_symbols": "bigint",
            "contracts": "bigint",
        },
        key=("trade_date",),
    ),
    _estimate_health,
)


def _aggregate_daily_quotes(source: Topic, pace: runner.Pace) -> DataFrame:
    ticks = runner.read_tick_stream(
        source, pace, ["contract_no", "symbol", "quantity", "rate"]
    )
    return (
        bars.group_by_window(bars.filter_priced_trades(ticks), clock.DAY, "symbol")
        .agg(
            bars.last_trade()["trade_time"].alias("last_time"),
            bars.last_trade()["rate"].alias("last_rate"),
            bars.first_trade()["rate"].alias("day_open"),
            F.max("rate").alias("day_high"),
            F.min("rate").alias("day_low"),
            coalesce(F.sum("quantity"), lit(0)).alias("day_volume"),
            count("*").alias("day_trades"),
        )
        .withColumn("trade_date", clock.to_date("window_start"))
    )


# One quote per symbol, versioned by trade date so late ticks cannot overwrite a newer day's quote.
DAY_QUOTES = Monitor(
    "day-quotes",
    TableLayout(
        {
            "symbol": "string",
            "trade_date": "date",
            "last_time": "timestamp_ntz",
            **dict.fromkeys(["last_rate", "day_open", "day_high", "day_low"], "double"),
            **dict.fromkeys(["day_volume", "day_trades"], "bigint"),
        },
        key=("symbol",),
        version=("trade_date",),
        sort_by=("symbol",),
    ),
    _aggregate_daily_quotes,
)


def _aggregate_sector_steps(source: Topic, pace: runner.Pace) -> DataFrame:
    ticks = runner.read_tick_stream(source, pace, ["sector", "quantity", "amount"])
    return (
        bars.group_by_window(ticks, SECTOR_SLIDE_DURATION, "sector")
        .agg(
            count("*").alias("trade_count"),
            F.sum("quantity").alias("volume"),
            F.sum(money.to_cents("amount")).alias("turnover_cents"),
            money.largest("amount").alias("largest_amount"),
        )
        .withColumnRenamed("window_start", "step_start")
    )


def _aggregate_sector_sliding_windows(steps: DataFrame) -> DataFrame:
    sliding_window = window(
        "step_start",
        clock.format_duration(SECTOR_WINDOW_DURATION),
        clock.format_duration(SECTOR_SLIDE_DURATION),
    )
    sums = [F.sum(name).alias(name) for name in ("trade_count", "volume")]
    turnover_cents = money.null_on_overflow(
        F.sum("turnover_cents"), F.max("largest_amount")
    )
    return (
        steps.groupBy("sector", sliding_window)
        .agg(*sums, turnover_cents.alias("turnover_cents"))
        .select(
            "sector",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "trade_count",
            "volume",
            money.from_cents("turnover_cents").alias("turnover"),
            money.unrounded_price("turnover_cents", "volume").alias("vwap"),
        )
    )


# One-hour sliding windows per sector. Ticks are pre-aggregated into five-minute buckets, so each
# tick updates one bucket instead of twelve overlapping windows.
SECTOR_HOURS = Monitor(
    "sector-hours",
    TableLayout(
        {
            "sector": "string",
            "step_start": "timestamp_ntz",
            "trade_count": "bigint",
            "volume": "bigint",
            "turnover_cents": "decimal(34,0)",
            "largest_amount": "double",
        },
        time="step_start",
        key=("sector", "step_start"),
    ),
    _aggregate_sector_steps,
    _aggregate_sector_sliding_windows,
)


def _aggregate_burst_intervals(source: Topic, pace: runner.Pace) -> DataFrame:
    ticks = runner.read_tick_stream(source, pace, ["symbol", "quantity", "rate"])
    return bars.group_by_window(
        ticks.filter(col("symbol").isNotNull()), BURST_GAP_DURATION, "symbol"
    ).agg(
        F.min("trade_time").alias("first_time"),
        F.max("trade_time").alias("last_time"),
        count("*").alias("trade_count"),
        F.sum("quantity").alias("volume"),
        F.max("rate").alias("high"),
        F.min("rate").alias("low"),
    )


def _merge_adjacent_intervals(stretches: DataFrame, partition_key: Column) -> DataFrame:
    window_spec = Window.partitionBy("symbol", "within").orderBy("first_time")
    gap = col("first_time") - lag("last_time").over(window_spec)
    return (
        stretches.withColumn("within", partition_key)
        .withColumn("begins", gap > lit(BURST_GAP_DURATION))
        .withColumn("burst", count_if("begins").over(window_spec))
        .groupBy("symbol", "within", "burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("volume").alias("volume"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
        )
        .drop("within", "burst")
    )


def _sessionize_bursts(stretches: DataFrame) -> DataFrame:
    """Merge intervals into bursts per day, then merge only those near midnight across days."""
    max_gap = lit(BURST_GAP_DURATION)
    near_midnight = clock.to_date(col("first_time") - max_gap) != clock.to_date(
        col("last_time") + max_gap
    )
    daily_bursts = _merge_adjacent_intervals(stretches, clock.to_date("first_time"))
    return _merge_adjacent_intervals(
        daily_bursts, when(~near_midnight, col("first_time"))
    )


# Trades sessionized by an inactivity gap. The stream aggregates tumbling windows of the gap
# duration, which are too short to contain a session boundary. Unlike a session window, this exposes
# bursts still in progress and avoids all-day state for continuously traded symbols.
TRADING_BURSTS = Monitor(
    "trading-bursts",
    TableLayout(
        {
            "symbol": "string",
            **dict.fromkeys(
                ["window_start", "first_time", "last_time"], "timestamp_ntz"
            ),
            **dict.fromkeys(["trade_count", "volume"], "bigint"),
            **dict.fromkeys(["high", "low"], "double"),
        },
        time="window_start",
        key=("symbol", "window_start"),
    ),
    _aggregate_burst_intervals,
    _sessionize_bursts,
)

MONITORS_BY_NAME = {
    monitor.name: monitor
    for monitor in (
        INGEST_COUNTERS,
        DAILY_HEALTH,
        DAY_QUOTES,
        SECTOR_HOURS,
        TRADING_BURSTS,
    )
}
