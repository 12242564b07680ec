"""Audit a streaming run over the trade topic, in batch, from the recorded messages.

The streaming job groups messages by arrival time into ten-second micro-batches, called *slots*. It
closes a one-minute window once the max event time of earlier slots is ten minutes past its end.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from candlewright import market
from candlewright.functions import clock
from candlewright.functions.columns import first_matching_label
from candlewright.operators import bars, ordering
from candlewright.operators.contracts import format_contract_date, extract_contract_date
from candlewright.operators.gaps import find_missing_ranges
from candlewright.operators.joins import (
    join_dimension,
    global_aggregate,
    share_of_total,
)
from candlewright.operators.ticks import has_small_bars, read_ticks
from candlewright.sources.workspace import checkpoint_dataframe

WATERMARK_DELAY_CANDIDATES = tuple(
    timedelta(minutes=n) for n in (0, 1, 2, 5, 10, 20, 30, 60, 240, 1440)
)
IDLE_THRESHOLD = timedelta(minutes=2)

# Number of hash buckets for bar keys. The key count grows with the topic; the bucket count is bounded.
BAR_BUCKETS = 2**20

_COMPARED_FIELDS = ("symbol", "quantity", "rate", "trade_time")


def _batch_slot_start() -> Column:
    return clock.floor_to("sent_at", market.BATCH_INTERVAL).alias("slot_start")


def _minute_window_start() -> Column:
    return clock.floor_to("trade_time", clock.MINUTE).alias("window_start")


def _with_max_event_time(df: DataFrame, event_time_col: str) -> DataFrame:
    """Add ``seen``: the max event time across all slots before the row's ``slot_start``."""
    slots = df.groupBy("slot_start").agg(F.max(event_time_col).alias("newest"))
    slots_by_date = slots.withColumn(ordering.SLICE_COLUMN, clock.to_date("slot_start"))
    max_event_times = ordering.with_preceding_max(
        slots_by_date, [], ["slot_start"], "newest", "seen"
    )
    return join_dimension(
        df,
        checkpoint_dataframe(max_event_times.select("slot_start", "seen")),
        ["slot_start"],
    )


def _watermark(lateness: timedelta) -> Column:
    return col("seen") - lit(lateness)


def _is_late(lateness: timedelta) -> Column:
    return col("window_start") + lit(clock.MINUTE) <= _watermark(lateness)


def _read_ticks_with_slots(messages: DataFrame) -> DataFrame:
    """Read each tick's bar input columns, along with its window start and slot start."""
    return read_ticks(messages, bars.BAR_INPUT_COLUMNS).select(
        *bars.BAR_INPUT_COLUMNS, _minute_window_start(), _batch_slot_start()
    )


def _bars_per_slot(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into one partial bar per one-minute window, symbol and slot."""
    return ticks.groupBy("window_start", "symbol", "slot_start").agg(
        *bars.partial_bar_aggregates()
    )


def late_ticks(
    messages: DataFrame, lateness: timedelta = market.ALLOWED_LATENESS
) -> DataFrame:
    """Return the ticks that arrived after the watermark closed their bar."""
    output_cols = ["partition_no", "msg_offset", "symbol", "quantity", "trade_time"]
    ticks = checkpoint_dataframe(
        read_ticks(messages, ["symbol", "quantity"]).select(
            *output_cols, _minute_window_start(), _batch_slot_start()
        )
    )
    watermark = _watermark(lateness)
    behind_ms = clock.count_whole_units(
        clock.MILLISECOND, watermark - col("trade_time")
    )
    late_rows = _with_max_event_time(ticks, "trade_time").filter(_is_late(lateness))
    return late_rows.select(
        *output_cols, watermark.alias("watermark"), behind_ms.alias("behind_ms")
    )


def compute_losses_by_lateness(
    messages: DataFrame, choices: Sequence[timedelta] = WATERMARK_DELAY_CANDIDATES
) -> DataFrame:
    """Compute dropped ticks, lost volume and incomplete bars for each candidate watermark delay.

    Use the result to tune the delay: a longer one drops less data but keeps more bars open.
    """
    slot_totals = checkpoint_dataframe(
        read_ticks(messages, ["symbol", "quantity"])
        .groupBy("symbol", _minute_window_start(), _batch_slot_start())
        .agg(
            count("*").alias("ticks"),
            F.sum("quantity").alias("volume"),
            F.max("trade_time").alias("newest_trade"),
        )
    )
    delay_seconds = [lateness // clock.SECOND for lateness in choices]
    exceeded_delays = array(
        *(
            when(_is_late(delay), seconds)
            for delay, seconds in zip(choices, delay_seconds)
        )
    )
    losses = (
        _with_max_event_time(slot_totals, "newest_trade")
        .filter(_is_late(min(choices)))
        .withColumn("limit_seconds", explode(array_compact(exceeded_delays)))
        .groupBy("limit_seconds")
        .agg(
            F.sum("ticks").alias("late_ticks"),
            F.sum("volume").alias("lost_volume"),
            count_distinct(struct("symbol", "window_start")).alias("short_bars"),
        )
    )
    delays = messages.sparkSession.range(1).select(
        explode(lit(delay_seconds)).alias("limit_seconds")
    )
    return (
        delays.join(losses, "limit_seconds", "left")
        .fillna(0)
        .withColumn(
            "late_share",
            try_divide("late_ticks", global_aggregate(slot_totals, F.sum("ticks"))),
        )
    )


def _filter_to_matching_buckets(ticks: DataFrame, condition: Column) -> DataFrame:
    """Keep all ticks of bars where any tick matches ``condition``; may include false positives."""
    bucket = pmod(xxhash64("symbol", "window_start"), lit(BAR_BUCKETS)).alias("bucket")
    matching_buckets = checkpoint_dataframe(
        ticks.filter(condition).select(bucket).distinct()
    )
    # If most buckets match, the filter is not selective enough to justify its memory cost.
    if matching_buckets.count() > BAR_BUCKETS / 2:
        return ticks
    return join_dimension(
        ticks.select("*", bucket), matching_buckets, ["bucket"], "left_semi"
    ).drop("bucket")


def recompute_late_bars(
    messages: DataFrame, lateness: timedelta = market.ALLOWED_LATENESS
) -> DataFrame:
    """Recompute the bars that dropped late ticks, using all of their ticks.

    Few bars are affected, so most of the others are filtered out before the shuffle.
    """
    is_late = _is_late(lateness)
    slot = col("slot_start")
    ticks = _with_max_event_time(
        checkpoint_dataframe(_read_ticks_with_slots(messages)), "trade_time"
    )
    # Only late ticks keep their slot, so a bar's on-time ticks aggregate into one partial bar.
    candidates = _filter_to_matching_buckets(ticks, is_late).withColumn(
        "slot_start", when(is_late, slot)
    )
    return (
        _bars_per_slot(candidates)
        .groupBy("symbol", "window_start")
        .agg(
            *(
                agg_expr.alias(name)
                for name, agg_expr in bars.partial_bar_merge_aggregates().items()
            ),
            F.sum(when(slot.isNotNull(), col("trade_count"))).alias("late_ticks"),
        )
        .filter(col("late_ticks") > 0)
        .select(
            "symbol",
            *bars.window_bounds(clock.MINUTE),
            *bars.bar_value_columns(),
            "late_ticks",
        )
    )


def build_bar_versions(messages: DataFrame) -> DataFrame:
    """Build each bar's version history, with one row per slot that updated it.

    For small bars, ticks are shuffled and sorted once, by bar, for both the per-slot aggregates and
    the running totals. For large bars, ticks are pre-aggregated, which requires a second shuffle.
    """
    ticks = _read_ticks_with_slots(messages)
    if has_small_bars(messages):
        # Ticks compress well, so Spark's byte-based sizing would put too many rows in each task.
        num_partitions = int(
            messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        ticks = ticks.repartition(num_partitions, "window_start", "symbol")
    running_window = (
        Window.partitionBy("window_start", "symbol")
        .orderBy("slot_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_aggs = {
        name: agg_expr.over(running_window)
        for name, agg_expr in bars.partial_bar_merge_aggregates().items()
    }
    return (
        _bars_per_slot(ticks)
        .withColumns({**running_aggs, "version": row_number().over(running_window)})
        .select(
            "symbol", "window_start", "slot_start", "version", *bars.bar_value_columns()
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges in each partition, which a stream skips silently."""
    return find_missing_ranges(messages, "partition_no", "msg_offset")


def find_idle_periods(
    messages: DataFrame, idle_threshold: timedelta = IDLE_THRESHOLD
) -> DataFrame:
    """Find periods in market hours when a partition was idle for longer than ``idle_threshold``.

    Every partition is monitored from open to close on each weekday with any message, within the
    recorded time range. Partitions that start late, stop early or are idle all day are therefore
    reported too, with the period bounded by the session or by the recording.

    A window of length ``idle_threshold`` cannot contain such a period, so only the first and last
    arrival of each window need to be sorted.
    """
    in_session = (
        clock.in_market_hours("sent_at") & ~clock.is_weekend("sent_at")
    ).alias("is_open")
    arrivals = checkpoint_dataframe(
        messages.groupBy(
            "partition_no", clock.floor_to("sent_at", idle_threshold), in_session
        ).agg(
            F.min("sent_at").alias("resumed_at"), F.max("sent_at").alias("last_arrival")
        )
    )
    windows = arrivals.filter("is_open").select(
        "partition_no", "resumed_at", "last_arrival"
    )
    windows = windows.union(
        _get_monitoring_bounds(arrivals).select("partition_no", "end", "end")
    )
    partition_day_window = Window.partitionBy(
        "partition_no", clock.to_date("resumed_at")
    ).orderBy("resumed_at")
    idle_duration = col("resumed_at") - col("silent_since")
    return (
        windows.withColumn(
            "silent_since", lag("last_arrival").over(partition_day_window)
        )
        .filter(idle_duration > lit(idle_threshold))
        .withColumn(
            "silent_ms", clock.count_whole_units(clock.MILLISECOND, idle_duration)
        )
        .select("partition_no", "silent_since", "resumed_at", "silent_ms")
    )


def _get_monitoring_bounds(arrivals: DataFrame) -> DataFrame:
    """Return the monitoring start and end times for each partition and recorded session."""
    weekday = when(
        ~clock.is_weekend("resumed_at"), clock.to_date("resumed_at").cast("string")
    )
    # Safe to collect: the number of dates is bounded by the calendar.
    recorded_range = arrivals.agg(
        F.min("resumed_at"), F.max("last_arrival"), collect_set(weekday)
    )
    first_arrival, last_arrival, dates = recorded_range.first()
    session_open, session_close = clock.session_bounds("date")
    start = greatest(session_open, clock.timestamp_literal(first_arrival))
    stop = least(session_close, clock.timestamp_literal(last_arrival))
    return (
        arrivals.select("partition_no")
        .distinct()
        .withColumn("date", explode(lit(dates).cast("array<date>")))
        .filter(start < stop)
        .withColumn("end", explode(array(start, stop)))
    )


def audit_key_partitioning(messages: DataFrame) -> DataFrame:
    """Report each symbol's share of the topic and count its ticks with a wrong key or partition."""
    has_wrong_key = ~col("msg_key").eqNullSafe(col("symbol").cast("binary"))
    partition_counts = (
        read_ticks(messages, ["symbol"])
        .filter(col("symbol").isNotNull())
        .groupBy("symbol", "partition_no")
        .agg(count("*").alias("ticks"), count_if(has_wrong_key).alias("wrong_keys"))
    )
    tick_count_desc = struct(-col("ticks"), "partition_no")
    symbol_stats = checkpoint_dataframe(
        partition_counts.groupBy("symbol").agg(
            F.sum("ticks").alias("ticks"),
            count("*").alias("partition_count"),
            min_by("partition_no", tick_count_desc).alias("main_partition"),
            (F.sum("ticks") - F.max("ticks")).alias("stray_ticks"),
            F.sum("wrong_keys").alias("wrong_keys"),
        )
    )
    share = share_of_total(symbol_stats, "ticks").alias("share")
    return symbol_stats.select("symbol", "ticks", share, *symbol_stats.columns[2:])


def reconcile_trades(trades: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the contracts that differ between the tape and the topic, on days that both cover."""
    compared_cols = ["contract_no", *_COMPARED_FIELDS]
    tape = trades.select(*compared_cols, lit(True).alias("on_tape"))
    feed = checkpoint_dataframe(
        read_ticks(messages, compared_cols)
        .filter(col("contract_no").isNotNull())
        .select(*compared_cols, lit(False).alias("on_tape"))
    )
    tape, feed = _filter_to_common_days(
        *(df.withColumn("day", extract_contract_date()) for df in (tape, feed))
    )
    variants = (
        tape.union(feed)
        .groupBy(*compared_cols)
        .agg(
            count_if("on_tape").alias("tape_rows"),
            count_if(~col("on_tape")).alias("feed_rows"),
        )
    )
    contracts = variants.groupBy("contract_no").agg(
        F.sum("tape_rows").alias("tape_rows"),
        F.sum("feed_rows").alias("feed_rows"),
        bool_or(least("tape_rows", "feed_rows") == 0).alias("has_one_sided_variant"),
    )
    status = first_matching_label(
        [
            ("tape_only", col("feed_rows") == 0),
            ("feed_only", col("tape_rows") == 0),
            ("different", col("has_one_sided_variant")),
            ("repeated", greatest("tape_rows", "feed_rows") > 1),
        ]
    )
    return contracts.select(
        "contract_no", status.alias("status"), "tape_rows", "feed_rows"
    ).filter(col("status").isNotNull())


def reconcile_bars(trades: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the one-minute bars where the topic differs from the tape, on dates that both cover.

    Coverage is based on arrival dates for the topic and contract number dates for the tape. A
    trade timestamp on another date does not extend coverage to that date. Bars with a null symbol
    are also compared.
    """
    recorded_days = messages.select(
        format_contract_date("sent_at").alias("day")
    ).distinct()
    common_days = checkpoint_dataframe(
        recorded_days.intersect(trades.select(extract_contract_date()).distinct())
    )

    def build_common_day_bars(df: DataFrame) -> DataFrame:
        with_day = df.withColumn("day", format_contract_date("trade_time"))
        return bars.build_time_bars(
            join_dimension(with_day, common_days, ["day"], "left_semi")
        )

    ticks = read_ticks(messages, bars.BAR_INPUT_COLUMNS)
    return bars.diff_bars(build_common_day_bars(ticks), build_common_day_bars(trades))


def _filter_to_common_days(*dfs: DataFrame) -> list[DataFrame]:
    """Filter each DataFrame to the ``day`` values present in all of them."""
    days = (df.select("day").distinct() for df in dfs)
    common_days = checkpoint_dataframe(reduce(DataFrame.intersect, days))
    return [join_dimension(df, common_days, ["day"], "left_semi") for df in dfs]
