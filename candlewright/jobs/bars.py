"""Jobs that load and maintain the one-minute bar table."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from candlewright.functions import clock
from candlewright.operators import bar_audit, bar_messages, bars, feed_audit
from candlewright.session import run_concurrently
from candlewright.sources.table import Table, collect_distinct_days, is_scattered
from candlewright.sources.topics import Topic
from candlewright.sources.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

COLD_AFTER = timedelta(days=30)

_MAX_ERROR_EXAMPLES = 5


class UnloadableBarsError(ValueError):
    """Raised when historical bars contain nulls or duplicate keys. No data is loaded."""


def _with_null_message_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns({"turn_no": lit(None), "msg_offset": lit(None)})


def load_bars(history: DataFrame, table: Table) -> None:
    """Load historical bars, overwriting the daily partitions they cover."""
    invalid_sample_df = bar_audit.find_invalid_keys(history).limit(_MAX_ERROR_EXAMPLES)
    checks = [invalid_sample_df.collect, partial(is_scattered, history, "window_start")]
    invalid_rows, needs_repartition = run_concurrently(history.sparkSession, checks)
    if invalid_rows:
        raise UnloadableBarsError(
            f"bars with nulls or repeated keys, such as {invalid_rows}"
        )
    table.replace_days(_with_null_message_metadata(history), gather=needs_repartition)


def backfill_bars(trades_df: DataFrame, table: Table, quarantine_table: Table) -> None:
    """Rebuild the daily partitions the trades cover, using the same rules as the live stream."""
    bars_df = checkpoint_dataframe(bars.build_time_bars(trades_df))
    days = collect_distinct_days(bars_df, "window_start")
    is_valid = bars.is_valid_bar()
    valid_df = _with_null_message_metadata(bars_df.filter(is_valid)).withColumn(
        "ingested_at", clock.now()
    )
    writes = [
        partial(table.replace_days, valid_df, days),
        partial(quarantine_table.replace_days, bars_df.filter(~is_valid), days),
    ]
    run_concurrently(trades_df.sparkSession, writes)


def compact_history(table: Table, cold_after: timedelta = COLD_AFTER) -> date | None:
    """Compact partitions more than ``cold_after`` older than the latest; return the cutoff date.

    Readers continue to see the old files until a single atomic commit replaces them.
    """
    days = table.snapshot().days
    if not days:
        return None
    cutoff_date = days[-1] - cold_after
    compacted_days = table.compact(day for day in days if day < cutoff_date)
    log.info("compacted %d days before %s", len(compacted_days), cutoff_date)
    return cutoff_date


def publish_bars(bars_df: DataFrame, target: Topic) -> None:
    """Publish bars as messages keyed by symbol, for consumers that need a replay."""
    target.publish(bar_messages.encode_bars(bars_df))


def repair_late_bars(messages_df: DataFrame, target: Topic) -> DataFrame:
    """Recompute, publish and return the bars affected by dropped late ticks."""
    repaired_df = checkpoint_dataframe(feed_audit.recompute_late_bars(messages_df))
    publish_bars(repaired_df, target)
    return repaired_df
