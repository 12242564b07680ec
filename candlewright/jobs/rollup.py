"""Jobs that keep the five-minute rollup in sync with the one-minute bars."""

from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from candlewright.functions import clock
from candlewright.operators import rollups
from candlewright.sources.table import ConcurrentWriteError, Snapshot, Table

MAX_REFRESH_ATTEMPTS = 5
# Above this limit, a scan merges the time ranges separated by the smallest gaps.
MAX_SCAN_RANGES = 32


def rebuild_rollup(bars: DataFrame, rollup: Table) -> None:
    """Rebuild the rollup from the full bar history."""
    rollup.overwrite(rollups.roll_up(bars))


def refresh_rollup(
    bars: DataFrame,
    rollup: Table,
    now: datetime | None = None,
    snapshot: Snapshot | None = None,
) -> None:
    """Replace only the complete buckets between one hour and five minutes before ``now``.

    ``now`` defaults to the latest bar time, so a replayed tape is refreshed like a live one.
    ``snapshot`` is the rollup's state before the bars were read; later writes are not overwritten.
    """
    now = now or bars.agg(F.max("window_start")).first()[0]
    if now is None:
        return
    start, end = rollups.get_refresh_range(now)
    time = col("window_start")
    in_range = (time >= clock.timestamp_literal(start)) & (
        time < clock.timestamp_literal(end)
    )
    snapshot = snapshot or rollup.snapshot()
    days = _days_in_refresh_range(now)
    unchanged = snapshot.read(days).filter(~in_range).select(*rollup.layout.schema)
    rollup.replace_days(
        unchanged.unionByName(rollups.roll_up(bars.filter(in_range))), days, snapshot
    )


def refresh_rollup_from_table(
    bars: Table, rollup: Table, now: datetime | None = None
) -> None:
    """Run :func:`refresh_rollup`, reading only the day partitions that can overlap the range.

    If a sink writes to the rollup concurrently, the refresh is retried with the latest bars.
    """

    def refresh_once() -> None:
        rollup_snapshot = rollup.snapshot()
        bars_snapshot = bars.snapshot()
        days = _days_in_refresh_range(now) if now else bars_snapshot.days[-2:]
        refresh_rollup(bars_snapshot.read(days), rollup, now, rollup_snapshot)

    for _ in range(MAX_REFRESH_ATTEMPTS - 1):
        with suppress(ConcurrentWriteError):
            return refresh_once()
    return refresh_once()


def refresh_buckets(bars: Table, rollup: Table, changed_bars: DataFrame) -> None:
    """Recompute and upsert only the buckets containing ``changed_bars``, regardless of age."""
    buckets = rollups.get_distinct_buckets(changed_bars)
    rollup.upsert(
        rollups.roll_up_buckets(_read_bars_for_buckets(bars, buckets), buckets)
    )


def _read_bars_for_buckets(bars: Table, buckets: DataFrame) -> DataFrame:
    """Read the bars covering the given buckets, pushing time filters down to the Parquet scan."""
    # Safe to collect: the number of distinct window starts is bounded by the time span.
    starts = sorted(
        start for (start,) in buckets.select("window_start").distinct().collect()
    )
    gaps = [
        pair for pair in pairwise(starts) if pair[1] - pair[0] > rollups.FIVE_MINUTES
    ]
    largest_gaps = nlargest(
        MAX_SCAN_RANGES - 1, gaps, key=lambda pair: pair[1] - pair[0]
    )
    bounds = [*starts[:1], *chain.from_iterable(sorted(largest_gaps)), *starts[-1:]]
    time = col("window_start")
    width = lit(rollups.FIVE_MINUTES)
    range_filters = (
        (time >= clock.timestamp_literal(first))
        & (time < clock.timestamp_literal(last) + width)
        for first, last in batched(bounds, 2)
    )
    return bars.read({start.date() for start in starts}).filter(
        reduce(or_, range_filters, lit(False))
    )


def _days_in_refresh_range(now: datetime) -> set[date]:
    return {
        (now - offset).date() for offset in (rollups.REFRESH_START_OFFSET, timedelta())
    }
