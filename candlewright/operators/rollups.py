"""Roll up bars to coarser time intervals."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, min_by

from candlewright import schemas
from candlewright.functions import clock, money
from candlewright.operators.bars import diff_bars

FIVE_MINUTES = timedelta(minutes=5)
CHART_WIDTHS_MINUTES = (15, 60, 1440)

# Bounds of the scheduled refresh window, as offsets back from the run time.
REFRESH_START_OFFSET = timedelta(hours=1)
REFRESH_END_OFFSET = timedelta(minutes=5)


def _merge_bars(bars: DataFrame, bucket: Column, *keys: str) -> DataFrame:
    turnover_cents = money.sum_cents("turnover")
    return (
        bars.groupBy(bucket.alias("bucket"), "symbol", *keys)
        .agg(
            min_by("open", "window_start").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "window_start").alias("close"),
            F.sum("volume").alias("volume"),
            money.from_cents(turnover_cents).alias("turnover"),
            F.sum("trade_count").alias("trade_count"),
            money.unrounded_price(turnover_cents, F.sum("volume")).alias("vwap"),
            min_by("sector", "window_start").alias("sector"),
        )
        .withColumnRenamed("bucket", "window_start")
        .select(*keys, *schemas.ROLLUP_BAR)
    )


def roll_up(bars: DataFrame, width: timedelta = FIVE_MINUTES) -> DataFrame:
    """Aggregate bars into clock-aligned buckets, recomputing an unrounded VWAP from the sums."""
    return _merge_bars(bars, clock.floor_to("window_start", width))


def get_distinct_buckets(bars: DataFrame, width: timedelta = FIVE_MINUTES) -> DataFrame:
    """Return the distinct (symbol, bucket start) pairs for the given bars."""
    bucket_start = clock.floor_to("window_start", width).alias("window_start")
    return bars.select("symbol", bucket_start).distinct()


def roll_up_buckets(
    bars: DataFrame, buckets: DataFrame, width: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Like :func:`roll_up`, for the given buckets only."""
    bucket_keys = buckets.select("symbol", col("window_start").alias("bucket"))
    bucketed_bars = bars.withColumn("bucket", clock.floor_to("window_start", width))
    return _merge_bars(
        bucketed_bars.join(bucket_keys, ["symbol", "bucket"], "left_semi"),
        col("bucket"),
    )


def get_refresh_range(
    now: datetime, width: timedelta = FIVE_MINUTES
) -> tuple[datetime, datetime]:
    """Return the start and end of the complete buckets covered by a refresh at ``now``."""
    start = now - REFRESH_START_OFFSET
    end = now - REFRESH_END_OFFSET
    return start + (datetime.min - start) % width, end - (end - datetime.min) % width


def find_rollup_drift(
    bars: DataFrame, rollup: DataFrame, width: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Return the buckets where the stored rollup differs from one recomputed from ``bars``.

    The scheduled refresh has a one-hour lookback, so it never applies corrections to older bars.
    """
    return diff_bars(rollup, roll_up(bars, width))


def roll_up_multi_resolution(
    bars: DataFrame, widths_minutes: Sequence[int] = CHART_WIDTHS_MINUTES
) -> DataFrame:
    """Roll up bars to several widths in one pass, with start times in exchange time and UTC.

    Bars are pre-aggregated to the widths' greatest common divisor before being exploded per width.
    """
    base_bars = roll_up(
        bars, gcd(*widths_minutes, clock.DAY // clock.MINUTE) * clock.MINUTE
    )
    per_width = base_bars.withColumn(
        "width_minutes", explode(lit(list(widths_minutes)))
    )
    bucket = clock.floor_to("window_start", lit(clock.MINUTE) * col("width_minutes"))
    merged = _merge_bars(per_width, bucket, "width_minutes")
    start_utc = clock.to_utc("window_start")
    return merged.select(
        *merged.columns[:3], start_utc.alias("start_utc"), *merged.columns[3:]
    )
