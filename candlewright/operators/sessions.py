"""Analyze trades against the trading calendar and session hours."""

from datetime import date, timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from candlewright import market
from candlewright.functions import clock
from candlewright.functions.columns import first_matching_label

PROFILE_BIN_WIDTH = timedelta(minutes=5)
DEVIATION_THRESHOLD_PERCENT = 20


def build_trading_calendar(
    spark: SparkSession,
    start: date = market.CALENDAR_START,
    num_days: int = market.CALENDAR_DAYS,
) -> DataFrame:
    """Return ``trade_date`` and ``day_index`` for the first ``num_days`` weekdays from ``start``."""
    monday = start - timedelta(days=start.weekday())
    weekday_offset = col("id") + min(start.weekday(), 5)
    calendar_offset = (floor(weekday_offset / 5) * 7 + weekday_offset % 5).cast("int")
    return spark.range(num_days, numPartitions=1).select(
        date_add(lit(monday.isoformat()).cast("date"), calendar_offset).alias(
            "trade_date"
        ),
        col("id").cast("int").alias("day_index"),
    )


def _count_trades_by_date(trades: DataFrame) -> DataFrame:
    return (
        trades.filter(col("trade_time").isNotNull())
        .groupBy(clock.to_date("trade_time").alias("trade_date"))
        .agg(count("*").alias("trade_count"))
    )


def compute_calendar_coverage(trades: DataFrame, calendar: DataFrame) -> DataFrame:
    """Classify each calendar date as traded, missing, or outside the tape's date range."""
    counts = _count_trades_by_date(trades)
    traded_date = when(col("trade_count").isNotNull(), col("trade_date"))
    # An unpartitioned window is safe here: there is only one row per date.
    all_dates = Window.partitionBy()
    first_traded = F.min(traded_date).over(all_dates)
    last_traded = F.max(traded_date).over(all_dates)
    in_date_range = col("trade_date").between(first_traded, last_traded)
    status = (
        when(traded_date.isNotNull(), "traded")
        .when(in_date_range, "missing")
        .otherwise("outside")
    )
    return (
        calendar.join(counts, "trade_date", "full")
        .withColumn("status", status)
        .filter(col("day_index").isNotNull())
        .select("trade_date", "day_index", "trade_count", "status")
        .fillna(0, "trade_count")
    )


def compute_daily_counts(trades: DataFrame) -> DataFrame:
    """Count trades per date, excluding weekends, and flag large deviations from the mean."""
    # An unpartitioned window is safe here: there is only one row per date.
    all_dates = Window.partitionBy()
    num_days = count("*").over(all_dates)
    total_trades = F.sum("trade_count").over(all_dates)
    # Use integer arithmetic so that rounding cannot flag a day exactly at the threshold.
    scaled_deviation = F.abs(col("trade_count") * num_days - total_trades).cast(
        "decimal(20,0)"
    )
    return (
        _count_trades_by_date(trades)
        .filter(~clock.is_weekend("trade_date"))
        .select(
            "trade_date",
            "trade_count",
            (total_trades / num_days).alias("mean_count"),
            (col("trade_count") * num_days / total_trades).alias("ratio"),
            (scaled_deviation * 100 > total_trades * DEVIATION_THRESHOLD_PERCENT).alias(
                "unusual"
            ),
        )
    )


def compute_intraday_profile(
    trades: DataFrame, width: timedelta = PROFILE_BIN_WIDTH
) -> DataFrame:
    """Compute trade count and volume per session time bin across all days, including empty bins."""
    num_bins = ceil(market.session_length() / width)
    # Trades exactly at the session close belong to the last bin.
    bin_no = least(
        clock.count_whole_units(width, clock.time_since_open("trade_time")),
        lit(num_bins - 1),
    )
    bin_totals = (
        trades.filter(clock.in_market_hours("trade_time"))
        .groupBy(bin_no.alias("id"))
        .agg(count("*").alias("trade_count"), F.sum("quantity").alias("volume"))
    )
    total_trades = F.sum("trade_count").over(Window.partitionBy())
    return (
        trades.sparkSession.range(num_bins, numPartitions=1)
        .join(broadcast(bin_totals), "id", "left")
        .fillna(0)
        .select(
            col("id").cast("int").alias("bin_no"),
            (col("id") / num_bins).alias("session_fraction"),
            "trade_count",
            "volume",
            try_divide("trade_count", total_trades).alias("trade_share"),
        )
    )


def find_off_session_trades(trades: DataFrame) -> DataFrame:
    """Return trades outside market hours, with the milliseconds before open or after close."""
    ms_since_open = clock.count_whole_units(
        clock.MILLISECOND, clock.time_since_open("trade_time")
    )
    ms_since_close = ms_since_open - market.session_length() // clock.MILLISECOND
    is_weekend = clock.is_weekend("trade_time")
    reason = first_matching_label(
        [
            ("weekend", is_weekend),
            ("before_open", ms_since_open < 0),
            ("after_close", ms_since_close > 0),
        ]
    )
    return trades.filter(is_weekend | ~clock.in_market_hours("trade_time")).select(
        "contract_no",
        "symbol",
        "trade_time",
        "amount",
        reason.alias("reason"),
        when(~is_weekend, greatest(-ms_since_open, ms_since_close)).alias("outside_ms"),
    )
