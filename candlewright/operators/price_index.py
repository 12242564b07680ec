"""Per-minute, equal-weighted price indices for each sector and the whole market.

A symbol's last price carries forward while it does not trade. Instead of forward-filling those
minutes, each bar emits a delta to its symbol's index contribution, and the deltas are summed.
Deltas are decimals, so a superseded price cancels out with no residual rounding error.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from candlewright.functions import clock
from candlewright.operators import ordering
from candlewright.operators.joins import join_dimension, global_aggregate
from candlewright.sources.workspace import checkpoint_dataframe

MAX_RATIO = 1e16

_RATIO_TYPE = "decimal(35,18)"
# The sum of the members' price ratios, and the number of ratios that overflow.
_SUM_COLUMNS = ("ratios", "unheld")


def compute_sector_indices(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute index levels as 100 * mean(price / base price) for each weekday session minute.

    Members are the listings with a positive base price; a null ``sector`` denotes the whole market.
    A member's price is its latest positive close, including off-session bars, falling back to its
    base price. The level is null while any member's price ratio is at least :data:`MAX_RATIO`.
    """
    members = listings.filter("base_price > 0").select("symbol", "sector", "base_price")
    member_bars = join_dimension(
        bars.filter("close > 0").drop("sector"), members, ["symbol"]
    )
    sums = [F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "traded", "members")]
    sector_deltas = _compute_index_deltas(member_bars).unionByName(
        _build_minute_grid(bars, members), allowMissingColumns=True
    )
    index_key = explode(array(struct("sector"), struct(lit(None).alias("sector"))))
    deltas = checkpoint_dataframe(
        sector_deltas.groupBy("sector", "window_start")
        .agg(*sums)
        .withColumn("index", index_key)
        .groupBy(
            "index",
            "window_start",
            clock.to_date("window_start").alias(ordering.SLICE_COLUMN),
        )
        .agg(*sums)
        .fillna(0)
    )
    for name in _SUM_COLUMNS:
        deltas = ordering.with_preceding_sum(
            deltas, ["index"], ["window_start"], name, f"old_{name}"
        )
    cumulative_delta, overflow_count = (
        col(name) + col(f"old_{name}") for name in _SUM_COLUMNS
    )
    level = 100 * (cumulative_delta + col("members")).cast("double") / col("members")
    return deltas.filter("members > 0").select(
        "index.sector",
        "window_start",
        "members",
        "traded",
        when(overflow_count == 0, level).alias("index_level"),
    )


def _compute_index_deltas(member_bars: DataFrame) -> DataFrame:
    """Compute each bar's delta to the index sums. Windows over bars span one symbol and day."""
    ratios = member_bars.select(
        "symbol",
        "sector",
        "window_start",
        clock.to_date("window_start").alias("date"),
        (col("close") / col("base_price")).alias("ratio"),
    )
    daily_ratios = ratios.groupBy("symbol", "sector", "date").agg(
        F.min("window_start").alias("window_start"),
        max_by("ratio", "window_start").alias("ratio"),
    )
    intraday_window = Window.partitionBy("symbol", "date").orderBy("window_start")
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    # A day's first bar supersedes the previous day's closing ratio, which the daily row subtracts.
    intraday = _compute_ratio_deltas(
        ratios, lag("ratio", 1, 0.0).over(intraday_window), col("ratio")
    )
    overnight = _compute_ratio_deltas(
        daily_ratios, lag("ratio", 1, 1.0).over(symbol_window), lit(0.0)
    )
    return intraday.withColumn("traded", lit(1)).unionByName(
        overnight, allowMissingColumns=True
    )


def _compute_ratio_deltas(df: DataFrame, old: Column, new: Column) -> DataFrame:
    old, new = (
        when(ratio < MAX_RATIO, ratio.cast(_RATIO_TYPE)) for ratio in (old, new)
    )
    return df.select(
        "sector",
        "window_start",
        (zeroifnull(new) - zeroifnull(old)).alias("ratios"),
        (new.isNull().cast("int") - old.isNull().cast("int")).alias("unheld"),
    )


def _build_minute_grid(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Return each sector's member count for every session minute of the weekdays with bars."""
    weekday_bars = bars.filter(~clock.is_weekend("window_start"))
    # Safe to collect into one array: the calendar bounds the number of distinct dates.
    dates = global_aggregate(weekday_bars, collect_set(clock.to_date("window_start")))
    session_open, session_close = clock.session_bounds("date")
    minutes = sequence(
        lit(0), clock.count_whole_units(clock.MINUTE, session_close - session_open)
    )
    return (
        members.groupBy("sector")
        .agg(count("*").alias("members"))
        .withColumn("dates", dates)
        .select("sector", "members", explode("dates").alias("date"))
        .withColumn("minute", explode(minutes))
        .withColumn("window_start", session_open + lit(clock.MINUTE) * col("minute"))
        .drop("date", "minute")
    )
