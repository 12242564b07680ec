"""Aggregate trades into OHLCV bars. Shared by batch and streaming jobs.

The open is the price of the earliest trade by trade time, not arrival order, and ties are broken
by value. Bars are therefore deterministic across row orders, partitioning, batch sizes and retries.

Bars are built from mergeable *partial bars*. Spark aggregates these on the map side, so a heavily
traded symbol shuffles one row per task and bar, regardless of its trade count. A partial bar is
wider than a trade, so when bars are known to have few trades, the trades can be shuffled instead.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, struct, try_divide, when, window

from candlewright import schemas
from candlewright.functions import clock, money
from candlewright.functions.columns import all_not_null, first_matching_label
from candlewright.operators.joins import salted_join

# Trade columns required to build a bar.
BAR_INPUT_COLUMNS = (
    "contract_no",
    "symbol",
    "quantity",
    "rate",
    "amount",
    "trade_time",
    "sector",
)

_MERGE_AGGREGATES: dict[str, Callable[[str], Column]] = {
    "first": F.min,
    "last": F.max,
    "high": F.max,
    "low": F.min,
    "volume": F.sum,
    "turnover_cents": F.sum,
    "largest_amount": F.max,
    "trade_count": F.sum,
}


def first_trade(*extra_columns: str) -> Column:
    """Aggregate to a struct of the earliest trade's time, contract number, rate and extra columns."""
    return F.min(struct("trade_time", "contract_no", "rate", *extra_columns))


def last_trade() -> Column:
    """Aggregate to a struct of the latest trade's time, contract number and rate."""
    return F.max(struct("trade_time", "contract_no", "rate"))


def partial_bar_aggregates() -> list[Column]:
    """Return the expressions that aggregate a group of trades into a partial bar."""
    return [
        first_trade("sector").alias("first"),
        last_trade().alias("last"),
        F.max("rate").alias("high"),
        F.min("rate").alias("low"),
        F.sum("quantity").alias("volume"),
        F.sum(money.to_cents("amount")).alias("turnover_cents"),
        money.largest("amount").alias("largest_amount"),
        count("*").alias("trade_count"),
    ]


def partial_bar_merge_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that merge partial bars, keyed by column name."""
    return {name: agg_func(name) for name, agg_func in _MERGE_AGGREGATES.items()}


def bar_value_columns(round_vwap: bool = True) -> list[Column]:
    """Derive the output columns, ``open`` through ``sector``, from a partial bar."""
    compute_vwap = money.rounded_price if round_vwap else money.unrounded_price
    turnover_cents = money.null_on_overflow("turnover_cents", "largest_amount")
    return [
        col("first.rate").alias("open"),
        col("high"),
        col("low"),
        col("last.rate").alias("close"),
        col("volume"),
        money.from_cents(turnover_cents).alias("turnover"),
        col("trade_count"),
        compute_vwap(turnover_cents, "volume").alias("vwap"),
        col("first.sector").alias("sector"),
    ]


def group_by_window(
    trades: DataFrame, duration: timedelta, *keys: str, gather: bool = False
) -> GroupedData:
    """Group trades by the ``window_start`` of their tumbling window and by ``keys``.

    Time is the first grouping key because trades arrive nearly in time order, which makes sorting
    cheap. Streams are also grouped by an ``event_time`` window so that the watermark can close it.

    ``gather`` repartitions trades by the grouping keys before any aggregation. It does not affect
    the streaming state layout, so it can be changed between restarts.
    """
    if clock.DAY % duration:
        raise ValueError(f"a day is not a whole number of windows of {duration}")
    start = clock.floor_to("trade_time", duration).alias("window_start")
    watermark_keys = (
        [window("event_time", clock.format_duration(duration))]
        if trades.isStreaming
        else []
    )
    timestamped_trades = trades.filter(col("trade_time").isNotNull())
    if not gather:
        return timestamped_trades.groupBy(start, *keys, *watermark_keys)
    group_keys = [start, *keys, "window"] if watermark_keys else [start, *keys]
    return (
        timestamped_trades.select("*", *watermark_keys)
        .repartition(*group_keys)
        .groupBy(*group_keys)
    )


def window_bounds(duration: timedelta) -> list[Column]:
    """Return the ``window_start`` column and the ``window_end`` derived from it."""
    return [
        col("window_start"),
        (col("window_start") + lit(duration)).alias("window_end"),
    ]


def build_time_bars(
    trades: DataFrame,
    duration: timedelta = clock.MINUTE,
    round_vwap: bool = True,
    gather: bool = False,
) -> DataFrame:
    """Build one bar per symbol and tumbling window, ignoring trades with a null ``trade_time``.

    See :func:`group_by_window` for ``gather``.
    """
    return (
        group_by_window(trades, duration, "symbol", gather=gather)
        .agg(*partial_bar_aggregates())
        .select("symbol", *window_bounds(duration), *bar_value_columns(round_vwap))
    )


def is_valid_bar() -> Column:
    """Check that a bar has no null fields, as the bar table requires."""
    return all_not_null(*schemas.BAR)


def diff_bars(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the bars that are ``missing`` from ``actual``, ``extra`` in it, or ``different``."""
    return diff_bars_with_values(actual, expected).select(
        *schemas.BAR_KEY,
        "problem",
        col("found.volume").alias("found_volume"),
        col("expected.volume").alias("expected_volume"),
    )


def diff_bars_with_values(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Like :func:`diff_bars`, but return all values from both sides. The key join is null-safe."""
    join_key = struct(*schemas.BAR_KEY).alias("key")
    values = struct(*(name for name in expected.columns if name not in schemas.BAR_KEY))
    diff_type = first_matching_label(
        [
            ("missing", col("found").isNull()),
            ("extra", col("expected").isNull()),
            ("different", col("found") != col("expected")),
        ]
    )
    return (
        actual.select(join_key, values.alias("found"))
        .join(expected.select(join_key, values.alias("expected")), "key", "full")
        .select("key.*", diff_type.alias("problem"), "found", "expected")
        .filter(col("problem").isNotNull())
    )


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a symbol, a timestamp and a positive rate, and add ``trade_date``."""
    return trades.filter(
        all_not_null("symbol", "trade_time") & (col("rate") > 0)
    ).withColumn("trade_date", clock.to_date("trade_time"))


def build_daily_bars(trades: DataFrame) -> DataFrame:
    """Build one bar per symbol and date, with the relative change from the previous close."""
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    return (
        filter_priced_trades(trades)
        .withColumn("sector", lit(None))
        .groupBy("symbol", "trade_date")
        .agg(*partial_bar_aggregates())
        .select("symbol", "trade_date", *bar_value_columns())
        .drop("sector")
        .withColumn("previous_close", lag("close").over(symbol_window))
        .withColumn("price_change", col("close") / col("previous_close") - 1)
    )


def get_latest_values(trades: DataFrame) -> DataFrame:
    """Return each symbol's latest non-null rate, quantity and sector, resolved per column."""

    def last_non_null(name: str) -> Column:
        candidate = when(
            col(name).isNotNull(), struct("trade_time", "contract_no", name)
        )
        return F.max(candidate)[name].alias(f"last_{name}")

    return (
        trades.filter(all_not_null("symbol", "trade_time"))
        .groupBy("symbol")
        .agg(
            F.max("trade_time").alias("last_time"),
            *map(last_non_null, ["rate", "quantity", "sector"]),
        )
    )


def compare_to_previous_vwap(trades: DataFrame) -> DataFrame:
    """Compare each trade with the VWAP of its symbol's previous traded minute on the same day.

    The as-of lookup is resolved on the per-minute aggregates, so trades need only an equi-join.
    The busiest minutes are salted to reduce skew.
    """
    valid_trades = (
        filter_priced_trades(trades)
        .filter(col("quantity") > 0)
        .withColumn("minute", clock.floor_to("trade_time", clock.MINUTE))
    )
    vwap = money.unrounded_price(
        F.sum(money.to_cents("rate") * col("quantity")), F.sum("quantity")
    )
    intraday_window = Window.partitionBy("symbol", clock.to_date("minute")).orderBy(
        "minute"
    )
    previous_vwaps = (
        valid_trades.groupBy("symbol", "minute")
        .agg(vwap.alias("vwap"))
        .select(
            "symbol",
            "minute",
            lag("minute").over(intraday_window).alias("reference_start"),
            lag("vwap").over(intraday_window).alias("reference_vwap"),
        )
    )
    return salted_join(
        valid_trades, previous_vwaps, ["symbol", "minute"], "left"
    ).select(
        "contract_no",
        "symbol",
        "trade_time",
        "rate",
        "reference_start",
        "reference_vwap",
        try_divide("rate", "reference_vwap").alias("ratio"),
    )
