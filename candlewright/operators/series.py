"""Chart series and technical indicators computed from each symbol's one-minute bars.

A symbol has at most one bar per minute, so a window partitioned by symbol and day or month is
bounded regardless of trading volume. Indicators with a longer lookback use a small summary of
earlier periods, so no task ever holds a symbol's full bar history.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    when,
)

from candlewright.functions import clock, money

BAND_PERIOD = 20
BAND_STDDEVS = 2
EMA_SPANS = (12, 26)
RSI_PERIOD = 14


def _with_trade_date(bars: DataFrame) -> DataFrame:
    return bars.withColumn("trade_date", clock.to_date("window_start"))


def _symbol_day_window() -> WindowSpec:
    return Window.partitionBy("symbol", "trade_date").orderBy("window_start")


def _cumulative_day_window() -> WindowSpec:
    return _symbol_day_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Forward-fill missing minutes between same-day bars with zero-volume bars at the last close."""
    minutes_to_next_bar = clock.count_whole_units(
        clock.MINUTE,
        lead("window_start").over(_symbol_day_window()) - col("window_start"),
    )
    is_filled = col("step") > 0

    def fill_price(name: str) -> Column:
        return when(is_filled, col("close")).otherwise(col(name)).alias(name)

    return (
        _with_trade_date(bars)
        .withColumn("minutes", coalesce(minutes_to_next_bar, lit(1)))
        .withColumn("step", explode(sequence(lit(0), col("minutes") - 1)))
        .select(
            "symbol",
            (col("window_start") + lit(clock.MINUTE) * col("step")).alias(
                "window_start"
            ),
            *map(fill_price, ["open", "high", "low", "close"]),
            when(is_filled, 0).otherwise(col("volume")).alias("volume"),
            is_filled.alias("filled"),
        )
    )


def compute_running_session_stats(bars: DataFrame) -> DataFrame:
    """Compute running volume, turnover, VWAP, high and low per symbol and day."""
    window = _cumulative_day_window()
    running_stats = _with_trade_date(bars).withColumns(
        {
            "session_volume": F.sum("volume").over(window),
            "turnover_cents": money.null_on_overflow(
                F.sum(money.to_cents("turnover")).over(window),
                money.largest("turnover").over(window),
            ),
            "session_high": F.max("high").over(window),
            "session_low": F.min("low").over(window),
        }
    )
    return running_stats.select(
        "symbol",
        "window_start",
        "session_volume",
        money.from_cents("turnover_cents").alias("session_turnover"),
        money.unrounded_price("turnover_cents", "session_volume").alias("session_vwap"),
        "session_high",
        "session_low",
    )


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and day.

    Volatility is the square root of the sum of squared log returns.
    """
    close = col("close")
    returns = _with_trade_date(bars.filter(close > 0)).withColumns(
        {
            "log_return": log(close / lag(close).over(_symbol_day_window())),
            "drawdown": 1 - close / F.max(close).over(_cumulative_day_window()),
        }
    )
    return (
        returns.groupBy("symbol", "trade_date")
        .agg(
            count("log_return").alias("return_count"),
            sqrt(F.sum(col("log_return") * col("log_return"))).alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
        .filter(col("return_count") > 0)
    )


def with_rolling_metrics(
    bars: DataFrame,
    value_columns: Sequence[str],
    lookback: int,
    build_metrics: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add rolling metrics that use at most ``lookback`` preceding bars of the same symbol.

    ``build_metrics`` receives a window partitioned by symbol and month. Each partition is padded
    with the symbol's previous ``lookback`` bars; these overlap rows are dropped from the result.
    """
    bar_columns = ["window_start", *value_columns]
    month = trunc(clock.to_date("window_start"), "month")
    bars_with_month = bars.select("symbol", month.alias("_month"), *bar_columns)
    month_window = Window.partitionBy("symbol", "_month")
    month_tails = (
        bars_with_month.withColumn(
            "_age", row_number().over(month_window.orderBy(desc("window_start")))
        )
        .filter(col("_age") <= lookback)
        .groupBy("symbol", "_month")
        .agg(collect_list(struct(*bar_columns)).alias("_tail"))
    )
    preceding_months = (
        Window.partitionBy("symbol").orderBy("_month").rowsBetween(-lookback, -1)
    )
    preceding_bars = sort_array(
        flatten(collect_list("_tail").over(preceding_months)), asc=False
    )
    overlap_bars = month_tails.withColumn(
        "_earlier", F.slice(preceding_bars, 1, lookback)
    ).select("symbol", "_month", inline("_earlier"))
    return (
        bars_with_month.withColumn("_own", lit(True))
        .unionByName(overlap_bars.withColumn("_own", lit(False)))
        .withColumns(dict(build_metrics(month_window.orderBy("window_start"))))
        .filter("_own")
        .drop("_month", "_own")
    )


def compute_moving_average_bands(
    bars: DataFrame, period: int = BAND_PERIOD
) -> DataFrame:
    """Compute Bollinger Bands: the mean of the last ``period`` closes +/- two standard deviations."""

    def build_metrics(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - period, Window.currentRow)
        has_full_window = count("*").over(rolling_window) == period
        return {
            "moving_average": when(has_full_window, avg("close").over(rolling_window)),
            "reach": BAND_STDDEVS * stddev_pop("close").over(rolling_window),
        }

    return with_rolling_metrics(bars, ["close"], period - 1, build_metrics).select(
        "symbol",
        "window_start",
        "close",
        "moving_average",
        (col("moving_average") + col("reach")).alias("upper_band"),
        (col("moving_average") - col("reach")).alias("lower_band"),
    )


def with_exponential_smoothing(
    bars: DataFrame,
    smoothers: Mapping[str, tuple[float, Callable[[Column, Column], Column]]],
) -> DataFrame:
    """Add exponentially smoothed series and ``bar_no``, the bar's row number within its symbol.

    Each smoother is a smoothing factor ``alpha`` and a function of the close and previous close.
    Every bar updates the level to ``(1 - alpha) * level + alpha * value``. The level is seeded by
    calling the function with the first close as both arguments.

    The recurrence is linear: after ``n`` bars, the level is ``(1 - alpha) ** n`` times the day's
    initial level plus a weighted sum of that day's values. Window functions compute those sums for
    all days in parallel; only the opening levels are computed sequentially, over one row per day.
    For ``alpha`` up to 1/3, the decay factors for a 1,440-bar day stay within the range of a double.
    """
    close = col("close")
    previous_close = col("previous")
    numbered = _with_trade_date(
        bars.select("symbol", "window_start", "close")
    ).withColumns(
        {
            "place": row_number().over(_symbol_day_window()),
            "previous": lag(close).over(_symbol_day_window()),
        }
    )

    def decay_factor(alpha: float, steps: Column) -> Column:
        return F.pow(lit(1 - alpha), steps)

    # A day's first bar needs the previous day's close, so compute_opening_levels handles it.
    def compute_intraday_sum(
        alpha: float, value_fn: Callable[[Column, Column], Column]
    ) -> Column:
        weighted_value = when(
            previous_close.isNotNull(), alpha * value_fn(close, previous_close)
        ).otherwise(0.0)
        decay = decay_factor(alpha, col("place"))
        return decay * F.sum(weighted_value / decay).over(_cumulative_day_window())

    intraday_sums = numbered.withColumns(
        {name: compute_intraday_sum(*smoother) for name, smoother in smoothers.items()}
    )
    daily = intraday_sums.groupBy("symbol", "trade_date").agg(
        F.max("place").alias("bars"),
        min_by(close, "place").alias("first_close"),
        max_by(close, "place").alias("last_close"),
        *(max_by(name, "place").alias(name) for name in smoothers),
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    daily_with_previous = daily.withColumns(
        {
            "bars_before": F.sum("bars").over(symbol_window) - col("bars"),
            "previous": coalesce(lag("last_close").over(symbol_window), "first_close"),
        }
    )
    history = daily_with_previous.groupBy("symbol").agg(
        sort_array(
            collect_list(struct(*daily_with_previous.drop("symbol").columns))
        ).alias("days")
    )

    def compute_opening_levels(name: str) -> Column:
        """Return the smoothed level after the first bar of each day."""
        alpha, value_fn = smoothers[name]

        def accumulate_day(state: Column, day: Column) -> Column:
            first_value = value_fn(day["first_close"], day["previous"])
            opening_level = (1 - alpha) * state["level"] + alpha * first_value
            closing_level = (
                decay_factor(alpha, day["bars"] - 1) * opening_level + day[name]
            )
            opening_levels = array_append(state["openings"], opening_level)
            return struct(
                closing_level.alias("level"), opening_levels.alias("openings")
            )

        first_close = col("days")[0]["first_close"]
        initial_state = struct(
            value_fn(first_close, first_close).alias("level"),
            array().cast("array<double>").alias("openings"),
        )
        return aggregate("days", initial_state, accumulate_day)["openings"].alias(
            f"{name}_opening"
        )

    daily_opening_levels = history.select(
        "symbol",
        inline(
            arrays_zip(
                col("days.trade_date").alias("trade_date"),
                col("days.bars_before").alias("bars_before"),
                *map(compute_opening_levels, smoothers),
            )
        ),
    )
    return intraday_sums.join(daily_opening_levels, ["symbol", "trade_date"]).select(
        "symbol",
        "window_start",
        (col("bars_before") + col("place")).alias("bar_no"),
        *(
            (
                decay_factor(alpha, col("place") - 1) * col(f"{name}_opening")
                + col(name)
            ).alias(name)
            for name, (alpha, _) in smoothers.items()
        ),
    )


def compute_ema_and_rsi(bars: DataFrame) -> DataFrame:
    """Compute exponential moving averages of the close and Wilder's relative strength index."""
    ema_smoothers = {
        f"ema_{span}": (2 / (span + 1), lambda close, _: close) for span in EMA_SPANS
    }
    rsi_smoothers = {
        "gain": (
            1 / RSI_PERIOD,
            lambda close, previous: greatest(close - previous, lit(0.0)),
        ),
        "loss": (
            1 / RSI_PERIOD,
            lambda close, previous: greatest(previous - close, lit(0.0)),
        ),
    }
    rsi = 100 * try_divide("gain", col("gain") + col("loss"))
    return with_exponential_smoothing(bars, ema_smoothers | rsi_smoothers).select(
        "symbol",
        "window_start",
        *ema_smoothers,
        when(col("bar_no") > RSI_PERIOD, rsi).alias(f"rsi_{RSI_PERIOD}"),
    )
