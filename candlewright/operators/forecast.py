"""Forecast each bar's volume from the preceding bars."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
)

from candlewright import market
from candlewright.functions import clock
from candlewright.operators.series import with_rolling_metrics
from candlewright.sources.workspace import checkpoint_dataframe

SHORT_LOOKBACK_BARS = 5
LONG_LOOKBACK_BARS = 40
RIDGE_PENALTY = 1e-3

_MAX_LOG_VOLUME = 44.0


def _log_volume(col_name: str) -> Column:
    return log1p(greatest(col(col_name), lit(0)))


def _build_features(bars: DataFrame) -> DataFrame:
    """Build features without lookahead for each bar that has a preceding bar."""

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "baseline_volume": lag("volume").over(window),
            "previous_start": lag("window_start").over(window),
            "short_level": avg("label").over(
                window.rowsBetween(-SHORT_LOOKBACK_BARS, -1)
            ),
            "long_level": avg("label").over(
                window.rowsBetween(-LONG_LOOKBACK_BARS, -1)
            ),
        }

    labelled_bars = bars.withColumn("label", _log_volume("volume"))
    gap_minutes = clock.count_whole_units(
        clock.MINUTE, col("window_start") - col("previous_start")
    )
    minutes_since_open = clock.count_whole_units(
        clock.MINUTE, clock.time_since_open("window_start")
    )
    session_fraction = minutes_since_open / (market.session_length() // clock.MINUTE)
    midsession_distance = least(F.abs(2 * session_fraction - 1), lit(1.0))
    features = array(
        _log_volume("baseline_volume"),
        "short_level",
        "long_level",
        log(gap_minutes),
        midsession_distance**2,
        midsession_distance**8,
    )
    return (
        with_rolling_metrics(
            labelled_bars,
            ["volume", "label"],
            LONG_LOOKBACK_BARS,
            build_lookback_columns,
        )
        .filter(col("baseline_volume").isNotNull())
        .withColumn("features", features)
        .drop("previous_start", "short_level")
    )


def forecast_last_session(bars: DataFrame) -> DataFrame:
    """Forecast the volume of each bar in the last session, training on all earlier sessions.

    The model is a ridge regression of log volume on the symbol's lagged and moving-average log
    volume, the time since its previous bar and intraday seasonality around the open and close.
    Without training data, the forecast falls back to the long moving average.
    """
    last_day = bars.agg(clock.to_date(F.max("window_start"))).first()[0]
    is_holdout = clock.to_date("window_start") == lit(last_day)
    feature_vector = array_to_vector(col("features"))
    examples = checkpoint_dataframe(_build_features(bars)).withColumn(
        "features", feature_vector
    )
    training = examples.filter(~is_holdout)
    holdout = examples.filter(is_holdout)
    if training.isEmpty():
        predictions = holdout.withColumn("prediction", col("long_level"))
    else:
        model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(training)
        predictions = model.transform(holdout)
    clipped_prediction = greatest(least("prediction", lit(_MAX_LOG_VOLUME)), lit(0.0))
    return predictions.select(
        "symbol",
        "window_start",
        col("volume").alias("actual_volume"),
        "baseline_volume",
        expm1(clipped_prediction).alias("predicted_volume"),
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and the last-volume baseline."""

    def mean_absolute_log_error(col_name: str) -> Column:
        return avg(F.abs(_log_volume(col_name) - _log_volume("actual_volume")))

    return forecast.agg(
        count("*").alias("bars"),
        mean_absolute_log_error("predicted_volume").alias("model_error"),
        mean_absolute_log_error("baseline_volume").alias("baseline_error"),
    )
