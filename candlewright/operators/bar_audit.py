"""Data quality checks and load metrics for the bar table and its input messages."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    least,
    lit,
    min_by,
    struct,
    when,
)

from candlewright import schemas
from candlewright.functions import clock, money
from candlewright.functions.columns import (
    all_matching_labels,
    first_matching_label,
    integer_divide,
)
from candlewright.operators import bar_messages, ordering
from candlewright.operators.bars import (
    is_valid_bar,
    diff_bars_with_values,
    build_time_bars,
)
from candlewright.operators.contracts import format_contract_date, extract_contract_date
from candlewright.operators.joins import join_dimension
from candlewright.sources.workspace import checkpoint_dataframe

SLOW_LAG_THRESHOLD = timedelta(minutes=5)
LAG_PERCENTILES = {"median_lag_ms": 50, "p95_lag_ms": 95}
LAGS_PER_SLICE = 60_000


def find_invalid_keys(bars: DataFrame) -> DataFrame:
    """Return the keys the bar table must reject: duplicates and keys of bars containing nulls."""
    return (
        bars.groupBy(*schemas.BAR_KEY)
        .agg(
            count("*").alias("rows"), count_if(~is_valid_bar()).alias("rows_with_null")
        )
        .filter("rows > 1 or rows_with_null > 0")
    )


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated validation rule."""

    def out_of_range(name: str) -> Column:
        return ~col(name).between(col("low"), col("high"))

    start = col("window_start")
    expected_vwap = money.rounded_price(money.to_cents("turnover"), "volume")
    rules = [
        ("price_range", out_of_range("open") | out_of_range("close")),
        ("non_positive_price", least("open", "high", "low", "close") <= 0),
        ("no_volume", least("volume", "trade_count") <= 0),
        ("vwap_range", out_of_range("vwap")),
        ("vwap_mismatch", (col("volume") > 0) & (col("vwap") != expected_vwap)),
        ("bad_window", col("window_end") != start + lit(clock.MINUTE)),
        ("off_session", clock.is_weekend(start) | ~clock.in_market_hours(start)),
    ]
    return bars.filter(first_matching_label(rules).isNotNull()).select(
        *schemas.BAR_KEY,
        explode(all_matching_labels(rules)).alias("rule_name"),
        "sector",
    )


def compute_ingest_lag(bars: DataFrame) -> DataFrame:
    """Compute hourly statistics of the lag between each bar's window end and its ingestion.

    The percentiles are exact. They come from a histogram with one row per distinct lag, which is
    itself scanned in slices, so no task has to hold a full hour of bars.
    """
    lag = clock.count_whole_units(
        clock.MILLISECOND, col("ingested_at") - col("window_end")
    )
    hour = clock.floor_to("window_start", clock.HOUR)
    histogram = checkpoint_dataframe(
        bars.groupBy(hour.alias("hour_start"), lag.alias("lag"))
        .count()
        .withColumn(ordering.SLICE_COLUMN, floor(col("lag") / LAGS_PER_SLICE))
    )
    has_lag = col("lag").isNotNull()

    def count_bars_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    hourly_stats = histogram.groupBy("hour_start").agg(
        F.sum("count").alias("bars"),
        count_bars_if(~has_lag).alias("unknown_lags"),
        F.max("lag").alias("max_lag_ms"),
        count_bars_if(col("lag") > SLOW_LAG_THRESHOLD // clock.MILLISECOND).alias(
            "slow_bars"
        ),
    )

    def compute_percentile(name: str) -> Column:
        lag_count = col("bars") - col("unknown_lags")
        rank = integer_divide(lag_count * LAG_PERCENTILES[name] + 99, lit(100))
        return F.max(when(col("quicker") < rank, col("lag"))).alias(name)

    cumulative_counts = ordering.with_preceding_sum(
        histogram.filter(has_lag), ["hour_start"], ["lag"], "count", "quicker"
    )
    lags = cumulative_counts.unionByName(
        histogram.filter(~has_lag), allowMissingColumns=True
    )
    return (
        join_dimension(lags, hourly_stats, ["hour_start"])
        .groupBy(*hourly_stats.columns)
        .agg(*map(compute_percentile, LAG_PERCENTILES))
        .select(
            "hour_start",
            "bars",
            "unknown_lags",
            *LAG_PERCENTILES,
            "max_lag_ms",
            "slow_bars",
            (col("slow_bars") > 0).alias("alert"),
        )
    )


def find_stale_overwrites(messages: DataFrame) -> DataFrame:
    """Return the bars whose latest message has a lower trade count than an earlier message."""
    versions = (
        bar_messages.decode_messages(messages)
        .filter("valid")
        .groupBy(*schemas.BAR_KEY)
        .agg(
            count("*").alias("versions"),
            F.max(struct("msg_offset", "trade_count", "volume")).alias("final"),
            F.max(struct("trade_count", "msg_offset", "volume")).alias("fullest"),
        )
    )
    return versions.select(
        *schemas.BAR_KEY,
        "versions",
        col("final.msg_offset").alias("final_offset"),
        col("fullest.msg_offset").alias("fullest_offset"),
        (col("fullest.trade_count") - col("final.trade_count")).alias("lost_trades"),
        (col("fullest.volume") - col("final.volume")).alias("lost_volume"),
    ).filter(col("lost_trades") > 0)


def compute_sink_load(messages: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Count the inserts, updates and rejections that messages cause, per minute of ``sent_at``."""
    message_counts = checkpoint_dataframe(
        bar_messages.decode_messages(messages)
        .withColumn("sent_minute", clock.floor_to("sent_at", clock.MINUTE))
        .groupBy(*schemas.BAR_KEY, "valid", "sent_minute")
        .agg(count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
    )
    valid_counts = message_counts.filter("valid")
    min_window_start = valid_counts.agg(F.min("window_start")).first()[0]
    candidates = stored_bars.filter(
        col("window_start") >= clock.timestamp_literal(min_window_start)
    )
    inserts = (
        valid_counts.groupBy(*schemas.BAR_KEY)
        .agg(min_by("sent_minute", "first_offset").alias("sent_minute"))
        .join(candidates, list(schemas.BAR_KEY), "left_anti")
        .select("sent_minute", lit(1).alias("inserts"))
    )
    minute_counts = (
        message_counts.unionByName(inserts, allowMissingColumns=True)
        .groupBy("sent_minute")
        .agg(
            count("inserts").alias("inserts"),
            F.sum(when(col("valid"), col("messages")).otherwise(0)).alias("upserted"),
            F.sum(when(~col("valid"), col("messages")).otherwise(0)).alias("rejected"),
        )
        .withColumn(ordering.SLICE_COLUMN, clock.to_date("sent_minute"))
    )
    cumulative_counts = ordering.with_preceding_sum(
        checkpoint_dataframe(minute_counts),
        [],
        ["sent_minute"],
        "upserted",
        "upserted_before",
    )
    return cumulative_counts.select(
        "sent_minute",
        "inserts",
        (col("upserted") - col("inserts")).alias("updates"),
        "rejected",
        (col("upserted") / clock.MINUTE.seconds).alias("rows_per_second"),
        (col("upserted_before") + col("upserted")).alias("total_upserted"),
    )


def describe_chunks(stored_bars: DataFrame) -> DataFrame:
    """Summarize each seven-day chunk of a stored bar table."""
    return stored_bars.groupBy(col("chunk").alias("chunk_start")).agg(
        count("*").alias("bars"),
        count_distinct("symbol").alias("symbols"),
        F.min("window_start").alias("first_bar"),
        F.max("window_start").alias("last_bar"),
        F.sum("volume").alias("volume"),
        money.sum_amounts("turnover").alias("turnover"),
    )


def describe_days(stored_bars: DataFrame, cold_before: date | None) -> DataFrame:
    """Summarize each day of a stored bar table and assign it to the hot or cold storage tier."""
    is_cold = col("day") < lit(cold_before).cast("date")
    tier = when(is_cold, "cold").otherwise("hot")
    return stored_bars.groupBy(col("day").alias("trade_date"), tier.alias("tier")).agg(
        count("*").alias("bars"),
        count_distinct("symbol").alias("symbols"),
        F.sum("volume").alias("volume"),
        money.sum_amounts("turnover").alias("turnover"),
        F.sum("trade_count").alias("trade_count"),
    )


def reconcile_with_tape(stored_bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Report missing, extra and different bars against the trade tape, with the differing fields.

    A bar is reported as extra only if the tape for its date has been published, as determined
    from the dates in the contract numbers.
    """
    value_columns = [name for name in schemas.BAR if name not in schemas.BAR_KEY]
    actual = col("found")
    expected = col("expected")
    status = col("problem")
    differing_fields = all_matching_labels(
        (name, ~actual[name].eqNullSafe(expected[name])) for name in value_columns
    )
    tape_dates = trades.select(
        extract_contract_date().alias("day"), lit(True).alias("has_tape")
    ).distinct()
    diffs = diff_bars_with_values(stored_bars, build_time_bars(trades))
    diffs_with_date = diffs.withColumn("day", format_contract_date("window_start"))
    return (
        join_dimension(
            diffs_with_date, checkpoint_dataframe(tape_dates), ["day"], "left"
        )
        .filter((status != "extra") | col("has_tape"))
        .select(
            *schemas.BAR_KEY,
            status.alias("status"),
            when(status == "different", array_join(differing_fields, ",")).alias(
                "differing_fields"
            ),
            actual["volume"].alias("stored_volume"),
            actual["turnover"].alias("stored_turnover"),
            expected["volume"].alias("tape_volume"),
            expected["turnover"].alias("tape_turnover"),
        )
    )
