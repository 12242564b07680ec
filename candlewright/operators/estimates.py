"""Statistics over the full trade tape, computed from small, mergeable sketches and aggregates."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from candlewright.functions import clock
from candlewright.functions.columns import all_not_null
from candlewright.operators.joins import global_aggregate
from candlewright.sources.workspace import checkpoint_dataframe

SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_MIN_SHARE = 0.002

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2 ** 14 HyperLogLog registers: a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def build_hll_sketch(column_name: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch."""
    # Hash the values first, because the sketch would ignore an empty string.
    return hll_sketch_agg(
        when(col(column_name).isNotNull(), xxhash64(column_name)), HLL_LG_CONFIG_K
    )


def estimate_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of trade quantity for each symbol."""
    quantiles = percentile_approx(
        "quantity", list(SIZE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        trades.filter(col("symbol").isNotNull() & (col("quantity") > 0))
        .groupBy("symbol")
        .agg(
            count("*").alias("trade_count"),
            F.max("quantity").alias("max_quantity"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SIZE_QUANTILES)
            ),
        )
    )


def estimate_broker_breadth(trades: DataFrame) -> DataFrame:
    """Estimate the number of distinct symbols each broker traded per day, per week and overall.

    Daily sketches are built in one pass over the trades, then merged for the longer periods.
    """
    distinct_seller = when(~col("seller").eqNullSafe(col("buyer")), col("seller"))
    daily_sketches = (
        trades.filter(all_not_null("symbol", "trade_time"))
        .withColumn("broker", explode(array("buyer", distinct_seller)))
        .filter(col("broker").isNotNull())
        .groupBy("broker", clock.to_date("trade_time").alias("trade_date"))
        .agg(
            count("*").alias("trade_count"), build_hll_sketch("symbol").alias("sketch")
        )
    )
    period_starts = {
        "day": col("trade_date"),
        "week": trunc("trade_date", "week"),
        "all": lit(None),
    }
    periods = [
        struct(
            lit(granularity).alias("period_kind"),
            start.cast("date").alias("period_start"),
        )
        for granularity, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("broker", "period_kind", "period_start")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("symbols"),
        )
    )


def find_heavy_hitters(
    trades: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the (symbol, buyer) pairs that account for at least ``min_share`` of all trades.

    There are far fewer pairs than trades, and Spark aggregates them before the shuffle, so exact
    counts cost no more than a frequent-items sketch.
    """
    pair_counts = checkpoint_dataframe(
        trades.filter(all_not_null("symbol", "buyer"))
        .groupBy("symbol", "buyer")
        .agg(count("*").alias("estimated_trades"))
    )
    return pair_counts.withColumn(
        "total_trades", global_aggregate(pair_counts, F.sum("estimated_trades"))
    ).filter(
        col("estimated_trades") >= lit(Decimal(str(min_share))) * col("total_trades")
    )
