"""Cross-sectional statistics for symbols and sectors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    first,
    grouping_id,
    lag,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from candlewright import market
from candlewright.functions import clock, money
from candlewright.operators import bars as bar_rules
from candlewright.operators.joins import global_aggregate, share_of_total
from candlewright.sources.workspace import checkpoint_dataframe

TOP_MOVERS_LIMIT = 10
MAX_CORRELATION_SYMBOLS = 50
MIN_COMMON_DAYS = 10


def get_top_movers(bars: DataFrame, top_n: int = TOP_MOVERS_LIMIT) -> DataFrame:
    """Return each day's top gainers and losers by open-to-close return."""
    daily_bars = (
        bars.groupBy(clock.to_date("window_start").alias("trade_date"), "symbol")
        .agg(
            min_by("open", "window_start").alias("open"),
            max_by("close", "window_start").alias("close"),
            money.sum_amounts("turnover").alias("turnover"),
        )
        .filter("open > 0 and close > 0 and close != open")
    )
    is_gainer = col("close") > col("open")
    # Divide cents as decimals so that equal returns tie exactly and the symbol breaks the tie.
    ratio = try_divide(
        *(money.to_cents(p).try_cast("decimal(19,0)") for p in ("close", "open"))
    )
    movers = daily_bars.withColumns(
        {
            "side": when(is_gainer, "gainer").otherwise("loser"),
            "rank_by": when(is_gainer, -ratio).otherwise(ratio),
        }
    )
    # Spark also applies the row_number limit before the shuffle, so no task receives a whole date.
    rank_window = Window.partitionBy("trade_date", "side").orderBy("rank_by", "symbol")
    return (
        movers.withColumn("row_no", row_number().over(rank_window))
        .filter(col("row_no") <= top_n)
        .select(
            "trade_date",
            "side",
            "row_no",
            "symbol",
            "open",
            "close",
            (col("close") / col("open") - 1).alias("price_change"),
            "turnover",
        )
    )


def compute_sector_totals(bars: DataFrame) -> DataFrame:
    """Aggregate trading activity by day and sector, with subtotals for each and a grand total."""
    sum_cols = ["volume", "turnover_cents", "trade_count"]
    # Pre-aggregate by symbol so that the cube expands those rows instead of every bar.
    symbol_totals = (
        bars.withColumn("turnover_cents", money.to_cents("turnover"))
        .groupBy(clock.to_date("window_start").alias("trade_date"), "sector", "symbol")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            money.largest("turnover").alias("most")
        )
    )
    levels = lit(["day_sector", "day", "sector", "all"])
    group_totals = checkpoint_dataframe(
        symbol_totals.cube("trade_date", "sector").agg(
            levels[grouping_id()].alias("group_level"),
            count_distinct("symbol").alias("symbols"),
            F.sum("volume").alias("volume"),
            money.null_on_overflow(F.sum("turnover_cents"), F.max("most")).alias(
                "turnover_cents"
            ),
            F.sum("trade_count").alias("trade_count"),
        )
    )
    level = col("group_level")
    turnover = money.from_cents("turnover_cents")
    day_turnover = group_totals.filter(level == "day").select(
        "trade_date", turnover.alias("day_turnover")
    )
    parent_turnover = when(level == "day_sector", col("day_turnover")).otherwise(
        global_aggregate(group_totals.filter(level == "all"), F.max(turnover))
    )
    return group_totals.join(day_turnover, "trade_date", "left").select(
        "group_level",
        "trade_date",
        "sector",
        "symbols",
        "volume",
        turnover.alias("turnover"),
        "trade_count",
        money.unrounded_price("turnover_cents", "volume").alias("vwap"),
        try_divide(turnover, parent_turnover).alias("share"),
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Count the symbols above, below and at their daily opening price, per minute.

    A symbol's direction carries forward through minutes without a bar. The counts are running
    sums of direction changes, so the missing minutes never need to be forward-filled.
    """
    trade_date = clock.to_date("window_start")
    symbol_day_window = Window.partitionBy("symbol", trade_date).orderBy("window_start")
    directions = bars.withColumn(
        "standing", signum(col("close") - first("open").over(symbol_day_window))
    ).withColumn("previous", lag("standing").over(symbol_day_window))
    signs = {"advancing": 1, "declining": -1, "unchanged": 0}

    def compute_net_change(name: str) -> Column:
        current_count, previous_count = (
            count_if(col(col_name) == signs[name])
            for col_name in ("standing", "previous")
        )
        return (current_count - previous_count).alias(name)

    # Each window partition has at most 1,440 rows, one per minute of the day.
    day_window = Window.partitionBy(trade_date).orderBy("window_start")
    return (
        directions.groupBy("window_start")
        .agg(*map(compute_net_change, signs))
        .select(
            "window_start",
            *(F.sum(name).over(day_window).alias(name) for name in signs)
        )
    )


def compute_selection_weights(
    listings: DataFrame, sector_weights: DataFrame, trades: DataFrame
) -> DataFrame:
    """Compute each listing's expected (by sector weight and average volume) and observed trade share."""
    trade_counts = trades.groupBy("symbol").agg(count("*").alias("trade_count"))
    weighted_listings = checkpoint_dataframe(
        listings.join(sector_weights, "sector", "left")
        .join(trade_counts, "symbol", "left")
        .fillna({"weight": market.DEFAULT_SECTOR_WEIGHT, "trade_count": 0})
    )
    return weighted_listings.select(
        "symbol",
        "sector",
        col("weight").alias("sector_weight"),
        share_of_total(weighted_listings, col("weight") * col("avg_volume")).alias(
            "expected_share"
        ),
        "trade_count",
        share_of_total(weighted_listings, "trade_count").alias("observed_share"),
    )


def compute_return_correlation(
    trades: DataFrame,
    max_symbols: int = MAX_CORRELATION_SYMBOLS,
    min_days: int = MIN_COMMON_DAYS,
) -> DataFrame:
    """Compute pairwise correlations of open-to-close log returns for the most traded symbols."""
    priced_trades = bar_rules.filter_priced_trades(trades)
    top_symbols = (
        priced_trades.groupBy("symbol")
        .count()
        .orderBy(desc("count"), "symbol")
        .limit(max_symbols)
    )
    open_price = bar_rules.first_trade()["rate"]
    close_price = bar_rules.last_trade()["rate"]
    # Divide in cents so that equal relative moves give identical returns at any price level.
    price_ratio = money.to_cents(close_price).cast("double") / money.to_cents(
        open_price
    ).cast("double")
    returns = (
        priced_trades.join(broadcast(top_symbols), "symbol", "left_semi")
        .groupBy("trade_date", "symbol")
        .agg(log(price_ratio).alias("log_return"))
    )
    # Each side of the self-join has at most ``max_symbols`` rows per date, regardless of input size.
    pairs = returns.toDF("trade_date", "symbol_a", "a").join(
        returns.toDF("trade_date", "symbol_b", "b"), "trade_date"
    )

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        pairs.filter(col("symbol_a") < col("symbol_b"))
        .groupBy("symbol_a", "symbol_b")
        .agg(
            count("*").alias("common_days"),
            when(has_variance("a") & has_variance("b"), correlation).alias(
                "correlation"
            ),
        )
        .filter(col("common_days") >= min_days)
    )
