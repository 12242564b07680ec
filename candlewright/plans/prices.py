"""Price and volume reports: additional bar types, technical indicators and market statistics."""

from pyspark.sql import DataFrame, SparkSession

from candlewright.operators import (
    bars,
    market_stats,
    price_index,
    rollups,
    series,
    volume_clock,
)
from candlewright.sources.datasets import MarketData


def latest_trade_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last known price, quantity and sector for the quote board.

    Each field takes its latest non-null value, so the three values may come from different
    trades.
    """
    return bars.get_latest_values(MarketData(spark, data_dir).trades)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one bar per symbol and day, with the change from the previous close.

    Trades with a positive rate are included regardless of market hours. The previous close may be
    from several days earlier.
    """
    return bars.build_daily_bars(MarketData(spark, data_dir).trades)


def volume_clock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build volume bars of about 2,000 shares each.

    Bar frequency follows trading activity, which makes returns more uniform across bars. Trades are
    never split between bars, and bars reset each day.
    """
    return volume_clock.build_volume_bars(MarketData(spark, data_dir).trades)


def trade_vs_previous_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with the VWAP of its symbol's last completed one-minute bar.

    That VWAP was available at the time of the trade, so ``ratio`` measures execution quality.
    """
    return bars.compare_to_previous_vwap(MarketData(spark, data_dir).trades)


def multi_resolution_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up one-minute bars into 15-minute, hourly and daily candles.

    These serve zoomed-out charts. Buckets align to the exchange's time zone, so an hourly bucket
    starting at 11:00 local time starts at a quarter past the hour in UTC.
    """
    return rollups.roll_up_multi_resolution(MarketData(spark, data_dir).minute_bars)


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled one-minute series for charts.

    Minutes without trades are forward-filled with the last close and zero volume. Nothing is filled
    before a day's first bar or after its last.
    """
    return series.fill_gaps(MarketData(spark, data_dir).minute_bars)


def running_session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's running VWAP, volume and price range within the day.

    Traders use the session VWAP as a benchmark for their fills.
    """
    return series.compute_running_session_stats(MarketData(spark, data_dir).minute_bars)


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average and volatility bands for each candle.

    The window is row-based, not time-based, and spans sessions. A symbol's first nineteen bars have
    no average or bands.
    """
    return series.compute_moving_average_bands(MarketData(spark, data_dir).minute_bars)


def bar_ema_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMA) and the relative strength index (RSI) per candle.

    The EMA periods are 12 and 26 bars, and the RSI period is 14. All use a symbol's full history.
    """
    return series.compute_ema_and_rsi(MarketData(spark, data_dir).minute_bars)


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility and maximum drawdown.

    Both use the day's positive one-minute closes and require at least two of them.
    """
    return series.realized_volatility(MarketData(spark, data_dir).minute_bars)


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers.

    The price change is measured from the first bar's open to the last bar's close.
    """
    return market_stats.get_top_movers(MarketData(spark, data_dir).minute_bars)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols above and below their opening price at each minute.

    This distinguishes a broad market move from one driven by a few large symbols.
    """
    return market_stats.compute_market_breadth(MarketData(spark, data_dir).minute_bars)


def sector_turnover_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading activity by day and sector, with subtotals.

    ``share`` is relative to daily turnover for sector-day rows and to total turnover for subtotals.
    """
    return market_stats.compute_sector_totals(MarketData(spark, data_dir).minute_bars)


def symbol_selection_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's expected and observed share of trades.

    A large difference means that the listing's typical volume or its sector weight is stale.
    """
    data = MarketData(spark, data_dir)
    return market_stats.compute_selection_weights(
        data.listings, data.sector_weights, data.trades
    )


def symbol_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for the fifty most traded symbols.

    Returns are measured from a day's first trade to its last. Each pair requires at least ten days
    on which both symbols traded.
    """
    return market_stats.compute_return_correlation(MarketData(spark, data_dir).trades)


def sector_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector and market price indices for every minute of every session.

    Listed symbols are equally weighted and indexed to 100 at their base price. Prices are
    forward-filled for symbols that do not trade, so the index does not jump when the set of active
    symbols changes.
    """
    data = MarketData(spark, data_dir)
    return price_index.compute_sector_indices(data.minute_bars, data.listings)
