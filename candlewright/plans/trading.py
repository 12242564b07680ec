"""Broker activity reports: positions, profit and trading networks."""

from pyspark.sql import DataFrame, SparkSession

from candlewright.operators import brokers, estimates, networks
from candlewright.sources.datasets import MarketData


def broker_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's purchases and sales per symbol.

    The result gives the shares and cash to be settled. Unlicensed brokers are included and
    flagged.
    """
    data = MarketData(spark, data_dir)
    return brokers.net_positions(data.trades, data.brokers)


def broker_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top buyer and the buying concentration per symbol and day.

    A ``concentration`` near 1 means that one broker bought nearly all of the volume.
    """
    return brokers.buying_concentration(MarketData(spark, data_dir).trades)


def broker_fifo_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's realised profit and open position per symbol.

    Shares are matched in FIFO order, and short sales are allowed. Self-trades are excluded.
    """
    return brokers.fifo_profit(MarketData(spark, data_dir).trades)


def broker_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score brokers by their centrality in each symbol's share flow graph.

    A high score indicates a broker that accumulates shares, directly or through intermediaries.
    Scores sum to 1 per symbol.
    """
    return networks.flow_rank(MarketData(spark, data_dir).trades)


def circular_trading_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of brokers whose equal-quantity trades form a cycle.

    Circular trading inflates volume without a real buyer. A cycle must close within one symbol
    and day, but its trades may occur in any order.
    """
    return networks.circular_groups(MarketData(spark, data_dir).trades)


def approx_broker_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct symbols each broker traded per day, per week and overall.

    This distinguishes specialists from generalists. Trade counts are exact, and symbol counts are
    usually accurate to within 2%.
    """
    return estimates.estimate_broker_breadth(MarketData(spark, data_dir).trades)


def approx_heavy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among (symbol, buyer) pairs.

    The threshold is 0.2% of all trades. These pairs are the market's main flows, and the hot keys
    of any job.
    """
    return estimates.find_heavy_hitters(MarketData(spark, data_dir).trades)


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of trade size per symbol.

    They indicate what counts as a block trade in that symbol. Each is an observed trade size,
    not an interpolated value.
    """
    return estimates.estimate_trade_size_quantiles(MarketData(spark, data_dir).trades)
