"""Reports that build the dashboard panels from the bar history."""

from pyspark.sql import DataFrame, SparkSession

from candlewright.jobs.bars import load_bars
from candlewright.jobs.dashboard import BarSnapshot, refresh_dashboard, run_sql
from candlewright.jobs.rollup import rebuild_rollup
from candlewright.operators import dashboard
from candlewright.sources.datasets import MarketData
from candlewright.sources.store import Store
from candlewright.streaming.polling import replay_with_polls

# Dashboard defaults, used until the user makes a selection.
DEFAULT_SYMBOL = "ZQRT"
DEFAULT_SECTOR = "Retail Lending"

WEEK_CHART_SQL = """
    SELECT window_start AS bar_time, open, high, low, close, volume, vwap
    FROM ohlcv_5min
    WHERE symbol = :symbol AND day > (SELECT date_sub(max(day), 7) FROM ohlcv_5min)
    ORDER BY bar_time
"""


def _load_last_hour_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_recent_bars(MarketData(spark, data_dir).minute_bars)


def _load_symbol_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.aggregate_symbol_activity(MarketData(spark, data_dir).minute_bars)


def dashboard_candles(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return a symbol's candles for the last hour.

    The window ends at the table's latest bar, and both bounds are inclusive. Minutes without a bar
    are omitted.
    """
    return dashboard.candles(_load_last_hour_bars(spark, data_dir), symbol)


def dashboard_volume_bars(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return a symbol's volume per minute for the last hour.

    This covers the same minutes as the candles, so the two charts line up.
    """
    return dashboard.volume_bars(_load_last_hour_bars(spark, data_dir), symbol)


def dashboard_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bar count, active symbol count and latest bar time, with status indicators.

    If ``last_update`` stops advancing during market hours, a pipeline stage has stopped.
    """
    return dashboard.compute_health_metrics(_load_symbol_activity(spark, data_dir))


def dashboard_sector_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean bar VWAP per sector for the last hour.

    Bars are weighted equally, regardless of volume. ``share`` is the sector's slice of the chart.
    """
    return dashboard.compute_sector_vwap(_load_last_hour_bars(spark, data_dir))


def dashboard_top_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by turnover for the last hour.

    ``turnover_band`` sets the display colour, with thresholds at one million and ten million.
    """
    return dashboard.rank_symbols_by_turnover(_load_last_hour_bars(spark, data_dir))


def dashboard_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifty latest bars.

    This feeds the ticker panel. Bars within the same minute are sorted by symbol.
    """
    return dashboard.get_latest_bars(MarketData(spark, data_dir).minute_bars)


def dashboard_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every symbol that has bars, for the symbol selector.

    Misspelt and unlisted symbols are included, since they also have bars to display.
    """
    return dashboard.list_symbols(_load_symbol_activity(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Write all seven panels from a single snapshot of the bars and return their entries.

    Sharing a snapshot keeps the panels consistent. Separate queries can disagree while the sink is
    writing.
    """
    output_path = Store.scratch(spark, "dashboard").path("panels")
    snapshot = BarSnapshot(MarketData(spark, data_dir).minute_bars)
    return dashboard.build_overview(
        refresh_dashboard(spark, snapshot, symbol, output_path), symbol
    )


def dashboard_live_polls(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Replay the bar topic into the table and return the panel contents at each hourly poll.

    Each poll reads the stored table right after the highest offset received that hour is applied.
    """
    data = MarketData(spark, data_dir)
    store = Store.scratch(spark, "polls")
    load_bars(data.minute_bars, store.minute_bars)
    replay_with_polls(data.bar_topic.read(), store, symbol)
    return store.dashboard_polls.read().withColumnRenamed("polled_at", "poll_hour")


def dashboard_week_chart(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Query the stored rollup with SQL for a symbol's last seven days of five-minute candles."""
    store = Store.scratch(spark, "week-chart")
    rebuild_rollup(MarketData(spark, data_dir).minute_bars, store.five_minute_bars)
    return run_sql(store, WEEK_CHART_SQL, {"symbol": symbol})


def sector_recent_bars(
    spark: SparkSession, data_dir: str, sector: str = DEFAULT_SECTOR
) -> DataFrame:
    """Return a sector's bars for the last thirty minutes, newest first.

    This is the drill-down view for the sector panel.
    """
    recent_bars = dashboard.filter_recent_bars(
        MarketData(spark, data_dir).minute_bars, dashboard.SECTOR_LOOKBACK
    )
    return dashboard.get_sector_bars(recent_bars, sector)
