"""Dashboard panel queries over one-minute bars.

Lookback periods are measured from the latest bar rather than the wall clock, so the panels also
work on a replayed tape. That timestamp is collected first and used as a literal, which allows
predicate pushdown to the Parquet scan.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from candlewright.functions import clock, money
from candlewright.functions.columns import to_column
from candlewright.operators import ordering
from candlewright.operators.joins import share_of_total

PANEL_LOOKBACK = timedelta(hours=1)
SECTOR_LOOKBACK = timedelta(minutes=30)
TOP_SYMBOLS_LIMIT = 10
LATEST_BARS_LIMIT = 50

# Thresholds for the health status levels and the turnover colour bands.
YELLOW_RECORDS, GREEN_RECORDS = 100, 1000
TURNOVER_BANDS = (1_000_000, 10_000_000)


def filter_recent_bars(
    bars: DataFrame, lookback: timedelta = PANEL_LOOKBACK
) -> DataFrame:
    """Keep the bars within ``lookback`` of the latest bar, with both bounds inclusive."""
    max_window_start = bars.agg(F.max("window_start")).first()[0]
    return bars.filter(
        col("window_start") >= clock.timestamp_literal(max_window_start) - lit(lookback)
    )


def _get_chart_bars(recent: DataFrame, symbol: str) -> DataFrame:
    """Return one symbol's recent bars, numbered in time order.

    A symbol has at most one bar per minute, so the lookback alone bounds the row count.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("bar_time")
    return (
        recent.filter(col("symbol") == lit(symbol))
        .withColumnRenamed("window_start", "bar_time")
        .withColumn("row_no", row_number().over(symbol_window))
    )


def candles(recent: DataFrame, symbol: str) -> DataFrame:
    """Return one symbol's recent OHLC prices, with the direction used to colour each candle."""
    direction = (
        when(col("close") > col("open"), "up")
        .when(col("close") < col("open"), "down")
        .otherwise("flat")
    )
    return _get_chart_bars(recent, symbol).select(
        "bar_time",
        "row_no",
        "open",
        "high",
        "low",
        "close",
        direction.alias("direction"),
    )


def volume_bars(recent: DataFrame, symbol: str) -> DataFrame:
    """Return one symbol's recent volume per minute."""
    return _get_chart_bars(recent, symbol).select("bar_time", "row_no", "volume")


def aggregate_symbol_activity(bars: DataFrame, *keys: str) -> DataFrame:
    """Compute the bar count and latest bar time per symbol and ``keys``.

    These are the only aggregates the panels need from the full history.
    """
    return bars.groupBy("symbol", *keys).agg(
        count("*").alias("bars"), F.max("window_start").alias("last_bar")
    )


def merge_symbol_activity(partial_activity: DataFrame) -> DataFrame:
    """Merge partial results of :func:`aggregate_symbol_activity` into one row per symbol."""
    return partial_activity.groupBy("symbol").agg(
        F.sum("bars").alias("bars"), F.max("last_bar").alias("last_bar")
    )


def compute_health_metrics(activity: DataFrame) -> DataFrame:
    """Compute the bar and symbol counts, their status levels and the latest bar time."""
    total_records = col("total_records")
    records_level = (
        when(total_records >= GREEN_RECORDS, "green")
        .when(total_records >= YELLOW_RECORDS, "yellow")
        .otherwise("red")
    )
    symbols_level = when(col("active_symbols") > 0, "green").otherwise("red")
    return activity.agg(
        coalesce(F.sum("bars"), lit(0)).alias("total_records"),
        count("symbol").alias("active_symbols"),
        F.max("last_bar").alias("last_update"),
    ).withColumns({"records_level": records_level, "symbols_level": symbols_level})


def _average_vwap_by_sector(recent: DataFrame) -> DataFrame:
    return recent.groupBy("sector").agg(money.mean_price("vwap").alias("avg_vwap"))


def compute_sector_vwap(recent: DataFrame) -> DataFrame:
    """Compute the unweighted mean of bar VWAPs per sector and its share of the total."""
    ranked_sectors = ordering.with_global_row_number(
        _average_vwap_by_sector(recent), desc("avg_vwap"), "sector"
    )
    share = share_of_total(ranked_sectors, money.to_cents("avg_vwap"))
    return ranked_sectors.select("sector", "row_no", "avg_vwap", share.alias("share"))


def rank_symbols_by_turnover(
    recent: DataFrame, limit: int = TOP_SYMBOLS_LIMIT
) -> DataFrame:
    """Return the top symbols by turnover. A symbol in several sectors is ranked once per sector."""
    totals = recent.groupBy("symbol", "sector").agg(
        money.sum_cents("turnover").alias("turnover_cents"),
        F.sum("volume").alias("total_volume"),
        money.mean_price("vwap").alias("avg_vwap"),
        F.sum("trade_count").alias("trades"),
    )
    turnover = money.from_cents("turnover_cents")
    band = sum((turnover >= threshold).cast("int") for threshold in TURNOVER_BANDS)
    return ordering.get_top_n(
        totals, limit, desc("turnover_cents"), "symbol", "sector"
    ).select(
        "row_no",
        "symbol",
        "sector",
        turnover.alias("total_turnover"),
        "total_volume",
        "avg_vwap",
        "trades",
        band.alias("turnover_band"),
    )


def get_latest_bars(bars: DataFrame, limit: int = LATEST_BARS_LIMIT) -> DataFrame:
    """Return the latest bars across all symbols, with prices rounded to two decimal places.

    Only ``window_start`` is scanned in full; the other columns are read from the cutoff time on.
    """
    latest_times = (
        bars.select("window_start").orderBy(desc("window_start")).limit(limit)
    )
    cutoff = latest_times.agg(F.min("window_start")).first()[0]
    candidates = bars.filter(col("window_start") >= clock.timestamp_literal(cutoff))

    def round_price(name: str) -> Column:
        return F.round(name, 2).alias(name)

    return ordering.get_top_n(candidates, limit, desc("window_start"), "symbol").select(
        "row_no",
        "symbol",
        "window_start",
        *map(round_price, ["open", "high", "low", "close"]),
        "volume",
        round_price("vwap"),
        "sector",
    )


def list_symbols(activity: DataFrame) -> DataFrame:
    """Return every symbol that has bars, numbered in ascending order."""
    return ordering.with_global_row_number(activity.select("symbol"), "symbol")


def get_sector_bars(recent: DataFrame, sector: str) -> DataFrame:
    """Return one sector's recent bars, numbered from newest to oldest."""
    value_columns = ["close", "volume", "turnover", "vwap"]
    sector_bars = recent.filter(col("sector") == lit(sector)).select(
        "symbol", "window_start", *value_columns
    )
    numbered_bars = ordering.with_global_row_number(
        sector_bars, desc("window_start"), "symbol"
    )
    return numbered_bars.select("symbol", "window_start", "row_no", *value_columns)


def compute_headline_metrics(
    activity: DataFrame, recent: DataFrame, symbol: str
) -> DataFrame:
    """Return one row with the key metrics of the health, candle, ranking and sector panels."""
    chart_summary = candles(recent, symbol).agg(count("*"), max_by("close", "bar_time"))
    top_symbol = rank_symbols_by_turnover(recent, 1).select("symbol", "total_turnover")
    top_sector = ordering.get_top_n(
        _average_vwap_by_sector(recent), 1, desc("avg_vwap"), "sector"
    ).drop("row_no")
    summaries = {
        "chart": chart_summary.toDF("candles", "last_close"),
        "leader": top_symbol.toDF("top_symbol", "top_turnover"),
        "dearest": top_sector.toDF("top_sector", "top_avg_vwap"),
    }
    return (
        compute_health_metrics(activity)
        .withColumns(
            {name: df.select(struct("*")).scalar() for name, df in summaries.items()}
        )
        .select(
            "total_records",
            "active_symbols",
            "last_update",
            *(f"{name}.*" for name in summaries),
        )
    )


def build_overview(panels: dict[str, DataFrame], symbol: str) -> DataFrame:
    """Union all panels into a common schema with a label, timestamp and numeric value per row."""
    symbol_literal = lit(symbol)
    null_literal = lit(None)
    panel_columns = {
        "candles": ("row_no", symbol_literal, "bar_time", "close"),
        "volume": ("row_no", symbol_literal, "bar_time", "volume"),
        "health": (lit(1), null_literal, "last_update", "total_records"),
        "sector_vwap": ("row_no", "sector", null_literal, "avg_vwap"),
        "top_turnover": ("row_no", "symbol", null_literal, "total_turnover"),
        "latest": ("row_no", "symbol", "window_start", "close"),
        "symbols": ("row_no", "symbol", null_literal, null_literal),
    }
    output_schema = {
        "row_no": "int",
        "label": "string",
        "bar_time": "timestamp_ntz",
        "figure": "double",
    }

    def project_panel(name: str) -> DataFrame:
        column_specs = zip(panel_columns[name], output_schema.items())
        return panels[name].select(
            lit(name).alias("panel"),
            *(
                to_column(source).cast(data_type).alias(alias)
                for source, (alias, data_type) in column_specs
            ),
        )

    return reduce(DataFrame.union, map(project_panel, panel_columns))
