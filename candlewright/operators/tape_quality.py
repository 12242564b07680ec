"""Validate parsed trades against exchange rules and produce the cleaned tape."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    sort_array,
    struct,
    translate,
    trim,
    when,
)

from candlewright import market, schemas
from candlewright.functions import clock, money
from candlewright.functions.columns import (
    all_matching_labels,
    all_not_null,
    first_matching_label,
    get_latest_per_key,
)
from candlewright.operators.joins import join_dimension, global_aggregate
from candlewright.sources.workspace import checkpoint_dataframe

CONTRACT_SAMPLE_SIZE = 5

_CONTRACT_PATTERN = r"\A\d{8}-\d{6,}\z"


def summary(trades: DataFrame) -> DataFrame:
    """Return a single row with the tape's counts, time range, totals and earliest contracts."""
    # Use separate column-pruned scans: combining the distinct counts would triple the rows.
    contract_count = global_aggregate(trades, count_distinct("contract_no"))
    earliest_trades = (
        trades.filter(col("trade_time").isNotNull())
        .select("trade_time", "contract_no")
        .orderBy("trade_time", "contract_no")
        .limit(CONTRACT_SAMPLE_SIZE)
    )
    sorted_contracts = sort_array(collect_list(struct("trade_time", "contract_no")))[
        "contract_no"
    ]
    contract_sample = global_aggregate(
        earliest_trades, when(count("*") > 0, array_join(sorted_contracts, ","))
    )
    per_symbol_day = trades.groupBy(
        "symbol", clock.to_date("trade_time").alias("trade_date")
    ).agg(
        count("*").alias("rows"),
        F.min("trade_time").alias("first_time"),
        F.max("trade_time").alias("last_time"),
        F.sum("quantity").alias("volume"),
        money.sum_cents("amount").alias("turnover_cents"),
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("rows"))), lit(0))

    totals = per_symbol_day.agg(
        count_rows_where(lit(True)).alias("total_rows"),
        count_distinct("symbol").alias("symbols"),
        count_distinct("trade_date").alias("trade_dates"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        count_rows_where(col("trade_date").isNull()).alias("rows_without_time"),
        F.sum("volume").alias("volume"),
        money.from_cents(F.sum("turnover_cents")).alias("turnover"),
    )
    return totals.select(
        "total_rows",
        contract_count.alias("contracts"),
        *totals.columns[1:],
        contract_sample.alias("first_contracts"),
    )


def filter_outside_price_band(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Return trades outside their listing's price band, with listing columns and band limits."""
    base_price = col("base_price")
    trades_with_bands = join_dimension(trades, listings, ["symbol"]).withColumns(
        {
            "band_floor": base_price * market.BAND_FLOOR,
            "band_ceiling": base_price * market.BAND_CEILING,
        }
    )
    return trades_with_bands.filter(
        ~col("rate").between(col("band_floor"), col("band_ceiling"))
    )


def find_price_band_breaches(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Return trades outside their price band, with the side breached and the clipped rate."""
    is_below_floor = col("rate") < col("band_floor")
    return filter_outside_price_band(
        trades, listings.select("symbol", "base_price")
    ).select(
        "contract_no",
        "symbol",
        "trade_time",
        "rate",
        "band_floor",
        "band_ceiling",
        when(is_below_floor, "below").otherwise("above").alias("side"),
        when(is_below_floor, col("band_floor"))
        .otherwise(col("band_ceiling"))
        .alias("clipped_rate"),
    )


def violating_trades(
    trades: DataFrame, brokers: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return trades that fail validation, with all violated rule names in ``reasons``."""
    duplicate_contracts = checkpoint_dataframe(
        trades.groupBy("contract_no").count().filter("count > 1")
    )
    flagged = trades
    dimensions = {
        "symbol": listings.select("symbol"),
        "buyer": brokers,
        "seller": brokers,
    }
    for name, dimension in dimensions.items():
        lookup = dimension.toDF(name).withColumn(f"known_{name}", lit(True))
        flagged = join_dimension(flagged, lookup, [name], "left")
    flagged = join_dimension(flagged, duplicate_contracts, ["contract_no"], "left")

    def is_unknown(name: str) -> Column:
        return col(name).isNotNull() & col(f"known_{name}").isNull()

    rules = [
        ("missing_field", ~all_not_null(*schemas.TRADE)),
        ("below_min_lot", col("quantity") < market.MIN_LOT),
        ("self_trade", col("buyer") == col("seller")),
        ("unknown_broker", is_unknown("buyer") | is_unknown("seller")),
        ("unlisted_symbol", is_unknown("symbol")),
        (
            "amount_mismatch",
            money.to_cents("amount") != money.to_cents("rate") * col("quantity"),
        ),
        ("weekend", clock.is_weekend("trade_time")),
        ("bad_contract_no", ~col("contract_no").rlike(_CONTRACT_PATTERN)),
        ("repeated_contract", col("count").isNotNull()),
    ]
    return flagged.filter(first_matching_label(rules).isNotNull()).select(
        *schemas.TRADE, all_matching_labels(rules).alias("reasons")
    )


def count_violations(violations: DataFrame, *keys: str) -> DataFrame:
    """Count violating rows, grouped by ``keys`` and rule."""
    return (
        violations.select(*keys, explode("reasons").alias("rule_name"))
        .groupBy(*keys, "rule_name")
        .agg(count("*").alias("bad_rows"))
    )


def find_sector_conflicts(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the (symbol, sector) pairs in ``trades`` that do not match the listings."""
    pair_counts = (
        trades.filter(col("symbol").isNotNull())
        .groupBy("symbol", "sector")
        .agg(count("*").alias("trade_count"))
    )
    trade_share = col("trade_count") / F.sum("trade_count").over(
        Window.partitionBy("symbol")
    )
    sector_lookup = listings.select("symbol", col("sector").alias("listed_sector"))
    conflict_type = first_matching_label(
        [
            ("unlisted", col("listed_sector").isNull()),
            ("no_sector", col("sector").isNull()),
            ("other_sector", col("sector") != col("listed_sector")),
        ]
    )
    return (
        pair_counts.withColumn("share", trade_share)
        .join(sector_lookup, "symbol", "left")
        .withColumn("problem", conflict_type)
        .select("symbol", "sector", "problem", "listed_sector", "trade_count", "share")
        .filter(col("problem").isNotNull())
    )


def match_listings(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Join listings on the trimmed, uppercased symbol; add ``usable`` and rejection ``reasons``."""
    normalized_symbol = translate(trim("symbol"), ascii_lowercase, ascii_uppercase)
    sector_lookup = listings.select("symbol", "sector").toDF("ticker", "listed_sector")
    rules = [
        ("no_time", col("trade_time").isNull()),
        ("no_rate", col("rate").isNull()),
        ("no_quantity", col("quantity").isNull()),
        ("unlisted_symbol", col("listed_sector").isNull()),
    ]
    return join_dimension(
        trades.withColumn("ticker", normalized_symbol),
        sector_lookup,
        ["ticker"],
        "left",
    ).withColumns(
        {
            "usable": first_matching_label(rules).isNull(),
            "reasons": all_matching_labels(rules),
        }
    )


def clean_trades(matched_trades: DataFrame) -> DataFrame:
    """Keep the latest usable :func:`match_listings` row per contract and recompute its amount."""
    valid_trades = matched_trades.filter("usable").withColumns(
        {"symbol": col("ticker"), "sector": col("listed_sector")}
    )
    order_by = ["trade_time", "rate", "quantity", "symbol", "buyer", "seller"]
    return (
        get_latest_per_key(valid_trades, ["contract_no"], order_by)
        .withColumn(
            "amount", money.from_cents(money.to_cents("rate") * col("quantity"))
        )
        .select(*schemas.TRADE)
    )
