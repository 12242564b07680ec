"""Operators for contract numbers, which consist of a date, a hyphen and a daily sequence number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    replace,
    substring,
    substring_index,
)

from candlewright.functions import clock
from candlewright.operators import ordering
from candlewright.operators.gaps import find_missing_ranges

DATE_DIGITS = 8
SEQUENCE_DIGITS = 6

_SEQUENCED_CONTRACT_PATTERN = r"\A\d{8}-\d{6,18}\z"


def extract_contract_date(contract_no: str = "contract_no") -> Column:
    """Extract the date prefix of a contract number as a string."""
    return substring(contract_no, 1, DATE_DIGITS)


def format_contract_date(time_column: str) -> Column:
    """Format a timestamp's date as a contract number prefix (``yyyyMMdd``)."""
    return replace(clock.to_date(time_column).cast("string"), lit("-"))


def renumber_contracts(trades: DataFrame) -> DataFrame:
    """Assign consecutive contract numbers to each date's trades in time order."""
    timestamped_trades = trades.filter(col("trade_time").isNotNull()).select(
        "contract_no", "trade_time", clock.to_date("trade_time").alias("trade_date")
    )
    sorted_trades = ordering.sort_with_slice_id(
        timestamped_trades, "trade_time", "contract_no"
    )
    numbered_trades = ordering.with_row_number(
        sorted_trades, "sequence_no", "trade_date"
    )
    sequence_text = col("sequence_no").cast("string")
    padded_sequence = lpad(
        sequence_text, greatest(length(sequence_text), lit(SEQUENCE_DIGITS)), "0"
    )
    return numbered_trades.select(
        concat_ws("-", format_contract_date("trade_date"), padded_sequence).alias(
            "new_contract_no"
        ),
        "sequence_no",
        "contract_no",
        "trade_time",
    )


def find_sequence_gaps(trades: DataFrame) -> DataFrame:
    """Return the ranges of sequence numbers missing between each day's minimum and maximum."""
    sequence_numbers = trades.filter(
        col("contract_no").rlike(_SEQUENCED_CONTRACT_PATTERN)
    ).select(
        extract_contract_date().alias("contract_day"),
        substring_index("contract_no", "-", -1).try_cast("bigint").alias("number"),
    )
    return find_missing_ranges(sequence_numbers, "contract_day", "number")
