"""Strict CSV field parsing. Embedded quotes are escaped by doubling; whitespace is preserved."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_csv, when

from candlewright.schemas import to_ddl

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers prevent backtracking and regex stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A-?(?:\d+\.?\d*|\.\d+)\z"


def has_field_count(line: Column, expected_count: int) -> Column:
    """Check whether a line is correctly quoted and has exactly ``expected_count`` fields."""
    return line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{expected_count - 1}}}\z"
    )


def parse_string_fields(line: Column, field_names: Iterable[str]) -> Column:
    """Parse a line into a struct of string fields. Empty fields become null."""
    return from_csv(line, to_ddl(dict.fromkeys(field_names, "string")), CSV_OPTIONS)


def to_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 32-bit integer; null for other input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_decimal(text: Column) -> Column:
    """Parse plain decimal notation as a double; null for other input."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def format_money(amount: Column) -> Column:
    """Format an amount without the scientific notation Spark uses at ten million and above."""
    decimal_str = when(
        F.abs(amount) >= 1e7, amount.try_cast("decimal(38,2)").cast("string")
    )
    return coalesce(decimal_str, amount.cast("string"))
