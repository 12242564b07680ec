"""Timestamp arithmetic in exchange-local time.

Timestamps are ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and ``unix_millis`` first
convert such values to the session time zone, which shifts them around daylight saving transitions.
The functions here are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    current_timestamp,
    lit,
    lpad,
    overlay,
    rpad,
    split_part,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from candlewright import market
from candlewright.functions.columns import ColumnOrName, to_column, integer_divide

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def timestamp_literal(ts: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal in exchange-local time."""
    return lit(ts and ts.isoformat()).cast("timestamp_ntz")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def to_date(ts: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return to_column(ts).cast("date")


def time_of_day(ts: ColumnOrName) -> Column:
    """Return the interval since midnight."""
    return to_column(ts) - to_date(ts).cast("timestamp_ntz")


def count_whole_units(unit: timedelta, interval: Column) -> Column:
    """Return the number of whole units in an interval."""
    return integer_divide(interval, lit(unit))


def floor_to(ts: ColumnOrName, bucket_width: timedelta | Column) -> Column:
    """Floor a timestamp to the start of its bucket. Buckets are aligned to midnight."""
    step = lit(bucket_width)
    return to_date(ts).cast("timestamp_ntz") + step * integer_divide(
        time_of_day(ts), step
    )


def is_weekend(ts: ColumnOrName) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return weekday(to_date(ts)) >= 5


def time_since_open(ts: ColumnOrName) -> Column:
    """Return the interval since that day's market open; negative before the open."""
    return time_of_day(ts) - lit(market.session_open())


def session_bounds(date: ColumnOrName) -> tuple[Column, Column]:
    """Return the market open and close timestamps for a date."""
    midnight = to_column(date).cast("timestamp_ntz")
    return midnight + lit(market.session_open()), midnight + lit(market.session_close())


def in_market_hours(ts: ColumnOrName) -> Column:
    """Check whether a timestamp is between market open and close, inclusive, on any date."""
    return time_of_day(ts).between(
        lit(market.session_open()), lit(market.session_close())
    )


def to_event_time(ts: ColumnOrName) -> Column:
    """Reinterpret exchange-local time as a UTC ``timestamp``, the only type watermarks support.

    Spark aligns windows to UTC, so windows over this value start at exchange midnight.
    """
    return timestamp_micros(
        count_whole_units(MICROSECOND, to_column(ts) - timestamp_literal(_EPOCH))
    )


def from_event_time(event_time: ColumnOrName) -> Column:
    """Convert event time back to ``timestamp_ntz``; the inverse of :func:`to_event_time`."""
    return timestamp_literal(_EPOCH) + lit(MICROSECOND) * unix_micros(event_time)


def to_exchange_time(instant: ColumnOrName) -> Column:
    """Convert an absolute instant to exchange-local time."""
    if (offset := market.fixed_offset()) is not None:
        return from_event_time(instant) + lit(offset)
    return convert_timezone(lit("Z"), lit(market.zone()), from_event_time(instant))


def to_utc(ts: ColumnOrName) -> Column:
    """Convert exchange-local time to a ``timestamp_ntz`` in UTC."""
    return convert_timezone(lit(market.zone()), lit("Z"), ts)


def now() -> Column:
    """Return the current exchange-local time."""
    return to_exchange_time(current_timestamp())


def parse_trade_time(text: Column, fraction_digits: tuple[int, int] = (3, 3)) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSS``; null for any other format or an invalid timestamp.

    ``fraction_digits`` is the minimum and maximum number of fractional-second digits.
    """
    min_digits, max_digits = fraction_digits
    pattern = rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\.\d{{{min_digits},{max_digits}}}\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_iso_time(text: Column) -> Column:
    """Parse ISO 8601 with an offset or ``Z`` into exchange-local time; null for other input."""
    prefix_pattern = rf"\A{_DATE_PATTERN}T\d\d:\d\d"
    with_seconds = when(
        text.rlike(rf"{prefix_pattern}:\d\d(?:\.\d+)?{_ZONE_PATTERN}\z"), text
    ).when(
        text.rlike(rf"{prefix_pattern}{_ZONE_PATTERN}\z"),
        overlay(text, lit(":00"), 17, 0),
    )
    return to_exchange_time(with_seconds.try_cast("timestamp"))


def null_if_out_of_range(ts: ColumnOrName) -> Column:
    """Return the timestamp, or null if offset conversion moved it outside years 1 to 9999."""
    return when(
        to_column(ts).between(
            timestamp_literal(datetime.min), timestamp_literal(datetime.max)
        ),
        to_column(ts),
    )


def format_trade_time(ts: ColumnOrName, separator: str = " ") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    text = to_column(ts).cast("string")
    millis = rpad(text.substr(21, 3), 3, "0")
    return concat(
        text.substr(1, 10), lit(separator), text.substr(12, 8), lit("."), millis
    )


def format_iso_time(ts: ColumnOrName) -> Column:
    """Format as ISO 8601 with the exchange's UTC offset, so the instant is unambiguous."""
    if market.fixed_offset() is not None:
        return concat(format_trade_time(ts, "T"), lit(market.zone()))
    # The interval casts to a string like INTERVAL '05:45' HOUR TO MINUTE, signed if negative.
    interval_str = (
        (to_column(ts) - to_utc(ts)).cast("interval hour to minute").cast("string")
    )
    offset = lpad(split_part(interval_str, lit("'"), lit(2)), len("+00:00"), "+")
    return concat(format_trade_time(ts, "T"), offset)
