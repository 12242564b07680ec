"""Exchange rules shared by all jobs.

Trading hours and the exchange time zone are Spark session settings, like the session's own time
zone. They are read when a query plan is built.
"""

import re
from datetime import date, datetime, time, timedelta

from pyspark.sql import SparkSession

ZONE_CONF_KEY = "spark.candlewright.market.zone"
OPEN_CONF_KEY = "spark.candlewright.market.open"
CLOSE_CONF_KEY = "spark.candlewright.market.close"

# Exchange time zone and local trading hours, Monday to Friday. Open and close are both inclusive.
DEFAULTS = {ZONE_CONF_KEY: "+05:45", OPEN_CONF_KEY: "11:00", CLOSE_CONF_KEY: "15:00"}

# Start date of the trading calendar and its length in weekdays.
CALENDAR_START = date(2021, 1, 3)
CALENDAR_DAYS = 250

# Minimum trade quantity.
MIN_LOT = 10

# A price must stay between these multiples of the listing's base price.
BAND_FLOOR = 0.5
BAND_CEILING = 2.0

# Expected share of trading for a sector with no configured weight.
DEFAULT_SECTOR_WEIGHT = 0.02

# Trigger interval and maximum micro-batch size for live feeds.
BATCH_INTERVAL = timedelta(seconds=10)
MAX_MESSAGES_PER_BATCH = 10_000

# How long a bar accepts late-arriving trades.
ALLOWED_LATENESS = timedelta(minutes=10)


def zone() -> str:
    """Return the exchange time zone: an offset like ``+05:45`` or a name like ``Asia/Tokyo``."""
    return _get_setting(ZONE_CONF_KEY)


def fixed_offset() -> timedelta | None:
    """Return the UTC offset if the zone is given as ``+hh:mm`` or ``-hh:mm``, otherwise None.

    A fixed offset avoids a time zone lookup per row.
    """
    is_offset = re.fullmatch(r"[+-]\d\d:\d\d", zone())
    return datetime.strptime(zone(), "%z").utcoffset() if is_offset else None


def session_open() -> timedelta:
    """Return the market open time as an offset from midnight."""
    return _get_time_setting(OPEN_CONF_KEY)


def session_close() -> timedelta:
    """Return the market close time as an offset from midnight."""
    if (close := _get_time_setting(CLOSE_CONF_KEY)) <= session_open():
        raise ValueError("the market must close after it opens, on the same day")
    return close


def session_length() -> timedelta:
    """Return the duration of the trading session."""
    return session_close() - session_open()


def _get_setting(key: str) -> str:
    return SparkSession.active().conf.get(key, DEFAULTS[key])


def _get_time_setting(key: str) -> timedelta:
    return (
        datetime.combine(date.min, time.fromisoformat(_get_setting(key))) - datetime.min
    )
