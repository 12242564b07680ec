from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from building import at, make_single_column_df, make_df
from comparing import collect_rows, collect_values
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from candlewright.functions import clock, money

FEW_EXAMPLES_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)

TIMES = st.datetimes(datetime(1000, 1, 1), datetime(9000, 1, 1))
NEW_YORK_DST_GAP_TIME = at("2021-03-14 02:30:00.250")
NEW_YORK_DST_OVERLAP_TIME = at("2021-11-07 01:30:00")


@FEW_EXAMPLES_SETTINGS
@given(st.lists(TIMES, min_size=50))
def test_timestamp_functions_ignore_session_time_zone(spark, times):
    times = [NEW_YORK_DST_GAP_TIME, NEW_YORK_DST_OVERLAP_TIME, *times]
    interval = timedelta(minutes=15)
    result_df = make_single_column_df(spark, times, "timestamp_ntz").select(
        clock.floor_to("value", interval),
        clock.from_event_time(clock.to_event_time("value")),
        clock.format_trade_time("value"),
        clock.is_weekend("value"),
    )
    assert collect_rows(result_df) == [
        (
            t - (t - datetime.min) % interval,
            t,
            t.isoformat(" ", "milliseconds"),
            t.weekday() >= 5,
        )
        for t in times
    ]


def test_parse_trade_time_requires_exact_format(spark):
    cases = {
        "2021-01-04 11:00:00.004": at("11:00:00.004"),
        "2020-02-29 23:59:59.999": at("2020-02-29 23:59:59.999"),
        "2021-03-14 02:30:00.250": NEW_YORK_DST_GAP_TIME,
        "2021-02-29 11:00:00.000": None,
        "2021-01-04 24:00:00.000": None,
        "2021-01-04 11:00:60.000": None,
        "2021-01-04 11:00:00": None,
        "2021-01-04 11:00:00.000004": None,
        "2021-01-04T11:00:00.004": None,
        "2021-1-4 11:00:00.004": None,
        " 2021-01-04 11:00:00.004": None,
        "2021-01-04 11:00:00.004\n": None,
        None: None,
    }
    parsed_df = make_single_column_df(spark, cases, "string").select(
        clock.parse_trade_time(col("value"))
    )
    assert collect_values(parsed_df) == list(cases.values())


def test_parse_iso_time_converts_to_exchange_time_zone(spark):
    cases = {
        "2021-01-04T11:00:00.000+05:45": at("11:00"),
        "2021-01-04T05:15:00Z": at("11:00"),
        "2021-01-04T05:15Z": at("11:00"),
        "2021-01-03T23:15:00-0600": at("11:00"),
        "2021-01-04T11:00:00.000": None,
        "2021-01-04 11:00:00+05:45": None,
        "2021-02-30T11:00:00Z": None,
        "2021-01-04T11:00:00+25:00": None,
    }
    parsed_df = make_single_column_df(spark, cases, "string").select(
        clock.parse_iso_time(col("value"))
    )
    assert collect_values(parsed_df) == list(cases.values())


@FEW_EXAMPLES_SETTINGS
@given(
    st.lists(st.tuples(st.integers(-(10**13), 10**13), st.integers(-8, 8)), min_size=50)
)
def test_prices_round_half_away_from_zero(spark, pairs):
    pairs = [(201, 2), (-201, 2), (201, -2), (5, 0), *pairs]
    rows = [{"amount": cents / 100, "units": units} for cents, units in pairs]
    prices_df = make_df(spark, rows, {"amount": "double", "units": "bigint"}).select(
        money.rounded_price(money.to_cents("amount"), "units")
    )
    assert collect_values(prices_df) == [
        (
            int((Decimal(cents) / units).quantize(1, ROUND_HALF_UP)) / 100
            if units
            else None
        )
        for cents, units in pairs
    ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.1] * 10, 1.0),
        ([9e16, 9e16, None], 1.8e17),
        ([None], None),
        ([1e300, 0.01], None),
    ],
)
def test_sums_are_exact_and_do_not_overflow(spark, amounts, expected):
    assert collect_values(
        make_single_column_df(spark, amounts, "double").agg(money.sum_amounts("value"))
    ) == [expected]
