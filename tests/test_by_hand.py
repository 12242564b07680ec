"""Test reports on small datasets with hand-computed results for ties, nulls and edge cases."""

import math
from datetime import date

import pytest
from awkward_market import write_market
from building import at, bar, bar_json, make_df, make_messages, tick_json, make_trade
from comparing import assert_same_rows, collect_rows

from candlewright import market
from candlewright.operators import tape_lines
from candlewright.plans.catalog import discover_reports
from candlewright.session import using_settings

MONDAY = date(2021, 1, 4)
TUESDAY = date(2021, 1, 5)
LN2 = math.log(2)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: discover_reports()[name](
        spark, write_market(tmp_path, **tables)
    )


def sent(*entries: tuple) -> list[dict]:
    """Messages with rising offsets, from (time, value) and optionally changes to other columns."""
    return [
        make_messages([value], offset, time)[0] | dict(*overrides)
        for offset, (time, value, *overrides) in enumerate(entries)
    ]


def make_listing(symbol: str, base_price: float, sector: str) -> dict:
    return {
        "symbol": symbol,
        "base_price": base_price,
        "avg_volume": 1,
        "sector": sector,
    }


def test_topic_silences_reports_stalled_late_and_idle_partitions(report):
    def make_periodic_entries(partition_no: int, hours: range) -> list[tuple]:
        times = (f"{hour}:{minute:02d}" for hour in hours for minute in range(0, 60, 2))
        return [(time, None, {"partition_no": partition_no}) for time in times]

    next_day_entries = [
        (f"2021-01-05 11:0{n}", None, {"partition_no": n}) for n in (1, 2, 3)
    ]
    messages = sent(
        *make_periodic_entries(1, range(11, 12)),
        *make_periodic_entries(2, range(14, 16)),
        *next_day_entries,
    )
    assert_same_rows(
        report("topic_silences", tick_messages=messages[1:]),
        [
            (1, at("11:58"), at("15:00"), 182 * 60_000),
            (2, at("11:02"), at("14:00"), 178 * 60_000),
            (3, at("11:02"), at("15:00"), 238 * 60_000),
            (3, at("2021-01-05 11:00"), at("2021-01-05 11:03"), 3 * 60_000),
        ],
    )


def test_feed_reconciliation_excludes_day_of_isolated_late_tick(report):
    monday_trades = [make_trade(f"11:0{minute}") for minute in range(5)]
    matched_trade, missing_trade, null_symbol_trade = (
        make_trade("2021-01-05 11:00", contract_no="20210105-000001", symbol=symbol)
        for symbol in ("AAA", "BBB", None)
    )
    feed_trades = [
        matched_trade,
        null_symbol_trade,
        null_symbol_trade,
        monday_trades[0],
    ]
    result_df = report(
        "feed_bar_reconciliation",
        trades=[*monday_trades, matched_trade, missing_trade, null_symbol_trade],
        tick_messages=make_messages(
            map(tick_json, feed_trades), sent_at="2021-01-05 11:00"
        ),
    )
    start = at("2021-01-05 11:00")
    assert_same_rows(
        result_df,
        [("BBB", start, "missing", None, 100), (None, start, "different", 200, 100)],
    )


def test_replay_load_has_one_row_per_batch_until_backlog_drains(spark):
    rows = [
        {"file_name": "a", "due_seconds": seconds} for seconds in [0.0] * 5 + [40.0] * 5
    ]
    schedule_df = make_df(spark, rows, {"file_name": "string", "due_seconds": "double"})
    assert sorted(
        collect_rows(
            tape_lines.simulate_replay_load(schedule_df, capacity=2).drop("file_name")
        )
    ) == [
        (0, 5, 0.5, 50, 3),
        (1, 0, 0, 50, 1),
        (2, 0, 0, 50, 0),
        (3, 0, 0, 50, 0),
        (4, 5, 0.5, 100, 3),
        (5, 0, 0, 100, 1),
        (6, 0, 0, 100, 0),
    ]


def test_tape_reconciliation_detects_different_extra_and_missing_bars(report):
    trades = [
        make_trade("11:00"),
        make_trade("11:01"),
        make_trade("11:02", None),
        make_trade("2021-01-05 11:00", symbol=None),
    ]
    stored_bars = [
        bar("11:00"),
        bar("11:01", turnover=1000.01),
        bar("11:02", sector="banks"),
    ]
    stored_bars += [bar("11:03"), bar("2021-01-05 11:00")]
    mismatched_columns = "open,high,low,close,turnover,vwap,sector"
    assert_same_rows(
        report(
            "bar_tape_reconciliation",
            audit_trades=[*trades, make_trade(None)],
            audit_bars=stored_bars,
        ),
        [
            ("AAA", at("11:01"), "different", "turnover", 100, 1000.01, 100, 1000.0),
            (
                "AAA",
                at("11:02"),
                "different",
                mismatched_columns,
                100,
                1000.0,
                100,
                None,
            ),
            ("AAA", at("11:03"), "extra", None, 100, 1000.0, None, None),
            (None, at("2021-01-05 11:00"), "missing", None, None, None, 100, 1000.0),
        ],
    )


def test_price_index_forward_fills_within_configured_market_hours(spark, report):
    listings = [
        make_listing("AAA", 10, "x"),
        make_listing("BBB", 20, "x"),
        make_listing("C", 5, "y"),
        make_listing("D", 0, "z"),
    ]
    bars = [
        bar("2021-01-02 23:00", 30.0),
        bar("09:31", 0.0),
        bar("09:31", 10.0, symbol="BBB"),
    ]
    bars += [
        bar("09:31", 1e300, symbol="C"),
        bar("09:32", 7.5, symbol="C"),
        bar("09:33", 99.0),
    ]
    with using_settings(
        spark, {market.OPEN_CONF_KEY: "09:30", market.CLOSE_CONF_KEY: "09:32"}
    ):
        index_df = report("sector_price_index", listings=listings, minute_bars=bars)
    expected = {
        "x": [(2, 0, 200.0), (2, 1, 175.0), (2, 0, 175.0)],
        "y": [(1, 0, 100.0), (1, 1, None), (1, 1, 150.0)],
        None: [(3, 0, 500 / 3), (3, 2, None), (3, 1, 500 / 3)],
    }
    expected_rows = [
        (s, at(f"09:3{n}"), *row)
        for s, rows in expected.items()
        for n, row in enumerate(rows)
    ]
    assert_same_rows(index_df, expected_rows)


def test_bar_messages_use_configured_time_zone(spark, report):
    times = {"2021-01-04T11:00:00.000-05:00", "2021-07-05T11:00:00.000-04:00"}
    with using_settings(spark, {market.ZONE_CONF_KEY: "America/Toronto"}):
        encoded_df = report(
            "bar_message_encode", minute_bars=[bar(time[:16]) for time in times]
        )
    result_df = encoded_df.select("start_text", "window_start")
    assert_same_rows(result_df, [(time, at(time[:16])) for time in times])


def test_top_movers_breaks_ties_by_symbol(report):
    moves = {"b": (0.1, 0.11), "B": (3.0, 3.3), "up": (1.0, 2.0), "down": (2.0, 1.0)}
    moves |= {"flat": (1.0, 1.0), "free": (0.0, 1.0)}
    times = ("11:00", "11:01")
    bars = [
        bar(t, price, symbol=s)
        for s, prices in moves.items()
        for t, price in zip(times, prices)
    ]
    assert_same_rows(
        report("daily_top_movers", minute_bars=bars).drop(
            "trade_date", "open", "close"
        ),
        [
            ("gainer", 1, "up", 1.0, 300.0),
            ("gainer", 2, "B", 0.1, 630.0),
            ("gainer", 3, "b", 0.1, 21.0),
            ("loser", 1, "down", -0.5, 300.0),
        ],
    )


def test_broker_concentration_breaks_ties_by_lowest_buyer_id(report):
    purchases = [
        (9, 30),
        (7, 15),
        (7, 15),
        (1, 10),
        (2, 10),
        (3, 10),
        (4, 10),
        (None, 99),
        (5, -99),
    ]
    trades = [
        make_trade(buyer=buyer, quantity=quantity) for buyer, quantity in purchases
    ] + [make_trade(None)]
    expected = [("AAA", MONDAY, 100, 6, 7, 0.3, 0.9, 0.22)]
    assert_same_rows(report("broker_concentration", trades=trades), expected)


def test_net_positions_handle_self_trades_and_null_counterparties(report):
    trades = [
        make_trade(),
        make_trade(seller=1, quantity=-5),
        make_trade(rate=None, buyer=None),
        make_trade(symbol=None),
    ]
    assert_same_rows(
        report("broker_net_positions", trades=trades, brokers=[{"broker": 1}]),
        [
            (1, "AAA", 95, -5, 100, 950.0, -50.0, -1000.0, True),
            (2, "AAA", 0, 200, -200, 0.0, 1000.0, 1000.0, False),
        ],
    )


def test_ingest_lag_at_and_above_threshold(report):
    ingest_times = {
        "11:00": "11:00:59",
        "11:01": "11:02",
        "11:02": "11:08",
        "11:03": "11:09:00.001",
    }
    ingest_times |= {"11:59": None, "12:00": None}
    bars = [
        bar(time, ingested_at=at(ingest_time))
        for time, ingest_time in ingest_times.items()
    ]
    assert_same_rows(
        report("bar_ingest_lag", minute_bars=bars),
        [
            (at("11:00"), 5, 1, 0, 300_001, 300_001, 1, True),
            (at("12:00"), 1, 1, None, None, None, 0, False),
        ],
    )


def test_lowest_offset_counts_as_insert_regardless_of_arrival_time(report):
    new_bar = bar_json(bar("11:01"))
    existing_bar = bar_json(bar("11:00"))
    messages = sent(
        ("12:01", new_bar),
        ("12:00", new_bar),
        ("12:00:59.999", existing_bar),
        ("12:02", None),
    )
    assert_same_rows(
        report("bar_sink_counters", bar_messages=messages, minute_bars=[bar("11:00")]),
        [
            (at("12:00"), 0, 2, 0, 2 / 60, 2),
            (at("12:01"), 1, 0, 0, 1 / 60, 3),
            (at("12:02"), 0, 0, 1, 0.0, 3),
        ],
    )


def test_stale_overwrites_breaks_trade_count_ties_by_latest_version(report):
    versions = [
        bar(trade_count=count, volume=volume)
        for count, volume in [(3, 7), (3, 8), (2, 9)]
    ]
    versions += [
        bar(trade_count=9, sector=None),
        bar("11:01", volume=9),
        bar("11:01", volume=1),
    ]
    stale_df = report(
        "bar_stale_overwrites", bar_messages=make_messages(map(bar_json, versions))
    )
    assert_same_rows(stale_df, [("AAA", at("11:00"), 3, 2, 1, 1, -1)])


def test_subtotals_count_distinct_symbols_and_avoid_division_by_zero(report):
    bars = [
        bar("11:00"),
        bar("11:01", 30.0, sector="Oil"),
        bar("2021-01-05 11:00", volume=0),
    ]
    assert_same_rows(
        report("sector_turnover_totals", minute_bars=bars),
        [
            ("day_sector", MONDAY, "Banks", 1, 100, 1000.0, 1, 10.0, 0.25),
            ("day_sector", MONDAY, "Oil", 1, 100, 3000.0, 1, 30.0, 0.75),
            ("day_sector", TUESDAY, "Banks", 1, 0, 0.0, 1, None, None),
            ("day", MONDAY, None, 1, 200, 4000.0, 2, 20.0, 1.0),
            ("day", TUESDAY, None, 1, 0, 0.0, 1, None, 0.0),
            ("sector", None, "Banks", 1, 100, 1000.0, 2, 10.0, 0.25),
            ("sector", None, "Oil", 1, 100, 3000.0, 1, 30.0, 0.75),
            ("all", None, None, 1, 200, 4000.0, 3, 20.0, 1.0),
        ],
    )


def test_return_correlation_handles_inverse_constant_and_short_series(report):
    closes = {
        "A": [20.0, 5.0] * 5,
        "B": [5.0, 20.0] * 5,
        "C": [11.0] * 10,
        "D": [9.0] * 9,
    }
    trades = [
        make_trade(f"2021-02-{day:02d} {time}", rate, symbol=symbol)
        for symbol, series in closes.items()
        for day, close in enumerate(series, 1)
        for time, rate in [("11:00", 10.0), ("12:00", close), ("13:00", 0.0)]
    ]
    expected = [("A", "B", 10, -1.0), ("A", "C", 10, None), ("B", "C", 10, None)]
    assert_same_rows(report("symbol_return_correlation", trades=trades), expected)


def test_gaps_are_forward_filled_with_close_within_day(report):
    bars = [
        bar("23:55", 2.0, open=1.0),
        bar("23:57", 3.0),
        bar("2021-01-05 00:02", 4.0),
    ]
    assert_same_rows(
        report("gap_filled_bars", minute_bars=bars).drop("symbol", "high", "low"),
        [
            (at("23:55"), 1.0, 2.0, 100, False),
            (at("23:56"), 2.0, 2.0, 0, True),
            (at("23:57"), 3.0, 3.0, 100, False),
            (at("2021-01-05 00:02"), 4.0, 4.0, 100, False),
        ],
    )


def test_volatility_skips_zero_prices_and_single_bar_days(report):
    bars = [
        bar(f"11:0{n}", close) for n, close in enumerate([10.0, 20.0, 0.0, 5.0, 10.0])
    ]
    result_df = report(
        "realized_volatility", minute_bars=[*bars, bar("2021-01-05 11:00")]
    )
    assert_same_rows(result_df, [("AAA", MONDAY, 3, math.sqrt(6) * LN2, 0.75)])


def test_key_placement_breaks_ties_by_lowest_partition_number(report):
    tick, non_ascii_tick, null_symbol_tick = (
        tick_json(make_trade(symbol=symbol)) for symbol in ("AAA", "é", None)
    )
    messages = sent(
        ("11:00", tick, {"partition_no": 7}),
        ("11:00", tick, {"partition_no": 3, "msg_key": None}),
        *[
            ("11:00", non_ascii_tick, {"msg_key": "é".encode(encoding)})
            for encoding in ("utf-8", "latin-1")
        ],
        ("11:00", null_symbol_tick),
    )
    expected = [("AAA", 2, 0.5, 2, 3, 1, 1), ("é", 2, 0.5, 1, 0, 0, 1)]
    assert_same_rows(report("topic_key_placement", tick_messages=messages), expected)


def test_week_chart_ends_at_latest_bar_across_all_symbols(report):
    closes = {"2021-01-03 23:59": 9.0, "00:00": 1.0, "00:04": 2.0, "00:05": 4.0}
    bars = [bar(time, close, symbol="ZQRT") for time, close in closes.items()]
    bars.append(bar("2021-01-10 11:00"))
    assert collect_rows(report("dashboard_week_chart", minute_bars=bars)) == [
        (at("00:00"), 1.0, 2.0, 1.0, 2.0, 200, 1.5),
        (at("00:05"), 4.0, 4.0, 4.0, 4.0, 100, 4.0),
    ]
