"""Test encoding and decoding of trade and bar messages. Malformed payloads are synthetic."""

import json

from building import (
    at,
    bar,
    bar_json,
    make_bars_df,
    make_df,
    make_messages_df,
    on_the_wire,
    tick_json,
    make_trade,
    make_trades_df,
)
from comparing import assert_same_rows, collect_rows

from candlewright import schemas
from candlewright.operators import bar_messages, ticks

VALID_TICK = tick_json(make_trade())
VALID_BAR = bar_json(bar())


def _drop_field(row: dict, name: str) -> dict:
    return {key: value for key, value in row.items() if key != name}


def test_invalid_ticks_report_first_failure_reason(spark):
    cases = [
        (None, "empty", None),
        (b"", "empty", None),
        (b" ", "not_json_object", None),
        (b"[" + VALID_TICK + b"]", "not_json_object", None),
        (VALID_TICK[:-1], "not_json_object", None),
        (VALID_TICK + b"}", "not_json_object", None),
        (VALID_TICK + b"]", "not_json_object", None),
        (VALID_TICK + b",null]", "not_json_object", None),
        (VALID_TICK + VALID_TICK, "not_json_object", None),
        (VALID_TICK + b"," + VALID_TICK, "not_json_object", None),
        (VALID_TICK.replace(b'"', b"'"), "not_json_object", None),
        (VALID_TICK.replace(b"Banks", b"Caf\xe9"), "not_json_object", None),
        (VALID_TICK.replace(b"Banks", b"Ba\\qnks"), "not_json_object", None),
        (VALID_TICK.replace(b"10.0", b"NaN"), "not_json_object", None),
        (VALID_TICK.replace(b'AAA"', b"AAA\n"), "not_json_object", None),
        (VALID_TICK.replace(b'"AAA"', b"{]}"), "not_json_object", None),
        (b"{}", "no_time", None),
        (tick_json(make_trade(None)), "no_time", None),
        (tick_json(make_trade(trade_time=1609758000)), "bad_time", None),
        (tick_json(make_trade(trade_time="2021-01-04 11:00:00")), "bad_time", None),
        (tick_json(make_trade(symbol=7, seller=2**31)), "incomplete", "symbol,seller"),
        (
            tick_json(make_trade(buyer=1.0, sector=["Banks"])),
            "incomplete",
            "buyer,sector",
        ),
        (tick_json(make_trade(amount="1000.0")), "incomplete", "amount"),
        (tick_json(make_trade(amount="NaN")), "incomplete", "amount"),
        (
            tick_json(_drop_field(make_trade(), "contract_no")),
            "incomplete",
            "contract_no",
        ),
    ]
    valid_payloads = [
        VALID_TICK,
        tick_json({"note": {"rate": "x"}} | make_trade(rate=10)),
        b"\n" + VALID_TICK,
    ]
    invalid_df = ticks.find_invalid_messages(
        make_messages_df(spark, [case[0] for case in cases] + valid_payloads)
    )
    result_df = invalid_df.orderBy("msg_offset").select(
        "msg_value", "reason", "bad_fields", "dropped"
    )
    assert collect_rows(result_df) == [
        (*case, case[1] != "incomplete") for case in cases
    ]


def test_read_ticks_drops_truncated_messages(spark):
    truncated_payloads = [VALID_TICK[:end] for end in range(len(VALID_TICK))]
    assert ticks.read_ticks(make_messages_df(spark, truncated_payloads)).isEmpty()


def test_trade_encoding_round_trips(spark):
    rows = [
        make_trade(symbol=' a"\\ ', sector="Café\n\U0001f4c8"),
        make_trade(None, None, amount=1e13),
    ]
    wire_df = make_df(spark, map(on_the_wire, rows), schemas.WIRE_TRADE)
    encoded_df = ticks.encode_trades(wire_df).select("msg_key", "msg_value")
    decoded_df = ticks.decode_trades(encoded_df).select("msg_key", *wire_df.columns)
    assert collect_rows(decoded_df) == collect_rows(
        wire_df.select(wire_df.symbol.alias("key"), "*")
    )


def test_removes_duplicates_within_partition(spark):
    distinct_trades = [
        make_trade(),
        make_trade(rate=None),
        make_trade(None, symbol=None),
        make_trade(symbol=""),
    ]
    deduplicated_df = ticks.deduplicate_within_batches(
        make_trades_df(spark, distinct_trades * 50).coalesce(1)
    )
    assert_same_rows(deduplicated_df, make_trades_df(spark, distinct_trades))


def test_rejected_bars_report_first_invalid_field(spark):
    cases = [
        (None, "empty", None),
        (VALID_BAR.replace(b"Banks", b"Caf\xe9"), "not_utf8", None),
        (VALID_BAR[:40], "not_json_object", None),
        (b"null", "not_json_object", None),
        (b"{}", "missing_field", "symbol"),
        (bar_json(_drop_field(bar(open=None), "vwap")), "missing_field", "vwap"),
        (bar_json(bar(high=None, sector=3)), "bad_value", "high"),
        (bar_json(bar(window_end="2021-01-04T11:01:00")), "bad_value", "window_end"),
        (
            bar_json(bar(window_start="9999-12-31T23:59:00Z")),
            "bad_value",
            "window_start",
        ),
        (bar_json(bar(volume=1.5)), "bad_value", "volume"),
        (bar_json(bar(volume=2**40, trade_count=2**31)), "bad_value", "trade_count"),
    ]
    valid_payloads = [VALID_BAR, bar_json(bar(close=-1, volume=0, note="extra"))]
    decoded_df = bar_messages.decode_messages(
        make_messages_df(spark, [case[0] for case in cases] + valid_payloads)
    )
    rejected_df = bar_messages.get_rejected_messages(decoded_df).orderBy("msg_offset")
    assert (
        collect_rows(rejected_df.select("msg_value", "reason", "field_name")) == cases
    )


def test_bar_message_has_expected_fields_and_exchange_utc_offset(spark):
    stored_bar = bar("2021-03-14 02:30", sector='Cafés, "Bars"')
    bars_df = make_bars_df(spark, [stored_bar | {"ingested_at": at("12:00")}])
    ((key, value),) = collect_rows(bar_messages.encode_bars(bars_df))
    assert key == "AAA"
    assert json.loads(value) == json.loads(bar_json(stored_bar))
    assert json.loads(value)["window_start"] == "2021-03-14T02:30:00.000+05:45"
