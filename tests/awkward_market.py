"""Generate a small synthetic market dataset covering the edge cases its schemas allow.

Includes nulls in every nullable column, heavy duplication, timestamp ties, skew (one symbol has
half the rows), trades across midnight and a DST transition, and corrupted messages and lines.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from building import (
    make_arrow_table,
    at,
    bar,
    bar_json,
    make_messages,
    tape_line,
    tick_json,
    make_trade,
)

from candlewright import schemas

DATASETS = {
    "trades": schemas.TRADE,
    "tape_lines": schemas.TAPE_LINE,
    "tick_messages": schemas.MESSAGE,
    "minute_bars": schemas.BAR_HISTORY,
    "bar_messages": schemas.MESSAGE,
    "audit_trades": schemas.TRADE,
    "audit_bars": schemas.BAR_HISTORY,
    "listings": schemas.LISTING,
    "brokers": schemas.BROKER,
    "sector_weights": schemas.SECTOR_WEIGHT,
}

SYMBOLS = ["ZQRT"] * 9 + [
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    " aaa ",
    "",
    "\uff21",
    "\U0001f4c8",
    "NONE",
]
SECTORS = ["Retail Lending"] * 4 + ['Cafés, "Bars"', "Cafe\u0301s", " ", "back\\slash"]
RATES = [
    10.0,
    10.0,
    10.01,
    10.05,
    9.99,
    12.5,
    5.0,
    4.99,
    20.0,
    20.01,
    0.0,
    -3.33,
    1234567.89,
]
QUANTITIES = [100] * 6 + [10, 9, 1, 3, 1900, 2000, 0, -100, 2**31 - 1]
TIMES_OF_DAY = [
    "00:00",
    "02:30",
    "10:59",
    "11:00",
    "11:04",
    "12:59",
    "14:59",
    "15:00",
    "23:59",
]
MILLISECONDS = [0, 0, 0, 1, 30_000, 59_999, 60_000, 120_000, 120_001, 300_000]

# Covers New York's DST transition on 14 March 2021, when clocks skipped from 02:00 to 03:00.
DAYS = [f"2021-03-{day:02d}" for day in range(1, 16)]

# A round-trip trade that spans the Unix epoch.
EPOCH_BOUNDARY_TRADES = [
    make_trade("1969-12-31 23:58", contract_no="19691231-000001"),
    make_trade("1970-01-01 00:00", contract_no="19700101-000001", buyer=2, seller=1),
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b"7",
    b'"text"',
    b"{}",
    b'{"symbol',
    b"\xff\xfe",
]
WRONG_TYPE_VALUES = [None, True, "12", 1.5, 2**40, [1], {"a": 1}]
MALFORMED_LINES = [
    "",
    " ",
    "Page 2 of 9",
    ",,,,,,,,",
    'a,"b,1,2,3,4,5,6,7',
    ",".join(schemas.TRADE),
]
INVALID_FIELD_VALUES = [
    "",
    "ten",
    "12.5",
    "1,200",
    " 7",
    "99999999999",
    "NaN",
    "2021-02-30 11:00:00.000",
]


def write_market(folder: Path, **datasets: list[dict]) -> str:
    """Write a market data directory. Omitted datasets are written as empty tables."""
    for name, schema in DATASETS.items():
        pq.write_table(
            make_arrow_table(datasets.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_market(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    trades = list(_generate_trades(rng, 1500))
    audit_trades = [
        row for row in trades if row["contract_no"] >= "20210313"
    ] + EPOCH_BOUNDARY_TRADES
    listings = [
        ("ZQRT", 900, SECTORS[0]),
        ("AAA", 0, SECTORS[4]),
        ("IDLE", 50, "Mining"),
    ]
    return write_market(
        folder,
        trades=trades,
        tape_lines=list(
            _generate_tape_lines(rng, [*audit_trades, *_generate_trades(rng, 100)])
        ),
        tick_messages=list(
            _generate_tick_messages(
                rng, [*audit_trades[9:], *_generate_trades(rng, 300, DAYS[-2:])]
            )
        ),
        minute_bars=_deduplicate_bars(
            _generate_bars(rng, 1500, ["2020-12-31", "2021-02-13", *DAYS[-4:]])
        ),
        bar_messages=list(
            _generate_bar_messages(
                rng, _generate_bars(rng, 500, [*DAYS[-2:], "2021-03-16"])
            )
        ),
        audit_trades=audit_trades,
        audit_bars=_deduplicate_bars(
            _generate_bars(rng, 400, [*DAYS[-3:], "2021-03-16"])
        ),
        listings=[
            {
                "symbol": symbol,
                "base_price": 10.0,
                "avg_volume": volume,
                "sector": sector,
            }
            for symbol, volume, sector in listings
        ],
        brokers=[{"broker": broker} for broker in range(1, 5)],
        sector_weights=[
            {"sector": SECTORS[0], "weight": 0.4},
            {"sector": "Oil", "weight": 0.1},
        ],
    )


def _random_time(rng: Random, days: list[str]) -> datetime:
    start = at(f"{rng.choice(days)} {rng.choice(TIMES_OF_DAY)}")
    return start + timedelta(
        milliseconds=rng.choice([*MILLISECONDS, rng.randrange(9999)])
    )


def _generate_trades(rng: Random, count: int, days: list[str] = DAYS) -> Iterator[dict]:
    for i in range(count):
        time = _random_time(rng, days)
        rate = rng.choice(RATES)
        sequence = rng.choice(["x1", "0000007", *[f"{rng.randrange(400):06d}"] * 30])
        row = make_trade(
            time,
            rate,
            rng.choice(QUANTITIES if rate < 100 else QUANTITIES[:-1]),
            contract_no=f"{time:%Y%m%d}-{sequence}",
            symbol=rng.choice(SYMBOLS),
            buyer=rng.randint(1, 5),
            seller=rng.randint(1, 5),
            sector=rng.choice(SECTORS),
        )
        if rng.random() < 0.05:
            row["amount"] = round(row["amount"] + 0.01, 2)
        row |= {name: None for name in list(row)[1:] if rng.random() < 0.04}
        yield from [row] * (count // 3 if i == 0 else rng.choice([1] * 9 + [2]))


def _generate_tape_lines(rng: Random, trades: list[dict]) -> Iterator[dict]:
    for i, row in enumerate(trades):
        if rng.random() < 0.15:
            row = row | {rng.choice(list(row)): rng.choice(INVALID_FIELD_VALUES)}
        text = rng.choice(
            [tape_line(row)] * 60 + [tape_line(row) + ",x", *MALFORMED_LINES]
        )
        file_name = rng.choice(["a.csv", "a.csv", "b.csv"])
        yield {"file_name": file_name, "line_no": 7_000 * i, "line_text": text}


def _encode_with_random_corruption(rng: Random, row: dict, encode) -> bytes | None:
    field = rng.choice(list(row))
    payload = encode(row)
    variants = [
        rng.choice(MALFORMED_PAYLOADS),
        payload[: rng.randrange(len(payload))],
        payload + b" x",
        b" " + encode({"extra": [{"symbol": "X"}]} | row) + b"\n",
        encode({key: value for key, value in row.items() if key != field}),
        *(encode(row | {field: value}) for value in rng.sample(WRONG_TYPE_VALUES, 3)),
    ]
    return rng.choice(variants) if rng.random() < 0.2 else payload


def _generate_tick_messages(rng: Random, trades: list[dict]) -> Iterator[dict]:
    for offset, row in enumerate(trades):
        delay = timedelta(seconds=rng.choice([0] * 8 + [-5, 15, 700, 90_000]))
        sent_at = min(
            (row["trade_time"] or at(DAYS[-1])) + delay, at(f"{DAYS[-1]} 23:59")
        )
        (message,) = make_messages(
            [_encode_with_random_corruption(rng, row, tick_json)], offset, sent_at
        )
        key = rng.choice([(row["symbol"] or "").encode()] * 8 + [None, b"\xff"])
        yield message | {"partition_no": rng.choice([0, 0, 1, 5]), "msg_key": key}


def _generate_bars(rng: Random, count: int, days: list[str]) -> Iterator[dict]:
    for _ in range(count):
        start = _random_time(rng, days) - timedelta(
            minutes=rng.choice([0, 0, 1, 7, 30, 31, 60, 61])
        )
        yield bar(
            start.replace(second=0, microsecond=0),
            rng.choice(RATES),
            rng.choice(QUANTITIES[:-1]),
            symbol=rng.choice(SYMBOLS),
            sector=rng.choice(SECTORS),
            trade_count=rng.randint(0, 4),
            **{rng.choice(["open", "high", "low", "vwap"]): rng.choice(RATES)},
        )


def _deduplicate_bars(bars: Iterator[dict]) -> list[dict]:
    by_key = {(row["symbol"], row["window_start"]): row for row in bars}
    lags_ms = [-20_000, 0, 1, 300_000, 300_001, 2_400_000]
    return [
        (
            row
            | {
                "ingested_at": row["window_end"]
                + timedelta(milliseconds=lags_ms[i % len(lags_ms)])
            }
            if i % 7
            else row
        )
        for i, row in enumerate(by_key.values())
    ]


def _generate_bar_messages(rng: Random, bars: Iterator[dict]) -> Iterator[dict]:
    for i, row in enumerate(bars):
        if rng.random() < 0.2:
            start_utc = row["window_start"] - timedelta(hours=5, minutes=45)
            row["window_start"] = f"{start_utc.isoformat()}Z"
        yield from make_messages(
            [_encode_with_random_corruption(rng, row, bar_json)],
            3 * i,
            _random_time(rng, DAYS[-2:]),
        )
