"""Fuzz tests comparing Spark and Python parsing of randomly corrupted CSV lines and messages."""

import csv
import io
import json
from random import Random

from building import (
    make_single_column_df,
    make_messages_df,
    tape_line,
    tick_json,
    make_trade,
)
from comparing import collect_rows
from pyspark.sql.functions import col

from candlewright import schemas
from candlewright.functions import csv_fields
from candlewright.operators import ticks

MUTATION_FRAGMENTS = [
    *'"{}[],:\\ 0-.e\t\x00é',
    "",
    "",
    '""',
    "null",
    "true",
    "[1]",
    "99999999999",
    "\\u00e9",
]


def _generate_corrupted_variants(originals: list[str], count: int = 8000) -> list[str]:
    rng, variants = Random(7), set()
    for text in rng.choices(originals, k=count):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(MUTATION_FRAGMENTS)
                + text[pos + rng.choice([0, 1, 1, 8]) :]
            )
        variants.add(text)
    return sorted(variants)


def _coerce_or_none(value, data_type: str):
    if data_type == "string":
        return value if type(value) is str else None
    if data_type == "int":
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    return float(value) if type(value) in (int, float) else None


def _parse_trade_json(text: str) -> tuple:
    try:
        payload = json.loads(text)
    except ValueError:
        payload = None
    fields = payload if isinstance(payload, dict) else {}
    return tuple(
        _coerce_or_none(fields.get(name), data_type)
        for name, data_type in schemas.WIRE_TRADE.items()
    )


def test_trade_decoding_matches_strict_json_parser(spark):
    nested_trade = {"extra": [{"rate": "x"}]} | make_trade(
        buyer=[1, {"a": "b"}], seller="7", sector={"a": 1}
    )
    payloads = _generate_corrupted_variants(
        [tick_json(row).decode() for row in (make_trade(), nested_trade)]
    )
    decoded_df = ticks.decode_trades(
        make_messages_df(spark, (text.encode() for text in payloads))
    )
    assert collect_rows(decoded_df.select(*schemas.WIRE_TRADE)) == list(
        map(_parse_trade_json, payloads)
    )


def test_parsing_well_formed_lines_matches_csv_reader(spark):
    lines = _generate_corrupted_variants(
        [tape_line(make_trade()), tape_line(make_trade(symbol='x,"', sector='a, "b"'))]
    )
    line_col = col("value")
    valid_df = make_single_column_df(spark, lines, "string").filter(
        csv_fields.has_field_count(line_col, 9)
    )
    parsed_rows = collect_rows(
        valid_df.select(
            line_col, csv_fields.parse_string_fields(line_col, schemas.TRADE)
        )
    )
    assert len(lines) / 4 < len(parsed_rows) < len(lines)
    for text, fields in parsed_rows:
        expected = next(csv.reader(io.StringIO(text), strict=True))
        assert [field or "" for field in fields.values()] == expected
