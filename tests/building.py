"""Test data builders for trades, bars and messages. Symbols, brokers and prices are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlewright import schemas

MONDAY = "2021-01-04"

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(time: str | datetime | None) -> datetime | None:
    """Parse a full timestamp, or ``hh:mm[:ss.SSS]`` with the date defaulting to ``MONDAY``."""
    if not isinstance(time, str):
        return time
    return datetime.fromisoformat(time if "-" in time else f"{MONDAY} {time}")


def make_trade(time="11:00", rate=10.0, quantity=100, **changes) -> dict:
    amount = None if None in (rate, quantity) else round(rate * quantity, 2)
    return {
        "contract_no": "20210104-000001",
        "symbol": "AAA",
        "buyer": 1,
        "seller": 2,
        "quantity": quantity,
        "rate": rate,
        "amount": amount,
        "trade_time": at(time),
        "sector": "Banks",
    } | changes


def bar(time="11:00", close=10.0, volume=100, **changes) -> dict:
    start = at(time)
    return {
        "symbol": "AAA",
        "window_start": start,
        "window_end": start + timedelta(minutes=1),
        **dict.fromkeys(["open", "high", "low", "close"], close),
        "volume": volume,
        "turnover": round(close * volume, 2),
        "trade_count": 1,
        "vwap": close,
        "sector": "Banks",
    } | changes


def on_the_wire(row: dict, separator: str = " ", zone: str = "") -> dict:
    """Return a copy of a trade or bar with its timestamps serialized as strings."""
    return {
        name: (
            value.isoformat(separator, "milliseconds") + zone
            if isinstance(value, datetime)
            else value
        )
        for name, value in row.items()
    }


def tick_json(row: dict) -> bytes:
    return json.dumps(on_the_wire(row), ensure_ascii=False).encode()


def bar_json(row: dict) -> bytes:
    return json.dumps(on_the_wire(row, "T", "+05:45"), ensure_ascii=False).encode()


def tape_line(row: dict) -> str:
    def format_csv_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(map(format_csv_field, on_the_wire(row).values()))


def make_messages(
    payloads: Iterable[bytes | None], first_offset: int = 0, sent_at="11:00"
) -> list[dict]:
    common_fields = {
        "topic": "test",
        "partition_no": 0,
        "sent_at": at(sent_at),
        "msg_key": b"AAA",
    }
    return [
        common_fields | {"msg_offset": offset, "msg_value": payload}
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_arrow_table(rows: Iterable[dict], schema: schemas.Schema) -> pa.Table:
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: schemas.Schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schemas.to_ddl(schema))


def make_single_column_df(
    spark: SparkSession, values: Iterable, data_type: str
) -> DataFrame:
    """Create a DataFrame with a single column named ``value``."""
    return make_df(spark, ({"value": value} for value in values), {"value": data_type})


def make_trades_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.TRADE)


def make_bars_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.BAR_HISTORY)


def make_messages_df(
    spark: SparkSession, payloads: Iterable[bytes | None], **kwargs
) -> DataFrame:
    return make_df(spark, make_messages(payloads, **kwargs), schemas.MESSAGE)


def make_tape_lines_df(
    spark: SparkSession, lines: Iterable[str], file_name: str = "a.csv"
) -> DataFrame:
    rows = (
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    )
    return make_df(spark, rows, schemas.TAPE_LINE)
