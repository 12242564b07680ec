"""Explicit schemas for tapes, messages and bars. Schemas are never inferred from data.

A schema is an ordered mapping of column name to Spark SQL type. Every timestamp is a
``timestamp_ntz`` in the exchange's local time.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

TRADE = {
    "contract_no": "string",
    "symbol": "string",
    "buyer": "bigint",
    "seller": "bigint",
    "quantity": "int",
    "rate": "double",
    "amount": "double",
    "trade_time": "timestamp_ntz",
    "sector": "string",
}

# A trade as serialised in a tape file or message: 32-bit broker IDs and a string timestamp.
WIRE_TRADE = {**TRADE, "buyer": "int", "seller": "int", "trade_time": "string"}

TAPE_LINE = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

MESSAGE = {
    "topic": "string",
    "partition_no": "bigint",
    "msg_offset": "bigint",
    "sent_at": "timestamp_ntz",
    "msg_key": "binary",
    "msg_value": "binary",
}

BAR = {
    "symbol": "string",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
    "turnover": "double",
    "trade_count": "bigint",
    "vwap": "double",
    "sector": "string",
}
BAR_KEY = ("symbol", "window_start")

# A bar as serialised in a message: ISO 8601 timestamps and a 32-bit trade count.
WIRE_BAR = {
    **BAR,
    "window_start": "string",
    "window_end": "string",
    "trade_count": "int",
}

BAR_HISTORY = {**BAR, "trade_count": "int", "ingested_at": "timestamp_ntz"}

ROLLUP_BAR = {name: dtype for name, dtype in BAR.items() if name != "window_end"}

LISTING = {
    "symbol": "string",
    "base_price": "double",
    "avg_volume": "int",
    "sector": "string",
}
BROKER = {"broker": "bigint"}
SECTOR_WEIGHT = {"sector": "string", "weight": "double"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
