"""Layouts of the tape, bar and quarantine tables."""

from candlewright import schemas
from candlewright.sources.table import TableLayout

# This sort order enables data skipping by hour, sector and symbol using Parquet statistics.
_PANEL_SORT_ORDER = ("hour(window_start)", "sector", "symbol", "window_start")

# The serving table for dashboards. Bars ingested from messages record the sink's sequence number
# (``turn_no``) and the message offset, so that batches can be replayed or arrive out of order.
MINUTE_BARS = TableLayout(
    {
        **schemas.BAR,
        "ingested_at": "timestamp_ntz",
        "turn_no": "bigint",
        "msg_offset": "bigint",
    },
    time="window_start",
    key=schemas.BAR_KEY,
    version=("turn_no", "msg_offset"),
    sort_by=_PANEL_SORT_ORDER,
)

FIVE_MINUTE_BARS = TableLayout(
    schemas.ROLLUP_BAR,
    time="window_start",
    key=schemas.BAR_KEY,
    sort_by=_PANEL_SORT_ORDER,
)

# Bar counts per symbol and closed day of the bar table, with the source ``folder`` of each count.
SYMBOL_DAYS = TableLayout(
    {
        "symbol": "string",
        "bars": "bigint",
        "last_bar": "timestamp_ntz",
        "folder": "string",
    },
    time="last_bar",
)

DASHBOARD_POLLS = TableLayout(
    {
        "polled_at": "timestamp_ntz",
        "last_offset": "bigint",
        "total_records": "bigint",
        "active_symbols": "bigint",
        "last_update": "timestamp_ntz",
        "candles": "bigint",
        "last_close": "double",
        "top_symbol": "string",
        "top_turnover": "double",
        "top_sector": "string",
        "top_avg_vwap": "double",
    },
    time="polled_at",
    key=("polled_at",),
)

PUBLISH_PROGRESS = TableLayout(
    {
        "file_name": "string",
        "messages_sent": "bigint",
        "finished": "boolean",
        "total_rows": "bigint",
        "percent_done": "double",
        "failed_lines": "bigint",
        "elapsed_seconds": "double",
        "messages_per_second": "double",
    },
    key=("file_name", "messages_sent", "finished"),
)

# Bars as computed, possibly with nulls: streaming output or rows rejected by a backfill.
UNVALIDATED_BARS = TableLayout(
    schemas.BAR, time="window_start", key=schemas.BAR_KEY, sort_by=schemas.BAR_KEY
)

TAPE = TableLayout(schemas.TRADE, time="trade_time", sort_by=("trade_time",))

# The tape that deliveries are merged into; ``origin`` records each row's provenance.
MERGED_TAPE = TableLayout({**schemas.TRADE, "origin": "string"}, time="trade_time")

REJECTED_TRADES = TableLayout(
    {**schemas.TRADE, "reasons": "array<string>"}, time="trade_time"
)

REJECTED_LINES = TableLayout(
    {**schemas.TAPE_LINE, "reason": "string"}, key=("file_name", "line_no")
)

_MESSAGE_KEY = ("topic", "partition_no", "msg_offset")

INVALID_TICK_MESSAGES = TableLayout(
    {
        **schemas.MESSAGE,
        "reason": "string",
        "dropped": "boolean",
        "bad_fields": "string",
    },
    time="sent_at",
    key=_MESSAGE_KEY,
)

REJECTED_BAR_MESSAGES = TableLayout(
    {**schemas.MESSAGE, "reason": "string", "field_name": "string"},
    time="sent_at",
    key=_MESSAGE_KEY,
)
