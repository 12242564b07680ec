"""Encode and decode trades as JSON messages keyed by symbol.

A *tick* is a message with a valid trade timestamp.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, avg, col, size, struct, to_json, when

from candlewright import schemas
from candlewright.functions import clock, json_fields
from candlewright.functions.columns import (
    all_matching_labels,
    all_not_null,
    first_matching_label,
    with_columns_evaluated_once,
)
from candlewright.operators import ordering

TICK_FIELDS = tuple(schemas.WIRE_TRADE)

# A partial bar stores its first and last trade, so it is about the size of two ticks.
_TICKS_PER_PARTIAL_BAR = 2
_SAMPLE_FRACTION = 0.05


def encode_trades(trades: DataFrame) -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` to trades with string timestamps, omitting null fields."""
    return trades.withColumns(
        {"msg_key": col("symbol"), "msg_value": to_json(struct(*TICK_FIELDS))}
    )


def decode_trades(messages: DataFrame) -> DataFrame:
    """Add the nine fields encoded by :func:`encode_trades`, leaving the timestamp as a string."""
    fields = {
        name: json_fields.field(name, dtype)
        for name, dtype in schemas.WIRE_TRADE.items()
    }
    return (
        json_fields.with_json_body(messages, schemas.WIRE_TRADE)
        .withColumns(fields)
        .drop("body")
    )


def decode_messages(
    messages: DataFrame, fields: Iterable[str] = TICK_FIELDS
) -> DataFrame:
    """Add ``trade_time`` and the requested fields to each message, with nulls where parsing fails.

    Request only the fields you need, so the parser can skip the rest without materializing them.
    """
    field_types = {name: schemas.WIRE_TRADE[name] for name in fields}
    columns = {
        name: json_fields.field(name, dtype) for name, dtype in field_types.items()
    }
    columns["trade_time"] = clock.parse_trade_time(json_fields.time_text("trade_time"))
    return with_columns_evaluated_once(
        json_fields.with_json_body(messages, field_types, ["trade_time"]), columns
    )


def read_ticks(messages: DataFrame, fields: Iterable[str] = TICK_FIELDS) -> DataFrame:
    """Decode messages with :func:`decode_messages` and keep those with a valid ``trade_time``."""
    return (
        decode_messages(messages, fields)
        .filter(col("trade_time").isNotNull())
        .drop("body")
    )


def deduplicate_within_batches(ticks: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` does no map-side deduplication, so if a producer keeps resending
    one trade, all of those duplicates would be shuffled to a single task.
    """

    def distinct_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return ticks.mapInArrow(distinct_per_batch, ticks.schema)


def has_small_bars(messages: DataFrame) -> bool:
    """Return whether to shuffle raw ticks instead of pre-aggregating them into partial minute bars.

    True if pre-aggregation would not halve a task's row count and no bar is too large for one task.
    A sample approximates one task's input; it affects only the query plan, never the result.
    """
    sample = read_ticks(messages.sample(_SAMPLE_FRACTION, seed=0), ["symbol"])
    tick_counts = sample.groupBy(
        "symbol", clock.floor_to("trade_time", clock.MINUTE)
    ).count()
    avg_count, max_count = (
        tick_counts.agg(avg("count"), F.max("count")).fillna(0).first()
    )
    return (
        avg_count <= _TICKS_PER_PARTIAL_BAR
        and max_count / _SAMPLE_FRACTION <= ordering.MAX_ROWS_IN_TASK
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return messages that are not ticks or have missing or unparsable fields, with the reason."""
    bad_fields = all_matching_labels(
        (name, col(name).isNull()) for name in TICK_FIELDS if name != "trade_time"
    )
    reason = first_matching_label(
        [
            ("empty", json_fields.is_empty()),
            ("not_json_object", col("body").isNull()),
            ("no_time", json_fields.time_text("trade_time").isNull()),
            ("bad_time", col("trade_time").isNull()),
            ("incomplete", size(bad_fields) > 0),
        ]
    )
    is_dropped = col("trade_time").isNull()
    return (
        decode_messages(messages)
        .filter(~all_not_null(*TICK_FIELDS))
        .select(
            *messages.columns,
            reason.alias("reason"),
            is_dropped.alias("dropped"),
            when(~is_dropped, array_join(bad_fields, ",")).alias("bad_fields"),
        )
    )
