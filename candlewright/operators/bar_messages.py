"""Encode and decode bar messages: JSON objects keyed by symbol and resent on every bar update."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    struct,
    to_json,
    when,
)

from candlewright import schemas
from candlewright.functions import clock, json_fields
from candlewright.functions.columns import (
    all_not_null,
    first_matching_label,
    get_latest_per_key,
    with_columns_evaluated_once,
)

_TIMESTAMP_FIELDS = ("window_start", "window_end")


def encode_bars(bars: DataFrame) -> DataFrame:
    """Serialize bars to ``msg_key`` and ``msg_value``. Null fields are omitted."""
    fields = [
        clock.format_iso_time(name).alias(name) if name in _TIMESTAMP_FIELDS else name
        for name in schemas.BAR
    ]
    return bars.select(
        col("symbol").alias("msg_key"), to_json(struct(*fields)).alias("msg_value")
    )


def decode_messages(messages: DataFrame, **extra_columns: Column) -> DataFrame:
    """Parse messages, adding the twelve bar fields and a ``valid`` flag.

    Fields that cannot be parsed are null, and ``valid`` is true if no bar field is null.
    ``extra_columns`` defines additional columns to extract from the same parsed body.
    """
    columns = {
        name: json_fields.field(name, data_type)
        for name, data_type in schemas.WIRE_BAR.items()
    }
    columns |= {
        name: clock.parse_iso_time(json_fields.time_text(name))
        for name in _TIMESTAMP_FIELDS
    }
    columns["trade_count"] = columns["trade_count"].cast("bigint")
    columns["is_object"] = col("body").isNotNull()
    parsed_messages = json_fields.with_json_body(
        messages, schemas.WIRE_BAR, _TIMESTAMP_FIELDS
    )
    return (
        with_columns_evaluated_once(parsed_messages, columns | extra_columns)
        .drop("body")
        .withColumns(
            {name: clock.null_if_out_of_range(name) for name in _TIMESTAMP_FIELDS}
        )
        .withColumn("valid", all_not_null(*schemas.BAR))
    )


def get_latest_versions(decoded_messages: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and minute, keeping the one with the highest ``msg_offset``."""
    return get_latest_per_key(decoded_messages, schemas.BAR_KEY, ["msg_offset"]).select(
        *schemas.BAR
    )


def get_rejected_messages(decoded_messages: DataFrame) -> DataFrame:
    """Return invalid messages with the rejection reason and the first missing or invalid field."""
    payload_fields = when(col("is_object"), json_fields.payload_field_names())
    invalid_messages = with_columns_evaluated_once(
        decoded_messages.filter(~col("valid")), {"sent_names": payload_fields}
    )
    missing_field = first_matching_label(
        (name, ~array_contains("sent_names", name)) for name in schemas.BAR
    )
    invalid_field = first_matching_label(
        (name, col(name).isNull()) for name in schemas.BAR
    )
    reason = first_matching_label(
        [
            ("empty", json_fields.is_empty()),
            ("not_utf8", ~json_fields.is_utf8()),
            ("not_json_object", ~col("is_object")),
            ("missing_field", missing_field.isNotNull()),
            ("bad_value", lit(True)),
        ]
    )
    return invalid_messages.select(
        *schemas.MESSAGE,
        reason.alias("reason"),
        when(col("is_object"), coalesce(missing_field, invalid_field)).alias(
            "field_name"
        ),
    )


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Return each message's key, value and raw window timestamps alongside its decoded fields."""
    start_text, end_text = map(json_fields.time_text, _TIMESTAMP_FIELDS)
    return decode_messages(messages, start_text=start_text, end_text=end_text).select(
        "symbol",
        "window_start",
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        "start_text",
        "end_text",
        *(name for name in schemas.BAR if name not in ("symbol", *_TIMESTAMP_FIELDS)),
    )
