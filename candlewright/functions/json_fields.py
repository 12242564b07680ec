"""Strict field parsing for JSON messages.

By default, ``from_json`` is permissive: it coerces numbers to strings, accepts single quotes and
ignores anything after the first object. Feeds need strict parsing, where a field of the wrong
type becomes null and a malformed message is rejected entirely.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_
from secrets import randbits

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    json_object_keys,
    length,
    lit,
    schema_of_variant,
    size,
    when,
)

from candlewright.functions.columns import with_columns_evaluated_once
from candlewright.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that a message cannot spoof the marker.
_END_MARKER = randbits(63)


def with_json_body(
    messages_df: DataFrame, schema: Schema, timestamp_fields: Iterable[str] = ()
) -> DataFrame:
    """Parse ``msg_value`` into ``body``; null unless it is exactly one valid UTF-8 JSON object.

    Use :func:`field` to extract values. ``timestamp_fields`` are parsed as plain strings, which is
    cheaper and safe because no other JSON type can match a timestamp format.
    """
    # The variant type preserves whether the original value was a JSON string.
    parse_schema = {
        name: "variant" if dtype == "string" else dtype
        for name, dtype in schema.items()
    }
    parse_schema |= dict.fromkeys(timestamp_fields, "string")
    # The parser reaches the appended end marker only if the payload is exactly one JSON value.
    wrapped_payload = concat(
        lit("["), _payload_text(), lit(f',{{"_end":{_END_MARKER}}}]')
    )
    parsed = from_json(
        wrapped_payload,
        f"array<struct<{to_ddl(parse_schema)}, _end bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (
        is_utf8() & (size("_parsed") == 2) & (get("_parsed", 1)["_end"] == _END_MARKER)
    )
    # The parser may skip a malformed value and leave it null, so revalidate rows with null fields.
    all_fields_parsed = reduce(
        and_, (get("_parsed", 0)[name].isNotNull() for name in parse_schema)
    )
    is_valid &= all_fields_parsed | payload_field_names().isNotNull()
    return (
        with_columns_evaluated_once(messages_df, {"_parsed": parsed})
        .withColumn("body", when(is_valid, get("_parsed", 0)))
        .drop("_parsed")
    )


def field(name: str, dtype: str) -> Column:
    """Extract a field from ``body``; null if it is missing, null or of the wrong JSON type."""
    value = col("body")[name]
    if dtype != "string":
        return value
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def time_text(name: str) -> Column:
    """Extract a raw timestamp string from ``body``; null only if it is missing or null."""
    return col("body")[name]


def payload_field_names() -> Column:
    """Return the field names in ``msg_value``; null if it does not begin with a JSON object."""
    return json_object_keys(_payload_text())


def is_empty() -> Column:
    """Check whether ``msg_value`` is null or empty."""
    return coalesce(length("msg_value"), lit(0)) == 0


def is_utf8() -> Column:
    """Check whether ``msg_value`` is valid UTF-8."""
    return is_valid_utf8(_payload_text())


def _payload_text() -> Column:
    return col("msg_value").cast("string")
