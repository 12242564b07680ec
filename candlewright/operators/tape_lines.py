"""Parse and validate raw tape file lines to produce typed trades."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from candlewright import market, schemas
from candlewright.functions import clock, csv_fields
from candlewright.functions.columns import (
    all_not_null,
    first_matching_label,
    get_latest_per_key,
    with_columns_evaluated_once,
)
from candlewright.operators import ordering
from candlewright.sources.workspace import checkpoint_dataframe

HEADER_PREFIX = "contract_no,"
NO_RECORD_REASON = "no_record"
REPLAY_SPEED = 100

_FIELD_PARSERS = {
    "int": csv_fields.to_integer,
    "double": csv_fields.to_decimal,
    "string": lambda text: text,
}


def _is_record() -> Column:
    """Return a predicate that excludes empty lines and headers."""
    return (col("line_text") != "") & ~col("line_text").startswith(HEADER_PREFIX)


def _with_text_fields(lines: DataFrame) -> DataFrame:
    """Add the raw CSV values as ``fields``, or null if the line does not have exactly nine."""
    text = col("line_text")
    is_well_formed = csv_fields.has_field_count(text, len(schemas.WIRE_TRADE))
    fields = when(
        is_well_formed, csv_fields.parse_string_fields(text, schemas.WIRE_TRADE)
    )
    return with_columns_evaluated_once(lines, {"fields": fields})


def _get_text_field(name: str) -> Column:
    return col("fields")[name]


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse record lines into the nine trade fields and a rejection ``reason`` (null if valid).

    The timestamp remains a string here. Trades with unparseable timestamps are still published,
    and are rejected downstream by the bar stream.
    """
    return validate_all_lines(lines.filter(_is_record()))


def validate_all_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`validate_lines`, but keep empty lines and headers with reason ``no_record``."""
    parsed = with_columns_evaluated_once(
        _with_text_fields(lines),
        {
            name: _FIELD_PARSERS[dtype](_get_text_field(name))
            for name, dtype in schemas.WIRE_TRADE.items()
        },
    )

    def is_unparseable(name: str) -> Column:
        return _get_text_field(name).isNotNull() & col(name).isNull()

    reason = first_matching_label(
        [
            (NO_RECORD_REASON, ~_is_record()),
            ("field_count", col("fields").isNull()),
            ("no_symbol", col("symbol").isNull()),
            ("bad_integer", ~all_not_null("buyer", "seller", "quantity")),
            ("bad_decimal", is_unparseable("rate") | is_unparseable("amount")),
        ]
    )
    return parsed.withColumn("reason", reason).drop("fields")


def filter_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that passed :func:`validate_lines`."""
    return validated.filter(col("reason").isNull())


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed :func:`validate_lines`, with their reason and raw text."""
    return validated.filter(col("reason") != NO_RECORD_REASON).select(
        "file_name", "line_no", "reason", "line_text"
    )


def validate_for_loading(lines: DataFrame) -> DataFrame:
    """Like :func:`validate_lines`, but also require a contract number and a valid timestamp."""
    validated = validate_lines(lines).withColumn(
        "trade_time", clock.parse_trade_time(col("trade_time"))
    )
    missing_field_reason = first_matching_label(
        [
            ("no_contract_no", col("contract_no").isNull()),
            ("bad_time", col("trade_time").isNull()),
        ]
    )
    return validated.withColumn("reason", coalesce("reason", missing_field_reason))


def deduplicate_contracts(valid_lines: DataFrame) -> DataFrame:
    """Deduplicate trades by contract number, keeping the last by file name and line number."""
    return get_latest_per_key(
        valid_lines, ["contract_no"], ["file_name", "line_no"]
    ).select(*schemas.TRADE)


def build_replay_schedule(
    lines: DataFrame,
    speed: float = REPLAY_SPEED,
    lines_per_slice: int = ordering.MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Compute when each line is due if its file is replayed at ``speed`` times real time.

    Each line's delay is based on the time since the previous line. The delay is zero if the
    timestamps are out of order or either one is unparseable.
    """
    trade_time = clock.parse_trade_time(
        _get_text_field("trade_time"), fraction_digits=(1, 6)
    )
    timestamped = checkpoint_dataframe(
        _with_text_fields(lines.filter(_is_record()))
        .filter(col("fields").isNotNull())
        .select(
            "file_name",
            "line_no",
            struct("line_no", trade_time.alias("time")).alias("line"),
            floor(col("line_no") / lines_per_slice).alias(ordering.SLICE_COLUMN),
        )
    )
    keys_and_order = (["file_name"], ["line_no"])
    elapsed_micros = clock.count_whole_units(
        clock.MICROSECOND, col("line.time") - col("previous.time")
    )
    gaps = ordering.with_preceding_max(
        timestamped, *keys_and_order, "line", "previous"
    ).withColumn("gap", greatest(elapsed_micros, lit(0)))
    micros_per_second = clock.SECOND // clock.MICROSECOND
    return ordering.with_preceding_sum(
        gaps, *keys_and_order, "gap", "earlier_gaps"
    ).select(
        "file_name",
        "line_no",
        (col("gap") / micros_per_second).alias("gap_seconds"),
        (col("gap") / micros_per_second / speed).alias("wait_seconds"),
        ((col("earlier_gaps") + col("gap")) / micros_per_second / speed).alias(
            "due_seconds"
        ),
    )


def simulate_replay_load(
    schedule: DataFrame,
    interval: timedelta = market.BATCH_INTERVAL,
    capacity: int = market.MAX_MESSAGES_PER_BATCH,
) -> DataFrame:
    """Simulate per-batch consumer load for :func:`build_replay_schedule` output until it drains.

    The consumer reads at most ``capacity`` messages per ``interval``; ``backlog`` counts those left
    unconsumed. It equals the cumulative sum of arrivals minus capacity, less that sum's running
    minimum, so it can be computed from running totals without iterating over batches.
    """
    batch_no = col("batch_no")
    line_count = col("lines")
    batch_counts = checkpoint_dataframe(
        schedule.withColumn(
            "batch_no", floor(col("due_seconds") / interval.total_seconds())
        )
        .groupBy("file_name", "batch_no")
        .agg(count("*").alias("lines"))
    )
    file_stats = batch_counts.groupBy("file_name").agg(
        F.sum(line_count).alias("file_lines"), F.max(batch_no).alias("last_batch")
    )
    batch_grid = _generate_batch_numbers(file_stats).join(
        batch_counts, ["file_name", "batch_no"], "left"
    )
    batches = checkpoint_dataframe(batch_grid.fillna(0, "lines"))
    keys_and_order = (["file_name"], ["batch_no"])
    with_spare_capacity = ordering.with_preceding_sum(
        batches, *keys_and_order, "lines", "earlier"
    ).withColumn("spare", batch_no * capacity - col("earlier"))
    with_max_spare = ordering.with_preceding_max(
        with_spare_capacity, *keys_and_order, "spare", "most_spare"
    )
    previous_backlog = greatest("most_spare", "spare") - col("spare")
    backlog = greatest(previous_backlog + line_count - capacity, lit(0))
    # Append batches after the last scheduled line to drain the remaining backlog.
    num_drain_batches = when(
        batch_no == col("last_batch"), ceil(backlog / capacity)
    ).otherwise(0)
    batch_offset = col("later")
    arrivals = when(batch_offset == 0, line_count).otherwise(0)
    return with_max_spare.withColumn(
        "later", explode(sequence(lit(0), num_drain_batches))
    ).select(
        "file_name",
        (batch_no + batch_offset).alias("batch_no"),
        arrivals.alias("lines"),
        (arrivals / interval.total_seconds()).alias("messages_per_second"),
        (100 * (col("earlier") + line_count) / col("file_lines")).alias("percent_done"),
        greatest(backlog - batch_offset * capacity, lit(0)).alias("backlog"),
    )


def _generate_batch_numbers(file_stats: DataFrame) -> DataFrame:
    """Generate ``batch_no`` from 0 through each file's ``last_batch``, in bounded slices."""
    slice_size = ordering.MAX_ROWS_IN_TASK
    last_batch = col("last_batch")
    slice_start = col(ordering.SLICE_COLUMN) * slice_size
    return (
        file_stats.withColumn(
            ordering.SLICE_COLUMN,
            explode(sequence(lit(0), floor(last_batch / slice_size))),
        )
        .repartition("file_name", ordering.SLICE_COLUMN)
        .withColumn(
            "batch_no",
            explode(
                sequence(slice_start, least(slice_start + slice_size - 1, last_batch))
            ),
        )
    )
