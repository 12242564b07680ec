"""Gap detection for long integer sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
)

from candlewright.operators import ordering

_WORD_BITS = 64
_WORD_SHIFT = 6


def find_missing_ranges(df: DataFrame, key_col: str, sequence_col: str) -> DataFrame:
    """Find the ranges of missing sequence numbers between each key's minimum and maximum.

    Numbers are packed into 64-bit bitmap words before the shuffle, which deduplicates them and
    stores up to 64 per row. Only the runs of consecutive set bits then need to be sorted.
    """
    bit_position = pmod(sequence_col, lit(_WORD_BITS)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    bitmaps = df.groupBy(
        key_col, shiftright(sequence_col, _WORD_SHIFT).alias("word")
    ).agg(bit_or(bit_mask).alias("bits"))
    run_starts = _extract_boundary_numbers(shiftleft("bits", 1)).alias("first")
    run_ends = _extract_boundary_numbers(shiftrightunsigned("bits", 1)).alias("last")
    runs = ordering.sort_with_slice_id(
        bitmaps.select(key_col, inline(arrays_zip(run_starts, run_ends))),
        key_col,
        "first",
    )
    with_previous_end = ordering.with_preceding_max(
        runs, [key_col], ["first"], "last", "before"
    )
    return with_previous_end.filter(col("first") > col("before") + 1).select(
        key_col,
        (col("before") + 1).alias("first_missing"),
        (col("first") - 1).alias("last_missing"),
        (col("first") - col("before") - 1).alias("missing_count"),
    )


def _extract_boundary_numbers(shifted_bits: Column) -> Column:
    """Return a word's sequence numbers whose bit is set in ``bits`` but not in ``shifted_bits``."""
    boundary_bits = col("bits").bitwiseAND(bitwise_not(shifted_bits))
    bit_positions = F.filter(
        sequence(lit(0), lit(_WORD_BITS - 1)),
        lambda pos: bit_get(boundary_bits, pos) == 1,
    )
    return transform(bit_positions, lambda pos: col("word") * _WORD_BITS + pos)
