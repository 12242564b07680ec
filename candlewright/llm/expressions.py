"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    get,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from candlewright.functions.columns import ColumnOrName, to_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    An expression referenced directly inside an array lambda is re-evaluated for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(to_column(text), lit(""))


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace; null produces an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the :func:`words` in a text."""
    return size(words(text)).cast("long")


def content_hash(value: ColumnOrName) -> Column:
    """Return a 128-bit hash of a value. A 64-bit hash would collide among billions of values."""
    high, low = (xxhash64(lit(seed), to_column(value)) for seed in (0, 1))
    return struct(high.alias("high"), low.alias("low"))


def indices(count: Column) -> Column:
    """Return the array from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling, which avoids growing an array element by element."""

    def add_stride(totals: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            totals, lambda x, i: x + coalesce(get(totals, i - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        steps = ceil(log2(size(values) + 1)).cast("int")
        return aggregate(indices(steps), values, add_stride)

    return let(numbers, scan)
