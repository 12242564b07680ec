"""Exact monetary arithmetic.

Prices and amounts are doubles that represent whole cents. Floating-point sums depend on row
order, and therefore on partitioning and retries. To stay deterministic, all sums are computed in
cents, using decimals wide enough for any tape, and converted back to doubles only at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, nullif, rint, try_divide, when

from candlewright.functions.columns import ColumnOrName, to_column, integer_divide

# Below this amount, sums of cents fit Spark's widest decimal even when multiplied by a quantity.
AMOUNT_LIMIT = 1e22

_CENTS_TYPE = "decimal(24,0)"


def to_cents(amount: ColumnOrName) -> Column:
    """Convert to cents; null at or above :data:`AMOUNT_LIMIT` so overflow cannot fail a stream."""
    bigint_cents = rint(to_column(amount) * 100).try_cast("bigint").cast(_CENTS_TYPE)
    return coalesce(
        bigint_cents,
        (to_column(amount).try_cast("decimal(22,0)") * 100).cast(_CENTS_TYPE),
    )


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to a price or amount."""
    return to_column(cents).cast("double") / 100


def largest(amount: ColumnOrName) -> Column:
    """Aggregate: return the maximum absolute amount."""
    return F.max(F.abs(amount))


def null_on_overflow(
    summed_cents: ColumnOrName, max_abs_amount: ColumnOrName
) -> Column:
    """Return the sum in cents, or null if any input amount overflowed."""
    return when(to_column(max_abs_amount) < AMOUNT_LIMIT, to_column(summed_cents))


def sum_cents(amount: ColumnOrName) -> Column:
    """Aggregate: sum amounts in cents, ignoring nulls; null if any amount overflows."""
    return null_on_overflow(F.sum(to_cents(amount)), largest(amount))


def sum_amounts(amount: ColumnOrName) -> Column:
    """Aggregate: sum with :func:`sum_cents` and convert the result back to an amount."""
    return from_cents(sum_cents(amount))


def rounded_price(summed_cents: ColumnOrName, units: ColumnOrName) -> Column:
    """Return the unit price, rounded half away from zero to a cent; null for zero units."""
    dividend = to_column(summed_cents)
    divisor = to_column(units)
    rounding_offset = when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    exact_price = from_cents(
        integer_divide(dividend * 2 + rounding_offset, nullif(divisor, lit(0)) * 2)
    )
    # Integer division is limited to 64 bits. Doubles beyond that range have no cents to round.
    approx_price = unrounded_price(dividend, divisor)
    return when(F.abs(approx_price) < 1e16, exact_price).otherwise(approx_price)


def unrounded_price(summed_cents: ColumnOrName, units: ColumnOrName) -> Column:
    """Return the unrounded unit price; null for zero units."""
    return try_divide(from_cents(summed_cents), to_column(units))


def mean_price(price: ColumnOrName) -> Column:
    """Aggregate: return the exact unweighted mean price, rounded half away from zero to a cent."""
    return rounded_price(sum_cents(price), count(price))
