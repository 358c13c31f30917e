"""Money arithmetic.

Totals are summed in whole cents. The cents are stored as doubles, which represent every integer below 2^53:
sums are exact and order-independent up to 90 trillion pounds, and an extreme amount in one message loses precision
instead of overflowing and failing the job.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, to_column

# At or above this magnitude, adjacent doubles are more than a cent apart.
_CENT_PRECISION_LIMIT = 2.0**46


def is_finite(amount: ColumnOrName) -> Column:
    """Check that `amount` is finite. Also false for NaN, which Spark sorts above infinity."""
    return F.abs(amount) < math.inf


def is_positive(amount: ColumnOrName) -> Column:
    """Check that `amount` is finite and positive, using two comparisons that can be pushed down to Parquet."""
    amount = to_column(amount)
    return (amount > 0) & (amount < math.inf)


def to_cents(amount: ColumnOrName) -> Column:
    """Round the exact binary value of `amount` to whole cents, ties to even; null if it is not finite.

    Spark's `round` and `bround` start from the shortest decimal form, so they turn 1.15 * 0.9, which is slightly
    below 1.035, into 1.04. Multiplying by 100 can only cause incorrect rounding when the product ends in exactly .5;
    the multiplication's rounding error then breaks the tie. That error is computed exactly, because
    100 = 64 + 32 + 4 and each step below subtracts numbers within a factor of two of each other.
    """
    amount = to_column(amount)
    scaled = amount * 100
    rounding_error = amount * 64 - scaled + amount * 32 + amount * 4
    tie_correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(rounding_error) / 2
    ).otherwise(0)
    return F.when(is_finite(amount), F.rint(scaled + tie_correction) + 0.0)


def from_cents(cents: ColumnOrName) -> Column:
    return to_column(cents) / 100


def sum_pounds_or_zero(cents: ColumnOrName) -> Column:
    """Sum `cents` and convert the total to pounds; 0 if there are no non-null values."""
    return from_cents(F.coalesce(F.sum(cents), F.lit(0.0)))


def round_money(amount: ColumnOrName) -> Column:
    """Round `amount` to two decimal places, exactly matching Python's `round(amount, 2)`."""
    amount = to_column(amount)
    return F.when(
        F.abs(amount) < _CENT_PRECISION_LIMIT, from_cents(to_cents(amount))
    ).otherwise(amount)


def money_text(amount: ColumnOrName) -> Column:
    """Format a rounded amount with two decimal places, dropping one trailing zero: 60.0, 52.5, 50.01."""
    return F.regexp_replace(F.format_string("%.2f", amount), "0$", "")
