"""Monetary amounts, loss labels and conversions between amounts and regression targets.

Money is represented as integer cents in a ``bigint``. Sums are exact, so they do not depend on partitioning,
and are much cheaper than with Spark's high-precision decimals. The range of 9 * 10^16 currency units is enough
for any ledger total. Sums that count an account once per order can overflow and need :func:`exact_sum_sql`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, expm1, expr, isnan, log1p, rint, when

POS, NEG = "POS", "NEG"
SIGNS = (POS, NEG)

_SUM_LOW_BITS = 22


def to_cents(amount: Column) -> Column:
    """Convert an amount with at most two decimal places to integer cents."""
    return F.round(amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert cents to the nearest double in currency units."""
    return cents.cast("double") / 100


def cents_to_decimal(cents: Column) -> Column:
    """Convert cents to an exact decimal in currency units."""
    return (cents * expr("0.01BD")).cast("decimal(28,2)")


def exact_sum_sql(cents: str) -> str:
    """Build SQL that sums a ``bigint`` into a decimal, safe for up to 10^12 rows and a total of 10^25.

    Summing a reseller's risk once per order overflows a ``bigint`` on large datasets. The high and
    low bits are therefore summed separately and converted to a decimal only once per group.
    """
    high = f"sum(shiftright({cents}, {_SUM_LOW_BITS}))"
    low = f"sum(({cents}) & {2**_SUM_LOW_BITS - 1})"
    return f"(CAST({high} AS DECIMAL(38, 0)) * {2**_SUM_LOW_BITS} + {low})"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < float("inf"), value)


def net_amount(gain: Column, loss: Column) -> Column:
    """Return ``|gain| - |loss|``, which is independent of the ledger's sign convention."""
    return F.abs(gain) - F.abs(loss)


def loss_label(amount: Column) -> Column:
    """Return 0 for a non-negative amount and 1 otherwise. Null and NaN count as losses."""
    return when((amount >= 0) & ~isnan(amount), 0).otherwise(1)


def sign_label(amount: Column) -> Column:
    """Return ``POS`` for a non-negative amount, ``NEG`` for a negative one, and null for null or NaN."""
    return when(amount < 0, NEG).when((amount >= 0) & ~isnan(amount), POS)


def regressor_branch(predicted_class: Column) -> Column:
    """Route a predicted class to its regressor: ``NEG`` for a loss, otherwise ``POS``."""
    return when(predicted_class == 1, NEG).otherwise(POS)


def log_magnitude(amount: Column) -> Column:
    """Return the regression target, ``ln(1 + |amount|)``."""
    return log1p(F.abs(amount))


def signed_amount(magnitude: Column, sign: Column) -> Column:
    """Invert :func:`log_magnitude`. Values are not clamped, so a negative magnitude flips the sign."""
    return expm1(magnitude) * when(sign == NEG, -1.0).otherwise(1.0)


def round_amount(amount: Column) -> Column:
    """Round half to even to the nearest cent. Adding zero normalizes -0.0 to 0.0."""
    return rint(amount * 100) / 100 + 0.0


def round_metric(value: Column) -> Column:
    """Round half to even to two decimals, rounding to six first so floating-point error cannot affect ties."""
    return bround(bround(finite_or_null(value), 6), 2) + 0.0
