"""Money arithmetic.

Amounts travel as 32-bit floats, as the producer sends them.  Summing floats
drifts (19.99 + 0.01 is not 20.00), so each amount is first rounded to cents
as an exact decimal and the sums stay exact; they are turned into doubles
only on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-decimal money; 16 integer digits hold any real amount.
CENTS = "decimal(18,2)"


def rounded_amount(amount: Column) -> Column:
    """The amount rounded half-up to two decimals, as an exact decimal.

    Null beyond the decimal range, where a 32-bit float has no cents.
    """
    return amount.try_cast(CENTS)


def amount_cents_sum(amount: Column) -> Column:
    """Sum of the rounded amounts of a group, null when all are null.

    The sum is exact but for amounts beyond the decimal range, which are added
    as doubles.
    """
    exact = rounded_amount(amount)
    cents = F.sum(exact).cast("double")
    rest = F.sum(F.when(exact.isNull(), amount.cast("double")))
    return F.when(rest.isNull(), cents).otherwise(rest + F.coalesce(cents, F.lit(0.0)))
