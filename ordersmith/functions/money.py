"""Currency conversion and cent-exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_CURRENCY = "USD"
COMPLETED_STATUS = "COMPLETED"


def rate_used(currency: Column, looked_up_rate: Column, base: str = BASE_CURRENCY) -> Column:
    """1.0 for the base currency, whatever the rate table says; else the looked-up rate."""
    return F.when(currency == F.lit(base), F.lit(1.0)).otherwise(looked_up_rate)


def round_cents(x: Column) -> Column:
    """Round a double to cents, half to even on the scaled binary value.

    ``rint(x * 100) / 100``: 1.015 gives 1.01 and 0.125 gives 0.12, where
    Spark's ``round`` would give 1.02 and 0.13.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def to_usd(amount: Column, rate: Column) -> Column:
    """Amount times rate in double precision, rounded to cents."""
    return round_cents(amount * rate)


def cents(x: Column) -> Column:
    """A double amount taken at cents, for sums that do not depend on partitioning."""
    return x.try_cast("decimal(38,2)")


def sum_cents(x: Column) -> Column:
    """Exact decimal sum of cent amounts, rounded to 2 decimals, as a double."""
    return F.round(F.sum(cents(x)), 2).cast("double")
