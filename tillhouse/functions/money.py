"""Exact money arithmetic."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"

_VALID_PRICE_LIMIT = 1e16
# Below this limit, an amount in cents has at most 15 digits, which is within double precision.
_EXACT_PRICE_LIMIT = 1e13
_LIMB_BITS = 16
_TOP_LIMB_SHIFT = 48


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite; return null for null input."""
    return F.abs(number) < float("inf")


def price_in_cents(price: Column) -> Column:
    """Convert a double to integer cents, rounding its shortest decimal form half away from zero.

    Returns null for null, NaN and magnitudes of 1e16 or more. Most prices are already whole cents
    and skip the decimal cast, which requires a string conversion.
    """
    cents = F.rint(price * 100)
    is_exact = (F.abs(price) < _EXACT_PRICE_LIMIT) & (cents / 100 == price)
    rounded = (price.cast("decimal(18,2)") * 100).cast("bigint")
    return F.when(is_exact, cents.cast("bigint")).when(
        F.abs(price) < _VALID_PRICE_LIMIT, rounded
    )


def sum_cents(cents: Column) -> Column:
    """Sum integer cents to an exact ``MONEY_TYPE`` total; return null if all values are null.

    A single integer sum could overflow and a wide decimal sum is several times slower, so the cents
    are summed as four 16-bit limbs that are recombined once per group.
    """
    limbs = {
        shift: F.shiftright(cents, shift).bitwiseAND(2**_LIMB_BITS - 1)
        for shift in range(0, _TOP_LIMB_SHIFT, _LIMB_BITS)
    }
    limbs[_TOP_LIMB_SHIFT] = F.shiftright(cents, _TOP_LIMB_SHIFT)
    limb_sums = [
        F.sum(limb).cast("decimal(19,0)") * 2**shift for shift, limb in limbs.items()
    ]
    return (reduce(add, limb_sums).cast("decimal(35,0)") * F.expr("0.01")).cast(
        MONEY_TYPE
    )


def sum_amounts(amount: Column | str) -> Column:
    """Sum decimal amounts to an exact ``MONEY_TYPE`` total, treating nulls as 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)
