"""Column expressions for a checkout basket, an array of (sku, quantity, unit_price) entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The widest decimal type that can be multiplied by a decimal(12,6) rate without precision loss.
_TOTAL_TYPE = "decimal(25,2)"


def entry_value(entry: Column) -> Column:
    """Return quantity times unit price, or null if either is null."""
    return entry["quantity"] * entry["unit_price"]


def basket_total() -> Column:
    """Sum the non-null entry values, including negative ones; return 0 if there are none."""
    zero = F.lit(0).cast(_TOTAL_TYPE)
    total = F.aggregate(
        "basket",
        zero,
        lambda acc, entry: (acc + F.coalesce(entry_value(entry), zero)).cast(
            _TOTAL_TYPE
        ),
    )
    return F.coalesce(total, zero)


def basket_units() -> Column:
    """Sum the positive quantities; return 0 if there are none."""
    quantities = F.filter("basket.quantity", lambda quantity: quantity > 0)
    units = F.aggregate(
        quantities, F.lit(0).cast("bigint"), lambda acc, quantity: acc + quantity
    )
    return F.zeroifnull(units)


def entries_without_prices() -> Column:
    """Return the basket as (sku, quantity) entries so nested schema pruning can skip prices."""
    return F.arrays_zip(
        *[F.col(f"basket.{field}").alias(field) for field in ("sku", "quantity")]
    )


def is_sale(entry: Column) -> Column:
    """Check whether an entry has a non-null SKU and a positive quantity."""
    return entry["sku"].isNotNull() & (entry["quantity"] > 0)
