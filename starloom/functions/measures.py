"""Expressions for amounts, quantities and prices, using 64-bit arithmetic to avoid overflow.

``repair_amount`` and ``repair_price`` each read the other's raw column, so apply them in a single projection.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def implied_amount(quantity: str, price: str) -> Column:
    """Multiply the quantity by the absolute price."""
    return F.expr(f"`{quantity}` * abs(bigint(`{price}`))")


def repair_amount(amount: str, quantity: str, price: str) -> Column:
    """Derive the amount from quantity and price, falling back to the source amount if it is positive."""
    return F.coalesce(implied_amount(quantity, price), _positive_or_null(amount))


def repair_price(amount: str, quantity: str, price: str) -> Column:
    """Return the source price if positive, otherwise amount divided by quantity, truncated toward zero."""
    unit_price = F.expr(f"bigint(`{amount}`) div nullif(`{quantity}`, 0)")
    return F.coalesce(_positive_or_null(price), unit_price)


def has_invalid_measures(amount: str, quantity: str, price: str) -> Column:
    """Check whether any measure is null or non-positive, or the amount differs from quantity times price."""
    is_valid = f"`{quantity}` > 0 AND `{price}` > 0 AND `{amount}` = bigint(`{quantity}`) * `{price}`"
    return F.expr(f"({is_valid}) IS NOT TRUE")


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def _positive_or_null(column: str) -> Column:
    return F.expr(f"CASE WHEN `{column}` > 0 THEN bigint(`{column}`) END")
