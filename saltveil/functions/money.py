"""Monetary expressions. Amounts are exact decimals, never floats, and a sum over no rows is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def line_value() -> Column:
    """Return an order line's value at the product's current price. The shop keeps no price history."""
    return F.col("quantity") * F.col("unit_price")


def total(amount_column: str, condition: Column | None = None) -> Column:
    """Sum a monetary column, optionally over only the rows that match ``condition``."""
    amount = (
        F.col(amount_column)
        if condition is None
        else F.when(condition, F.col(amount_column))
    )
    return F.sum(amount).cast(MONEY_TYPE)
