"""Money arithmetic.

Amounts stay decimal until they are presented, so sums do not depend on row order and
ties and thresholds are compared exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def net_amount(
    quantity: Column | None = None,
    price: Column | None = None,
    discount: Column | None = None,
) -> Column:
    """Return the unrounded line amount after discount, or null if any input is null.

    Each omitted argument defaults to the column of the same name.
    """
    quantity = F.col("quantity") if quantity is None else quantity
    price = F.col("price") if price is None else price
    discount = F.col("discount") if discount is None else discount
    return quantity * price * (1 - discount)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
