"""Sale line arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: Column | str = "prod_price", qty: Column | str = "prod_qty") -> Column:
    """Unit price times quantity, exact in decimal arithmetic.

    ``DECIMAL(18,2) * INT`` gives ``DECIMAL(29,2)``; NULL when either factor is NULL.
    """
    price = F.col(price) if isinstance(price, str) else price
    qty = F.col(qty) if isinstance(qty, str) else qty
    return price * qty
