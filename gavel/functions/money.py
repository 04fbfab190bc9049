"""Monetary expressions that use exact arithmetic until amounts are converted for reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(dollars_col: str) -> Column:
    """Convert decimal dollars to integer cents, rounding half to even."""
    return F.bround(F.col(dollars_col) * 100).cast("long")


def discounted_hundredths(
    price_col: str = "price", percent_off_col: str = "percent_off"
) -> Column:
    """Return the discounted price in integer hundredths of a cent, so that sums are exact."""
    percent_paid = 100 - F.coalesce(F.col(percent_off_col).cast("long"), F.lit(0))
    return F.col(price_col).cast("decimal(19,0)") * percent_paid


def hundredths_to_cents(hundredths: Column) -> Column:
    """Convert hundredths of a cent to fractional cents."""
    return hundredths.cast("double") / 100
