"""Safe division and conditional sum helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of numbers or intervals, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_where(column: Column | str, where: Column | None = None) -> Column:
    """Sum `column` over the rows matching `where`, returning 0 instead of null if none match."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )
