"""Mean and standard deviation of an integer column, computed from additive aggregates.

A column `x` is summarized by `x_count`, `x_sum` and `x_squares`. The sums are exact decimals, so a
window's moments can be computed as the difference of two running totals without precision loss.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel.functions.arithmetic import integer_divide, sum_where


def moment_names(column: str) -> list[str]:
    """Return the names of the count, sum and sum-of-squares columns for `column`."""
    return [f"{column}_count", f"{column}_sum", f"{column}_squares"]


def moment_sums(column: str) -> list[Column]:
    """Return the count, sum and sum-of-squares aggregates for `column`, ignoring nulls."""
    decimal_col = F.col(column).cast("decimal(19,0)")
    aggregates = [
        F.count(column),
        sum_where(decimal_col),
        sum_where(decimal_col * decimal_col),
    ]
    return [
        expr.alias(name)
        for expr, name in zip(aggregates, moment_names(column), strict=True)
    ]


def mean(column: str) -> Column:
    """Compute the mean from the moment columns, or null if the count is 0."""
    count, total, _ = map(F.col, moment_names(column))
    return F.try_divide(total.cast("double"), count)


def sample_stddev(column: str) -> Column:
    """Compute the sample standard deviation from the moment columns, or null if count < 2.

    The sum of squares is first centered on the integer part of the mean in exact arithmetic. This
    avoids the naive formula's catastrophic cancellation and the overflow from squaring a large sum.
    """
    count, total, sum_squares = map(F.col, moment_names(column))
    remainder = total % count
    shifted_sum_squares = sum_squares - integer_divide(total, count) * (
        total + remainder
    )
    remainder_double = remainder.cast("double")
    sum_squared_deviations = (
        shifted_sum_squares.cast("double") - remainder_double * remainder_double / count
    )
    return F.when(count > 1, F.sqrt(sum_squared_deviations / (count - 1)))
