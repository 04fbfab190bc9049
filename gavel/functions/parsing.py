"""Strict parsing of feed strings into the database's column types.

Spark's casts trim whitespace, drop excess precision and accept `TRUE` or a date without a time.
The database is stricter, so strings are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Regexes for each type's valid format. The cast then validates ranges and calendar dates.
_FRACTION = r"(\.[0-9]{1,6})?"
_PATTERNS = {
    IntegerType: r"-?[0-9]+",
    LongType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]{1,14}" + _FRACTION,
    BooleanType: r"true|false",
    TimestampNTZType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    + _FRACTION,
}


def parse_strictly(column: str, data_type: DataType) -> Column:
    """Parse a string column as `data_type`, returning null for null or malformed values."""
    text = F.col(column)
    if isinstance(data_type, StringType):
        return text
    return F.when(
        text.rlike(rf"\A(?:{_PATTERNS[type(data_type)]})\z"), text.try_cast(data_type)
    )
