"""DuckDB forms of the column expressions, shared by the `sql` modules of the other packages."""

from pyspark.sql.types import StructField

_FRACTION = r"(\.[0-9]{1,6})?"
# For each column type: its DuckDB name and the shape of well-formed text.
_TEXT_RULES = {
    "int": ("INTEGER", "-?[0-9]+"),
    "bigint": ("BIGINT", "-?[0-9]+"),
    "decimal(20,6)": ("DECIMAL(20, 6)", "-?[0-9]{1,14}" + _FRACTION),
    "boolean": ("BOOLEAN", "true|false"),
    "timestamp_ntz": (
        "TIMESTAMP",
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
        + _FRACTION,
    ),
}


def to_cents(dollars: str) -> str:
    """Dollars as cents, half to even, in exact decimals."""
    return f"""(CASE WHEN abs({dollars} * 100 - trunc({dollars} * 100)) = 0.5
        THEN 2 * round({dollars} * 50) ELSE round({dollars} * 100) END)::BIGINT"""


def seconds_between(start: str, end: str) -> str:
    """Whole seconds from `start` to `end`, toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def truncate_to_half_hour(time: str) -> str:
    """The beginning of a time's clock half-hour."""
    return f"time_bucket(INTERVAL 30 MINUTE, {time})"


def divide_or_zero(part: str, whole: str) -> str:
    """`part / whole`, or 0 where `whole` is 0."""
    return f"coalesce(({part}) / nullif({whole}, 0), 0)"


def parsed(rule: StructField) -> str:
    """A column in the type of `rule`; null if its text is not well formed."""
    if rule.dataType.simpleString() not in _TEXT_RULES:
        return rule.name
    target, pattern = _TEXT_RULES[rule.dataType.simpleString()]
    return f"""CASE WHEN regexp_full_match({rule.name}::VARCHAR, '{pattern}')
        THEN try_cast({rule.name} AS {target}) END"""
