"""Arithmetic on timestamps without a time zone (`TIMESTAMP_NTZ`).

These helpers use timestamp subtraction and interval division. Truncation functions and
`timestampdiff` use the session time zone and give wrong results around daylight-saving transitions.
"""

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel.functions.arithmetic import integer_divide

# Bidder statistics use a four-day window, measured in 30-minute slots.
WINDOW_SLOTS = 192

# An origin in year 1 keeps slot indices non-negative, so integer division acts as floor division.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def time_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal that is unaffected by time zone settings."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_clock_time(text: str) -> datetime:
    """Parse a timestamp such as `2023-01-01 07:00 AM`."""
    return datetime.strptime(text, "%Y-%m-%d %I:%M %p")


def elapsed(start: Column, end: Column, unit: str) -> Column:
    """Return the time from `start` to `end` in `unit` (e.g. `second`), truncated toward zero."""
    return integer_divide(end - start, F.expr(f"INTERVAL 1 {unit}"))


def slot_length() -> Column:
    """Return the duration of one slot as an interval."""
    return F.expr("INTERVAL 30 MINUTES")


def time_to_slot(timestamp_col: str) -> Column:
    """Return the index of the 30-minute slot containing the timestamp."""
    return integer_divide(F.col(timestamp_col) - F.expr(_ORIGIN), slot_length())


def slot_start(slot: Column) -> Column:
    """Return the start timestamp for a slot index."""
    return F.expr(_ORIGIN) + slot_length() * slot


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return slot_start(integer_divide(time_to_slot(timestamp_col), 2) * 2)


def week_start(timestamp_col: str) -> Column:
    """Return the Monday of the calendar week containing the timestamp."""
    return F.trunc(F.col(timestamp_col).cast("date"), "week")


def encode_cyclical(value: Column, period: int) -> tuple[Column, Column]:
    """Return the sine and cosine encoding of a cyclical value with the given `period`.

    Rounding to 12 decimals makes equivalent angles compare equal and sin(pi) exactly 0.
    """
    angle = value * (2 * math.pi) / period
    return F.round(F.sin(angle), 12), F.round(F.cos(angle), 12)
