"""Auction-level features."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.clock import encode_cyclical

TERM_COLUMNS = [
    "bin_price",
    "no_jumper_limit",
    "exchangeable",
    "one_per_user",
    "no_re_entry",
    "is_bindolence",
    "percent_off",
]
CYCLICAL_START_COLUMNS = [
    "start_hour_sin",
    "start_hour_cos",
    "start_minute_sin",
    "start_minute_cos",
]


class Periods(NamedTuple):
    """Periods for the cyclical encoding of the start hour and minute."""

    hour: int
    minute: int


# Both periods default to 23, so hours 0 and 23 share an encoding. `CLOCK_PERIODS` encodes every
# hour and minute uniquely. A model must be scored with the periods it was trained with.
DEFAULT_PERIODS = Periods(23, 23)
CLOCK_PERIODS = Periods(24, 60)


def fill_defaults(auctions: DataFrame) -> DataFrame:
    """Fill null `is_bindolence` with false and null `percent_off` with 0 (no discount)."""
    return auctions.fillna({"is_bindolence": False, "percent_off": 0})


def with_context(auctions: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Fill defaults and add `start_hour`, `start_minute` and the `CYCLICAL_START_COLUMNS`."""
    hour = F.hour("start_time")
    minute = F.minute("start_time")
    encodings = [
        *encode_cyclical(hour, periods.hour),
        *encode_cyclical(minute, periods.minute),
    ]
    names = ["start_hour", "start_minute", *CYCLICAL_START_COLUMNS]
    time_columns = dict(zip(names, [hour, minute, *encodings], strict=True))
    return fill_defaults(auctions).withColumns(time_columns)
