"""Test column expressions on hand-computed cases."""

import statistics
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gavel.functions import clock
from gavel.functions.moments import mean, moment_sums, sample_stddev
from gavel.functions.money import to_cents
from gavel.functions.parsing import parse_strictly
from gavel.sources.schemas import SOURCE_AUCTIONS
from gavel.sources.tables import create_small_df
from tests.awkward import MALFORMED_TEXTS, DST_GAP_TIME, TICK
from tests.rows import START


def evaluate(spark, expression, data_type: str, values) -> list:
    df = create_small_df(spark, [[value] for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_to_cents_rounds_half_to_even(spark):
    dollars = map(
        Decimal, ["0.125", "0.135", "0.125001", "19.99", "-0.015", "99999999999999.995"]
    )
    cents = evaluate(spark, to_cents("x"), "decimal(20,6)", dollars)
    assert cents == [12, 14, 13, 1999, -2, 10**16]


def test_elapsed_seconds_truncate_toward_zero(spark):
    timestamps = [
        START + timedelta(seconds=seconds)
        for seconds in (1.999999, -1.999999, 0.5, -0.5)
    ]
    elapsed = clock.elapsed(clock.time_literal(START), F.col("x"), "second")
    assert evaluate(spark, elapsed, "timestamp_ntz", timestamps) == [1, -1, 0, 0]


def test_half_hour_slots_use_wall_clock_time(spark):
    timestamps = [DST_GAP_TIME, DST_GAP_TIME - TICK, datetime(1969, 12, 31, 23, 59)]
    slot_starts = evaluate(
        spark, clock.slot_start(clock.time_to_slot("x")), "timestamp_ntz", timestamps
    )
    assert slot_starts == [
        DST_GAP_TIME,
        datetime(2023, 3, 12, 2),
        datetime(1969, 12, 31, 23, 30),
    ]


@pytest.mark.parametrize(
    ("text", "hour"), [("07:00 AM", 7), ("07:00 PM", 19), ("12:00 AM", 0)]
)
def test_parse_clock_time_uses_12_hour_format(text, hour):
    assert clock.parse_clock_time(f"2023-01-01 {text}") == datetime(2023, 1, 1, hour)


def test_cyclical_encoding_repeats_each_period(spark):
    encoded = F.array(*clock.encode_cyclical(F.col("x"), 23))
    assert evaluate(spark, encoded, "int", [0, 23, 46]) == [[0.0, 1.0]] * 3


@pytest.mark.parametrize(
    "values",
    [[10**17, 10**17 + 1, 10**17 + 5], [-7, -7, -7], [-5, 3, None, -9], [4], [None]],
)
def test_mean_and_stddev_preserve_precision(spark, values):
    sums_df = create_small_df(spark, [[value] for value in values], "x bigint").agg(
        *moment_sums("x")
    )
    actual_mean, actual_stddev = sums_df.select(mean("x"), sample_stddev("x")).first()
    non_null = [value for value in values if value is not None]
    assert actual_mean == (
        pytest.approx(statistics.mean(non_null), rel=1e-15) if non_null else None
    )
    expected_stddev = (
        pytest.approx(statistics.stdev(non_null), rel=1e-14) if non_null[1:] else None
    )
    assert actual_stddev == expected_stddev


@pytest.mark.parametrize("column", MALFORMED_TEXTS)
def test_malformed_text_parses_to_null(spark, column):
    parsed = parse_strictly("x", SOURCE_AUCTIONS[column].dataType)
    assert set(evaluate(spark, parsed, "string", MALFORMED_TEXTS[column])) == {None}
