"""Tests for the generic operators: correctness against plain Python and balance under data skew."""

from math import inf

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gavel.operators import joins
from gavel.operators.blocks import BLOCK_SIZE, with_lags, with_previous
from gavel.operators.joins import (
    hot_key_condition,
    join_broadcast_if_small,
    key_range_predicate,
    salted_join,
)
from gavel.operators.ordered import (
    RANGE_BUCKET,
    RangeBuckets,
    with_running_totals,
    with_running_totals_by_key,
    asof_join,
)
from gavel.operators.windows import (
    explode_window_runs,
    merge_windows,
    sliding_sum,
    aggregate_window_runs,
)
from gavel.sources.tables import create_small_df
from tests.compare import as_tuples, physical_plan, spark_settings

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)

WIDTH = 4


def series_strategy(slots: st.SearchStrategy) -> st.SearchStrategy:
    """Return a strategy for dicts that map (key, slot) to an integer value."""
    key_slots = st.tuples(st.sampled_from(["a", "A", 'b"']), slots)
    return st.dictionaries(key_slots, st.integers(-9, 9), min_size=20, max_size=60)


def create_series_df(spark, values: dict):
    rows = [(*key_slot, value) for key_slot, value in values.items()]
    return create_small_df(spark, rows, "key string, slot bigint, x bigint")


def select(values: dict, key: str, low: float = -inf, high: float = inf) -> list[int]:
    return [
        x for (k, slot), x in sorted(values.items()) if k == key and low <= slot <= high
    ]


@few_examples
@given(series_strategy(st.integers(-(2**62), 2**62)))
def test_running_totals_by_key(spark, values):
    df = create_series_df(spark, values).withColumn("y", F.col("x"))
    # Replicate the sample rows so that this small input spans many range buckets.
    sample_df = df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(100))))
    actual = with_running_totals_by_key(
        df, ["key"], ["slot"], sums=["x"], maxima=["y"], sample=sample_df
    )
    expected = [
        (
            key,
            slot,
            sum(preceding),
            sum(select(values, key)),
            max(preceding, default=None),
        )
        for key, slot in values
        for preceding in [select(values, key, high=slot - 1)]
    ]
    assert as_tuples(
        actual, "key", "slot", "x_before", "x_total", "y_before"
    ) == sorted(expected)


def test_range_buckets_stay_balanced_with_skewed_sort_key(spark):
    df = spark.range(60_000).withColumn("time", F.expr("if(id % 3 = 0, 7, id * id)"))
    bucket_sizes = (
        RangeBuckets(df, ["time", "id"]).assign(df).groupBy(RANGE_BUCKET).count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] < 6_000


def test_row_numbers_are_independent_of_partitioning_and_sample(spark):
    df = spark.range(2_000).repartition(7).withColumn("one", F.lit(1))
    for sample_df in (df.limit(0), spark.range(400, 9_000)):
        numbered_df = with_running_totals(df, RangeBuckets(sample_df, ["id"]), ["one"])
        assert as_tuples(numbered_df) == [(n, 1, n, 2_000) for n in range(2_000)]


def test_asof_join_takes_all_columns_from_matched_row(spark):
    left_rows = [("a", 1), ("a", 2), ("a", 2), ("a", 9), ("b", 9)]
    left_df = create_small_df(spark, left_rows, "key string, t int")
    right_df = create_small_df(
        spark,
        [
            ("a", 2, "z", 1),
            ("a", 2, "tie winner", 2),
            ("a", 5, None, 1),
            ("c", 1, "other", 1),
        ],
        "key string, t int, note string, size int",
    )
    assert as_tuples(
        asof_join(left_df, right_df, ["key"], "t", "since", ties=["size"])
    ) == [
        ("a", 1, None, None, None),
        ("a", 2, 2, "tie winner", 2),
        ("a", 2, 2, "tie winner", 2),
        ("a", 9, 5, None, 1),
        ("b", 9, None, None, None),
    ]


@few_examples
@given(
    series_strategy(
        st.builds(
            lambda b, n: b * BLOCK_SIZE + n, st.integers(-4, 4), st.integers(-2, 2)
        )
    )
)
def test_previous_row_is_found_across_blocks(spark, values):
    actual = with_previous(create_series_df(spark, values), ["key"], "slot", ["x"])
    expected = [
        (key, slot, ([None] + select(values, key, high=slot - 1))[-1])
        for key, slot in values
    ]
    assert as_tuples(actual, "key", "slot", "previous_x") == sorted(expected)


def test_lags_cross_block_boundaries(spark):
    slots = range(BLOCK_SIZE - 5, BLOCK_SIZE + 5)
    lagged_df = with_lags(
        create_series_df(spark, {("a", n): n for n in slots}), ["key"], "slot", ["x"], 3
    )
    expected = [
        tuple(n - k if n - k in slots else None for k in range(4)) for n in slots
    ]
    assert as_tuples(lagged_df, "x", "x_1", "x_2", "x_3") == expected


@few_examples
@given(series_strategy(st.integers(-25, 25)))
def test_sliding_and_hopping_windows(spark, values):
    df = create_series_df(spark, values)
    sliding_df = df.select("key", "slot", sliding_sum("x", ["key"], -WIDTH, -1))
    assert as_tuples(sliding_df) == sorted(
        (key, slot, sum(select(values, key, slot - WIDTH, slot - 1)))
        for key, slot in values
    )

    windows = {
        (key, start): select(values, key, start, start + WIDTH - 1)
        for key, slot in values
        for start in range(slot - WIDTH + 1, slot + 1)
    }
    runs_df = aggregate_window_runs(
        df.withColumn("y", F.col("x")), ["key"], WIDTH, ["x"], ["y"]
    )
    assert as_tuples(explode_window_runs(runs_df), "key", "slot", "x", "y") == sorted(
        (*key_slot, sum(window_values), window_values[0])
        for key_slot, window_values in windows.items()
    )
    merged_df = merge_windows(df.filter("key = 'a'"), WIDTH, {"x": F.sum})
    assert as_tuples(merged_df) == sorted(
        (start, sum(window_values))
        for (key, start), window_values in windows.items()
        if key == "a"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(900).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, nullif(id % 200, 7))")
    )
    lookup_df = spark.range(0, 200, 2).selectExpr("id AS key", "-id AS x")
    actual = salted_join(df, lookup_df, ["key"], hot_key_condition(df, "key"), how)
    expected = df.join(lookup_df, "key", how)
    assert as_tuples(actual, "id", *expected.columns) == as_tuples(
        expected, "id", *expected.columns
    )


@pytest.mark.parametrize(("partitions", "columns"), [(1, ["key", "id"]), (32, ["key"])])
def test_salted_join_distributes_hot_keys_and_duplicate_rows(
    spark, partitions, columns
):
    ids_df = spark.range(9_000, numPartitions=partitions)
    df = ids_df.withColumn("key", F.expr("if(id % 3 = 0, 0, id)")).select(*columns)
    unoptimized_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxSinglePartitionBytes": "1",
    }
    with spark_settings(spark, unoptimized_conf):
        joined_df = salted_join(
            df, df.groupBy("key").count(), ["key"], hot_key_condition(df, "key")
        )
        key_partitions = as_tuples(joined_df.select("key", F.spark_partition_id()))
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) >= 5


def test_lookup_over_row_limit_is_not_broadcast(spark, monkeypatch):
    df = spark.range(20)
    lookup_df = spark.range(10).withColumn("x", -F.col("id"))
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        under_limit_df = join_broadcast_if_small(df, lookup_df, "id")
        monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", 9)
        over_limit_df = join_broadcast_if_small(df, lookup_df, "id")
        assert "Broadcast" in physical_plan(under_limit_df)
        assert "Broadcast" not in physical_plan(over_limit_df)
    assert (
        as_tuples(under_limit_df)
        == as_tuples(over_limit_df)
        == [(n, -n) for n in range(10)]
    )


@pytest.mark.parametrize(
    "keys",
    [[], [5, 9, 2**40], [-(2**63), 2**63 - 1], [n * 3**35 for n in range(-150, 150)]],
)
def test_key_range_predicate_matches_every_key(spark, keys):
    df = create_small_df(spark, [[key] for key in keys], "id bigint")
    assert df.filter(key_range_predicate(df, "id")).count() == len(keys)


def test_key_range_predicate_excludes_distant_keys(spark):
    predicate = key_range_predicate(
        create_small_df(spark, [[5], [9], [90_000]], "id bigint"), "id"
    )
    assert spark.range(100_000).filter(predicate).count() == 6
