"""Tests for the query plans and task sizes required on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from gavel.analytics.queries import bidder_strength, winning_bids
from gavel.analytics.sql import BIDDER_STRENGTH
from gavel.features.bidders import Direction, with_bidder_stats
from gavel.features.bids import bid_features, complete_bids, numbered_bids, time_index
from gavel.features.dataset import (
    FEATURE_TABLE_COLUMNS,
    build_features,
    with_lag_features,
)
from gavel.features.queries import bid_time_index, user_stats_trailing
from gavel.operators.joins import (
    SALT,
    KeySalter,
    lookup_join,
    prefilter_by_keys,
    split_by_keys,
)
from gavel.operators.sketches import find_frequent_values
from gavel.quality.queries import auction_completeness
from gavel.sources.tables import read_snapshots
from tests.compare import (
    as_tuples,
    assert_matches_sql,
    physical_plan,
    spark_settings,
    written_plans,
)
from tests.rows import add_files, at, auction, bid

NUM_BIDS = 120_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Simulate large tables: disable auto-broadcast and coalescing, and lower skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with spark_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    """Return skewed snapshots in which all bids share one auction, bidder and timestamp."""
    bids = [bid(1, price, at()) for price in range(1, NUM_BIDS + 1)]
    data_dir = add_files(
        tmp_path_factory.mktemp("lopsided"), auctions=[auction(1)], bids=bids
    )
    return read_snapshots(spark, data_dir)


def max_task_fraction(df) -> float:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == NUM_BIDS
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "build",
    [
        pytest.param(bid_features, id="auction windows"),
        pytest.param(numbered_bids, id="numbered features"),
        pytest.param(time_index, id="time index"),
        pytest.param(
            lambda *tables: with_bidder_stats(
                complete_bids(*tables), Direction.TRAILING
            ),
            id="bidder statistics",
        ),
        pytest.param(
            lambda *tables: with_lag_features(
                build_features(*tables, Direction.TRAILING)
            ),
            id="lags",
        ),
    ],
)
def test_hot_key_is_distributed_across_tasks(lopsided, build):
    assert max_task_fraction(build(*lopsided)) < 1 / 3


def test_bids_and_bidder_stats_reuse_auction_shuffle(spark, tiny_dir):
    features_df = build_features(*read_snapshots(spark, tiny_dir), Direction.FORWARD)
    for df in (
        features_df.select(*FEATURE_TABLE_COLUMNS),
        user_stats_trailing(spark, tiny_dir),
    ):
        df.collect()
        reused_outputs = re.findall(
            r"ReusedExchange \[Reuses.*\nOutput (.*)", physical_plan(df)
        )
        assert any(
            "bid_time" in columns and "username" in columns
            for columns in reused_outputs
        )


def test_sketch_count_does_not_grow_with_input_partitions(spark):
    df = spark.range(3_000, numPartitions=300).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    frequent_df = find_frequent_values(df, "key", 0.1)
    assert [row.key for row in frequent_df.collect()] == [-1]
    assert re.search(r"\) Coalesce\n.*\nArguments: 8\n", physical_plan(frequent_df))


@pytest.mark.parametrize(
    ("query", "bid_scans", "exchanges", "windows"),
    [(winning_bids, 1, 5, 0), (bid_time_index, 2, 1, 1)],
)
def test_scan_exchange_and_window_counts(
    spark, tmp_path, query, bid_scans, exchanges, windows
):
    """Count scans in all written and returned plans, and exchanges and windows in the last plan."""
    data_dir = add_files(tmp_path, auctions=[auction(1)], bids=[bid(1, 1, at())])
    with written_plans() as plans:
        result_plan = physical_plan(query(spark, data_dir))
    plans += [result_plan] if "Exchange" in result_plan else []
    counts = [
        len(re.findall(rf"\(\d+\) {node}\b", plans[-1]))
        for node in ("Exchange", "Window")
    ]
    assert ["".join(plans).count("/bids.parquet"), *counts] == [
        bid_scans,
        exchanges,
        windows,
    ]


def test_key_is_salted_by_row_count_regardless_of_relative_frequency(
    spark, monkeypatch
):
    monkeypatch.setattr("gavel.operators.joins._ROWS_PER_SALT", 100)
    monkeypatch.setattr("gavel.operators.joins._MAX_BROADCAST_BYTES", 0)
    df = spark.range(100_000).selectExpr("greatest(id, 699) AS key", "id")
    salt_counts = (
        KeySalter(df, ["key"])
        .spread(df)
        .groupBy("key", SALT)
        .count()
        .where("count > 1")
    )
    assert [(key, size < 150) for key, _, size in as_tuples(salt_counts)] == [
        (699, True)
    ] * 7
    joined_df = lookup_join(
        df, spark.range(699, 701).selectExpr("int(id) AS key"), ["key"]
    )
    assert joined_df.count() == 701 and "SortMergeJoin" in physical_plan(joined_df)


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr("gavel.operators.joins._FILTER_WORDS", 64)
    keys_df = spark.range(0, 10_000, 100).selectExpr("int(id) AS id")
    candidate_ids = {
        row.id
        for row in prefilter_by_keys(spark.range(10_000), keys_df, ["id"]).collect()
    }
    assert candidate_ids >= set(range(0, 10_000, 100)) and len(candidate_ids) < 500


def test_split_by_keys_preserves_rows_and_keeps_keys_disjoint(spark):
    df = spark.range(3000).selectExpr("id", "nullif(id % 100, 0) AS key")
    splits = [
        split.collect() for split in split_by_keys(df, df.where("id < 3"), ["key"])
    ]
    matched, unmatched = ({row.key for row in split} for split in splits)
    assert sorted(row.id for split in splits for row in split) == list(range(3000))
    assert {None, 1, 2} <= matched and not matched & unmatched and len(unmatched) > 90


def test_salting_does_not_change_bidder_strength(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr("gavel.operators.joins._ROWS_PER_SALT", 5)
    with written_plans() as plans:
        assert_matches_sql(bidder_strength(spark, tiny_dir), BIDDER_STRENGTH, tiny_dir)
    assert "_salts" in plans[1]
