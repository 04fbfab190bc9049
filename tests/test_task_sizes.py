"""Tests that per-task data stays bounded as tables grow and that wide plans compile."""

import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from gavel.features.bidders import Direction
from gavel.features.bids import bid_features, complete_bids
from gavel.features.dataset import build_features, with_lag_features
from gavel.plans import queries as plans
from gavel.sources.commits import VersionedTable
from gavel.sources.tables import read_snapshots
from gavel.streaming.features import fit_live_model
from tests.compare import physical_plan
from tests.rows import add_files, at, auction, bid

NUM_BIDS = 60_000
TASK_ROWS = 1000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("gavel.operators.tasks.ROWS_PER_TASK", TASK_ROWS)
    monkeypatch.setattr("gavel.operators.joins._ROWS_PER_SALT", TASK_ROWS // 10)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write many short auctions in which one bidder places half of all bids at one timestamp."""
    ids = range(NUM_BIDS // 10)
    bids = (
        bid(n, p, at(), "ann" if p % 2 else f"user{n}")
        for n in ids
        for p in range(1, 11)
    )
    return add_files(
        tmp_path_factory.mktemp("crowded"), auctions=map(auction, ids), bids=bids
    )


@pytest.fixture
def fitted_tasks(monkeypatch) -> list[int]:
    """Record the row count of the largest partition in each `LogisticRegression.fit` call."""
    max_task_sizes = []
    original_fit = LogisticRegression.fit

    def fit_spy(classifier, train_df, *args):
        max_task_sizes.append(max_task_rows(train_df.select("label")))
        return original_fit(classifier, train_df, *args)

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    return max_task_sizes


def max_task_rows(df) -> int:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts().max()


def uses_whole_stage_codegen(df) -> bool:
    """Return whether the final projection uses whole-stage code generation."""
    return re.search(r"(\* )?Project", physical_plan(df))[1] is not None


def test_live_model_fit_has_bounded_task_size(
    spark, crowded_dir, small_tasks, fitted_tasks, tmp_path
):
    fit_live_model(spark, crowded_dir, str(tmp_path))
    assert max(fitted_tasks) < 2 * TASK_ROWS


@pytest.mark.parametrize("build", [bid_features, complete_bids])
def test_auction_windows_have_bounded_task_size(spark, crowded_dir, small_tasks, build):
    assert max_task_rows(build(*read_snapshots(spark, crowded_dir))) < 2 * TASK_ROWS


def test_bidder_stats_join_has_bounded_task_size(spark, crowded_dir, small_tasks):
    features_df = build_features(*read_snapshots(spark, crowded_dir), Direction.FORWARD)
    assert max_task_rows(features_df) < 2 * TASK_ROWS


def test_lag_features_have_bounded_task_size(spark, crowded_dir, small_tasks):
    features_df = build_features(
        *read_snapshots(spark, crowded_dir), Direction.TRAILING
    )
    assert max_task_rows(with_lag_features(features_df)) < 2 * TASK_ROWS


def test_version_merge_has_bounded_task_size(spark, small_tasks, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint, version int", ["id"])
    for version in range(2):
        table.write_batch(
            spark.range(NUM_BIDS // 2).withColumn("version", F.lit(version))
        )
    assert max_task_rows(table.read()) < TASK_ROWS
    assert table.read().groupBy("version").count().collect() == [(1, NUM_BIDS // 2)]
