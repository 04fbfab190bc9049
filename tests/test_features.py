"""Test features, dataset splits and stored bidder statistics on hand-computed cases."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gavel.features.bidders import (
    Direction,
    attach_stored_stats,
    compute_distinct_window_stats,
    with_bidder_stats,
)
from gavel.features.bids import bid_delta, bid_features, numbered_bids
from gavel.features.queries import auction_splits, split_summary
from gavel.sources.tables import read_snapshots
from tests.awkward import TICK
from tests.compare import as_tuples
from tests.rows import add_files, at, auction, bid

USER_STATS_COLUMNS = ["auction_id", "price", "total_spend", "wins", "avg_delta"]


@pytest.fixture(scope="module")
def snapshots(spark, tmp_path_factory):
    late_start = at(hours=23, minutes=46)
    boundary_start = at(days=4, hours=23, minutes=30)
    data_dir = add_files(
        tmp_path_factory.mktemp("by-hand"),
        auctions=[
            auction(1),
            auction(2),
            auction(3, end_time=None),
            auction(4),
            auction(5, late_start),
            auction(6, at(hours=97)),
            auction(7, boundary_start),
        ],
        bids=[
            bid(1, 1, at(seconds=1.5), "ann"),
            bid(1, 2, at(seconds=5), "bob"),
            bid(1, 3, at(seconds=5), "ann"),
            bid(2, 1, at(), "ann"),
            bid(2, 3, at(), "bob"),
            bid(3, 1, at(), "bob"),
            bid(5, 1, late_start + timedelta(seconds=2), "ann"),
            bid(5, 2, late_start + timedelta(seconds=6), "bob"),
            bid(5, 3, late_start + timedelta(seconds=12), "cy"),
            bid(5, 4, late_start + timedelta(seconds=20), "ann"),
            bid(6, 1, at(hours=97, seconds=3), "bob"),
            bid(7, 1, boundary_start, "ann"),
            bid(7, 2, boundary_start + timedelta(seconds=7), "bob"),
            bid(99, 1, at(days=1), "cy"),
        ],
    )
    return read_snapshots(spark, data_dir)


def test_computes_bid_features_per_auction(snapshots):
    features_df = bid_features(*snapshots)
    assert as_tuples(
        features_df, "auction_id", "price", "delta", "prior_bid_dist", "final_bid"
    ) == [
        (1, 1, -1, -1, False),
        (1, 2, 3, -1, False),
        (1, 3, 0, 2, True),
        (5, 1, -2, -1, False),
        (5, 2, 4, -1, False),
        (5, 3, 6, -1, False),
        (5, 4, 8, 3, True),
        (6, 1, -3, -1, True),
        (7, 1, 0, -1, False),
        (7, 2, 7, -1, True),
    ]


def test_bid_delta_supports_custom_unit_and_opening_sign(snapshots):
    delta_ms = bid_delta(F.col("previous_time"), opening_sign=1, unit="millisecond")
    first_auction_df = bid_features(*snapshots).filter("auction_id = 1")
    assert as_tuples(first_auction_df.select("price", delta_ms)) == [
        (1, 1500),
        (2, 3500),
        (3, 0),
    ]


def test_trailing_stats_do_not_leak_future_data(snapshots):
    trailing_df = with_bidder_stats(bid_features(*snapshots), Direction.TRAILING)
    assert as_tuples(trailing_df.filter("username = 'bob'"), *USER_STATS_COLUMNS) == [
        (1, 2, 0, 0, None),
        (5, 2, 1, 0, 3.0),
        (6, 1, 1, 0, 4.0),
        (7, 2, 2, 1, 0.5),
    ]


def test_forward_stats_include_future_wins_and_match_stored_stats(snapshots):
    numbered_df = numbered_bids(*snapshots)
    forward_rows = as_tuples(
        with_bidder_stats(bid_features(*snapshots), Direction.FORWARD),
        *USER_STATS_COLUMNS
    )
    assert (1, 2, None, None, None) in forward_rows
    assert (5, 2, 2, 1, 0.5) in forward_rows
    assert forward_rows == as_tuples(
        attach_stored_stats(numbered_df, compute_distinct_window_stats(numbered_df)),
        *USER_STATS_COLUMNS
    )


def write_single_bid_auctions(data_dir, start_times) -> str:
    return add_files(
        data_dir,
        auctions=[auction(-n, start) for n, start in enumerate(start_times)],
        bids=[bid(-n, 1, start) for n, start in enumerate(start_times)],
    )


@pytest.mark.parametrize("sizes", [(0, 0, 0), (1, 0, 0), (4, 1, 0), (7, 2, 1)])
def test_split_end_rank_is_inclusive(spark, tmp_path, sizes):
    data_dir = write_single_bid_auctions(tmp_path, [at(), *[at(days=5)] * sum(sizes)])
    split_counts = dict(as_tuples(split_summary(spark, data_dir), "split", "auctions"))
    assert [split_counts[split] for split in ("train", "val", "test", "total")] == [
        *sizes,
        sum(sizes),
    ]


def test_warmup_end_time_is_inclusive(spark, tmp_path):
    data_dir = write_single_bid_auctions(
        tmp_path, [at(), at(hours=97), at(hours=97) + TICK]
    )
    assert as_tuples(
        auction_splits(spark, data_dir), "auction_id", "auction_rank", "split"
    ) == [
        (-2, 0, "train"),
        (-1, None, "warmup"),
        (0, None, "warmup"),
    ]
