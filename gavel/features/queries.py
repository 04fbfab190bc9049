"""Feature and split queries over the snapshots in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gavel.features.auctions import (
    CLOCK_PERIODS,
    CYCLICAL_START_COLUMNS,
    TERM_COLUMNS,
    with_context,
)
from gavel.features.audits import compute_feature_drift, audit_win_count_leakage
from gavel.features.bidders import (
    BIDDER_STAT_COLUMNS,
    Direction,
    compute_window_stats,
    with_bidder_stats,
)
from gavel.features.bids import bid_features, complete_bids, time_index
from gavel.features.dataset import as_tensors, build_split_features, split_dataset
from gavel.features.splits import (
    SPLITS,
    estimate_cut_times,
    filter_splits,
    rank_auctions,
    summarize_splits,
)
from gavel.sources.schemas import BID_KEY
from gavel.sources.scratch import create_scratch_dir
from gavel.sources.tables import read_snapshots, read_table


def auction_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return auction-level inputs, encoding the start time with 24-hour and 60-minute periods."""
    context = with_context(read_table(spark, data_dir, "auctions"), CLOCK_PERIODS)
    return context.select(
        "auction_id",
        *TERM_COLUMNS,
        "start_hour",
        "start_minute",
        *CYCLICAL_START_COLUMNS
    )


def bid_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bid of a complete auction with its global chronological index."""
    return time_index(*read_snapshots(spark, data_dir)).select(
        *BID_KEY, "bid_time", "idx"
    )


def user_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bidder's statistics over four-day windows that slide every half-hour."""
    return compute_window_stats(complete_bids(*read_snapshots(spark, data_dir)))


def user_stats_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bid with its bidder's trailing four-day statistics."""
    return _load_bidder_stats(spark, data_dir, Direction.TRAILING)


def user_stats_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bid with its bidder's forward four-day statistics, which leak the label."""
    return _load_bidder_stats(spark, data_dir, Direction.FORWARD)


def auction_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete auction to warm-up, training, validation or test by its start time."""
    ranked = rank_auctions(*read_snapshots(spark, data_dir))
    return ranked.select("auction_id", "start_time", "auction_rank", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, class balance and time range of each split and of all three combined."""
    return summarize_splits(rank_auctions(*read_snapshots(spark, data_dir)))


def approx_split_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the two split cutoff times, so later data can be split at the same boundaries."""
    return estimate_cut_times(*read_snapshots(spark, data_dir))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence, context and label of each dataset bid, as input to a sequence model."""
    features = build_split_features(
        *read_snapshots(spark, data_dir), Direction.TRAILING
    )
    return as_tensors(split_dataset(features))


def label_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage in the forward win count, compared with the trailing win count."""
    return audit_win_count_leakage(*read_snapshots(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the main features between the training split and the later splits."""
    auctions, bids = read_snapshots(spark, data_dir)
    ranked = filter_splits(rank_auctions(auctions, bids), *SPLITS)
    return compute_feature_drift(bid_features(ranked, bids))


def _load_bidder_stats(
    spark: SparkSession, data_dir: str, direction: Direction
) -> DataFrame:
    bids = with_bidder_stats(complete_bids(*read_snapshots(spark, data_dir)), direction)
    return bids.select(*BID_KEY, "username", *BIDDER_STAT_COLUMNS)
