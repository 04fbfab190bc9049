"""Reports on the auctions, bidders and products in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gavel.analytics.auctions import (
    count_competing_auctions,
    estimate_survival_by_price,
    get_winning_bids,
)
from gavel.analytics.bidders import (
    build_bidder_profiles,
    count_outbid_pairs,
    sessionize_bids,
)
from gavel.analytics.catalog import summarize_prior_sales, summarize_categories_by_week
from gavel.analytics.segments import segment_bidders
from gavel.analytics.sketches import (
    estimate_activity_by_window,
    estimate_gap_quantiles,
    find_heavy_bidders,
)
from gavel.analytics.strength import rate_bidders
from gavel.features.bids import complete_bids, aggregate_complete_bids
from gavel.sources.tables import read_snapshots, read_sources, read_table


def winning_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete auction's winner, final price and time since the previous bid."""
    return get_winning_bids(*read_snapshots(spark, data_dir))


def competing_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other auctions open at the time of each bid, to measure competition for bidders."""
    return count_competing_auctions(*read_snapshots(spark, data_dir))


def closing_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the closing hazard rate at each price, as a baseline for the prediction models."""
    return estimate_survival_by_price(*read_snapshots(spark, data_dir))


def bidder_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime statistics per bidder: bids, auctions, wins, value won and amount paid."""
    return build_bidder_profiles(_load_complete_bids(spark, data_dir))


def bidder_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bidder's sessions across auctions, with bid and win counts per session."""
    return sessionize_bids(*read_snapshots(spark, data_dir))


def outbid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each bidder outbid each rival, and how many of those bids won."""
    return count_outbid_pairs(*read_snapshots(spark, data_dir))


def bidder_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate bidders by wins adjusted for opponent strength, which a raw win count ignores."""
    return rate_bidders(
        aggregate_complete_bids(*read_snapshots(spark, data_dir), "username")
    )


def bidder_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bidders into five segments by activity, wins and average bid price."""
    return segment_bidders(
        aggregate_complete_bids(*read_snapshots(spark, data_dir), "username")
    )


def category_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize closing prices, item values and bidder counts by category and week."""
    return summarize_categories_by_week(*read_sources(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time closing price statistics for each auction's product, as of its start."""
    return summarize_prior_sales(*read_sources(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time between bids by hour, for final and non-final bids."""
    return estimate_gap_quantiles(_load_complete_bids(spark, data_dir))


def approx_active_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many bidders and auctions are active in each four-day window."""
    return estimate_activity_by_window(read_table(spark, data_dir, "bids"))


def approx_heavy_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: bidders who place a large share of all bids and are likely automated."""
    return find_heavy_bidders(read_table(spark, data_dir, "bids"))


def _load_complete_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_bids(*read_snapshots(spark, data_dir))
