"""Query wrappers that run each streaming job on all available input and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from gavel.sources.scratch import create_scratch_dir
from gavel.streaming.auctions import AuctionBoard, ClosedAuctions
from gavel.streaming.bidders import BidderWindows
from gavel.streaming.bids import BidIngest
from gavel.streaming.features import BidFeatures, BidScores, fit_live_model
from gavel.streaming.monitor import ConfusionMonitor


def stream_bid_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live bid feed into a validated, deduplicated snapshot with prices in cents."""
    return BidIngest(
        spark, data_dir, create_scratch_dir(spark, "bid-ingest")
    ).catch_up()


def stream_auction_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each auction's current price, leading bidder and missing bid count."""
    return AuctionBoard(
        spark, data_dir, create_scratch_dir(spark, "auction-board")
    ).catch_up()


def stream_closed_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closed auction's winner and whether its bids are complete enough for training."""
    return ClosedAuctions(
        spark, data_dir, create_scratch_dir(spark, "closed-auctions")
    ).catch_up()


def stream_bid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live bid's time delta and its price distance from the bidder's previous bid.

    Features are corrected when missing bids arrive late.
    """
    return BidFeatures(
        spark, data_dir, create_scratch_dir(spark, "bid-features")
    ).catch_up()


def stream_score_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the snapshots, then score the live bids with it as they arrive."""
    output_dir = create_scratch_dir(spark, "bid-scores")
    fit_live_model(spark, data_dir, output_dir)
    return BidScores(spark, data_dir, output_dir).catch_up()


def stream_user_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bidder activity in four-day sliding windows, dropping bids over an hour late."""
    return BidderWindows(
        spark, data_dir, create_scratch_dir(spark, "bidder-windows")
    ).catch_up()


def stream_confusion_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly confusion matrix counts and F1 for each model."""
    return ConfusionMonitor(
        spark, data_dir, create_scratch_dir(spark, "monitor")
    ).catch_up()
