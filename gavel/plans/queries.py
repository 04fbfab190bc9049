"""Query wrappers for the batch jobs. Each writes to a scratch directory and returns the output."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gavel.features.bidders import Direction, attach_stored_stats
from gavel.features.bids import numbered_bids
from gavel.features.dataset import DATASET_COLUMNS, build_features
from gavel.features.splits import SPLITS, WARMUP
from gavel.plans.load import auction_table, bid_table, load_auctions, load_bids
from gavel.plans.stages import feeds_to_splits, run_stages
from gavel.quality.completeness import summarize_bids
from gavel.sources.schemas import BID_KEY
from gavel.sources.scratch import (
    Scratch,
    materialize,
    releasing_scratch,
    create_scratch_dir,
)
from gavel.sources.tables import read_snapshots, read_table, table_path


def load_bid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bid feed, enforcing key and not-null constraints, and return the bid table."""
    output_dir = create_scratch_dir(spark, "load")
    load_bids(spark, data_dir, output_dir)
    return bid_table(spark, output_dir).read()


def upsert_auction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each auction's latest valid state and return the auction table."""
    output_dir = create_scratch_dir(spark, "load")
    load_auctions(spark, data_dir, output_dir)
    return auction_table(spark, output_dir).read().drop("seen_at")


def load_and_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds, prepare the training data and return a per-auction summary."""
    return feeds_to_splits(spark, data_dir, create_scratch_dir(spark, "feeds"))


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the collector's tables; return each split's size and metrics."""
    return run_stages(spark, data_dir, create_scratch_dir(spark, "stages"))


def _union_auctions_and_bids(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    auctions = auctions.select(F.lit("auction").alias("kind"), "*")
    bids = bids.select(F.lit("bid").alias("kind"), "*")
    return auctions.unionByName(bids, allowMissingColumns=True)
