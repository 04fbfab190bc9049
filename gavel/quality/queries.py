"""Data quality reports for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.quality.completeness import (
    completeness_report,
    daily_coverage,
    find_price_gaps,
)
from gavel.quality.constraints import (
    count_column_violations,
    find_orphan_bids,
    find_duplicate_keys,
    count_snapshot_violations,
)
from gavel.sources.schemas import BID_KEY, SOURCE_AUCTIONS, SOURCE_BIDS
from gavel.sources.tables import read_snapshots, read_sources, read_table


def auction_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which auctions were fully recorded and why each of the others is excluded."""
    return completeness_report(*read_snapshots(spark, data_dir))


def recording_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing bids so that they can be backfilled."""
    return find_price_gaps(read_table(spark, data_dir, "bids"))


def recording_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily accuracy of the collector's `recorded_full` flag."""
    return daily_coverage(*read_sources(spark, data_dir))


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed values that violate the database's type and not-null constraints."""
    return _union_feed_reports(
        count_column_violations(
            read_table(spark, data_dir, "auction_feed"), SOURCE_AUCTIONS
        ),
        count_column_violations(read_table(spark, data_dir, "bid_feed"), SOURCE_BIDS),
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the feeds, distinguishing redeliveries from conflicting versions."""
    auction_feed = read_table(spark, data_dir, "auction_feed")
    auctions = find_duplicate_keys(auction_feed, ["id"], SOURCE_AUCTIONS.names)
    bids = find_duplicate_keys(
        read_table(spark, data_dir, "bid_feed"), BID_KEY, SOURCE_BIDS.names
    )
    return _union_feed_reports(auctions.withColumnRenamed("id", "auction_id"), bids)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed bids with no stored auction, and whether it appears in the auction feed."""
    return find_orphan_bids(
        read_table(spark, data_dir, "bid_feed"),
        read_table(spark, data_dir, "source_auctions"),
        read_table(spark, data_dir, "auction_feed"),
    )


def check_snapshot_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the snapshots before dataset preparation, since a duplicate bid can mask a gap."""
    return count_snapshot_violations(*read_snapshots(spark, data_dir))


def _union_feed_reports(auction_report: DataFrame, bid_report: DataFrame) -> DataFrame:
    auctions = auction_report.select(F.lit("auction_feed").alias("table_name"), "*")
    bids = bid_report.select(F.lit("bid_feed").alias("table_name"), "*")
    return bids.unionByName(auctions, allowMissingColumns=True)
