"""Completeness checks that identify fully recorded auctions.

Every bid raises the price by one cent, so a fully recorded auction's bid count equals its maximum
price in cents. The last bid is a reliable label only for fully recorded auctions that have ended.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.arithmetic import sum_where
from gavel.functions.money import to_cents
from gavel.operators.blocks import with_previous


def summarize_bids(bids: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate bids per auction into a bid count (`entries`), `max_price` and any `extra_aggs`."""
    return bids.groupBy("auction_id").agg(
        F.count("*").alias("entries"), F.max("price").alias("max_price"), *extra_aggs
    )


def summarize_source_bids(source_bids: DataFrame) -> DataFrame:
    """Apply `summarize_bids` to bids priced in dollars and convert `max_price` to cents."""
    return summarize_bids(source_bids).withColumn("max_price", to_cents("max_price"))


def has_every_bid() -> Column:
    """Check whether a `summarize_bids` row's bid count equals its `max_price`; false if no bids."""
    return F.coalesce(F.col("entries") == F.col("max_price"), F.lit(False))


def filter_ended_auctions(auctions: DataFrame) -> DataFrame:
    """Return the auctions with a recorded end time."""
    return auctions.filter(F.col("end_time").isNotNull())


def filter_complete_auctions(
    auctions: DataFrame, bids: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the ended auctions with no missing bids, joined to their `summarize_bids` columns."""
    return filter_ended_auctions(auctions).join(
        summarize_bids(bids, *extra_aggs).filter(has_every_bid()), "auction_id"
    )


def completeness_report(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Report every auction in either table, with the first completeness check it fails, if any."""
    listed_auctions = auctions.select(
        "auction_id", "end_time", F.lit(True).alias("listed")
    )
    status = (
        F.when(F.col("listed").isNull(), "orphan")
        .when(F.col("entries").isNull(), "no_bids")
        .when(F.col("end_time").isNull(), "not_ended")
        .when(~has_every_bid(), "gaps")
        .otherwise("complete")
    )
    return listed_auctions.join(summarize_bids(bids), "auction_id", "full").select(
        "auction_id",
        F.zeroifnull("entries").alias("entries"),
        "max_price",
        status.alias("status"),
    )


def find_price_gaps(bids: DataFrame) -> DataFrame:
    """Return each auction's contiguous ranges of missing prices, with the adjacent bid times."""
    valid_bids = bids.filter(F.col("price") >= 1).select(
        "auction_id", "price", "bid_time"
    )
    previous_price = F.zeroifnull("previous_price")
    return (
        with_previous(valid_bids, ["auction_id"], "price", ["bid_time"])
        .select(
            "auction_id",
            (previous_price + 1).alias("from_price"),
            (F.col("price") - 1).alias("to_price"),
            (F.col("price") - previous_price - 1).alias("missing"),
            F.col("previous_bid_time").alias("before_time"),
            F.col("bid_time").alias("after_time"),
        )
        .filter(F.col("missing") > 0)
    )


def daily_coverage(source_auctions: DataFrame, source_bids: DataFrame) -> DataFrame:
    """Reconcile the collector's `recorded_full` flag with its stored bids, per start date."""
    auctions = source_auctions.withColumnRenamed("id", "auction_id")
    is_complete = F.col("auction_end").isNotNull() & has_every_bid()
    is_marked_complete = F.col("recorded_full").eqNullSafe(True)
    return (
        auctions.join(summarize_source_bids(source_bids), "auction_id", "left")
        .groupBy(F.col("start_time").cast("date").alias("start_date"))
        .agg(
            F.count("*").alias("auctions"),
            F.count("auction_end").alias("ended"),
            F.count_if(is_complete).alias("complete"),
            F.count_if(is_marked_complete).alias("claimed"),
            F.count_if(is_marked_complete & ~is_complete).alias("false_claims"),
            F.count_if(is_complete & ~is_marked_complete).alias("unclaimed"),
            sum_where("entries").alias("bids"),
        )
    )
