"""Bidder analytics: profiles, sessions and outbid pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.features.bids import aggregate_complete_bids
from gavel.functions.arithmetic import sum_where
from gavel.functions.clock import slot_length, time_to_slot
from gavel.functions.money import discounted_hundredths, hundredths_to_cents
from gavel.operators.blocks import with_lags
from gavel.operators.windows import SLOT
from gavel.quality.completeness import filter_complete_auctions


def build_bidder_profiles(bids: DataFrame) -> DataFrame:
    """Aggregate the output of `complete_bids` into lifetime statistics per bidder."""
    is_win = F.col("final_bid")
    return bids.groupBy("username").agg(
        F.avg("delta").alias("avg_delta"),
        F.stddev_samp("delta").alias("std_delta"),
        F.count("*").alias("total_spend"),
        F.avg("price").alias("avg_bid_price"),
        F.stddev_samp("price").alias("std_bid_price"),
        F.count_if(is_win).alias("wins"),
        F.count_distinct("auction_id").alias("auctions"),
        sum_where("bin_price", where=is_win).alias("total_won"),
        hundredths_to_cents(sum_where(discounted_hundredths(), where=is_win)).alias(
            "total_paid"
        ),
        F.min("bid_time").alias("first_bid_time"),
        F.max("bid_time").alias("last_bid_time"),
    )


def sessionize_bids(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Group each bidder's bids into sessions, split by inactivity gaps of more than 30 minutes.

    Such a gap cannot occur within a half-hour slot, so session boundaries fall between slots and
    the window functions run over per-slot aggregates instead of individual bids.
    """
    slot_keys = ["username", time_to_slot("bid_time").alias(SLOT)]
    window = Window.partitionBy("username").orderBy(SLOT)
    is_same_session = (
        F.col("first_bid_time") - F.lag("last_bid_time").over(window) <= slot_length()
    )
    session_slots = (
        bids.groupBy(*slot_keys)
        .agg(
            F.min("bid_time").alias("first_bid_time"),
            F.max("bid_time").alias("last_bid_time"),
        )
        .withColumn("opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(window))
    )

    top_bid = F.max_by(F.struct("username", "bid_time"), "price").alias("top_bid")
    wins = filter_complete_auctions(auctions, bids, top_bid).select(
        "auction_id", "top_bid.*"
    )
    slot_activity = (
        bids.select(*wins.columns, F.lit(False).alias("is_win"))
        .union(wins.withColumn("is_win", F.lit(True)))
        .groupBy(*slot_keys, "auction_id")
        .agg(
            F.count_if(~F.col("is_win")).alias("bids"),
            F.count_if("is_win").alias("wins"),
        )
    )
    return (
        slot_activity.join(session_slots, ["username", SLOT])
        .groupBy("username", "session_no")
        .agg(
            F.min("first_bid_time").alias("first_bid_time"),
            F.max("last_bid_time").alias("last_bid_time"),
            F.sum("bids").alias("bids"),
            F.count_distinct("auction_id").alias("auctions"),
            F.sum("wins").alias("wins"),
        )
    )


def count_outbid_pairs(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Count how often each bidder outbid, and was outbid by, each rival in complete auctions.

    Only consecutive bids are paired. Both directions are aggregated in one group, which avoids a
    self-join for the reverse count.
    """
    username = F.col("username")
    rival = F.col("rival")
    outbids = (
        with_lags(bids, ["auction_id"], "price", ["price", "username"], depth=1)
        .withColumnRenamed("username_1", "rival")
        .filter((F.col("price_1") == F.col("price") - 1) & (username != rival))
    )

    def build_pair_stats(bidder_column: str, rival_column: str) -> Column:
        is_bidder = username == F.col(bidder_column)
        return F.struct(
            F.col(bidder_column).alias("username"),
            F.col(rival_column).alias("rival"),
            sum_where("bids", where=is_bidder).alias("outbids"),
            F.count_if(is_bidder).alias("auctions"),
            sum_where("wins", where=is_bidder).alias("wins"),
            sum_where("bids", where=~is_bidder).alias("outbid_by"),
        )

    return (
        aggregate_complete_bids(auctions, bids, username, rival, rows=outbids)
        .withColumns({"a": F.least(username, rival), "b": F.greatest(username, rival)})
        .groupBy("a", "b")
        .agg(
            F.array(build_pair_stats("a", "b"), build_pair_stats("b", "a")).alias(
                "records"
            )
        )
        .select(F.inline("records"))
        .filter(F.col("outbids") > 0)
    )
