"""Auction analytics: winning bids, concurrent auctions and survival by price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.features.bids import bid_delta, prior_bid_distance
from gavel.functions.money import discounted_hundredths, hundredths_to_cents
from gavel.operators.blocks import block_id
from gavel.operators.joins import hot_key_condition, salted_join
from gavel.operators.ordered import RangeBuckets, with_running_totals
from gavel.quality.completeness import (
    summarize_bids,
    filter_ended_auctions,
    has_every_bid,
)
from gavel.sources.schemas import BID_KEY


def get_winning_bids(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the final bid, bidder count and price paid for each complete auction.

    Bids are scanned once and reduced to the top two per bidder, then per auction. Both steps
    pre-aggregate by price block to bound the size of the list collected per group.
    """
    sorted_bids = F.sort_array(F.flatten(F.collect_list("top")), asc=False)
    base_aggs = [
        F.slice(sorted_bids, 1, 2).alias("top"),
        F.sum("entries").alias("entries"),
    ]
    top_price = F.col("top")[0]["price"]

    def aggregate_top_bids(
        df: DataFrame, keys: list[str], *extra_aggs: Column
    ) -> DataFrame:
        by_block = df.groupBy(*keys, block_id(top_price)).agg(*base_aggs, *extra_aggs)
        return by_block.groupBy(*keys).agg(*base_aggs, *extra_aggs)

    initial_columns = {
        "top": F.array(F.struct("price", "bid_time")),
        "entries": F.lit(1),
    }
    bidder_summary = F.struct(
        F.col("username").alias("winner"),
        F.col("entries").alias("winner_bids"),
        F.get("top", 1)["price"].alias("own_previous_price"),
    )
    by_bidder = aggregate_top_bids(
        bids.withColumns(initial_columns), ["auction_id", "username"]
    )
    by_auction = aggregate_top_bids(
        by_bidder.withColumns({"bidders": F.lit(1), "best": bidder_summary}),
        ["auction_id"],
        F.sum("bidders").alias("bidders"),
        F.max_by("best", top_price).alias("best"),
    )
    final_bid_columns = {
        "price": top_price,
        "max_price": top_price,
        "bid_time": F.col("top")[0]["bid_time"],
    }
    complete = by_auction.withColumns(final_bid_columns).filter(has_every_bid())
    return complete.join(filter_ended_auctions(auctions), "auction_id").select(
        "auction_id",
        "best.winner",
        "price",
        "bid_time",
        bid_delta(F.get("top", 1)["bid_time"]).alias("delta"),
        prior_bid_distance(F.col("best.own_previous_price")).alias("prior_bid_dist"),
        "bidders",
        "best.winner_bids",
        hundredths_to_cents(discounted_hundredths()).alias("paid"),
    )


def count_competing_auctions(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the count and total value of the other auctions open at the time of each bid.

    Auction starts and ends become positive and negative events on one timeline, and each bid takes
    the running total at its timestamp. This avoids a range join between bids and auctions.
    """
    intervals = auctions.filter(F.col("end_time") > F.col("start_time")).select(
        "auction_id", "start_time", "end_time", "bin_price"
    )

    def build_event(time_column: str, sign: int) -> Column:
        value = (sign * F.col("bin_price")).alias("value")
        return F.struct(
            F.col(time_column).alias("moment"), F.lit(sign).alias("open"), value
        )

    boundary_events = F.array(build_event("start_time", 1), build_event("end_time", -1))
    auction_events = intervals.select("auction_id", F.inline(boundary_events))
    bid_events = bids.select(*BID_KEY, F.col("bid_time").alias("moment"))
    timeline = bid_events.unionByName(
        auction_events, allowMissingColumns=True
    ).withColumn("is_bid", F.col("open").isNull())
    buckets = RangeBuckets(timeline, ["moment", "is_bid", *BID_KEY])
    totals_at_bid = (
        with_running_totals(
            timeline,
            buckets,
            ["open", "value"],
            buckets.assign(timeline.filter("NOT is_bid")),
        )
        .filter("is_bid")
        .select(*bid_events.columns, "open_before", "value_before")
    )
    bid_time = F.col("moment")
    is_own_auction_open = (F.col("start_time") <= bid_time) & (
        bid_time < F.col("end_time")
    )
    own_count = F.when(is_own_auction_open, 1).otherwise(0)
    own_value = F.when(is_own_auction_open, F.col("bin_price")).otherwise(0)
    return salted_join(
        totals_at_bid,
        intervals,
        ["auction_id"],
        hot_key_condition(bids, "auction_id"),
        "left",
    ).select(
        *BID_KEY,
        (F.col("open_before") - own_count).alias("competing"),
        (F.col("value_before") - own_value).alias("competing_value"),
    )


def estimate_survival_by_price(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate at each price, grouped by `no_re_entry`.

    An auction with no observed end is right-censored at its maximum price. Reaching a price takes
    that many bids, so `n` bids yield at most `sqrt(2n)` distinct maxima for the windows to sort.
    """
    counts_by_price = (
        auctions.join(summarize_bids(bids).filter(has_every_bid()), "auction_id")
        .groupBy("no_re_entry", F.col("max_price").alias("price"))
        .agg(F.count("*").alias("stopped"), F.count("end_time").alias("closed"))
    )
    window = Window.partitionBy("no_re_entry")
    return (
        counts_by_price.withColumn(
            "at_risk", F.sum("stopped").over(window.orderBy(F.desc("price")))
        )
        .withColumn("hazard", F.col("closed") / F.col("at_risk"))
        .withColumn(
            "survival", F.product(1 - F.col("hazard")).over(window.orderBy("price"))
        )
        .select("no_re_entry", "price", "at_risk", "closed", "hazard", "survival")
    )
