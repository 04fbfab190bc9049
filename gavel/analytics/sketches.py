"""Approximate aggregations using fixed-size sketches, for frequent queries that tolerate error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.clock import WINDOW_SLOTS, elapsed, time_to_slot, slot_start
from gavel.operators.sketches import find_frequent_values
from gavel.operators.windows import SLOT, merge_windows

GAP_PERCENTILES = (10, 50, 90, 99)
HEAVY_HITTER_SHARE = 0.005

# The relative rank error of a quantile is at most 1/accuracy.
_QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_gap_quantiles(bids: DataFrame) -> DataFrame:
    """Estimate percentiles of the seconds between bids, by hour and label, from `complete_bids`."""
    gap_seconds = (
        elapsed(F.col("previous_time"), F.col("bid_time"), "microsecond") / 1e6
    )
    probabilities = [percentile / 100 for percentile in GAP_PERCENTILES]
    quantiles = F.percentile_approx(gap_seconds, probabilities, _QUANTILE_ACCURACY)
    return (
        bids.dropna(subset=["previous_time"])
        .groupBy(F.hour("bid_time").alias("bid_hour"), "final_bid")
        .agg(
            F.count("*").alias("gaps"),
            F.map_from_arrays(F.lit(list(GAP_PERCENTILES)), quantiles).alias(
                "quantiles"
            ),
        )
        .select("*", F.explode("quantiles").alias("percentile", "gap_seconds"))
        .select("bid_hour", "final_bid", "percentile", "gaps", "gap_seconds")
    )


def estimate_activity_by_window(bids: DataFrame) -> DataFrame:
    """Count bids and estimate distinct bidders and auctions in each four-day window."""
    # HLL sketches ignore empty strings, so hash the usernames first.
    slot_sketches = bids.groupBy(time_to_slot("bid_time").alias(SLOT)).agg(
        F.count("*").alias("bids"),
        F.hll_sketch_agg(F.xxhash64("username"), _REGISTER_BITS).alias("bidders"),
        F.hll_sketch_agg("auction_id", _REGISTER_BITS).alias("auctions"),
    )
    merge_functions = {
        "bids": F.sum,
        "bidders": F.hll_union_agg,
        "auctions": F.hll_union_agg,
    }
    return merge_windows(slot_sketches, WINDOW_SLOTS, merge_functions).select(
        slot_start(F.col(SLOT)).alias("window_start"),
        "bids",
        F.hll_sketch_estimate("bidders").alias("bidders"),
        F.hll_sketch_estimate("auctions").alias("auctions"),
    )


def find_heavy_bidders(bids: DataFrame) -> DataFrame:
    """Find bidders with at least `HEAVY_HITTER_SHARE` of all bids and estimate their bid counts."""
    column_mapping = {"estimate": "estimated_bids", "total": "total_bids"}
    return find_frequent_values(
        bids, "username", HEAVY_HITTER_SHARE
    ).withColumnsRenamed(column_mapping)
