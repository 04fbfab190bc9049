"""Bid-level features derived from other bids in the same auction.

Bids are shuffled once, by auction and price block, so even the longest auction is spread across
many tasks. Both window operations and the auction join reuse that partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.clock import elapsed
from gavel.operators.blocks import BLOCK, block_id, is_original_row, with_boundary_rows
from gavel.operators.joins import (
    hot_key_condition,
    key_range_predicate,
    lookup_join,
    salted_join,
)
from gavel.operators.ordered import RANGE_BUCKET, RangeBuckets, with_running_totals
from gavel.operators.tasks import repartition_by_size
from gavel.quality.completeness import (
    filter_complete_auctions,
    filter_ended_auctions,
    has_every_bid,
)
from gavel.sources.scratch import materialize

TIME_ORDER = ["bid_time", "auction_id", "price"]


def complete_bids(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the bids of complete auctions with all auction columns, plus:

    - `bid_no`: the 1-based position within the auction, ordered by price
    - `previous_time`: the time of the previous bid by price
    - `delta`: see `bid_delta`
    - `final_bid`: whether the bid has the auction's highest price; this is the label
    """
    return _with_bid_positions(build_complete_blocks(auctions, bids), bids)


def build_complete_blocks(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Build one row per complete auction and price `BLOCK`, with a summary of preceding blocks."""
    return _parts_to_blocks(_summarize_complete_parts(auctions, bids))


def is_last_block() -> Column:
    """Match each auction's last block in `build_complete_blocks`: exactly one row per auction."""
    return F.col(BLOCK) == block_id("_top_price")


def filter_bids_by_auctions(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Filter bids to the given stored auctions. Predicate pushdown skips other ID ranges."""
    auction_ids = auctions.select("auction_id")
    return lookup_join(
        bids.filter(key_range_predicate(auction_ids, "auction_id")),
        auction_ids,
        ["auction_id"],
        "left_semi",
    )


def bid_features(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return `complete_bids` with `prior_bid_dist` added."""
    return build_block_features(
        materialize(build_complete_blocks(auctions, bids), "blocks"), bids
    )


def build_block_features(blocks: DataFrame, bids: DataFrame) -> DataFrame:
    """Build `bid_features` from the materialized output of `build_complete_blocks`.

    Extra columns in `blocks` are passed through to the bids. Only the few auctions that span
    multiple blocks are read a second time, to get their boundary rows.
    """
    bidder_keys = ["auction_id", "username"]
    bidder_previous_price = F.lag("price").over(
        Window.partitionBy(*bidder_keys, BLOCK).orderBy("price")
    )
    multi_block_bids = filter_bids_by_auctions(
        blocks.filter(is_last_block() & (F.col("_bids_before") > 0)), bids
    )
    padded_bids = with_boundary_rows(
        bids, bidder_keys, "price", spanning=multi_block_bids
    )
    bid_count = bids.count()
    partitioned = repartition_by_size(
        padded_bids, bid_count, "auction_id", BLOCK
    ).withColumn("prior_bid_dist", prior_bid_distance(bidder_previous_price))
    # Drop the boundary rows only after both windows. A plan that references these bids twice then
    # has an identical shuffle in both branches, so Spark reuses the exchange.
    features = _with_auction_position(
        _with_block_position(partitioned).filter(is_original_row("price")), blocks
    )
    return features.withMetadata("bid_no", {"size": bid_count})


def get_bid_count(features: DataFrame) -> int:
    """Return the number of input bids to `bid_features`, or 0 if unknown.

    The count is stored in the `bid_no` metadata, so later steps can size tasks without an action.
    """
    return features.schema["bid_no"].metadata.get("size", 0)


def time_index(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the bids of complete auctions with `idx`, a 0-based global index in `TIME_ORDER`."""
    buckets, parts = _build_sliced_parts(
        auctions.select("auction_id", "end_time"), bids
    )
    auction_ids = parts.filter("_highest = _top_price").select("auction_id")
    return _with_global_index(
        lookup_join(bids, auction_ids, ["auction_id"], "left_semi"), buckets, parts
    )


def numbered_bids(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return `complete_bids` with the `idx` from `time_index`, reusing one bid summary for both."""
    buckets, parts = _build_sliced_parts(auctions, bids)
    block_summary = parts.groupBy(*auctions.columns, BLOCK, "_top_price").agg(
        F.sum("_bids").alias("_bids"),
        F.max_by("_last_time", "_highest").alias("_last_time"),
    )
    return _with_global_index(
        _with_bid_positions(_parts_to_blocks(block_summary), bids), buckets, parts
    )


def aggregate_complete_bids(
    auctions: DataFrame,
    bids: DataFrame,
    *keys: Column | str,
    rows: DataFrame | None = None
) -> DataFrame:
    """Compute `bids`, `price_sum` and `wins` per complete auction and `keys`.

    Use this for totals that do not depend on adjacent bids. Aggregating before the auction join
    avoids shuffling individual bids. Pass `rows` to aggregate a version of `bids` with extra
    columns instead.
    """
    input_df = bids if rows is None else rows
    totals = input_df.groupBy("auction_id", *keys).agg(
        F.count("*").alias("bids"),
        F.sum(F.col("price").cast("double")).alias("price_sum"),
        F.max("price").alias("highest"),
    )
    max_prices = filter_complete_auctions(auctions, bids).select(
        "auction_id", "max_price"
    )
    return (
        salted_join(
            totals, max_prices, ["auction_id"], hot_key_condition(bids, "auction_id")
        )
        .withColumn("wins", (F.col("highest") == F.col("max_price")).cast("long"))
        .drop("highest", "max_price")
    )


def bid_delta(
    previous_time: Column, opening_sign: int = -1, unit: str = "second"
) -> Column:
    """Return whole `unit`s since the previous bid, or since the auction start for the opening bid.

    The opening bid's delta is negated by default; pass `opening_sign=1` to leave it unchanged.
    """
    bid_time = F.col("bid_time")
    opening_delta = opening_sign * elapsed(F.col("start_time"), bid_time, unit)
    return F.when(F.col("price") == 1, opening_delta).otherwise(
        elapsed(previous_time, bid_time, unit)
    )


def prior_bid_distance(bidder_previous_price: Column) -> Column:
    """Return the increase in cents over the bidder's previous bid in the auction, or -1 if none."""
    return F.coalesce(F.col("price") - bidder_previous_price, F.lit(-1))


def _summarize_complete_parts(
    auctions: DataFrame, bids: DataFrame, *extra_keys: str
) -> DataFrame:
    """Summarize bids per complete auction, `BLOCK` and `extra_keys`, with the auction columns."""
    auction_window = Window.partitionBy("auction_id")
    auction_totals = {
        "entries": F.sum("_bids").over(auction_window),
        "max_price": F.max("_highest").over(auction_window),
    }
    return (
        bids.groupBy("auction_id", block_id("price").alias(BLOCK), *extra_keys)
        .agg(
            F.count("*").alias("_bids"),
            F.max("price").alias("_highest"),
            F.max_by("bid_time", "price").alias("_last_time"),
        )
        .withColumns(auction_totals)
        .filter(has_every_bid())
        .drop("entries")
        .withColumnRenamed("max_price", "_top_price")
        .join(filter_ended_auctions(auctions), "auction_id")
    )


def _parts_to_blocks(parts: DataFrame) -> DataFrame:
    auction_window = Window.partitionBy("auction_id").orderBy(BLOCK)
    preceding_stats = {
        "_bids_before": F.sum("_bids").over(auction_window) - F.col("_bids"),
        "_time_before": F.lag("_last_time").over(auction_window),
    }
    return parts.withColumns(preceding_stats).drop("_bids", "_highest", "_last_time")


def _build_sliced_parts(
    auctions: DataFrame, bids: DataFrame
) -> tuple[RangeBuckets, DataFrame]:
    buckets = RangeBuckets(bids, TIME_ORDER)
    return buckets, materialize(
        _summarize_complete_parts(auctions, buckets.assign(bids), RANGE_BUCKET), "parts"
    )


def _with_global_index(
    rows: DataFrame, buckets: RangeBuckets, parts: DataFrame
) -> DataFrame:
    running_counts = with_running_totals(
        rows.withColumn("_bids", F.lit(1)), buckets, ["_bids"], summary=parts
    )
    return running_counts.select(*rows.columns, F.col("_bids_before").alias("idx"))


def _with_bid_positions(blocks: DataFrame, bids: DataFrame) -> DataFrame:
    partitioned = repartition_by_size(
        bids.withColumn(BLOCK, block_id("price")), bids.count(), "auction_id", BLOCK
    )
    return _with_auction_position(_with_block_position(partitioned), blocks)


def _with_block_position(partitioned: DataFrame) -> DataFrame:
    """Add per-block `bid_no` and `previous_time`. Boundary rows (null time) are not counted."""
    block_window = Window.partitionBy("auction_id", BLOCK).orderBy("price")
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    return partitioned.withColumns(
        {
            "bid_no": F.count("bid_time").over(cumulative_window),
            "previous_time": F.lag("bid_time").over(block_window),
        }
    )


def _with_auction_position(block_bids: DataFrame, blocks: DataFrame) -> DataFrame:
    """Convert block positions to auction positions. Rows are already sorted for a merge join."""
    previous_time = F.coalesce("previous_time", "_time_before")
    return (
        block_bids.join(blocks.hint("merge"), ["auction_id", BLOCK])
        .withColumns(
            {
                "bid_no": F.col("_bids_before") + F.col("bid_no"),
                "previous_time": previous_time,
                "delta": bid_delta(previous_time),
                "final_bid": F.col("price") == F.col("_top_price"),
            }
        )
        .drop(BLOCK, "_bids_before", "_time_before", "_top_price")
    )
