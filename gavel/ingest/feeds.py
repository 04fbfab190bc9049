"""Validation and deduplication of feed messages before they are loaded into the database."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.ingest.snapshots import bid_is_negative
from gavel.operators.dedupe import keep_last
from gavel.operators.joins import hot_key_condition, salted_join
from gavel.quality.constraints import violates_rule, cast_to_rule_type
from gavel.sources.schemas import SOURCE_AUCTIONS, SOURCE_BIDS

# Auction states arrive out of order. Order them by observation time, breaking ties by send order.
STATE_ORDER = ["seen_at", "feed_id"]


def bid_rejection_reason() -> Column:
    """Return the reason a bid message fails row-level validation, or null if it passes."""
    has_missing_value = F.greatest(
        *(F.col(name).isNull() for name in SOURCE_BIDS.names)
    )
    return F.when(has_missing_value, "missing_value").when(
        bid_is_negative(), "negative_price"
    )


def validate_bid_messages(bid_feed: DataFrame, auctions: DataFrame) -> DataFrame:
    """Add `reason`: a `bid_rejection_reason`, `unknown_auction` if unmatched, or null if valid."""
    known_auctions = auctions.select(
        F.col("id").alias("auction_id"), F.lit(True).alias("known")
    )
    is_hot_key = hot_key_condition(bid_feed, "auction_id")
    joined_df = salted_join(
        bid_feed, known_auctions, ["auction_id"], is_hot_key, "left"
    )
    reason = bid_rejection_reason().when(F.col("known").isNull(), "unknown_auction")
    return joined_df.select(*bid_feed.columns, reason.alias("reason"))


def validate_auction_messages(auction_feed: DataFrame) -> DataFrame:
    """Add `faults`, an array naming the columns that violate a rule; empty for a valid message."""
    violations = [
        F.when(violates_rule(auction_feed, rule), rule.name) for rule in SOURCE_AUCTIONS
    ]
    return auction_feed.withColumn("faults", F.array_compact(F.array(*violations)))


def get_latest_states(valid_messages: DataFrame) -> DataFrame:
    """Cast valid messages to the schema and return each auction's latest, with `STATE_ORDER`."""
    typed_cols = [
        cast_to_rule_type(valid_messages, rule).alias(rule.name)
        for rule in SOURCE_AUCTIONS
    ]
    return keep_last(
        valid_messages.select(*typed_cols, *STATE_ORDER), ["id"], STATE_ORDER
    )


def filter_newer_states(
    incoming_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return incoming states that are new or newer; `replaces` is true if the key already exists.

    An existing row that did not come from the feed has null `STATE_ORDER` columns and is treated
    as older than any message.
    """
    existing_versions = existing_df.select(
        *key_cols, F.struct(*STATE_ORDER).alias("_held")
    )
    return (
        incoming_df.join(existing_versions, list(key_cols), "left")
        .filter(F.col("_held").isNull() | (F.struct(*STATE_ORDER) > F.col("_held")))
        .select(*incoming_df.columns, F.col("_held").isNotNull().alias("replaces"))
    )
