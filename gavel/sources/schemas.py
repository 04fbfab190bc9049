"""Declared schemas of the input tables. Non-nullable fields are required columns."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DOLLARS = DecimalType(20, 6)
TIME = TimestampNTZType()

# Each bid raises the price by one cent, so the price identifies a bid within its auction.
BID_KEY = ["auction_id", "price"]


def as_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string, omitting NOT NULL constraints."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


# Source tables from the collector's database, with amounts in dollars.
SOURCE_AUCTIONS = StructType(
    [
        _required("id", LongType()),
        _required("category_id", LongType()),
        _required("category_name", StringType()),
        _required("name", StringType()),
        _required("buy_it_now_price", DOLLARS),
        _required("buy_it_now_old_price", DOLLARS),
        _required("product_id", LongType()),
        _required("one_per_user", BooleanType()),
        _required("is_dummy_auction_for_search", BooleanType()),
        _required("no_re_entry", BooleanType()),
        _required("no_jumper_limit", DOLLARS),
        _required("exchangeable", BooleanType()),
        _required("start_time", TIME),
        _optional("estimated_total_cost", DOLLARS),
        _optional("bids_placed_by_winner", StringType()),
        _optional("price_after_promo_discount", DOLLARS),
        _optional("percent_off_promo", StringType()),
        _optional("percent_off", IntegerType()),
        _optional("is_bindolence", BooleanType()),
        _optional("started_recording", BooleanType()),
        _optional("recorded_full", BooleanType()),
        _optional("auction_end", TIME),
    ]
)
SOURCE_BIDS = StructType(
    [
        _required("auction_id", LongType()),
        _required("price", DOLLARS),
        _required("bid_time", TIME),
        _required("username", StringType()),
    ]
)

# Snapshots used for data preparation, with amounts in cents.
AUCTIONS = StructType(
    [
        _required("auction_id", LongType()),
        _required("start_time", TIME),
        _required("bin_price", LongType()),
        _required("no_jumper_limit", LongType()),
        _required("exchangeable", BooleanType()),
        _required("one_per_user", BooleanType()),
        _required("no_re_entry", BooleanType()),
        _optional("is_bindolence", BooleanType()),
        _optional("percent_off", IntegerType()),
        _optional("end_time", TIME),
    ]
)
BIDS = StructType(
    [
        _required("auction_id", LongType()),
        _required("price", LongType()),
        _required("bid_time", TIME),
        _required("username", StringType()),
    ]
)

# Raw, unvalidated messages from the collector. Auction state fields arrive as strings.
AUCTION_FEED = StructType(
    [
        _required("feed_id", LongType()),
        _required("seen_at", TIME),
        _optional("id", LongType()),
        *(
            _optional(name, StringType())
            for name in SOURCE_AUCTIONS.names
            if name != "id"
        ),
    ]
)
BID_FEED = StructType(
    [
        _required("feed_id", LongType()),
        _required("received_at", TIME),
        *(_optional(field.name, field.dataType) for field in SOURCE_BIDS),
    ]
)

# Held-out bids scored by one or more models.
BID_SCORES = StructType(
    [
        _required("auction_id", LongType()),
        _required("price", LongType()),
        _required("model", StringType()),
        _required("split", StringType()),
        _required("bid_time", TIME),
        _required("label", IntegerType()),
        _optional("score", DoubleType()),
        _required("bin_price", LongType()),
        _required("percent_off", IntegerType()),
    ]
)

TABLES = {
    "source_auctions": SOURCE_AUCTIONS,
    "source_bids": SOURCE_BIDS,
    "auctions": AUCTIONS,
    "bids": BIDS,
    "auction_feed": AUCTION_FEED,
    "bid_feed": BID_FEED,
    "bid_scores": BID_SCORES,
}
