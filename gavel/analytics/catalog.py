"""Category and product sales analytics, computed from the collector's source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.clock import week_start
from gavel.functions.money import to_cents
from gavel.operators.dedupe import keep_first
from gavel.operators.joins import hot_key_condition, salted_join
from gavel.operators.ordered import with_running_totals_by_key
from gavel.quality.completeness import has_every_bid, summarize_source_bids
from gavel.sources.scratch import materialize


def summarize_categories_by_week(
    source_auctions: DataFrame, source_bids: DataFrame
) -> DataFrame:
    """Aggregate prices, item values and bidders of complete auctions by category and start week.

    The exact median keeps one counter per distinct closing price. Closing at a price takes that
    many bids, so `n` bids require at most `sqrt(2n)` counters.
    """
    keys = ["category_id", "week_start"]
    sales = materialize(
        _with_bid_summary(source_auctions, source_bids)
        .filter(F.col("auction_end").isNotNull() & has_every_bid())
        .select(
            "auction_id",
            "category_id",
            week_start("start_time").alias("week_start"),
            "category_name",
            to_cents("buy_it_now_price").alias("value"),
            "max_price",
        ),
        "sales",
    )
    price_stats = sales.groupBy(*keys).agg(
        F.count("*").alias("auctions"),
        F.sum("value").alias("total_value"),
        F.sum("max_price").alias("total_closing"),
        F.median("max_price").alias("median_closing"),
    )
    name_variants = sales.groupBy(*keys, "category_name").agg(
        (-F.count("*")).alias("rarity")
    )
    most_common_names = keep_first(name_variants, keys, ["rarity", "category_name"])
    participants = source_bids.select("auction_id", "username").distinct()
    is_hot_key = hot_key_condition(source_bids, "auction_id")
    bidder_counts = (
        salted_join(
            participants, sales.select("auction_id", *keys), ["auction_id"], is_hot_key
        )
        .groupBy(*keys)
        .agg(F.count_distinct("username").alias("bidders"))
    )
    metrics = ["auctions", "bidders", "total_value", "total_closing", "median_closing"]
    return (
        price_stats.join(most_common_names, keys)
        .join(bidder_counts, keys)
        .select(*keys, "category_name", *metrics)
    )


def summarize_prior_sales(
    source_auctions: DataFrame, source_bids: DataFrame
) -> DataFrame:
    """For each auction, summarize other sales of the same product that ended before it started.

    Start and sale events are unioned into one timeline per product, and each start takes the
    running totals of earlier sales. If an invalid record ends before it starts, its own sale is
    subtracted from the totals, and that sale's timeline row supplies the preceding sale.
    """
    auctions = _with_bid_summary(source_auctions, source_bids)
    start_events = source_auctions.select(
        "product_id",
        F.col("start_time").alias("moment"),
        F.lit(0).alias("sales"),
        F.col("id").alias("auction_id"),
    )
    sale_events = auctions.dropna(subset=["auction_end", "max_price"]).select(
        "product_id",
        F.col("auction_end").alias("moment"),
        F.lit(1).alias("sales"),
        "auction_id",
        F.col("max_price").alias("closing"),
        F.struct("auction_end", "auction_id", "max_price").alias("sale"),
        (F.col("auction_end") < F.col("start_time")).alias("backdated"),
    )
    timeline = with_running_totals_by_key(
        sale_events.unionByName(start_events, allowMissingColumns=True),
        keys=["product_id"],
        order=["moment", "sales", "auction_id"],
        sums=["sales", "closing"],
        maxima=["sale"],
        sample=start_events,
    )

    is_start = F.col("sales") == 0
    sale_count = F.sum(F.when(is_start, F.col("sales_before")).otherwise(-1))
    closing_total = F.sum(
        F.when(is_start, F.col("closing_before")).otherwise(-F.col("closing"))
    )
    previous_sale = F.col("sale_before")
    last_sale = F.max(
        F.when(previous_sale["auction_id"] != F.col("auction_id"), previous_sale)
    )
    return (
        timeline.filter(is_start | F.col("backdated"))
        .groupBy("auction_id", "product_id")
        .agg(
            sale_count.alias("prior_sales"),
            F.try_divide(closing_total, sale_count).alias("avg_closing"),
            last_sale["max_price"].alias("last_closing"),
            last_sale["auction_end"].alias("last_end"),
        )
    )


def _with_bid_summary(source_auctions: DataFrame, source_bids: DataFrame) -> DataFrame:
    auctions = source_auctions.withColumnRenamed("id", "auction_id")
    return auctions.join(summarize_source_bids(source_bids), "auction_id")
