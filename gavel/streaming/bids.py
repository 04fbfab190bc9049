"""Streaming bid ingestion: validate, convert to cents and deduplicate, keeping the first message.

The feed contains duplicates and delivers some bids weeks late. None may be dropped, so a watermark
could never evict a key. Deduplication state is therefore kept in a table on shared storage rather
than in the executors' state stores. Each batch reads only the keys it affects and updates totals
incrementally, so its cost does not grow with an auction's history.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.clock import parse_clock_time
from gavel.ingest.feeds import bid_rejection_reason
from gavel.ingest.snapshots import DEFAULT_CUTOFF, bids_in_cents, placed_after
from gavel.operators.dedupe import keep_first
from gavel.sources.commits import VersionedTable
from gavel.sources.schemas import BID_FEED, BID_KEY, BIDS, as_ddl
from gavel.streaming.job import StreamJob

AUCTION_KEY = ["auction_id"]
# The hash precedes the username in the key because data skipping uses integer ranges.
ENTRANT_KEY = ["auction_id", "name_hash", "username"]
ENTRANT_COLUMNS = "auction_id bigint, name_hash bigint, username string"


def to_signed_changelog(changed_bids: DataFrame) -> DataFrame:
    """Convert the output of `count_bids` into additions (`sign` 1) and retractions (`sign` -1)."""
    additions = changed_bids.select(*BIDS.names, F.lit(1).alias("sign"))
    retractions = changed_bids.filter("displaced IS NOT NULL").select(
        *BID_KEY, "displaced.*", F.lit(-1)
    )
    return additions.union(retractions).withColumn("name_hash", F.xxhash64("username"))


class BidStreamJob(StreamJob):
    """Base class for jobs that derive their result from valid, deduplicated bids."""

    @cached_property
    def bids(self) -> VersionedTable:
        """One row per auction and price, from the message with the lowest `feed_id` seen so far."""
        displaced_ddl = "displaced struct<bid_time: timestamp_ntz, username: string>"
        return self.table(
            "bids", f"{as_ddl(BIDS)}, feed_id bigint, {displaced_ddl}", BID_KEY
        )

    @cached_property
    def totals(self) -> VersionedTable:
        """Per-auction bid count (`entries`), count of bids with a `positive` price and `top` bid."""
        top_ddl = "top struct<price: bigint, username: string, bid_time: timestamp_ntz>"
        schema_ddl = f"auction_id bigint, entries bigint, positive bigint, {top_ddl}"
        return self.table("totals", schema_ddl, AUCTION_KEY)

    def source(self) -> DataFrame:
        return self.feed("bid_feed")

    def count_bids(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return valid bids that are new or have a lower `feed_id` than the stored row.

        For updated bids, `displaced` holds the previous values.
        """
        valid_bids = bids_in_cents(
            messages.filter(bid_rejection_reason().isNull())
        ).select(*BIDS.names, "feed_id")
        existing = self.bids.read_keys(
            valid_bids.select(*BID_KEY), before=batch_id
        ).select(
            *BID_KEY,
            F.col("feed_id").alias("held_id"),
            F.struct("bid_time", "username").alias("displaced"),
        )
        joined = keep_first(valid_bids, BID_KEY, ["feed_id"]).join(
            existing, BID_KEY, "left"
        )
        upserts = joined.filter("held_id IS NULL OR feed_id < held_id")
        return self.bids.write_batch(upserts, batch_id)

    def add_to_totals(self, changed_bids: DataFrame, batch_id: int) -> DataFrame:
        """Update and return the `totals` of the auctions that `count_bids` changed."""
        is_new = F.isnull("displaced")
        batch_totals = changed_bids.groupBy(*AUCTION_KEY).agg(
            F.count_if(is_new).alias("entries"),
            F.count_if(is_new & (F.col("price") >= 1)).alias("positive"),
            F.max(F.struct("price", "username", "bid_time")).alias("top"),
        )
        existing = self.totals.read_keys(
            changed_bids.select(*AUCTION_KEY), before=batch_id
        )
        previous_totals = existing.select(*AUCTION_KEY, F.struct("*").alias("held"))
        sums = {
            c: F.col(c) + F.zeroifnull(f"held.{c}") for c in ("entries", "positive")
        }
        top_bid = F.expr("if(held.top.price > top.price, held.top, top)")
        updated = batch_totals.join(previous_totals, AUCTION_KEY, "left").withColumns(
            sums | {"top": top_bid}
        )
        return self.totals.write_batch(updated, batch_id)


class BidIngest(BidStreamJob):
    """Maintains a clean bid snapshot and a table of rejected messages with rejection reasons."""

    cutoff = DEFAULT_CUTOFF

    @cached_property
    def rejected(self) -> VersionedTable:
        return self.table("rejected", f"{as_ddl(BID_FEED)}, reason string", ["feed_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        invalid_bids = batch_df.withColumn("reason", bid_rejection_reason()).dropna(
            subset=["reason"]
        )
        self.rejected.write_batch(invalid_bids.distinct(), batch_id)
        self.count_bids(
            batch_df.filter(placed_after(parse_clock_time(self.cutoff))), batch_id
        )

    def result(self) -> DataFrame:
        return self.bids.read().drop("displaced")
