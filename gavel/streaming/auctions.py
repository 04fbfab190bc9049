"""Streaming tables with one row per auction. Each batch upserts only the auctions it changed."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.parsing import parse_strictly
from gavel.ingest.feeds import STATE_ORDER, filter_newer_states
from gavel.operators.dedupe import keep_last
from gavel.quality.completeness import has_every_bid
from gavel.sources.commits import VersionedTable
from gavel.sources.schemas import TIME
from gavel.streaming.bids import (
    AUCTION_KEY,
    ENTRANT_COLUMNS,
    ENTRANT_KEY,
    BidStreamJob,
    to_signed_changelog,
)


class AuctionBoard(BidStreamJob):
    """Maintains each auction's price, leader and number of missing bids."""

    @cached_property
    def board(self) -> VersionedTable:
        schema_ddl = """
            auction_id bigint, entries bigint, bidders bigint, max_price bigint, leader string,
            leader_time timestamp_ntz, missing bigint
        """
        return self.table("board", schema_ddl, AUCTION_KEY)

    @cached_property
    def entrants(self) -> VersionedTable:
        """Bid counts per auction and bidder.

        `joined` is 1 when the count rises from zero, -1 when it drops to zero and 0 otherwise.
        """
        return self.table(
            "entrants", f"{ENTRANT_COLUMNS}, bids bigint, joined int", ENTRANT_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_bids = self.count_bids(batch_df, batch_id)
        totals = self.add_to_totals(changed_bids, batch_id)
        previous_states = self.board.read_keys(
            totals.select(*AUCTION_KEY), before=batch_id
        )
        bidder_deltas = self._count_entrants(changed_bids, batch_id).select(
            *AUCTION_KEY, "joined"
        )
        by_auction = (
            previous_states.select(*AUCTION_KEY, "bidders")
            .union(bidder_deltas)
            .groupBy(*AUCTION_KEY)
        )
        auction_stats = totals.join(
            by_auction.agg(F.sum("bidders").alias("bidders")), AUCTION_KEY
        )
        states = auction_stats.selectExpr(
            "*",
            "top.price AS max_price",
            "top.username AS leader",
            "top.bid_time AS leader_time",
            "top.price - positive AS missing",
        )
        self.board.write_batch(states, batch_id)

    def result(self) -> DataFrame:
        return self.board.read()

    def _count_entrants(self, changed_bids: DataFrame, batch_id: int) -> DataFrame:
        deltas = (
            to_signed_changelog(changed_bids)
            .groupBy(*ENTRANT_KEY)
            .agg(F.sum("sign").alias("more"))
        )
        existing = self.entrants.read_keys(deltas.select(*ENTRANT_KEY), before=batch_id)
        old_count = F.zeroifnull("bids")
        new_count = old_count + F.col("more")
        count_cols = {
            "bids": new_count,
            "joined": (new_count > 0).cast("int") - (old_count > 0).cast("int"),
        }
        updated = deltas.join(existing, ENTRANT_KEY, "left").withColumns(count_cols)
        return self.entrants.write_batch(updated, batch_id)


class ClosedAuctions(BidStreamJob):
    """Records each closed auction's winner and whether its bids are complete for training.

    An outcome is written once both the end event and a bid have arrived, in either order, and is
    updated whenever either feed sends a correction.
    """

    @cached_property
    def ends(self) -> VersionedTable:
        schema_ddl = "auction_id bigint, end_time timestamp_ntz, seen_at timestamp_ntz, feed_id bigint"
        return self.table("ends", schema_ddl, AUCTION_KEY)

    @cached_property
    def outcomes(self) -> VersionedTable:
        schema_ddl = """
            auction_id bigint, end_time timestamp_ntz, entries bigint, max_price bigint,
            winner string, complete boolean
        """
        return self.table("outcomes", schema_ddl, AUCTION_KEY)

    def source(self) -> DataFrame:
        """Union both feeds into one stream. Rows with an `end_time` are auction end events."""
        end_events = self.feed("auction_feed").select(
            F.col("id").alias("auction_id"),
            parse_strictly("auction_end", TIME).alias("end_time"),
            *STATE_ORDER,
        )
        return self.feed("bid_feed").unionByName(
            end_events.dropna(), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_end = F.col("end_time").isNotNull()
        new_totals = self.add_to_totals(
            self.count_bids(batch_df.filter(~is_end), batch_id), batch_id
        )
        new_ends = self._note_ends(batch_df.filter(is_end), batch_id)
        auction_keys = new_totals.select(*AUCTION_KEY).union(
            new_ends.select(*AUCTION_KEY)
        )
        closed_auctions = self.ends.read_keys(auction_keys).join(
            self.totals.read_keys(auction_keys), AUCTION_KEY
        )
        outcomes = closed_auctions.selectExpr(
            "*", "top.price AS max_price", "top.username AS winner"
        )
        self.outcomes.write_batch(
            outcomes.withColumn("complete", has_every_bid()), batch_id
        )

    def result(self) -> DataFrame:
        return self.outcomes.read()

    def _note_ends(self, messages: DataFrame, batch_id: int) -> DataFrame:
        states = messages.select(*AUCTION_KEY, "end_time", *STATE_ORDER)
        latest = keep_last(states, AUCTION_KEY, STATE_ORDER)
        existing = self.ends.read_keys(messages.select(*AUCTION_KEY), before=batch_id)
        return self.ends.write_batch(
            filter_newer_states(latest, existing, AUCTION_KEY), batch_id
        )
