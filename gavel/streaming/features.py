"""Streaming features and scores with one row per bid.

A bid's features depend only on lower-priced bids. When a bid arrives late, its auction's rows at or
above that price are recomputed, and those below are unchanged. Stored links to previous bids let a
batch read only the lower-priced bids that the recomputed rows depend on.
"""

from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.features.auctions import with_context
from gavel.features.bids import bid_delta, bid_features, prior_bid_distance
from gavel.features.dataset import CONTEXT_INPUTS, LABEL
from gavel.ingest.snapshots import auctions_in_cents
from gavel.operators.blocks import with_previous
from gavel.operators.joins import key_range_predicate, lookup_join
from gavel.sources.commits import VersionedTable
from gavel.sources.schemas import BID_KEY, BIDS, as_ddl
from gavel.sources.scratch import materialize, releasing_scratch
from gavel.sources.tables import read_snapshots, read_table
from gavel.streaming.bids import (
    AUCTION_KEY,
    ENTRANT_COLUMNS,
    ENTRANT_KEY,
    BidStreamJob,
    to_signed_changelog,
)
from gavel.training.classifier import fit_classifier, load_model, save_model, with_score

# Features available as soon as a bid arrives, without any bidder history.
LIVE_INPUTS = [*CONTEXT_INPUTS, "delta", "prior_bid_dist"]


@releasing_scratch()
def fit_live_model(spark: SparkSession, snapshot_dir: str, output_dir: str) -> None:
    """Fit a classifier on the snapshots using `LIVE_INPUTS`, and save it for `BidScores`."""
    auctions, bids = read_snapshots(spark, snapshot_dir)
    train_df = bid_features(with_context(auctions), bids).select(
        "auction_id", *LIVE_INPUTS, LABEL
    )
    model = fit_classifier(materialize(train_df, "examples"), LIVE_INPUTS)
    save_model(spark, model, f"{output_dir}/model")


class BidFeatures(BidStreamJob):
    """Maintains `delta` and `prior_bid_dist` for bids on the auctions in `source_auctions`."""

    @cached_property
    def rows(self) -> VersionedTable:
        schema_ddl = """
            auction_id bigint, price bigint, username string, delta bigint, prior_bid_dist bigint
        """
        return self.table("features", schema_ddl, BID_KEY)

    @cached_property
    def links(self) -> VersionedTable:
        """Each deduplicated bid with its auction's previous bid, overall and by the same bidder."""
        previous_ddl = "previous_price bigint, previous_bid_time timestamp_ntz, own_previous_price bigint"
        return self.table("links", f"{as_ddl(BIDS)}, {previous_ddl}", BID_KEY)

    @cached_property
    def last_prices(self) -> VersionedTable:
        """Each bidder's highest price in an auction; null if all their bids were superseded."""
        return self.table(
            "last_prices", f"{ENTRANT_COLUMNS}, price bigint", ENTRANT_KEY
        )

    @releasing_scratch()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_bids = self.count_bids(batch_df, batch_id)
        auction_keys = self.add_to_totals(changed_bids, batch_id).select(*AUCTION_KEY)
        linked_bids = self._link(changed_bids, auction_keys, batch_id)
        all_auctions = auctions_in_cents(
            read_table(self.spark, self.data_dir, "source_auctions")
        )
        candidates = all_auctions.filter(
            key_range_predicate(auction_keys, *AUCTION_KEY)
        )
        auctions = materialize(
            lookup_join(candidates, auction_keys, AUCTION_KEY, "left_semi"), "auctions"
        )
        with_distance = linked_bids.withColumn(
            "prior_bid_dist", prior_bid_distance(linked_bids.own_previous_price)
        )
        enriched_bids = lookup_join(with_distance, with_context(auctions), AUCTION_KEY)
        self.rows.write_batch(self.derive(enriched_bids), batch_id)

    def derive(self, bids: DataFrame) -> DataFrame:
        """Add `delta` to bids already enriched with their auction context and previous bid.

        `delta` stays null while the bid one cent lower is missing.
        """
        is_consecutive = F.col("previous_price") == F.col("price") - 1
        return bids.withColumn(
            "delta", bid_delta(F.when(is_consecutive, F.col("previous_bid_time")))
        )

    def result(self) -> DataFrame:
        return self.rows.read()

    def _link(
        self, changed_bids: DataFrame, auction_keys: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert and return the `links` at or above each affected auction's lowest changed price.

        Below that price, these rows can only reference a bid that one of them already referenced,
        the auction's previous top bid, or the previous last bid of a bidder new to this range.
        """
        bidder_keys = to_signed_changelog(changed_bids).select(*ENTRANT_KEY).distinct()
        affected_links = self.links.read_keys(
            changed_bids.select(*BID_KEY), before=batch_id, onward=True
        )
        referenced_prices = F.explode(
            F.array("price", "previous_price", "own_previous_price")
        )
        previous_totals = self.totals.read_keys(auction_keys, before=batch_id)
        lookup_keys = (
            changed_bids.select(*BID_KEY)
            .union(affected_links.select(*AUCTION_KEY, referenced_prices))
            .union(previous_totals.select(*AUCTION_KEY, "top.price"))
            .union(
                self.last_prices.read_keys(bidder_keys, before=batch_id).select(
                    *BID_KEY
                )
            )
        )
        bids = materialize(
            self.bids.read_keys(materialize(lookup_keys.dropna(), "wanted")), "bids"
        )

        bidder_cols = [*AUCTION_KEY, "username"]
        max_prices = bids.groupBy(*bidder_cols).agg(F.max("price").alias("price"))
        self.last_prices.write_batch(
            bidder_keys.join(max_prices, bidder_cols, "left"), batch_id
        )

        bidder_links = with_previous(bids, bidder_cols, "price")
        bidder_links = bidder_links.withColumnRenamed(
            "previous_price", "own_previous_price"
        )
        linked_bids = with_previous(bidder_links, AUCTION_KEY, "price", ["bid_time"])
        lower_bounds = changed_bids.groupBy(*AUCTION_KEY).agg(
            F.min("price").alias("changed_from")
        )
        updated_links = lookup_join(linked_bids, lower_bounds, AUCTION_KEY).filter(
            "price >= changed_from"
        )
        return self.links.write_batch(updated_links, batch_id)


class BidScores(BidFeatures):
    """Scores bids as they arrive, using the model saved by `fit_live_model`."""

    @cached_property
    def rows(self) -> VersionedTable:
        schema_ddl = "auction_id bigint, price bigint, username string, score double"
        return self.table("scores", schema_ddl, BID_KEY)

    @cached_property
    def model(self) -> PipelineModel:
        return load_model(self.spark, f"{self.output_dir}/model")

    def derive(self, bids: DataFrame) -> DataFrame:
        """Score the bids. As in training, `delta` is measured from the previous available bid."""
        delta = bid_delta(F.col("previous_bid_time"))
        return with_score(self.model, bids.withColumn("delta", delta))
