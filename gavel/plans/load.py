"""Load the feeds into tables that enforce the database's constraints.

The first load initializes each output table as a copy of the collector's table. After that, loads
are incremental: they write only inserted or updated rows and commit them atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.ingest.feeds import (
    filter_newer_states,
    get_latest_states,
    validate_auction_messages,
    validate_bid_messages,
)
from gavel.operators.dedupe import keep_first
from gavel.operators.joins import key_range_predicate
from gavel.sources.commits import VersionedTable
from gavel.sources.files import write_json
from gavel.sources.schemas import (
    AUCTION_FEED,
    BID_FEED,
    BID_KEY,
    SOURCE_AUCTIONS,
    SOURCE_BIDS,
    as_ddl,
)
from gavel.sources.scratch import materialize, releasing_scratch
from gavel.sources.tables import read_sources, read_table


def bid_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of loaded bids; `feed_id` identifies a bid's source message, if any."""
    return VersionedTable(
        spark, f"{output_dir}/bids", f"{as_ddl(SOURCE_BIDS)}, feed_id bigint"
    )


def auction_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of loaded auctions.

    `feed_id` and `seen_at` identify the source message of an auction's current state, if any.
    """
    schema = f"{as_ddl(SOURCE_AUCTIONS)}, feed_id bigint, seen_at timestamp_ntz"
    return VersionedTable(spark, f"{output_dir}/auctions", schema, ["id"])


def rejected_bid_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of rejected bid messages, each with its rejection `reason`."""
    schema = f"{as_ddl(BID_FEED)}, reason string"
    return VersionedTable(spark, f"{output_dir}/rejected_bids", schema, ["feed_id"])


def rejected_auction_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of rejected auction messages; `faults` lists the invalid columns."""
    schema = f"{as_ddl(AUCTION_FEED)}, faults array<string>"
    return VersionedTable(spark, f"{output_dir}/rejected_auctions", schema, ["feed_id"])


def read_collector_tables(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the auctions and bids loaded into `source_dir`, falling back to its source tables."""
    auctions = auction_table(spark, source_dir)
    bids = bid_table(spark, source_dir)
    if auctions.log.latest() is None:
        return read_sources(spark, source_dir)
    if bids.log.latest() is None:
        raise FileNotFoundError(
            f"Auctions have been loaded into {source_dir}, but no bids"
        )
    return auctions.read().select(*SOURCE_AUCTIONS.names), bids.read().select(
        *SOURCE_BIDS.names
    )


@releasing_scratch()
def load_bids(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, int]:
    """Append new bids from the feed and return the added, already known and rejected row counts.

    Bids are deduplicated by keeping the first message for each key. A bid's auction must exist in
    the loaded auction table, so load the auctions first.
    """
    table = bid_table(spark, output_dir)
    if table.log.latest() is None:
        source_bids = read_table(spark, data_dir, "source_bids")
        table.write_batch(source_bids.withColumn("feed_id", F.lit(None)))

    feed = read_table(spark, data_dir, "bid_feed")
    auctions = _get_or_init_auction_table(spark, data_dir, output_dir).read()
    validated = materialize(validate_bid_messages(feed, auctions), "screened-bids")
    is_rejected = F.col("reason").isNotNull()
    rejected_bid_table(spark, output_dir).write_batch(
        validated.filter(is_rejected).distinct()
    )

    accepted = validated.filter(~is_rejected)
    existing = table.read().filter(key_range_predicate(accepted, "auction_id"))
    deduplicated = keep_first(accepted.select(*existing.columns), BID_KEY, ["feed_id"])
    added = table.write_batch(deduplicated.join(existing, BID_KEY, "left_anti")).count()

    total, rejected = validated.select(F.count("*"), F.count_if(is_rejected)).first()
    report = {
        "added": added,
        "already_known": total - rejected - added,
        "rejected": rejected,
    }
    write_json(spark, f"{output_dir}/bid_load.json", report)
    return report


@releasing_scratch()
def load_auctions(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, int]:
    """Upsert each auction's latest valid state; return the added, replaced and rejected counts."""
    table = _get_or_init_auction_table(spark, data_dir, output_dir)
    feed = read_table(spark, data_dir, "auction_feed")
    validated = materialize(validate_auction_messages(feed), "screened-auctions")
    rejected = validated.filter(F.size("faults") > 0)
    rejected_auction_table(spark, output_dir).write_batch(rejected.distinct())

    accepted = validated.filter(F.size("faults") == 0)
    existing = table.read_keys(accepted.select("id"))
    upserts = materialize(
        filter_newer_states(get_latest_states(accepted), existing, ["id"]),
        "auction-news",
    )
    table.write_batch(upserts)

    written, replaced = upserts.select(F.count("*"), F.count_if("replaces")).first()
    report = {
        "added": written - replaced,
        "replaced": replaced,
        "rejected": rejected.count(),
    }
    write_json(spark, f"{output_dir}/auction_load.json", report)
    return report


def _get_or_init_auction_table(
    spark: SparkSession, data_dir: str, output_dir: str
) -> VersionedTable:
    table = auction_table(spark, output_dir)
    if table.log.latest() is None:
        source_auctions = read_table(spark, data_dir, "source_auctions")
        table.write_batch(
            source_auctions.withColumns(
                {"feed_id": F.lit(None), "seen_at": F.lit(None)}
            )
        )
    return table
