"""Check tables against the database's type, not-null, primary key and foreign key constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gavel.functions.arithmetic import sum_where
from gavel.functions.parsing import parse_strictly
from gavel.operators.joins import hot_key_condition, salted_join
from gavel.quality.completeness import summarize_bids
from gavel.sources.schemas import AUCTIONS, BID_KEY, BIDS


def cast_to_rule_type(df: DataFrame, field: StructField) -> Column:
    """Parse a string column as the type of `field`; malformed values become null.

    Non-string columns are returned unchanged.
    """
    if isinstance(df.schema[field.name].dataType, StringType):
        return parse_strictly(field.name, field.dataType)
    return F.col(field.name)


def is_malformed(df: DataFrame, field: StructField) -> Column:
    """Check whether a value is a string that cannot be parsed as the type of `field`."""
    return F.col(field.name).isNotNull() & cast_to_rule_type(df, field).isNull()


def violates_rule(df: DataFrame, field: StructField) -> Column:
    """Check whether a value is malformed, or is null when `field` is not nullable."""
    return (
        is_malformed(df, field)
        if field.nullable
        else cast_to_rule_type(df, field).isNull()
    )


def count_column_violations(df: DataFrame, schema: StructType) -> DataFrame:
    """Count null and malformed values in a single pass, returning one row per field of `schema`."""
    counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(not field.nullable).alias("required"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(field.name).isNull()).alias("nulls"),
            F.count_if(is_malformed(df, field)).alias("malformed"),
        )
        for field in schema
    ]
    violations = F.col("malformed") + F.when(
        F.col("required"), F.col("nulls")
    ).otherwise(0)
    column_stats = df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
    return column_stats.withColumn("violations", violations)


def find_duplicate_keys(
    feed: DataFrame, keys: Sequence[str], payload_cols: Sequence[str]
) -> DataFrame:
    """Return the keys that occur more than once in a feed, ignoring keys that contain nulls.

    `row_count` counts deliveries, `messages` counts distinct `feed_id`s and `versions` counts
    distinct values of `payload_cols`. Multiple versions indicate a conflict, not just a duplicate.
    """
    non_key_cols = [name for name in payload_cols if name not in keys]
    # Each message has a single payload, so per-version message counts sum to the count for the key.
    versions = (
        feed.dropna(subset=list(keys))
        .groupBy(*keys, *non_key_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("feed_id").alias("messages"),
        )
    )
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("messages").alias("messages"),
            F.count("*").alias("versions"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_orphan_bids(
    bid_feed: DataFrame, source_auctions: DataFrame, auction_feed: DataFrame
) -> DataFrame:
    """Return the bid messages whose auction is missing from `source_auctions`.

    `announced` indicates whether the auction appears in `auction_feed`.
    """

    def select_auction_ids(auctions: DataFrame, is_stored: bool) -> DataFrame:
        return auctions.select(
            F.col("id").alias("auction_id"), F.lit(is_stored).alias("stored")
        )

    known_auctions = (
        select_auction_ids(source_auctions, True)
        .union(select_auction_ids(auction_feed, False))
        .groupBy("auction_id")
        .agg(F.bool_or("stored").alias("stored"))
    )
    messages = bid_feed.drop("received_at").dropna(subset=["auction_id"])
    return (
        salted_join(
            messages,
            known_auctions,
            ["auction_id"],
            hot_key_condition(messages, "auction_id"),
            "left",
        )
        .filter(~F.col("stored").eqNullSafe(True))
        .select(*messages.columns, F.col("stored").isNotNull().alias("announced"))
        .distinct()
    )


def count_snapshot_violations(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Count snapshot rows that violate each constraint, as `table_name`, `rule` and `violations`.

    Every row that shares its key with another row counts as a primary key violation.
    """

    def check_table(
        name: str, df: DataFrame, schema: StructType, keys: Sequence[str]
    ) -> DataFrame:
        has_violation = F.greatest(*(violates_rule(df, field) for field in schema))
        key_counts = df.groupBy(*keys).agg(
            F.count("*").alias("copies"), F.count_if(has_violation).alias("incomplete")
        )
        return key_counts.select(
            F.lit(name).alias("table_name"),
            sum_where("incomplete").alias("not_null"),
            sum_where("copies", where=F.col("copies") > 1).alias("primary_key"),
        ).unpivot("table_name", None, "rule", "violations")

    orphans = summarize_bids(bids).join(auctions, "auction_id", "left_anti")
    return (
        check_table("auctions", auctions, AUCTIONS, ["auction_id"])
        .union(check_table("bids", bids, BIDS, BID_KEY))
        .union(
            orphans.select(F.lit("bids"), F.lit("foreign_key"), sum_where("entries"))
        )
    )
