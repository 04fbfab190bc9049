"""Chronological train, validation and test splits. All bids of an auction share one split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.arithmetic import integer_divide, divide_or_zero, sum_where
from gavel.operators.ordered import RangeBuckets, with_running_totals
from gavel.operators.sketches import coalesce_for_sketch
from gavel.quality.completeness import filter_complete_auctions
from gavel.sources.scratch import materialize
from gavel.sources.tables import create_small_df

WARMUP = "warmup"
TRAIN = "train"
VAL = "val"
TEST = "test"
SPLITS = [TRAIN, VAL, TEST]

# Bidder statistics need four days of history, plus a one-hour buffer.
WARMUP_HOURS = 97
# Upper rank bounds of the train and validation splits, in tenths of the ranked auctions.
TRAIN_END_TENTHS = 6
VAL_END_TENTHS = 8

_QUANTILE_ACCURACY = 10_000


def flag_warmup(complete_auctions: DataFrame, hours: int = WARMUP_HOURS) -> DataFrame:
    """Add a `warmup` flag for auctions that start at most `hours` after the earliest one."""
    min_start_time = complete_auctions.select(F.min("start_time")).scalar()
    time_since_first = F.col("start_time") - min_start_time
    return complete_auctions.withColumn(
        "warmup", time_since_first <= F.make_dt_interval(hours=F.lit(hours))
    )


def rank_auctions(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return complete auctions with `entries` and the columns added by `with_split`."""
    return with_split(_materialize_complete_auctions(auctions, bids).drop("max_price"))


def with_split(
    complete_auctions: DataFrame, *extra_order_cols: str, is_last: Column | bool = True
) -> DataFrame:
    """Add `auction_rank`, `ranked` and `split` to materialized complete auctions.

    Auctions after the warm-up get a zero-based `auction_rank` by start time, then id; `ranked` is
    their total count. Upper bounds are inclusive, so ten auctions split 7/2/1. An auction may span
    multiple rows, ordered by `extra_order_cols`, provided that `is_last` flags its last row.
    """
    flagged_df = flag_warmup(complete_auctions).withColumn(
        "kept", (~F.col("warmup") & is_last).cast("int")
    )
    totals_df = with_running_totals(
        flagged_df,
        RangeBuckets(
            complete_auctions, ["start_time", "auction_id", *extra_order_cols]
        ),
        ["kept"],
    )
    rank = F.col("kept_before")
    ranked_count = F.col("kept_total")
    split = (
        F.when(F.col("warmup"), WARMUP)
        .when(rank <= integer_divide(ranked_count * TRAIN_END_TENTHS, 10), TRAIN)
        .when(rank <= integer_divide(ranked_count * VAL_END_TENTHS, 10), VAL)
        .otherwise(TEST)
    )
    return totals_df.select(
        *complete_auctions.columns,
        F.when(~F.col("warmup"), rank).alias("auction_rank"),
        ranked_count.alias("ranked"),
        split.alias("split"),
    )


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Filter to the given splits. Partition pruning applies if the table is partitioned by split."""
    return df.filter(F.col("split").isin(*splits))


def summarize_splits(ranked_auctions: DataFrame) -> DataFrame:
    """Return size, class balance and time range per split (even if empty), plus a `total` row."""
    all_splits_df = create_small_df(
        ranked_auctions.sparkSession, [[name] for name in SPLITS], "split string"
    )
    split_auctions = filter_splits(ranked_auctions, *SPLITS).select(
        "split", "entries", "start_time"
    )
    # Every complete auction has exactly one final bid.
    auction_count = F.count("entries")
    bid_count = sum_where("entries")
    return (
        split_auctions.unionByName(all_splits_df, allowMissingColumns=True)
        .rollup("split")
        .agg(
            auction_count.alias("auctions"),
            bid_count.alias("bids"),
            auction_count.alias("positives"),
            divide_or_zero(auction_count, bid_count).alias("positive_rate"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
        .fillna({"split": "total"})
    )


def estimate_cut_times(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Estimate the start-time cutoffs of the train and validation splits with a quantile sketch.

    This avoids a sort. The rank error of each cutoff is at most 0.01% of the auction count.
    """
    start_times_df = (
        flag_warmup(_materialize_complete_auctions(auctions, bids))
        .filter("NOT warmup")
        .select("start_time")
    )
    quantiles = {"train_end": TRAIN_END_TENTHS / 10, "val_end": VAL_END_TENTHS / 10}
    percentile_expr = F.percentile_approx(
        "start_time", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    cut_times = coalesce_for_sketch(start_times_df).select(percentile_expr).scalar()
    boundaries = F.map_from_arrays(F.lit(list(quantiles)), cut_times)
    return (
        start_times_df.withColumn("boundaries", boundaries)
        .select("start_time", F.explode("boundaries").alias("boundary", "cut_time"))
        .groupBy("boundary", "cut_time")
        .agg(
            F.count("*").alias("auctions"),
            F.count_if(F.col("start_time") <= F.col("cut_time")).alias(
                "auctions_through"
            ),
        )
        .select("boundary", "auctions", "cut_time", "auctions_through")
    )


def _materialize_complete_auctions(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    return materialize(filter_complete_auctions(auctions, bids), "complete-auctions")
