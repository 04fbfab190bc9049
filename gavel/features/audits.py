"""Label leakage and feature drift audits for the model inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.features.bidders import Direction, is_after_first_slot
from gavel.features.bids import aggregate_complete_bids
from gavel.features.splits import SPLITS, TEST, TRAIN, VAL
from gavel.functions.arithmetic import sum_where
from gavel.functions.clock import time_to_slot
from gavel.operators.ordered import with_running_totals_by_key
from gavel.operators.windows import SLOT
from gavel.sources.scratch import materialize

DRIFT_FEATURES = ["price", "bin_price", "delta", "prior_bid_dist"]


def audit_win_count_leakage(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Count the final and non-final bids with `wins` above 0, for each window direction.

    A bidder's bids in one half-hour slot share a win count, so this uses per-slot aggregates and
    avoids joining back to the bids. A bidder's first slot has no forward count and is excluded.
    """
    slot_totals = (
        aggregate_complete_bids(
            auctions, bids, "username", time_to_slot("bid_time").alias(SLOT)
        )
        .groupBy("username", SLOT)
        .agg(F.sum("bids").alias("bids"), F.sum("wins").alias("wins"))
        .select(
            F.col("wins").alias("final"),
            (F.col("bids") - F.col("wins")).alias("other"),
            is_after_first_slot().alias("reported"),
            *(
                direction.window_sum("wins").alias(direction.value)
                for direction in Direction
            ),
        )
        .filter("reported")
    )
    directions = [direction.value for direction in Direction]
    return (
        slot_totals.unpivot(["final", "other"], directions, "direction", "wins")
        .unpivot(["direction", "wins"], ["final", "other"], "kind", "bids")
        .filter(F.col("bids") > 0)
        .groupBy("direction", (F.col("kind") == "final").alias("final_bid"))
        .agg(
            F.sum("bids").alias("bids"),
            sum_where("bids", where=F.col("wins") > 0).alias("with_wins"),
            _weighted_mean("wins", "bids").alias("mean_wins"),
        )
    )


def compute_feature_drift(features: DataFrame) -> DataFrame:
    """Compare each later split with training by mean and exact Kolmogorov-Smirnov distance."""
    histogram = materialize(
        features.unpivot(["split"], DRIFT_FEATURES, "feature", "value")
        .dropna(subset=["value"])
        .groupBy("feature", "value")
        .agg(*(F.count_if(F.col("split") == split).alias(split) for split in SPLITS)),
        "feature-histogram",
    )

    def empirical_cdf(split: str) -> Column:
        return F.try_divide(F.col(f"{split}_before") + F.col(split), f"{split}_total")

    def compare_to_train(split: str) -> Column:
        cdf_diff = F.abs(empirical_cdf(split) - empirical_cdf(TRAIN))
        return F.struct(
            F.lit(split).alias("split"),
            F.col(split).alias("bids"),
            cdf_diff.alias("gap"),
        )

    return (
        with_running_totals_by_key(histogram, ["feature"], ["value"], SPLITS)
        .select("*", F.inline(F.array(compare_to_train(VAL), compare_to_train(TEST))))
        .groupBy("feature", "split")
        .agg(
            _weighted_mean("value", TRAIN).alias("train_mean"),
            _weighted_mean("value", "bids").alias("split_mean"),
            F.max("gap").alias("distance"),
        )
        .dropna(subset=["split_mean"])
    )


def _weighted_mean(value_col: str, weight_col: str) -> Column:
    return F.try_divide(
        F.sum(F.col(value_col).cast("double") * F.col(weight_col)), F.sum(weight_col)
    )
