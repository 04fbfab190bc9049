"""Score validation, the positive label, and metrics that need no threshold tuning or ranking.

Score DataFrames follow the `bid_scores` schema. Every report filters out invalid scores itself, so
callers can pass the table unfiltered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.sources.schemas import BID_KEY

GROUP_KEYS = ("model", "split")

# The fallback decision threshold, and the clipping margin from 0 and 1 that avoids log(0).
DEFAULT_THRESHOLD = 0.5
CLIP_EPSILON = 1e-7


def is_valid_score() -> Column:
    """Return whether the score is in [0, 1]. Spark sorts NaN above 1, so NaN is excluded too."""
    return F.col("score").isNotNull() & F.col("score").between(0, 1)


def is_positive() -> Column:
    """Return whether the bid is labeled as its auction's final bid."""
    return F.col("label").eqNullSafe(1)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep only rows with a valid score."""
    return scores.filter(is_valid_score())


def clipped_score() -> Column:
    """Return the score clipped to `[CLIP_EPSILON, 1 - CLIP_EPSILON]`."""
    return F.least(F.greatest("score", F.lit(CLIP_EPSILON)), F.lit(1 - CLIP_EPSILON))


def cross_entropy() -> Column:
    """Return the negative log of the clipped probability assigned to the true class."""
    return -F.log(F.when(is_positive(), clipped_score()).otherwise(1 - clipped_score()))


def summarize_score_validity(scores: DataFrame) -> DataFrame:
    """Count total and invalid scores per model and split."""
    return scores.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("scores"), F.count_if(~is_valid_score()).alias("unusable")
    )


def compute_loss_and_accuracy(
    scores: DataFrame, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Compute mean cross-entropy, and accuracy at the default threshold, grouped by `keys`."""
    is_correct = (F.col("score") > DEFAULT_THRESHOLD) == is_positive()
    return (
        filter_valid_scores(scores)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("scored"),
            F.count_if(is_positive()).alias("positives"),
            F.avg(cross_entropy()).alias("log_loss"),
            F.avg(is_correct.cast("int")).alias("accuracy"),
        )
    )


def draw_sample(scores: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample `size` rows per model uniformly without replacement, deterministically for a seed.

    Each input partition shuffles only its `size` lowest-hash rows per model.
    """
    row_hash = F.xxhash64(F.lit(seed), "model", *BID_KEY)
    row_number = F.row_number().over(
        Window.partitionBy("model").orderBy(row_hash, *BID_KEY)
    )
    return (
        filter_valid_scores(scores)
        .withColumn("_place", row_number)
        .filter(F.col("_place") <= size)
        .drop("_place")
    )
