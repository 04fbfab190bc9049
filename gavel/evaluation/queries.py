"""Evaluation queries over the `bid_scores` table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gavel.evaluation import breakdowns
from gavel.evaluation.bootstrap import bootstrap_f1_interval
from gavel.evaluation.calibration import compute_reliability_bins
from gavel.evaluation.scores import draw_sample, compute_loss_and_accuracy
from gavel.features.splits import TEST, VAL, filter_splits
from gavel.sources.schemas import BID_KEY
from gavel.sources.tables import read_table


def loss_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training metrics, cross-entropy and accuracy, by model and split."""
    return compute_loss_and_accuracy(_read_scores(spark, data_dir))


def sample_scores(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Randomly sample `size` validation scores per model for a spot check."""
    sample = draw_sample(filter_splits(_read_scores(spark, data_dir), VAL), size, seed)
    return sample.select("model", *BID_KEY, "label", "score")


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score with the observed positive rate in each calibration bin."""
    return compute_reliability_bins(_read_scores(spark, data_dir))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's ranking of test bids by item value, discount and hour."""
    return breakdowns.evaluate_by_segment(
        filter_splits(_read_scores(spark, data_dir), TEST)
    )


def final_bid_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the final bid by score and count earlier false positives, per model and auction."""
    return breakdowns.evaluate_by_auction(_read_scores(spark, data_dir))


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bid_scores")
