"""Model performance by segment and by auction, and pairwise model comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.evaluation.curves import exact_areas
from gavel.evaluation.scores import DEFAULT_THRESHOLD, is_positive, filter_valid_scores
from gavel.operators.joins import hot_key_condition, salted_join
from gavel.sources.schemas import BID_KEY

# Inclusive lower bounds, in cents, of the `mid` and `high` item value segments.
MID_VALUE = 5_000
HIGH_VALUE = 20_000


def evaluate_by_segment(scores: DataFrame) -> DataFrame:
    """Compute bid counts, mean score and exact ROC AUC by item value, discount and hour of day."""
    value = F.col("bin_price")
    segments = {
        "value": F.when(value < MID_VALUE, "low")
        .when(value < HIGH_VALUE, "mid")
        .otherwise("high"),
        "discount": F.col("percent_off").cast("string"),
        "hour": F.hour("bid_time").cast("string"),
    }
    keys = ["model", "dimension", "segment"]
    segment_scores = scores.withColumns(segments).unpivot(
        ["model", "label", "score"], list(segments), "dimension", "segment"
    )
    bid_count = F.col("positives") + F.col("negatives")
    return exact_areas(segment_scores, keys, precision=False).select(
        *keys, bid_count.alias("bids"), "positives", "mean_score", "auc"
    )


def evaluate_by_auction(scores: DataFrame) -> DataFrame:
    """Rank the final bid's score and count earlier false positives, per model and auction."""
    keys = ["model", "auction_id"]
    valid_scores = filter_valid_scores(scores).select(*keys, "price", "label", "score")
    final_bids = (
        valid_scores.filter(is_positive())
        .groupBy(*keys)
        .agg(
            F.max("price").alias("final_price"),
            F.max_by("score", "price").alias("final_score"),
        )
    )
    above_threshold = F.col("score") > DEFAULT_THRESHOLD
    return (
        salted_join(
            valid_scores,
            final_bids,
            keys,
            hot_key_condition(valid_scores, "auction_id"),
        )
        .groupBy(*keys, "final_price", "final_score")
        .agg(
            F.count("*").alias("bids"),
            (1 + F.count_if(F.col("score") > F.col("final_score"))).alias("final_rank"),
            F.count_if(above_threshold & (F.col("price") < F.col("final_price"))).alias(
                "early_alarms"
            ),
            F.min(F.when(above_threshold, F.col("price"))).alias("first_alarm_price"),
        )
    )


def compare_model_pairs(predictions: DataFrame) -> DataFrame:
    """Compare prediction correctness for each pair of models on the bids that both scored.

    A bid has at most one row per model, so each collected list is bounded by the number of models.
    """
    is_correct = (F.col("predicted") == is_positive()).alias("right")
    model_results = F.sort_array(F.collect_list(F.struct("model", "score", is_correct)))
    remaining_results = F.slice("verdicts", F.col("place") + 2, F.size("verdicts"))
    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    return (
        predictions.groupBy(*BID_KEY)
        .agg(model_results.alias("verdicts"))
        .select("verdicts", F.posexplode("verdicts").alias("place", "a"))
        .select("a", F.explode(remaining_results).alias("b"))
        .groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"))
        .agg(
            F.count("*").alias("shared"),
            F.count_if(a_correct & b_correct).alias("both_right"),
            F.count_if(a_correct & ~b_correct).alias("only_a_right"),
            F.count_if(~a_correct & b_correct).alias("only_b_right"),
            F.count_if(~a_correct & ~b_correct).alias("both_wrong"),
            F.avg(F.abs(F.col("a.score") - F.col("b.score"))).alias("mean_score_gap"),
        )
    )
