"""Cluster bootstrap confidence interval for F1 that treats auctions, not bids, as independent.

F1 depends on an auction only through its true positive, false positive and false negative counts.
Auctions with equal counts are interchangeable, so sampling auctions with replacement is equivalent
to one multinomial draw over the distinct outcomes. An auction has one final bid, so outcomes differ
by their false positive counts, and `n` bids yield at most about `2.5 * sqrt(n)` distinct outcomes.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.evaluation.thresholds import Confusion, confusion_counts

_OUTCOME_COLUMNS = ["tp", "fp", "fn"]
_RESAMPLES_PER_TASK = 2_500


def bootstrap_f1_interval(
    predictions: DataFrame,
    num_resamples: int = 20_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each model's exact `f1`, plus `f1_low` and `f1_high` from `num_resamples` or more draws."""
    keys = ["model", "threshold_pct"]
    outcomes = (
        predictions.groupBy(*keys, "auction_id")
        .agg(*confusion_counts(F.col("predicted")))
        .groupBy(*keys, *_OUTCOME_COLUMNS)
        .agg(F.count("*").alias("auctions"))
    )

    def resample(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        model, task_id = key
        pdf = pdf.sort_values(_OUTCOME_COLUMNS)
        counts = pdf[_OUTCOME_COLUMNS].to_numpy()
        frequencies = pdf["auctions"].to_numpy()
        sample_size = frequencies.sum()
        probabilities = frequencies / frequencies.sum()
        rng = np.random.default_rng([seed, task_id])
        draws = [
            rng.multinomial(sample_size, probabilities) @ counts
            for _ in range(_RESAMPLES_PER_TASK)
        ]
        return pd.DataFrame(np.array(draws), columns=_OUTCOME_COLUMNS).assign(
            model=model
        )

    task_ids = F.sequence(F.lit(0), F.lit((num_resamples - 1) // _RESAMPLES_PER_TASK))
    low = (1 - confidence) / 2
    high = (1 + confidence) / 2
    intervals = (
        outcomes.withColumn("task", F.explode(task_ids))
        .groupBy("model", "task")
        .applyInPandas(resample, "model string, tp bigint, fp bigint, fn bigint")
        .select("model", Confusion().f1())
        .groupBy("model")
        .agg(
            F.percentile("f1", low).alias("f1_low"),
            F.percentile("f1", high).alias("f1_high"),
        )
    )
    observed = outcomes.groupBy(*keys).agg(
        F.sum("auctions").alias("auctions"),
        *(
            F.sum(F.col(name) * F.col("auctions")).alias(name)
            for name in _OUTCOME_COLUMNS
        ),
    )
    return observed.select(*keys, "auctions", Confusion().f1()).join(intervals, "model")
