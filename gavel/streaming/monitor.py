"""Hourly quality metrics for each model, computed from a stream of labelled scores."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.evaluation.scores import DEFAULT_THRESHOLD, is_valid_score
from gavel.evaluation.thresholds import Confusion, confusion_counts
from gavel.functions.clock import hour_start
from gavel.sources.commits import VersionedTable
from gavel.sources.scratch import cached
from gavel.streaming.job import StreamJob


class ConfusionMonitor(StreamJob):
    """A streaming aggregation that upserts the updated hourly metrics after each micro-batch.

    There is no watermark, so late scores are never dropped. The state grows by one row per model
    and hour, regardless of the number of scores.
    """

    output_mode = "update"

    @cached_property
    def hours(self) -> VersionedTable:
        schema = """
            model string, hour_start timestamp_ntz, unusable bigint,
            tp bigint, fp bigint, fn bigint, tn bigint, f1 double, mean_score double
        """
        return self.table("hours", schema, ["model", "hour_start"])

    def source(self) -> DataFrame:
        valid_score = F.when(is_valid_score(), F.col("score"))
        return (
            self.feed("bid_scores")
            .groupBy("model", hour_start("bid_time").alias("hour_start"))
            .agg(
                F.count_if(~is_valid_score()).alias("unusable"),
                *confusion_counts(valid_score > DEFAULT_THRESHOLD),
                F.avg(valid_score).alias("mean_score"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            # Force evaluation to update the state store, since a replayed batch may skip the write.
            updates_df.count()
            self.hours.write_batch(updates_df.select("*", Confusion().f1()), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()
