"""Multi-stage pipelines in which each stage reads the previous stage's output."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.evaluation.curves import exact_areas
from gavel.evaluation.scores import GROUP_KEYS
from gavel.evaluation.thresholds import Confusion, sweep
from gavel.features.bidders import Direction
from gavel.features.splits import VAL, filter_splits, rank_auctions
from gavel.functions.clock import parse_clock_time
from gavel.ingest.snapshots import (
    DEFAULT_CUTOFF,
    auction_origins,
    bid_is_negative,
    one_bid_per_cent,
    placed_after,
)
from gavel.plans.evaluate import evaluate
from gavel.plans.extract import extract
from gavel.plans.load import auction_table, bid_table, load_auctions, load_bids
from gavel.plans.prepare import prepare_splits
from gavel.plans.train import fit, score
from gavel.quality.completeness import summarize_bids
from gavel.sources.commits import CommitLog
from gavel.sources.scratch import releasing_scratch
from gavel.sources.tables import read_table, table_path, write_table

_logger = logging.getLogger(__name__)


@releasing_scratch()
def feeds_to_splits(
    spark: SparkSession, data_dir: str, output_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Load both feeds, extract snapshots and prepare dataset splits with trailing windows.

    The stages write to `loaded`, `snapshots` and `prepared`. The returned `overview` has one row
    per extracted auction: its origin, how many of its bids came from the feed, its split if it is
    complete, and its row count in the dataset.
    """
    loaded_dir = f"{output_dir}/loaded"
    prepared_dir = f"{output_dir}/prepared"
    load_auctions(spark, data_dir, loaded_dir)
    load_bids(spark, data_dir, loaded_dir)
    auctions, bids, snapshot_dir = extract(
        spark, loaded_dir, f"{output_dir}/snapshots", cutoff, True
    )
    dataset = prepare_splits(spark, snapshot_dir, prepared_dir, Direction.TRAILING)

    source_auctions = read_table(spark, data_dir, "source_auctions")
    feed_auctions = (
        auction_table(spark, loaded_dir).read().filter("feed_id IS NOT NULL")
    )
    is_extractable = placed_after(parse_clock_time(cutoff)) & ~bid_is_negative()
    bids_with_feed_id = one_bid_per_cent(
        bid_table(spark, loaded_dir).read().filter(is_extractable)
    )
    overview = auctions.select("auction_id", "start_time", "end_time")
    for auction_details in (
        auction_origins(
            *(
                df.selectExpr("id AS auction_id")
                for df in (source_auctions, feed_auctions)
            )
        ),
        summarize_bids(
            bids_with_feed_id, F.count("feed_id").alias("fed_entries")
        ).select("auction_id", "entries", "fed_entries", "max_price"),
        rank_auctions(auctions, bids).select("auction_id", "split"),
        dataset.groupBy("auction_id").agg(F.count("*").alias("prepared_rows")),
    ):
        overview = overview.join(auction_details, "auction_id", "left")
    filled_overview = overview.fillna(0, ["entries", "fed_entries", "prepared_rows"])
    return write_table(filled_overview, output_dir, "overview")


def run_stages(
    spark: SparkSession, source_dir: str, output_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Extract, prepare, train, score and report; return each split's size and metrics.

    A stage is complete once its entire output is committed, and only for the input it was built
    from. A restart therefore skips completed stages, and rerunning a stage also reruns all
    downstream stages. Use a new `output_dir` when the source tables have changed.
    """

    def run_stage(name: str, input_id: str, stage_fn: Callable[[str], object]) -> str:
        commit_log = CommitLog(spark, f"{output_dir}/{name}")
        metadata = {"made_from": input_id}
        latest_commit = commit_log.latest()
        if latest_commit and latest_commit.note == metadata:
            _logger.info("Stage %s is already finished", name)
            return latest_commit.folder
        _logger.info("Running stage %s", name)
        with commit_log.commit(metadata) as path:
            stage_fn(path)
        return path

    snapshot_dir = run_stage(
        "snapshots",
        f"{source_dir} after {cutoff}",
        lambda path: extract(spark, source_dir, path, cutoff, unique_bids=True),
    )
    prepared_dir = run_stage(
        "prepared",
        snapshot_dir,
        lambda path: prepare_splits(spark, snapshot_dir, path, Direction.TRAILING),
    )
    model_dir = run_stage(
        "model", prepared_dir, lambda path: fit(spark, prepared_dir, path)
    )
    scores_dir = run_stage(
        "scores", model_dir, lambda path: score(spark, model_dir, prepared_dir, path)
    )
    report_dir = run_stage(
        "reports", scores_dir, lambda path: _write_report(spark, scores_dir, path)
    )
    return spark.read.parquet(table_path(report_dir, "overview"))


def _write_report(spark: SparkSession, scores_dir: str, report_dir: str) -> None:
    val_result = filter_splits(evaluate(spark, scores_dir, report_dir), VAL).first()
    scores = read_table(spark, scores_dir, "bid_scores")
    # With no validation bids, all thresholds tie, so fall back to the lowest.
    counts = sweep(scores).filter(
        F.col("threshold_pct") == (val_result.threshold_pct if val_result else 0)
    )
    overview = counts.join(
        exact_areas(scores, precision=False), list(GROUP_KEYS)
    ).select(
        "split",
        # Every auction has exactly one positive label.
        F.col("positives").alias("auctions"),
        (F.col("positives") + F.col("negatives")).alias("bids"),
        "positives",
        "auc",
        Confusion().f1(),
        "threshold_pct",
    )
    write_table(overview, report_dir, "overview")
