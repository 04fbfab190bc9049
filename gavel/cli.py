"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gavel.analytics import queries as analytics
from gavel.evaluation import queries as evaluation
from gavel.features import queries as features
from gavel.features.auctions import CLOCK_PERIODS
from gavel.features.bidders import Direction
from gavel.ingest.snapshots import DEFAULT_CUTOFF
from gavel.plans import evaluate, extract, load, prepare, stages, train
from gavel.quality import queries as quality
from gavel.session import build_session
from gavel.sources.database import Database
from gavel.sources.tables import write_table
from gavel.streaming.auctions import AuctionBoard, ClosedAuctions
from gavel.streaming.bidders import BidderWindows
from gavel.streaming.bids import BidIngest
from gavel.streaming.features import BidFeatures, BidScores, fit_live_model
from gavel.streaming.monitor import ConfusionMonitor
from gavel.training import queries as training
from gavel.training.epochs import EPOCHS
from gavel.training.sequence import WIDE_NETWORK, Schedule
from gavel.training.weights import Weighting

REPORTS = {
    name: query
    for module in (quality, features, training, evaluation, analytics)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "bid-ingest": BidIngest,
    "auction-board": AuctionBoard,
    "closed-auctions": ClosedAuctions,
    "bid-features": BidFeatures,
    "bid-scores": BidScores,
    "bidder-windows": BidderWindows,
    "confusion-monitor": ConfusionMonitor,
}

_KEY_VALUE_OPTION = {"action": "append", "type": lambda text: text.split("=", 1)}

# Omitted options are not passed to the job, so its own defaults apply.
_OPTIONS = {
    "--cutoff": {
        "help": f"leave out the bids up to this time; default: {DEFAULT_CUTOFF}"
    },
    "--unique-bids": {
        "action": "store_true",
        "help": "keep one bid per auction and cent",
    },
    "--database": {
        "type": lambda path: Database(**json.loads(Path(path).read_text())),
        "required": True,
        "help": "a JSON file with url, and optionally properties, connections and the table names",
    },
    "--direction": {
        "type": Direction,
        "choices": list(Direction),
        "required": True,
        "help": "the four days that describe a bidder; forward leaks the label",
    },
    "--true-clock": {
        "dest": "periods",
        "action": "store_const",
        "const": CLOCK_PERIODS,
        "help": "encode start times on circles of 24 hours and 60 minutes",
    },
    "--epochs": {"type": int, "help": f"default: {EPOCHS}"},
    "--wide": {
        "dest": "network",
        "action": "store_const",
        "const": WIDE_NETWORK,
        "help": "use 128 units in every layer",
    },
    "--weighting": {
        "type": Weighting,
        "choices": list(Weighting),
        "help": "default: class",
    },
    **{
        f"--{name.replace('_', '-')}": {
            "type": type(default),
            "help": f"default: {default}",
        }
        for name, default in asdict(Schedule()).items()
    },
    "--model": {
        **_KEY_VALUE_OPTION,
        "dest": "models",
        "metavar": "NAME=FOLDER",
        "required": True,
    },
    "--column": {
        **_KEY_VALUE_OPTION,
        "dest": "columns",
        "metavar": "NAME=NAME_IN_FILE",
    },
    "--saved": {"choices": ["last", "checkpoints"], "help": "default: last"},
    "--interval": {"help": "such as '1 minute'; default: stop when caught up"},
}

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified by `argv` and print its summary, if any."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gavel").setLevel(logging.INFO)
    job = options.pop("job")
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS)
    elif isinstance(result, extract.Snapshots):
        print(result.folder)
    elif result is not None:
        print(json.dumps(result, default=str))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand's argument names match its job's parameters."""
    parser = argparse.ArgumentParser(
        prog="gavel", description="Jobs on pay-per-bid auction logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable, arguments: str, names: Collection[str] = ()
    ) -> None:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help="%(choices)s"
            )
        for argument in arguments.split():
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))

    add_command("run-all", stages.run_stages, "source_dir output_dir --cutoff")
    add_command(
        "extract", extract.extract, "source_dir output_dir --cutoff --unique-bids"
    )
    add_command(
        "extract-database",
        extract.extract_database,
        "output_dir --database --cutoff --unique-bids",
    )
    add_command(
        "import",
        extract.import_snapshots,
        "auctions_path bids_path output_dir --column",
    )
    add_command(
        "refresh", extract.refresh, "snapshot_dir source_dir output_dir --cutoff"
    )
    add_command("load-bids", load.load_bids, "data_dir output_dir")
    add_command("load-auctions", load.load_auctions, "data_dir output_dir")
    add_command(
        "load-and-prepare", stages.feeds_to_splits, "data_dir output_dir --cutoff"
    )
    add_command(
        "prepare", prepare.prepare, "snapshot_dir output_dir --direction --true-clock"
    )
    add_command("update-features", prepare.update_features, "snapshot_dir store_path")
    add_command("standardize", train.scale_inputs, "prepared_dir output_dir")
    add_command("train", train.train, "prepared_dir output_dir --weighting")
    add_command(
        "train-linear",
        train.train_linear,
        "prepared_dir output_dir --epochs --weighting",
    )
    add_command(
        "train-sequence",
        train.train_sequence,
        "prepared_dir output_dir --epochs --weighting --wide "
        "--batch-size --replicas --local-batches --rate --seed",
    )
    add_command("train-live", fit_live_model, "snapshot_dir output_dir")
    add_command("select-model", train.select_model, "prepared_dir model_path")
    add_command("score", train.score, "model_path prepared_dir output_dir --saved")
    add_command(
        "publish-scores", train.publish_scores, "prepared_dir output_dir --model"
    )
    add_command("evaluate", evaluate.evaluate, "scores_dir report_dir")
    add_command("calibrate", evaluate.recalibrate, "scores_dir output_dir")
    add_command("report", _report, "data_dir output_dir", names=REPORTS)
    add_command("stream", _stream, "data_dir output_dir --interval", names=STREAMS)
    return parser


def _report(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run the named query and write its result as a Parquet table."""
    return write_table(REPORTS[name](spark, data_dir), output_dir, name)


def _stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> None:
    """Run the named streaming job to update its output table from the live feeds."""
    STREAMS[name](spark, data_dir, output_dir).start(interval).awaitTermination()
