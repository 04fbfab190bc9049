"""Tests for batch job outputs, idempotency and recovery after an interruption."""

import csv
import inspect
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gavel.cli import build_parser, main
from gavel.features.dataset import FEATURE_TABLE_COLUMNS
from gavel.features.sql import SPLIT_SUMMARY
from gavel.ingest.raw import MONEY_COLUMNS
from gavel.plans import load, stages
from gavel.plans.sql import LOAD_BID_FEED
from gavel.sources.commits import CommitLog
from tests.awkward import MALFORMED_TEXTS
from tests.compare import (
    as_tuples,
    assert_matches_sql,
    f1_at_each_threshold,
    pairwise_auc,
    run_sql,
)
from tests.rows import (
    add_files,
    at,
    auction_message,
    bid,
    bid_message,
    read_rows,
    score,
    source_auction,
)

RAW_NAMES = {"bid_time": "timestamp"}


def write_raw_snapshots(
    source_dir: str, target_dir: Path, **overrides: pa.Array
) -> list[str]:
    """Write snapshots in an external schema: int32 ids, unsigned money columns and `RAW_NAMES`."""
    raw_types = dict.fromkeys(MONEY_COLUMNS, pa.uint64()) | {"auction_id": pa.int32()}
    target_dir.mkdir()
    for name in ("auctions", "bids"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        columns = {
            RAW_NAMES.get(c.name, c.name): overrides.get(c.name)
            or table[c.name].cast(raw_types.get(c.name, c.type))
            for c in table.schema
        }
        pq.write_table(pa.table(columns), target_dir / f"{name}.parquet")
    return [str(target_dir / "auctions.parquet"), str(target_dir / "bids.parquet")]


def test_auction_and_bid_feeds_propagate_to_prepared_tables(spark, tmp_path):
    data_dir = add_files(
        tmp_path / "data",
        source_auctions=[source_auction(1, at(days=-5))],
        source_bids=[bid(1, "0.01", at(days=-5))],
        auction_feed=[auction_message(1, 2)],
        bid_feed=[
            bid_message(n, 2 + n // 3, f"0.0{n}", at(seconds=n)) for n in (1, 2, 3)
        ],
    )
    loaded_dir, snapshots_dir, prepared_dir = (
        str(tmp_path / name) for name in ("a", "b", "c")
    )
    main(["load-auctions", data_dir, loaded_dir])
    main(["load-bids", data_dir, loaded_dir])
    main(["extract", loaded_dir, snapshots_dir, "--unique-bids"])
    main(["prepare", snapshots_dir, prepared_dir, "--direction", "trailing"])
    rows = sorted(
        (r["auction_id"], r["price"], r["split"])
        for r in read_rows(prepared_dir, "splits")
    )
    assert rows == [(2, 1, "train"), (2, 2, "train")]


def test_load_bids_is_idempotent(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path)
    first, second = (load.load_bids(spark, awkward_dir, output_dir) for _ in range(2))
    assert (
        sum(first.values())
        == sum(second.values())
        == len(read_rows(awkward_dir, "bid_feed"))
    )
    assert first["added"] > 0 == second["added"]
    assert json.loads((tmp_path / "bid_load.json").read_text()) == second
    assert_matches_sql(
        load.bid_table(spark, output_dir).read(), LOAD_BID_FEED, awkward_dir
    )
    rejected_df = (
        load.rejected_bid_table(spark, output_dir).read().where("feed_id < 100")
    )
    assert as_tuples(rejected_df, "feed_id", "reason") == [
        (7, "negative_price"),
        (10, "unknown_auction"),
        *((feed_id, "missing_value") for feed_id in (11, 12, 13, 14)),
    ]


def test_load_auctions_ignores_stale_updates(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "loaded")
    load.load_auctions(spark, awkward_dir, output_dir)
    rejected_df = (
        load.rejected_auction_table(spark, output_dir).read().where("feed_id < 100")
    )
    invalid_fields = [
        "id",
        "id",
        *(name for name, texts in MALFORMED_TEXTS.items() for _ in texts),
    ]
    assert [faults for _, faults in as_tuples(rejected_df, "feed_id", "faults")] == [
        [name] for name in invalid_fields
    ]

    add_files(tmp_path, auction_feed=read_rows(awkward_dir, "auction_feed"))
    updates = [
        auction_message(90, 1, at(hours=1), name="older"),
        auction_message(91, 30, at(hours=1), name="newer"),
        auction_message(92, 31, name="new"),
    ]
    report = load.load_auctions(
        spark, add_files(tmp_path, auction_feed=updates), output_dir
    )
    assert (report["added"], report["replaced"]) == (1, 1)
    auctions_df = (
        load.auction_table(spark, output_dir).read().where("id IN (1, 30, 31)")
    )
    assert as_tuples(auctions_df, "id", "name") == [
        (1, "Kite"),
        (30, "newer"),
        (31, "new"),
    ]


def test_run_stages_resumes_after_interruption(spark, tiny_dir, tmp_path, monkeypatch):
    original_score = stages.score

    def score_then_fail(*args):
        original_score(*args, ["val"])
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(stages, "score", score_then_fail)
        stages.run_stages(spark, tiny_dir, str(tmp_path))
    overview = stages.run_stages(spark, tiny_dir, str(tmp_path)).collect()

    attempts = {stage.name: len(list(stage.glob("v*"))) for stage in tmp_path.iterdir()}
    assert attempts == {
        "snapshots": 1,
        "prepared": 1,
        "model": 1,
        "scores": 2,
        "reports": 1,
    }
    snapshots_dir, scores_dir = (
        CommitLog(spark, str(tmp_path / name)).latest().folder
        for name in ("snapshots", "scores")
    )
    split_sizes = run_sql(SPLIT_SUMMARY, snapshots_dir).to_pandas().set_index("split")
    scores_by_split = dict(
        list(pd.DataFrame(read_rows(scores_dir, "bid_scores")).groupby("split"))
    )
    threshold = np.argmax(
        f1_at_each_threshold(scores_by_split["val"].label, scores_by_split["val"].score)
    )
    assert {row.split for row in overview} == {"train", "val", "test"}
    for row in overview:
        scores = scores_by_split[row.split]
        assert list(row[1:4]) == list(
            split_sizes.loc[row.split, ["auctions", "bids", "positives"]]
        )
        assert row.auc == pytest.approx(pairwise_auc(scores.label, scores.score))
        assert row.f1 == pytest.approx(
            f1_at_each_threshold(scores.label, scores.score)[threshold]
        )
        assert row.threshold_pct == threshold


def test_prepare_from_the_command_line(spark, tiny_dir, tmp_path):
    main(["prepare", tiny_dir, str(tmp_path), "--direction", "forward"])
    assert list(read_rows(tmp_path, "features")[0]) == FEATURE_TABLE_COLUMNS
    assert {row["split"] for row in read_rows(tmp_path, "splits")} == {
        "train",
        "val",
        "test",
    }
    usernames = [row["username"] for row in read_rows(tmp_path, "user_stats")]
    assert usernames and usernames == sorted(usernames)


def test_report_from_the_command_line(spark, tiny_dir, tmp_path, capsys):
    main(["report", "loss_accuracy", tiny_dir, str(tmp_path)])
    assert len(read_rows(tmp_path, "loss_accuracy")) == 4
    assert "log_loss" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "extract in out --unique-bids",
        "extract-database out --database {login}",
        "refresh old in out",
        "run-all in out",
        "load-bids in out",
        "load-auctions in out",
        "prepare in out --direction trailing --true-clock",
        "update-features in out",
        "standardize in out",
        "train in out --weighting none",
        "train-linear in out --epochs 3 --weighting value",
        "train-sequence in out --wide --replicas 64 --batch-size 32768 --rate 0.004",
        "score model in out --saved checkpoints",
        "publish-scores in out --model a=one --model b=two",
        "load-and-prepare in out",
        "train-live in out",
        "select-model in out",
        "score model in out",
        "evaluate in out",
        "calibrate in out",
        "stream bid-ingest in out",
    ],
)
def test_subcommand_options_match_job_signature(line, tmp_path):
    db_config_path = tmp_path / "database.json"
    db_config_path.write_text('{"url": "jdbc:derby:memory:example"}')
    options = vars(build_parser().parse_args(line.format(login=db_config_path).split()))
    inspect.signature(options.pop("job")).bind(None, **options)
