"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import itertools
import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gavel.sources.commits import VersionedTable
from gavel.streaming import sql
from gavel.streaming.auctions import AuctionBoard, ClosedAuctions
from gavel.streaming.bidders import BidderWindows
from gavel.streaming.bids import BidIngest
from gavel.streaming.features import BidFeatures
from gavel.streaming.monitor import ConfusionMonitor
from tests.compare import (
    as_tuples,
    assert_matches_sql,
    measure_bytes_read,
    run_sql,
)
from tests.rows import (
    add_files,
    at,
    auction_message,
    bid_message,
    read_rows,
    source_auction,
)

NUM_BATCHES = 3


@pytest.fixture(scope="module")
def scattered_dir(awkward_dir, tmp_path_factory) -> str:
    """Split each edge-case feed into several files so that many messages arrive out of order."""
    data_dir = tmp_path_factory.mktemp("scattered")
    for name in ("auction_feed", "bid_feed", "bid_scores"):
        rows = read_rows(awkward_dir, name)
        random.Random(0).shuffle(rows)
        for batch in range(NUM_BATCHES):
            batch_rows = [
                row
                for row in rows
                if -row.get("feed_id", row.get("price")) % NUM_BATCHES == batch
            ]
            add_files(data_dir, **{name: batch_rows})
    return add_files(
        data_dir, source_auctions=read_rows(awkward_dir, "source_auctions")
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        pytest.param(BidIngest, sql.STREAM_BID_INGEST, id="ingest"),
        pytest.param(AuctionBoard, sql.STREAM_AUCTION_STATE, id="board"),
        pytest.param(ClosedAuctions, sql.STREAM_CLOSED_AUCTIONS, id="closed"),
        pytest.param(BidFeatures, sql.STREAM_BID_FEATURES, id="features"),
        pytest.param(BidderWindows, sql.STREAM_USER_WINDOWS, id="windows"),
        pytest.param(ConfusionMonitor, sql.STREAM_CONFUSION_MONITOR, id="monitor"),
    ],
)
def test_output_is_exactly_once_despite_failure_after_any_write(
    spark, scattered_dir, tmp_path, monkeypatch, job, expected
):
    original_write_batch = VersionedTable.write_batch

    def write_then_fail(table, df, version):
        is_first_attempt = table.log.next_version() == version
        written = original_write_batch(table, df, version)
        if is_first_attempt and version == 1:
            raise InterruptedError("stopped by the test")
        return written

    monkeypatch.setattr(VersionedTable, "write_batch", write_then_fail)
    # Make the interrupted batch also trigger table compaction.
    monkeypatch.setattr("gavel.sources.commits.FOLD_FACTOR", 2)
    num_failures, result_df = 0, None
    while result_df is None:
        try:
            result_df = job(
                spark, scattered_dir, str(tmp_path), files_per_batch=1
            ).catch_up()
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
            num_failures += 1
    assert num_failures > 0
    assert_matches_sql(result_df, expected, scattered_dir)


@pytest.mark.parametrize(
    "job", [AuctionBoard, ClosedAuctions, BidFeatures, BidderWindows]
)
def test_incremental_bytes_read_do_not_scale_with_history(spark, tmp_path, job):
    def make_bid_messages(first_id: int, last_id: int) -> list[dict]:
        return [
            bid_message(
                n, 1, f"{n / 100:.2f}", at(seconds=n * n % 10**7), f"bidder {n // 3}"
            )
            for n in range(first_id, last_id + 1)
        ]

    bytes_read = []
    for history_size in (8_000, 160_000):
        run_dir = tmp_path / str(history_size)
        auctions = {
            "source_auctions": [source_auction(1)],
            "auction_feed": [auction_message(1, 1)],
        }
        data_dir = add_files(
            run_dir, bid_feed=make_bid_messages(1, history_size), **auctions
        )
        streaming_job = job(spark, data_dir, str(run_dir / "output"))
        streaming_job.catch_up()
        add_files(
            run_dir, bid_feed=make_bid_messages(history_size + 1, history_size + 1)
        )
        bytes_read.append(measure_bytes_read(spark, streaming_job.catch_up))
    assert 0 < bytes_read[1] < 2.5 * bytes_read[0]


def test_late_and_superseded_bids_update_dependent_feature_rows(spark, tmp_path):
    rng = random.Random(0)
    feed_ids = rng.sample(range(1000), 240)
    for batch in itertools.batched(feed_ids, 60):
        bid_fields = ((n, rng.randrange(20), f"0.0{rng.randrange(10)}") for n in batch)
        rows = [
            bid_message(*fields, at(seconds=fields[0]), rng.choice("abc"))
            for fields in bid_fields
        ]
        add_files(tmp_path, bid_feed=rows)
    data_dir = add_files(tmp_path, source_auctions=map(source_auction, range(20)))
    features_df = BidFeatures(
        spark, data_dir, str(tmp_path / "output"), files_per_batch=1
    ).catch_up()
    assert_matches_sql(features_df, sql.STREAM_BID_FEATURES, data_dir)


def test_running_job_processes_new_files(spark, tmp_path):
    data_dir = add_files(tmp_path, bid_feed=[bid_message(2, 1, "0.03", at(), "bob")])
    state_job = AuctionBoard(spark, data_dir, str(tmp_path / "board"))
    query = state_job.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert as_tuples(state_job.result(), "leader", "missing") == [("bob", 2)]
        late_bids = [
            bid_message(1, 1, "0.03", at(), "ann"),
            bid_message(3, 1, "0.01", at()),
        ]
        # The file is moved in from an archive, with its old modification time.
        (archived_file,) = Path(
            add_files(tmp_path / "archive", bid_feed=late_bids)
        ).glob("*/*.parquet")
        os.utime(archived_file, (1, 1))
        archived_file.rename(tmp_path / "bid_feed.parquet" / "archived.parquet")
        query.processAllAvailable()
        assert as_tuples(state_job.result(), "leader", "missing") == [("ann", 1)]
    finally:
        query.stop()


def test_rejected_and_late_rows_are_tracked(spark, tiny_dir, tmp_path):
    ingest_job = BidIngest(spark, tiny_dir, str(tmp_path / "ingest"))
    windows_job = BidderWindows(spark, tiny_dir, str(tmp_path / "windows"))
    ingest_job.catch_up()
    windows_job.catch_up()

    feed = run_sql("FROM bid_feed", tiny_dir).to_pandas()
    incomplete_rows = feed[feed.isna().any(axis=1)]
    complete_rows = feed.dropna()
    reasons = dict.fromkeys(incomplete_rows.feed_id, "missing_value")
    reasons |= dict.fromkeys(
        complete_rows[complete_rows.price < 0].feed_id, "negative_price"
    )
    assert as_tuples(ingest_job.rejected.read(), "feed_id", "reason") == sorted(
        reasons.items()
    )
    delays = (feed.received_at - feed.bid_time).dt.total_seconds()
    assert windows_job.late_rows() == (delays > 3600).sum() > 0
