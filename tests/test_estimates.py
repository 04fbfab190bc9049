"""Test sketches, sampling and clustering against exact or brute-force results."""

import numpy as np
import pandas as pd
import pytest

from gavel.analytics import queries as analytics
from gavel.evaluation import queries as evaluation
from gavel.features.queries import approx_split_boundaries
from gavel.features.sql import AUCTION_SPLITS, WITH_BIDS
from tests.awkward import NAMES
from tests.compare import as_tuples, assert_matches_sql, run_sql
from tests.rows import add_files, at, auction, bid, score

USABLE_SCORES_SQL = "FROM bid_scores WHERE NOT isnan(score) AND score BETWEEN 0 AND 1"


def test_sample_is_deterministic_and_contains_only_eligible_rows(spark, awkward_dir):
    sql = f"SELECT model, auction_id, price, label, score {USABLE_SCORES_SQL} AND split = 'val'"
    eligible_pdf = run_sql(sql, awkward_dir).to_pandas()
    sample = as_tuples(evaluation.sample_scores(spark, awkward_dir))
    assert set(sample) <= set(eligible_pdf.itertuples(index=False))
    assert (
        len(set(sample))
        == len(sample)
        == eligible_pdf.groupby("model").size().clip(upper=10).sum()
    )
    assert sample == as_tuples(evaluation.sample_scores(spark, awkward_dir))
    assert sample != as_tuples(evaluation.sample_scores(spark, awkward_dir, seed=1))


def assert_near_rank(values: pd.Series, estimate, quantile: float) -> None:
    assert (values == estimate).any()
    assert (values < estimate).mean() <= quantile + 0.001
    assert (values <= estimate).mean() >= quantile - 0.001


def test_gap_quantiles_are_within_rank_tolerance(spark, awkward_dir):
    sql = f"""{WITH_BIDS}
        SELECT hour(bid_time) AS bid_hour, final_bid,
               (epoch_us(bid_time) - epoch_us(previous_time)) / 1e6 AS gap
        FROM placed WHERE gap IS NOT NULL"""
    groups = (
        run_sql(sql, awkward_dir).to_pandas().groupby(["bid_hour", "final_bid"]).gap
    )
    quantiles = analytics.approx_gap_quantiles(spark, awkward_dir).collect()
    assert len(quantiles) == 4 * len(groups)
    for row in quantiles:
        gaps = groups.get_group((row.bid_hour, row.final_bid))
        assert row.gaps == len(gaps)
        assert_near_rank(gaps, row.gap_seconds, row.percentile / 100)


def test_split_boundaries_are_within_rank_tolerance(spark, awkward_dir):
    start_times = run_sql(AUCTION_SPLITS, awkward_dir).to_pandas().dropna().start_time
    cutoffs = {
        row.boundary: row
        for row in approx_split_boundaries(spark, awkward_dir).collect()
    }
    for boundary, quantile in (("train_end", 0.6), ("val_end", 0.8)):
        cutoff = cutoffs[boundary]
        assert (cutoff.auctions, cutoff.auctions_through) == (
            len(start_times),
            (start_times <= cutoff.cut_time).sum(),
        )
        assert_near_rank(start_times, cutoff.cut_time, quantile)


def test_active_bidder_estimates_are_within_tolerance_in_every_window(
    spark, awkward_dir
):
    sql = """
        SELECT start, count(*), count(DISTINCT username), count(DISTINCT auction_id)
        FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, bid_time)
                        - INTERVAL 30 MINUTE * unnest(range(192)) AS start FROM bids)
        GROUP BY start ORDER BY start"""
    exact = [tuple(row.values()) for row in run_sql(sql, awkward_dir).to_pylist()]
    estimated = as_tuples(analytics.approx_active_bidders(spark, awkward_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        pytest.approx(row[2:], rel=0.01) for row in exact
    ]


def test_sketches_stay_accurate_with_more_bidders_than_counters(spark, tmp_path):
    bid_counts = dict(
        zip(NAMES, [33_000, 500, 501, 900, 299, 700, 100, 10], strict=True)
    )
    usernames = [name for name, count in bid_counts.items() for _ in range(count)]
    usernames += [f"guest{n}" for n in range(100_000 - len(usernames))]
    shuffled_indices = np.random.default_rng(0).permutation(len(usernames))
    data_dir = add_files(
        tmp_path, bids=[bid(1, int(n), at(), usernames[n]) for n in shuffled_indices]
    )

    assert as_tuples(analytics.approx_heavy_bidders(spark, data_dir)) == [
        (name, pytest.approx(count, abs=50), 100_000)
        for name, count in sorted(bid_counts.items())
        if count >= 500
    ]
    first_window = analytics.approx_active_bidders(spark, data_dir).first()
    assert first_window.bidders == pytest.approx(len(set(usernames)), rel=0.03)


def test_bidder_segments_have_low_inertia_and_exact_centroid_distances(
    spark, small_dir
):
    segments_df = analytics.bidder_segments(spark, small_dir)
    bidders_pdf = segments_df.toPandas()
    totals_sql = f"""{WITH_BIDS}
        SELECT username, count(*) AS total_spend, count(DISTINCT auction_id) AS auctions,
               count(*) FILTER (final_bid) AS wins, avg(price) AS avg_bid_price
        FROM placed GROUP BY username
    """
    assert_matches_sql(segments_df.drop("segment", "distance"), totals_sql, small_dir)
    features = np.c_[
        np.log1p(bidders_pdf[["total_spend", "auctions", "wins"]]),
        bidders_pdf.avg_bid_price,
    ]
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
    centroids = np.array(
        [
            scaled_features[bidders_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    distances = np.linalg.norm(scaled_features[:, None] - centroids, axis=2)
    assert list(bidders_pdf.distance) == pytest.approx(
        distances[bidders_pdf.index, bidders_pdf.segment]
    )
    assert (distances.argmin(axis=1) == bidders_pdf.segment).mean() >= 0.95
    assert (bidders_pdf.distance**2).sum() <= 0.35 * (scaled_features**2).sum()


def test_identical_bidders_share_one_segment(spark, tmp_path):
    bids = [bid(n, 1, at(), name) for n, name in enumerate(NAMES)]
    data_dir = add_files(tmp_path, auctions=map(auction, range(len(NAMES))), bids=bids)
    segments_df = analytics.bidder_segments(spark, data_dir).select(
        "username", "segment", "distance"
    )
    assert as_tuples(segments_df) == [(name, 0, 0.0) for name in sorted(NAMES)]
