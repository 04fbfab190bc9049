"""Test SimHash, the pigeonhole join and connected components against brute-force references."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from gavel.llm import pigeonhole
from gavel.llm.components import connected_components
from gavel.llm.queries import near_copies
from gavel.llm.simhash import compute_simhash, find_near_duplicates
from gavel.sources.scratch import Scratch
from gavel.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    sort_rows,
    write_tables,
)
from tests.rows import read_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def clustered_fingerprints() -> list[int]:
    """Generate sparse fingerprint clusters and one dense cluster that varies in only ten bits."""
    rng = random.Random(0)
    fingerprints = {0, 2**64 - 1, 2**63, 2**63 - 1}
    for center in (rng.getrandbits(64) for _ in range(40)):
        fingerprints |= {
            center ^ sum(1 << n for n in rng.sample(range(64), k % 4)) for k in range(8)
        }
    varying_bits = rng.sample(range(64), 10)
    fingerprints |= {
        center ^ sum(rng.getrandbits(1) << n for n in varying_bits) for _ in range(200)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d", generate_prose(0, 40_000)],
    ids=lambda _: "text",
)
def test_simhash_matches_reference(text):
    assert compute_simhash((text or "").encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(("parts", "distance"), [(1, 2), (2, 2), (3, 2), (4, 5)])
def test_thresholds_minimize_cost_under_pigeonhole_constraint(parts, distance):
    costs = np.random.default_rng(0).random((parts, distance + 2, 50)).cumsum(axis=1)
    thresholds = pigeonhole.optimize_thresholds(costs, distance)
    allocations = itertools.product(range(distance + 2), repeat=parts)
    feasible_costs = [
        costs[range(parts), alloc].sum(axis=0)
        for alloc in allocations
        if sum(alloc) == distance + 1
    ]
    assert (thresholds.sum(axis=0) == distance - parts + 1).all()
    actual_costs = np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    )
    np.testing.assert_allclose(actual_costs, np.min(feasible_costs, axis=0))


def test_correlated_bits_share_a_partition_where_frequent_values_cost_more():
    bits = np.random.default_rng(0).integers(2, size=(20_000, 64))
    bits[:10_000, ::2] = 1
    partitions = pigeonhole.partition_correlated_bits(bits.T @ bits, len(bits), 2)
    assert sorted(partitions[0]) == list(range(0, 64, 2))
    fingerprints = np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
    estimator = pigeonhole.CandidateCountEstimator(
        partitions, pigeonhole.segment_histograms(partitions, fingerprints), 2
    )
    assert (
        estimator.costs(fingerprints[:1])[0, 1]
        > 1000
        > estimator.costs(fingerprints[-1:])[0, 1]
    )


def test_larger_corpus_uses_fewer_bit_partitions():
    assert [pigeonhole.part_count(size, 2) for size in (0, 10**6, 10**10)] == [3, 3, 2]


@pytest.mark.parametrize(
    ("distance", "parts", "bucket_size"), [(2, 3, 256), (2, 3, 2), (2, 2, 8), (3, 3, 4)]
)
def test_hamming_pairs_match_brute_force(
    spark, monkeypatch, distance, parts, bucket_size
):
    monkeypatch.setattr(pigeonhole, "part_count", lambda *_: parts)
    fingerprints = clustered_fingerprints()
    pairs = itertools.combinations(sorted(fingerprints), 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    with Scratch(spark, "test") as scratch:
        fingerprints_df = scratch.keep(
            create_small_df(spark, zip(fingerprints), "fingerprint bigint").coalesce(2)
        )
        pairs_df = pigeonhole.find_hamming_pairs(
            fingerprints_df, distance, scratch, bucket_size
        )
        assert set(sort_rows(pairs_df)) == expected


def test_connected_components_of_chain_and_star_without_broadcast_joins(
    spark, monkeypatch
):
    monkeypatch.setattr("gavel.operators.joins._MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("gavel.operators.joins._ROWS_PER_SALT", 50)
    edges = (
        [(n, n + 1) for n in range(30)]
        + [(1000, 1001 + n) for n in range(300)]
        + [(7, 7)]
    )
    with Scratch(spark, "test") as scratch:
        components_df = connected_components(
            create_small_df(spark, edges, "a bigint, b bigint"), scratch
        )
        component_ids = dict(components_df.collect())
    assert len(component_ids) == 332 and component_ids[0] != component_ids[1000]
    assert all(component_ids[a] == component_ids[b] for a, b in edges)


def test_near_duplicate_report_matches_brute_force(spark, tiny_dir, tmp_path):
    similar_texts = [generate_prose(0, num_words) for num_words in range(1000, 1200, 5)]
    texts = dict(
        enumerate(
            [*(row["text"] for row in read_rows(tiny_dir, "documents")), *similar_texts]
        )
    )
    data_dir = write_tables(
        tmp_path, documents=create_documents_df(spark, texts.items())
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sort_rows(near_copies(spark, data_dir)) == sort_rows(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (4, None),
        (3, ""),
        (9, " \n"),
        (7, "a b"),
        (7, "a b"),
        (None, "A  B"),
        (None, "lone"),
    ]
    components_df = find_near_duplicates(create_documents_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    expected = [(4, 3), (3, 3), (9, 3), (7, 7), (7, 7), (None, 7), (None, None)]
    assert sort_rows(components_df) == sort_rows(expected)
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
