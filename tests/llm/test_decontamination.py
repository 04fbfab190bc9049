"""Tests for benchmark leak detection, using a naive edit-distance search as the reference."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gavel.llm.decontamination import (
    ItemIndex,
    LeakSearchConfig,
    find_leaks,
    split_words,
)
from gavel.llm.queries import benchmark_leaks
from gavel.llm.walks import RandomWalk, find_best_alignment
from gavel.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    sort_rows,
    with_conflicting_columns,
)
from tests.rows import read_rows

WORDS = st.lists(st.integers(0, 3), max_size=80)


def reference_alignment(item: list, text: list) -> tuple[int, int]:
    prev_row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        row = [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_word != item_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row), prev_row.index(min(prev_row))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Corrupt `text` with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = generate_prose(rng.random(), 1)
        words[pos : pos + 1] = rng.choice([[new_word], [], [new_word, words[pos]]])
    return " ".join(words)


def create_items_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id bigint, text string")
    )


@given(WORDS.filter(len), WORDS)
def test_alignment_matches_reference_implementation(item, text):
    assert find_best_alignment(item, text) == reference_alignment(item, text)


def test_merged_walks_produce_same_keys_as_separate_walks():
    rng = np.random.default_rng(0)
    codes = rng.integers(2**32, size=20, dtype=np.uint32)[rng.integers(20, size=600)]
    walk = RandomWalk(rng, 90)
    samples = [np.array([0, 5, 30, 89]), np.array([9, 10]), np.array([70])]
    positions = walk.positions(codes, np.arange(len(codes)), 90)
    for sample, merged in zip(
        samples, walk.keys_of_all_windows(codes, samples), strict=True
    ):
        separate = (
            walk.keys(codes.take(positions, mode="clip"), sample),
            positions[sample[0]],
        )
        assert set(zip(*merged)) == set(zip(*separate))


def test_split_words_ignores_case_and_punctuation():
    words, offsets = split_words(pa.array(["It’s “ÉTÉ”, 2x\u00a0¿no?", "", "a漢字b"]))
    assert [
        word.decode() for word in words.to_pylist()
    ] == "it s été 2x no a 漢 字 b".split()
    assert list(offsets) == [0, 5, 5, 9]


@pytest.mark.parametrize("lengths", [(7, 14), (15, 60), (200, 600)])
def test_meets_target_recall_at_max_allowed_edits(lengths):
    rng, config = random.Random(1), LeakSearchConfig()
    items = [generate_prose(seed, rng.randint(*lengths)) for seed in range(40)]
    edited_items = [
        apply_random_edits(item, config.allowed_edits(len(item.split())), rng)
        for item in items * 10
    ]
    texts = [
        f"{generate_prose(100 + n, n % 30)} {x} {generate_prose(900 + n, 9)}"
        for n, x in enumerate(edited_items)
    ]
    matches = ItemIndex(pa.array(items), config).matches(pa.array(texts)).tolist()
    assert all(
        text_idx % len(items) == item_idx for text_idx, item_idx, _, _ in matches
    )
    assert len(matches) >= config.recall * len(texts)
    for text_idx, item_idx, distance, _ in matches[:12]:
        assert (
            distance
            == reference_alignment(items[item_idx].split(), texts[text_idx].split())[0]
        )


def test_matches_are_independent_of_collision_batch_size(monkeypatch):
    items = [
        f"{generate_prose(0, 20)} {generate_prose(seed, 12)}" for seed in range(1, 30)
    ]
    texts = pa.array([f"{generate_prose(0, 20)} {item} and {item}" for item in items])
    index = ItemIndex(pa.array(items), LeakSearchConfig())
    expected = [[i, i, 0, 52] for i in range(len(items))]
    assert sorted(index.matches(texts).tolist()) == expected
    monkeypatch.setattr("gavel.llm.decontamination._COLLISIONS_PER_LOT", 1)
    assert sorted(index.matches(texts).tolist()) == expected


def test_memory_is_bounded_when_every_window_collides():
    index = ItemIndex(pa.array(["0 " * 40]), LeakSearchConfig())
    texts = pa.array(["0 " * 100_000])
    tracemalloc.start()
    matches = index.matches(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches.tolist() == [[0, 0, 0, 40]]
    assert peak_bytes < 200 * 2**20


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_handles_edge_cases_with_single_or_multiple_item_blocks(spark, block_chars):
    first = generate_prose(1, 30)
    second = generate_prose(2, 20)
    head = first[: len(first) // 2]
    tail = first[len(first) // 2 :]
    items = [(1, first), (None, second), (3, None), (4, ""), (5, "one"), (6, first)]
    docs = [
        (1, first.upper()),
        (1, first.upper()),
        (None, f"Before: {second}, and again {second}"),
        (2, f"{generate_prose(3, 200_000)} {second}"),
        # An item split across two consecutive documents must not match.
        (3, head),
        (4, tail),
        (5, apply_random_edits(first, 14, random.Random(0))),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    config = LeakSearchConfig(block_chars=block_chars)
    leaks_df = find_leaks(
        create_documents_df(spark, docs), create_items_df(spark, items), config
    )
    expected = [(1, 1, 0, 30), (1, 6, 0, 30)] * 2 + [
        (None, None, 0, 21),
        (2, None, 0, 200_020),
    ]
    assert sort_rows(leaks_df) == sort_rows(expected)


def test_empty_inputs_return_no_leaks(spark):
    rows = [(1, generate_prose(1, 30))]
    for docs, items in (([], rows), (rows, []), (rows, [(1, None)]), ([(1, "")], rows)):
        assert (
            find_leaks(
                create_documents_df(spark, docs), create_items_df(spark, items)
            ).collect()
            == []
        )


def test_report_flags_documents_containing_benchmark_items(spark, small_dir):
    items = [row["text"].upper() for row in read_rows(small_dir, "benchmark")]
    expected = {
        row["doc_id"]: sum(item in row["text"].upper() for item in items)
        for row in read_rows(small_dir, "documents")
    }
    report = benchmark_leaks(spark, small_dir).collect()
    assert {row.doc_id: row.n_items for row in report} == expected
    assert (
        0 < sum(row.contaminated for row in report) == sum(map(bool, expected.values()))
    )
