"""Test that each corpus pipeline stage removes only the bad rows injected for that stage."""

import os

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from gavel.llm.queries import PIECE_MODEL
from gavel.llm.simhash import compute_simhash
from gavel.sources.scratch import materialize
from tests.llm.corpus import create_documents_df, sort_rows
from tests.rows import read_rows

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def clean(small_dir) -> list[str]:
    """Return distinct high-quality texts with no benchmark contamination, longest first."""
    good_ids = {
        row["doc_id"] for row in read_rows(small_dir, "labels") if row["quality"] == 1
    }
    benchmark_items = [row["text"] for row in read_rows(small_dir, "benchmark")]
    texts = [
        row["text"]
        for row in read_rows(small_dir, "documents")
        if row["doc_id"] in good_ids
    ]
    by_length_bucket = {
        len(text) // 500: text
        for text in texts
        if not any(item in text for item in benchmark_items)
    }
    return sorted(by_length_bucket.values(), key=len, reverse=True)[:8]


def test_each_stage_removes_only_its_injected_rows(spark, small_dir, clean):
    benchmark_item = read_rows(small_dir, "benchmark")[0]["text"]
    original_hash = compute_simhash(clean[0].encode())
    variants = (f"{clean[0]}{f' word{n}' * 3}" for n in range(100))
    bit_diffs = {
        text: (compute_simhash(text.encode()) ^ original_hash) % 2**64
        for text in variants
    }
    near_duplicate = next(
        text for text in bit_diffs if bit_diffs[text].bit_count() == 1
    )
    injected_rows = {
        # Deliberately corrupted text.
        "quality": [(20, clean[1].replace(" ", " | "))],
        "exact_dedup": [(-1, clean[2]), (3, clean[3])],
        "near_dedup": [(21, near_duplicate), (22, clean[1].replace(" ", "  "))],
        "decontamination": [
            (None, f"{clean[6]} {benchmark_item}"),
            (4, f"{benchmark_item} {clean[7]}"),
        ],
    }
    valid_rows = [*enumerate(clean[:5]), (None, clean[5])]
    docs_df = materialize(
        create_documents_df(spark, sum(injected_rows.values(), valid_rows)), "test"
    )
    for stage in list(injected_rows):
        del injected_rows[stage]
        docs_df = materialize(STAGES[stage](spark, docs_df, small_dir), "test")
        assert sort_rows(docs_df) == sort_rows(
            create_documents_df(spark, sum(injected_rows.values(), valid_rows))
        ), stage

    tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )
    expected = [
        (doc_id, ids := tokenizer.encode(text), len(ids)) for doc_id, text in valid_rows
    ]
    assert sort_rows(STAGES["tokenization"](spark, docs_df, small_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("name", "sizes"), list(zip(STAGES, [{0, 2}, {1}, {1}, {2}, {2}]))
)
def test_stage_handles_empty_input_and_duplicate_null_rows(
    spark, tiny_dir, name, sizes
):
    assert STAGES[name](spark, create_documents_df(spark, []), tiny_dir).collect() == []
    output_rows = STAGES[name](
        spark, create_documents_df(spark, [(None, None)] * 2), tiny_dir
    ).collect()
    assert len(output_rows) in sizes


def test_pipeline_output_is_deduplicated_and_decontaminated(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    benchmark_items = [row["text"] for row in read_rows(small_dir, "benchmark")]
    bad_ids = {
        row["doc_id"] for row in read_rows(small_dir, "labels") if row["quality"] == 0
    }
    output_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, small_dir).select("doc_id").collect()
    ]
    assert (
        0.7 * len(texts)
        < len(output_ids)
        == len({texts[doc_id] for doc_id in output_ids})
    )
    assert not any(
        item in texts[doc_id] for doc_id in output_ids for item in benchmark_items
    )
    assert len(bad_ids.intersection(output_ids)) < 0.05 * len(bad_ids)
