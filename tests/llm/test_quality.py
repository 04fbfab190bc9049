"""Test the quality classifier's feature extraction, convergence and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gavel.llm import quality
from gavel.llm.ngrams import extract_ngram_features
from gavel.llm.queries import is_held_out, quality_scores, read_corpus_table
from gavel.sources.tables import create_small_df
from tests.compare import pairwise_auc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    sort_rows,
    with_conflicting_columns,
    write_tables,
)


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, quality int")
    )


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted prose."""
    return generate_prose(seed, 60).replace(" ", "$$$ ")


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "same",
        "same",
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_prose(0, 50),
    ]
    row_indices, features = extract_ngram_features(pa.array(texts))
    for index, text in enumerate(texts):
        assert list(features[row_indices == index]) == list(
            extract_ngram_features(pa.array([text]))[1]
        )


def test_coordinate_descent_minimizes_hinge_objective(monkeypatch):
    monkeypatch.setattr(quality, "_MAX_EPOCHS", 5000)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 4)).astype(np.float32)
    y = (x[:, 0] + rng.normal(size=60) > 0.5).astype(int)
    examples = [(np.arange(4), values) for values in x]
    weights, bias = quality.dual_coordinate_descent(examples, y, 0.5, tolerance=1e-5)

    def objective(params: np.ndarray) -> float:
        losses = np.maximum(0, 1 - (2 * y - 1) * (x @ params[:4] + params[4]))
        return params @ params / 2 + 0.5 * losses.sum()

    solution = np.append(weights[:4], bias)
    perturbed_objectives = [
        objective(solution + noise) for noise in rng.normal(0, 0.02, (500, 5))
    ]
    assert objective(solution) <= min(perturbed_objectives) + 1e-4


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, small_dir, tmp_path
):
    docs_df, labels_df = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    scores_df = quality_scores(spark, small_dir)
    held_out_pdf = scores_df.join(labels_df, "doc_id").where("held_out").toPandas()
    assert pairwise_auc(held_out_pdf.quality, held_out_pdf.score) > 0.98
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95

    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    tables = {
        "documents": docs_df["doc_id", "text"],
        "labels": labels_df.withColumn("quality", flipped_label),
    }
    assert sort_rows(
        quality_scores(spark, write_tables(tmp_path, **tables))
    ) == sort_rows(scores_df)


def test_handles_edge_case_rows_and_caps_training_sample(spark, monkeypatch):
    entry_counts = []
    original_solver = quality.dual_coordinate_descent

    def solver_spy(examples, *args):
        entry_counts.append(sum(len(features) for features, _ in examples))
        return original_solver(examples, *args)

    monkeypatch.setattr(quality, "dual_coordinate_descent", solver_spy)
    rows = [
        (n, generate_prose(n, 60) if n % 2 else generate_corrupted_text(n))
        for n in range(200)
    ] * 2
    rows += [(None, "no id"), *enumerate(EDGE_CASE_TEXTS, 500)]
    labels = [(n, n % 2) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (500, 1),
        (501, None),
        (502, 7),
    ]
    model = quality.fit_quality_model(
        create_documents_df(spark, rows),
        create_labels_df(spark, labels),
        max_examples=100,
        max_entries=8000,
    )
    assert 7000 < max(entry_counts) <= 8000

    good_rows = [
        (1, generate_prose(1000, 100_000)),
        (None, generate_prose(1001, 40)),
        (None, generate_prose(1001, 40)),
    ]
    filtered_df = quality.filter_by_quality(
        create_documents_df(spark, [*good_rows, (1, generate_corrupted_text(1002))]),
        model,
        0.7,
    )
    assert sort_rows(filtered_df) == sort_rows(create_documents_df(spark, good_rows))
    scores = dict(
        quality.score_quality(
            create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), model
        ).collect()
    )
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    docs_df = create_documents_df(
        spark, [(1, "a b"), (2, None), (3, generate_corrupted_text(0))]
    )
    model = quality.fit_quality_model(docs_df, create_labels_df(spark, labels))
    scores = [row.score for row in quality.score_quality(docs_df, model).collect()]
    assert scores == pytest.approx([expected] * 3)
    assert quality.score_quality(create_documents_df(spark, []), model).collect() == []
