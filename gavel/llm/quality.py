"""A text quality classifier: a support vector machine on naive Bayes features (NBSVM).

Each binary n-gram feature is scaled by its log-count ratio between high- and low-quality
documents, and a linear hinge-loss model is fitted to those values (Wang and Manning, 2012) by dual
coordinate descent (Hsieh et al., 2008). The counts cover all labelled documents. The solver is
sequential, so it trains on a bounded sample of them. Scoring requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.ngrams import NUM_FEATURES, HASH_BITS, extract_ngram_features
from gavel.llm.texts import MEGABYTE, split_batches_by_size, map_texts, text_or_empty
from gavel.operators.joins import lookup_join, prefilter_by_keys
from gavel.sources.scratch import Scratch
from gavel.sources.shipping import ship_library

# Sparse feature vector for one document: (indices, values).
Vector = tuple[np.ndarray, np.ndarray]

_SMOOTHING = 0.1
_NUM_FOLDS = 3
_MAX_EPOCHS = 30
_TOLERANCE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: log-count ratios, SVM coefficients and Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of the positive class (label 1) for each text."""
        row_idx, feature = extract_ngram_features(texts)
        values = _scale_features(self.ratios, row_idx, feature)
        margins = (
            np.bincount(row_idx, values * self.weights[feature], len(texts)) + self.bias
        )
        return _sigmoid(self.slope * margins + self.intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_entries: int = 8_000_000,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a classifier on the text of documents labelled 1 (high quality) or 0 in `labels`.

    The SVM trains on at most `max_examples` documents, sampled by a hash of the id. The sample is
    further truncated to at most `max_entries` sparse feature entries in total. `penalty` is the
    weight of the hinge loss (the SVM's C parameter).

    Null text is treated as empty, and long texts are not truncated. Rows with a null id, or
    without a label of 0 or 1, are dropped. An id with multiple labels uses the minimum, and
    duplicate documents are counted once per occurrence. With only one class, every text scores the
    smoothed class prior; with no labels, 0.5. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y")
    )
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    with Scratch(spark, "quality") as scratch:
        doc_labels = scratch.keep(
            doc_labels.filter("y IN (0, 1)").groupBy("id").agg(F.min("y").alias("y"))
        )
        labelled_docs = lookup_join(
            prefilter_by_keys(texts, doc_labels, ["id"]), doc_labels, ["id"]
        )
        counts = _count_document_frequencies(labelled_docs.select("y", "text"))
        hashed_ids = labelled_docs.select("id", "y", F.xxhash64("id").alias("draw"))
        label_counts = dict(hashed_ids.groupBy("y").count().collect())
        sampled_ids = scratch.keep(
            hashed_ids.distinct().orderBy("draw").limit(max_examples)
        )
        sample = _collect_training_sample(
            texts.join(F.broadcast(sampled_ids), "id"), max_entries, scratch
        )

    y = sample["y"].to_numpy()
    class_sizes = np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
    # Scale each document by leave-one-out counts to avoid target leakage. Otherwise its rare
    # n-grams would encode its label, a signal that is unavailable for unseen text.
    leave_one_out_ratios = [
        _log_count_ratios(np.maximum(counts - one_hot[:, None], 0), class_sizes)
        for one_hot in np.eye(2)
    ]
    examples = []
    for label, feature_list in zip(y, sample["features"]):
        features = feature_list.values.to_numpy()
        examples.append(
            (features, _scale_features(leave_one_out_ratios[label], 0, features))
        )

    # Calibrate the sigmoid on out-of-fold margins, from examples held out of SVM training.
    fold_ids = np.arange(len(y)) % _NUM_FOLDS
    margins = np.zeros(len(y))
    for fold in range(_NUM_FOLDS):
        train_idx = np.flatnonzero(fold_ids != fold)
        weights, bias = dual_coordinate_descent(
            [examples[i] for i in train_idx], y[train_idx], penalty
        )
        for i in np.flatnonzero(fold_ids == fold):
            margins[i] = weights[examples[i][0]] @ examples[i][1] + bias
    return QualityModel(
        _log_count_ratios(counts, class_sizes),
        *dual_coordinate_descent(examples, y, penalty),
        *fit_sigmoid(margins, y),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1] for every row, including duplicates and null ids.

    Null and empty texts have no features, so their score comes from the model's bias alone.
    """
    score = _score_column(docs.sparkSession, model, text_column)
    return docs.select(id_column, score).toDF("doc_id", "score")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns."""
    return docs.filter(
        _score_column(docs.sparkSession, model, text_column) >= threshold
    )


def dual_coordinate_descent(
    examples: Sequence[Vector],
    labels: np.ndarray,
    penalty: float,
    tolerance: float = _TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising `(|w|^2 + b^2) / 2 + penalty * sum of hinge losses`.

    Each step solves exactly for one example's dual variable within `[0, penalty]`. The solver
    stops when no projected gradient in an epoch exceeds `tolerance`, or after `_MAX_EPOCHS`.
    """
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    signs = (2.0 * labels - 1).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features, values = examples[i]
            gradient = signs[i] * (float(weights.take(features) @ values) + bias) - 1
            step = (
                min(max(duals[i] - gradient / hessian_diag[i], 0.0), penalty) - duals[i]
            )
            if step:
                duals[i] += step
                weights[features] += step * signs[i] * values
                bias += step * signs[i]
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation <= tolerance:
            break
    return weights, bias


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using damped Newton steps on smoothed labels."""
    num_pos = labels.sum()
    num_neg = (1 - labels).sum()
    params = np.array([0.0, np.log((num_pos + 1) / (num_neg + 1))])
    if num_pos and num_neg:
        targets = np.where(
            labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])
        for _ in range(100):
            probs = _sigmoid(inputs @ params)
            hessian = inputs.T @ (
                inputs * (probs * (1 - probs))[:, None]
            ) + 1e-6 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
            params += step / max(1, np.abs(step).max())
    return float(params[0]), float(params[1])


def _score_column(spark: SparkSession, model: QualityModel, text_column: str) -> Column:
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})], MEGABYTE)
        scores = (
            broadcast_model.value.probabilities(batch["text"]) for batch in batches
        )
        return pa.array(np.concatenate([[], *scores]))

    return predict_probability(text_or_empty(text_column))


def _count_document_frequencies(labelled_docs: DataFrame) -> np.ndarray:
    """Count the documents containing each feature by label, pre-aggregating per partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat_counts = np.zeros(2 * NUM_FEATURES, np.int64)
        for batch in split_batches_by_size(batches, MEGABYTE):
            row_idx, feature = extract_ngram_features(batch["text"])
            flat_counts += np.bincount(
                2 * feature + batch["y"].to_numpy()[row_idx], minlength=len(flat_counts)
            )
        neg_counts, pos_counts = flat_counts.reshape(-1, 2).T
        observed = np.flatnonzero(neg_counts + pos_counts)
        yield pa.record_batch(
            {
                "feature": observed,
                "bad": neg_counts[observed],
                "good": pos_counts[observed],
            }
        )

    partial_counts = labelled_docs.mapInArrow(
        count_partition, "feature long, bad long, good long"
    )
    feature, *totals = (
        partial_counts.groupBy("feature").sum("bad", "good").toArrow().columns
    )
    counts = np.zeros((2, NUM_FEATURES))
    counts[:, feature.to_numpy()] = [total.to_numpy() for total in totals]
    return counts


def _collect_training_sample(
    sampled_docs: DataFrame, max_entries: int, scratch: Scratch
) -> pa.Table:
    """Collect labels and features, deduplicated by `draw`, up to `max_entries` feature entries."""

    def extract_feature_lists(texts: pa.Array) -> list[pa.Array]:
        row_idx, feature = extract_ngram_features(texts)
        offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
        return [pa.ListArray.from_arrays(offsets, feature.astype(np.int32))]

    doc_features = map_texts(
        sampled_docs,
        ["draw", "y"],
        "text",
        extract_feature_lists,
        "features array<int>",
    )
    sample = scratch.keep(
        doc_features.groupBy("draw", "y").agg(F.max("features").alias("features"))
    )
    id_hashes, sizes = (
        sample.select("draw", F.size("features")).toArrow().sort_by("draw").columns
    )
    excluded_hashes = id_hashes.to_numpy()[np.cumsum(sizes.to_numpy()) > max_entries]
    if len(excluded_hashes):
        sample = sample.filter(F.col("draw") < int(excluded_hashes[0]))
    return sample.toArrow().sort_by("draw")


def _log_count_ratios(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return log-count ratios, smoothed in proportion to class size so unseen features get 0."""
    relative_sizes = (class_sizes + 1) / (class_sizes + 1).min()
    neg_counts, pos_counts = counts / relative_sizes[:, None] + _SMOOTHING
    return np.log(pos_counts / neg_counts).astype(np.float32)


def _scale_features(
    ratios: np.ndarray, row_idx: np.ndarray | int, feature: np.ndarray
) -> np.ndarray:
    """Return each feature's ratio, approximately L2-normalised per document and feature group.

    Word and shape features are normalised separately because a long text has thousands of word
    n-grams, which would otherwise dominate its few shape features.
    """
    values = ratios[feature]
    group_idx = 2 * row_idx + (feature >> HASH_BITS)
    return (
        values
        / np.sqrt(np.bincount(group_idx, values**2) + 1, dtype=np.float32)[group_idx]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
