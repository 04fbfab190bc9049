"""Corpus pipeline: quality filtering, exact and near deduplication, decontamination, tokenization.

Every stage takes the session, the previous stage's output and the data directory. All but the last
return a subset of their input rows with the schema unchanged. Null text is treated as empty, long
texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.decontamination import find_leaks
from gavel.llm.exact_dedup import drop_exact_duplicates
from gavel.llm.pieces import encode_pieces
from gavel.llm.quality import filter_by_quality
from gavel.llm.queries import (
    PIECE_MODEL,
    QUALITY_THRESHOLD,
    read_corpus_table,
    tokenizer_file,
    train_quality_model,
)
from gavel.llm.simhash import find_near_duplicates
from gavel.operators.joins import lookup_join
from gavel.sources.scratch import Scratch, materialize, releasing_scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on `sf_dir` labels. Duplicate rows get the same result."""
    return filter_by_quality(
        docs, train_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash connected component, choosing the smallest id (nulls first)."""
    keyed_docs = _with_document_key(docs)
    components = find_near_duplicates(
        keyed_docs, id_column="name", text_column="document.text"
    )
    key_counts = components.groupBy(
        "doc_id", F.expr("doc_id = component_id AS stays")
    ).count()
    duplicates = materialize(key_counts.filter("NOT stays OR count > 1"), "surplus")
    # The anti join removes every copy of a duplicated representative row, so add one back.
    restore_keys = duplicates.filter("stays").selectExpr("doc_id AS name")
    restored = lookup_join(
        keyed_docs, restore_keys, ["name"], "left_semi"
    ).dropDuplicates(["name"])
    return _exclude_rejected(keyed_docs, duplicates).union(
        restored.select("document.*")
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an `sf_dir` benchmark item. Duplicate rows get the same result."""
    keyed_docs = _with_document_key(docs)
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _exclude_rejected(
        keyed_docs,
        find_leaks(
            keyed_docs, benchmark, id_column="name", text_column="document.text"
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, the SentencePiece token `ids` and their count `n_tokens` for each row."""
    encoded = encode_pieces(docs, tokenizer_file(PIECE_MODEL))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, deleting intermediate output once it is no longer needed."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        with releasing_scratch():
            docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.release()
        previous_scratch = scratch
    return docs


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Nest each row as `document`, with a `name` key to distinguish texts with null or shared ids."""
    document_key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    return docs.select(F.struct("*").alias("document"), document_key.alias("name"))


def _exclude_rejected(keyed_docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_keys = materialize(
        rejected.select(F.col("doc_id").alias("name")).distinct(), "rejected"
    )
    return lookup_join(keyed_docs, rejected_keys, ["name"], "left_anti").select(
        "document.*"
    )
