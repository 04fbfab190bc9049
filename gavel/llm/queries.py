"""Reports that run each operator, with its production settings, on a full table in a data directory.

The tables are `documents`, `labels`, `benchmark`, `pages` and `conversations`. The tokenizer
directory defaults to the `TOKENIZER_DIR` environment variable.
"""

import hashlib
import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.decontamination import find_leaks
from gavel.llm.exact_dedup import ExactDedup
from gavel.llm.html_text import extract_main_text
from gavel.llm.pieces import PieceCodec, map_pieces
from gavel.llm.quality import QualityModel, fit_quality_model, score_quality
from gavel.llm.quotations import format_chats, thread_messages
from gavel.llm.simhash import find_near_duplicates
from gavel.llm.token_files import read_token_files, write_token_files
from gavel.llm.url_rules import apply_url_rules, create_rules_df
from gavel.sources.scratch import create_scratch_dir
from gavel.sources.tables import table_path

QUALITY_THRESHOLD = 0.7
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2

# Site-specific rules. These take precedence over keyword rules.
SITE_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
# Hostname keywords that indicate advertising, adult, gambling, drug and spam sites.
BLOCKED_HOST_WORDS = (
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path. `TOKENIZER_DIR` is local to the machine that submits the job."""
    return f"{tokenizer_dir or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum distance."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("min_distance"),
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("min_distance").alias("contaminated"),
            F.zeroifnull(F.array_size("item_ids")).cast("long").alias("n_items"),
            F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("items"),
            "min_distance",
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact duplicates, which has the largest id."""
    source = table_path(data_dir, "documents")
    work_dir = create_scratch_dir(spark, "dedup")
    stream = ExactDedup(spark, source, spark.read.parquet(source).schema, work_dir)
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return (
        stream.catch_up()
        .decisions()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    out_dir = create_scratch_dir(spark, "tokens")
    write_token_files(
        docs, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), out_dir, END_OF_DOCUMENT
    )
    tokenized = read_token_files(spark, out_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, in reply order and with quotations removed."""
    return format_chats(
        thread_messages(read_corpus_table(spark, data_dir, "conversations"))
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier to the labels that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets the threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by site `rule`, then by `keyword` pattern, defaulting to allow."""
    rules = [(action, pattern, 1) for action, pattern in SITE_RULES]
    rules += [("block", f"*^{word}^*", 0) for word in BLOCKED_HOST_WORDS]
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark, rules)
    )
    rule, keyword = (
        F.when(F.col("priority") == level, F.col("pattern")) for level in (1, 0)
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        keyword.alias("keyword"),
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return map_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(PIECE_MODEL, tokenizer_dir),
        _round_trip_digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def _round_trip_digests(ids: pa.ListArray, codec: PieceCodec) -> list:
    joined_ids = pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
    return [
        pc.list_value_length(ids).cast(pa.int64()),
        [hashlib.sha256(text.as_buffer()).hexdigest() for text in joined_ids],
        [hashlib.sha256(text.encode()).hexdigest() for text in codec.decode(ids)],
    ]
