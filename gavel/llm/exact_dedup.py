"""Exact deduplication of an append-only Parquet table, using built-in stateful streaming operators.

State is stored in RocksDB, is keyed by the SHA-256 of the normalised text and never expires. For
each digest it holds a count and the anchor: the id and locator (file path and row index) of the
first document seen. Later documents with that digest are candidate duplicates. The candidate and
anchor texts are fetched by locator and compared in full, so a hash collision never drops a
document. Prefiltering by locator keeps unrelated texts out of the shuffle.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gavel.llm.texts import ascii_lower
from gavel.operators.joins import lookup_join, prefilter_by_keys
from gavel.session import shuffle_partitions
from gavel.sources.commits import VersionedTable
from gavel.sources.scratch import Scratch
from gavel.sources.tables import stream_parquet

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory budget across an executor's state stores, and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Duplicates are salted into buckets of about this size or larger, each with its own anchor copy.
_DUPLICATES_PER_BUCKET = 64

_LOCATOR_COLUMNS = ["file", "row"]


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


class ExactDedup:
    """Incrementally deduplicate the Parquet files at `source`, with state and ledger in `work_dir`.

    Texts are compared in full after ASCII lower-casing, with null treated as empty. Among
    duplicates, the row with the largest id is kept. Null ids sort lowest, and ties, such as
    repeated rows, go to the last row in storage order. Other columns are ignored regardless of
    their names. An empty table produces no rows.

    `source` must be append-only, since locators point into its files. An unfinished batch is
    replayed on restart. `digest` may be any hash function: collisions only affect performance.

    Each micro-batch reads all pending files, or about `batch_bytes` of them. It also rereads the
    files holding its candidates' anchors, so a backlog is cheapest to process as a single batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        schema: StructType,
        work_dir: str,
        id_column: str = "doc_id",
        text_column: str = "text",
        batch_bytes: int | None = None,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._source = source
        self._schema = schema
        self._work_dir = work_dir
        self._id = F.col(id_column).alias("doc_id")
        self._text = ascii_lower(F.coalesce(F.col(text_column), F.lit("")))
        self._batch_bytes = batch_bytes
        self._digest = digest
        self._ledger = VersionedTable(
            spark,
            f"{work_dir}/ledger",
            f"doc_id {schema[id_column].dataType.simpleString()}, digest binary, "
            "file string, row bigint, anchor bigint, same boolean",
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. `1 hour`) or with `availableNow`."""
        read_options = (
            {"maxBytesPerTrigger": self._batch_bytes} if self._batch_bytes else {}
        )
        source_df = stream_parquet(
            self._spark, self._source, self._schema, **read_options
        )
        new_docs = source_df.select(
            self._digest(self._text).alias("digest"),
            self._id,
            *_locator_columns(source_df),
        )
        # Order by batch timestamp first so the anchor is stable when smaller ids arrive later.
        timestamped = new_docs.withColumn("time", F.current_timestamp())
        state = timestamped.groupBy("digest").agg(
            F.count("*").alias("seen"),
            F.min(F.struct("time", "doc_id", *_LOCATOR_COLUMNS)).alias("anchor"),
        )
        anchors = (
            state.filter("seen > 1").select("digest", "anchor.*", "seen").drop("time")
        )
        writer = (
            new_docs.unionByName(anchors, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._work_dir}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._record)
        )
        with _use_rocksdb_state_store(self._spark):
            return writer.start()

    def catch_up(self) -> Self:
        """Process the files that have arrived since the last run."""
        self.start().awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, `file` and `row` per row."""
        scratch = Scratch(self._spark, "copies")
        ledger = self._ledger.read()
        has_collision = ~F.bool_and("same") | (F.min("anchor") != F.max("anchor"))
        digest_groups = ledger.groupBy("digest").agg(
            *_group_aggregates(), has_collision.alias("doubted")
        )
        duplicate_groups = scratch.keep(digest_groups.filter("group_size > 1"))
        members = lookup_join(ledger, duplicate_groups, ["digest"], "left")
        resolved = _resolve_duplicates(members.filter("doubted IS NOT TRUE"))
        if duplicate_groups.filter("doubted").isEmpty():
            return resolved
        # These digests have hash collisions, so group their documents by full text instead.
        collisions = scratch.keep(
            members.filter("doubted").select("doc_id", "digest", *_LOCATOR_COLUMNS)
        )
        texts = scratch.keep(self._with_text(collisions))
        text_groups = scratch.keep(texts.groupBy("text").agg(*_group_aggregates()))
        return resolved.union(
            _resolve_duplicates(lookup_join(texts, text_groups, ["text"]))
        )

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated rows, with all columns, from the files processed so far."""
        duplicates = self.decisions().filter("NOT kept").select(*_LOCATOR_COLUMNS)
        source_df = self._read_files_of(self._ledger.read())
        docs = source_df.select(
            F.struct("*").alias("document"), *_locator_columns(source_df)
        )
        duplicates = Scratch(self._spark, "dropped").keep(duplicates)
        return lookup_join(docs, duplicates, _LOCATOR_COLUMNS, "left_anti").select(
            "document.*"
        )

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the ledger, noting whether each candidate matches its anchor."""
        with Scratch(self._spark, "hits") as scratch:
            batch = scratch.keep(batch)
            new_docs = batch.filter("seen IS NULL").drop("seen")
            anchors = batch.filter("seen IS NOT NULL").select(
                "digest",
                "seen",
                F.col("file").alias("at_file"),
                F.col("row").alias("at_row"),
            )
            max_buckets = F.lit(2 * shuffle_partitions(self._spark))
            num_buckets = F.least(
                F.ceil(F.col("seen") / _DUPLICATES_PER_BUCKET), max_buckets
            )
            salted = scratch.keep(
                lookup_join(new_docs, anchors, ["digest"], "left").withColumn(
                    "lot", F.pmod(F.xxhash64(*_LOCATOR_COLUMNS), num_buckets)
                )
            )
            is_candidate = F.expr("(file <> at_file OR row <> at_row) IS TRUE")
            candidates = salted.filter(is_candidate)
            anchor_locators = candidates.selectExpr(
                "digest", "lot", "at_file AS file", "at_row AS row"
            ).distinct()
            anchor_texts = self._with_text(anchor_locators).selectExpr(
                "digest", "lot", "text AS original"
            )
            text_pairs = self._with_text(candidates).join(
                anchor_texts, ["digest", "lot"]
            )
            columns = ["doc_id", "digest", *_LOCATOR_COLUMNS]
            anchor_rows = salted.filter(~is_candidate).select(
                *columns, F.xxhash64(*_LOCATOR_COLUMNS), F.lit(True)
            )
            candidate_rows = text_pairs.selectExpr(
                *columns, "xxhash64(at_file, at_row)", "text = original"
            )
            self._ledger.write_batch(
                anchor_rows.union(candidate_rows).toDF(*columns, "anchor", "same"),
                batch_id,
            )

    def _read_files_of(self, locators: DataFrame) -> DataFrame:
        """Read the files in `locators`. Spark already holds this list, so collecting it is safe."""
        paths = [
            _uri_to_path(uri) for (uri,) in locators.select("file").distinct().collect()
        ]
        source_df = self._spark.read.schema(self._schema).parquet(
            *paths or [self._source]
        )
        return source_df if paths else source_df.filter("false")

    def _with_text(self, locators: DataFrame) -> DataFrame:
        """Add the normalised `text` that each row's locator points to."""
        source_df = self._read_files_of(locators)
        source_df = source_df.select(
            self._text.alias("text"), *_locator_columns(source_df)
        )
        return locators.join(
            prefilter_by_keys(source_df, locators, _LOCATOR_COLUMNS), _LOCATOR_COLUMNS
        )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate a DataFrame by running `ExactDedup` as a one-off streaming query.

    Unless `docs` is a plain scan of a Parquet file or directory, it is staged as Parquet first.
    """
    spark = docs.sparkSession
    scratch = Scratch(docs.sparkSession, "dedup")
    source = _get_source_path(docs)
    if source is None:
        source = f"{scratch.folder}/documents"
        docs.write.parquet(source)
    return (
        ExactDedup(spark, source, docs.schema, scratch.folder, **options)
        .catch_up()
        .kept_rows()
    )


def _get_source_path(docs: DataFrame) -> str | None:
    """Return the path if `docs` is a plain, full scan of a Parquet file or directory, else None."""
    files = set(docs.inputFiles())
    is_scan = docs._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    if not (is_scan and files and all(name.endswith(".parquet") for name in files)):
        return None
    path = _uri_to_path(
        min(files) if len(files) == 1 else min(files).rpartition("/")[0]
    )
    source_df = docs.sparkSession.read.parquet(path)
    return (
        path
        if set(source_df.inputFiles()) == files and source_df.dtypes == docs.dtypes
        else None
    )


def _uri_to_path(uri: str) -> str:
    """Decode a URI and escape glob characters, since Spark reports URIs but reads glob paths."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _locator_columns(source_df: DataFrame) -> list[Column]:
    metadata = source_df.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]


def _group_aggregates() -> list[Column]:
    return [
        F.count("*").alias("group_size"),
        F.max(F.struct("doc_id", *_LOCATOR_COLUMNS)).alias("keeper"),
    ]


def _resolve_duplicates(members: DataFrame) -> DataFrame:
    row_key = F.struct("doc_id", *_LOCATOR_COLUMNS)
    canonical_key = F.coalesce("keeper", row_key)
    return members.select(
        "doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_key == row_key).alias("kept"),
        "digest",
        *_LOCATOR_COLUMNS,
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Enable the RocksDB state store temporarily; a query copies the session config on start."""
    previous_config = {name: spark.conf.get(name, None) for name in _STATE_STORE_CONFIG}
    for name, value in _STATE_STORE_CONFIG.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_config.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
