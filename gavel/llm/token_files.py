"""Read and write token ids as flat binary files that a trainer can memory-map.

Documents are range-partitioned into shards by id, and one task writes each shard as three files:

- `<shard>.bin`: the token ids, as little-endian unsigned integers of 2 or 4 bytes;
- `<shard>.idx`: `n + 1` 64-bit offsets for `n` documents, measured in tokens;
- `<shard>.docs`: the document ids, as Parquet.

`manifest.json` is written last. It lists the shards in order, each with its base offset: the total
token count of the preceding shards. Every task attempt uses a unique file name and only attempts
that Spark accepted are listed, so failed or duplicate attempts are invisible to readers.
"""

import functools
import itertools
import json
import os
import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gavel.llm.texts import (
    MEGABYTE,
    split_batches_by_size,
    slice_bytes,
    get_bytes_and_offsets,
    text_or_empty,
)
from gavel.llm.word_cache import Encoded, WordCache, word_start_mask
from gavel.operators.ordered import RANGE_BUCKET, RangeBuckets
from gavel.session import shuffle_partitions
from gavel.sources.files import qualify_path, read_bytes, read_json, write_json
from gavel.sources.shipping import ship_library

_CACHED_WORDS = 2**20
_WORDS_PER_TEXT = 64
_TEXTS_PER_CALL = 16
_IDS_PER_READ = 2**21


class TextEncoder:
    """Wrapper around a `tokenizers` tokenizer that caches the encoding of each distinct word.

    Caching is exact for plain byte-level BPE, whose tokens never cross word boundaries. Any other
    tokenizer falls back to encoding full texts.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        vocab_size = self._tokenizer.get_vocab_size()
        cache = WordCache(self._encode_words, vocab_size, _CACHED_WORDS)
        self.dtype = cache.dtype
        self.encode = (
            cache.encode if _supports_word_caching(config) else self._encode_whole
        )
        # Byte-level tokens have one character per byte; added tokens are stored as plain text.
        self._widths = np.array(
            [len(self._tokenizer.id_to_token(i) or "") for i in range(vocab_size)]
        )
        for token in config["added_tokens"]:
            self._widths[token["id"]] = len(token["content"].encode())

    def _encode_words(self, words: pa.Array) -> Encoded:
        """Encode concatenated words to amortize call overhead, then split them by byte offset."""
        data, offsets = get_bytes_and_offsets(words)
        is_split = ~word_start_mask(data)[offsets]
        is_split[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode_whole(
            slice_bytes(data, offsets[is_split]).cast(pa.large_string())
        )
        return ids, np.searchsorted(np.cumsum(self._widths[ids]), offsets, "right")

    def _encode_whole(self, texts: pa.Array) -> Encoded:
        ids = [
            encoding.ids
            for batch in itertools.batched(
                texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        flat_ids = np.fromiter(itertools.chain.from_iterable(ids), self.dtype)
        return flat_ids, np.cumsum([0, *map(len, ids)])


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    eos_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append `eos_id`, and write the tokens in ascending document id order.

    `folder` must be on a file system that PyArrow can reach from every executor. A rerun overwrites
    the manifest but does not delete the old shards.

    A null or empty text produces only the EOS token, and long texts are not truncated. Null ids
    sort first. Rows that share an id are all written, including duplicates, ordered by text. Other
    columns are ignored. An empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    ship_library(spark)
    folder = qualify_path(spark, folder)
    definition = spark.sparkContext.broadcast(read_bytes(spark, tokenizer_path))
    docs = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    buckets = RangeBuckets(docs, ["doc_id"])
    num_shards = min(buckets.count, shuffle_partitions(spark))
    sorted_docs = (
        buckets.assign(docs)
        .repartitionById(
            num_shards,
            F.floor(F.col(RANGE_BUCKET) * (num_shards / buckets.count)).cast("int"),
        )
        .sortWithinPartitions("doc_id", "text")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(definition.value)
        name = f"shard-{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}"
        num_docs, num_tokens = _write_shard(batches, encoder, eos_id, folder, name)
        if num_docs:
            shard = {"name": name, "documents": num_docs, "tokens": num_tokens}
            yield pa.RecordBatch.from_pylist([shard | {"dtype": encoder.dtype.str}])

    shards_df = sorted_docs.mapInArrow(
        write_partition, "name string, documents long, tokens long, dtype string"
    )
    shards = [row.asDict() for row in sorted(shards_df.collect())]
    base_offsets = itertools.accumulate(
        (shard["tokens"] for shard in shards), initial=0
    )
    manifest = {
        "id_type": docs.schema["doc_id"].dataType.simpleString(),
        "end_id": eos_id,
        "shards": [shard | {"base": base} for shard, base in zip(shards, base_offsets)],
    }
    write_json(spark, f"{folder}/manifest.json", manifest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the total token count of all preceding documents. `ids` holds the document's token
    ids, including the EOS token, as little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    folder = qualify_path(spark, folder)
    manifest = read_json(spark, f"{folder}/manifest.json")
    shards = spark.sparkContext.broadcast(manifest["shards"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id in batch["id"].to_pylist():
                yield from _read_shard(folder, shards.value[shard_id])

    shard_ids = spark.range(
        0, len(shards.value), numPartitions=max(1, len(shards.value))
    )
    schema = f"doc_id {manifest['id_type']}, start long, n_tokens long, ids binary"
    return shard_ids.mapInArrow(read_partition, schema)


@functools.lru_cache(maxsize=1)
def _get_cached_encoder(definition: bytes) -> TextEncoder:
    """Return this Python worker's encoder, reusing it and its word cache across tasks."""
    # Spark gives each task one core; the library would otherwise start a thread per host core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _supports_word_caching(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            " " in tok["content"] or tok["lstrip"] or tok["rstrip"]
            for tok in added_tokens
        )
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    folder: str,
    name: str,
) -> tuple[int, int]:
    """Stream one shard to its files and return its document and token counts."""
    chunks = split_batches_by_size(batches, 4 * MEGABYTE)
    first = next(chunks, None)
    if first is None:
        return 0, 0
    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    num_docs = num_tokens = 0
    with ExitStack() as stack:
        ids_file, offsets_file, docs_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{path}/{name}.{extension}")
            )
            for extension in ("bin", "idx", "docs")
        )
        writer = stack.enter_context(
            pq.ParquetWriter(docs_file, first.select(["doc_id"]).schema)
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in itertools.chain([first], chunks):
            ids, offsets = encoder.encode(batch["text"])
            ends = num_tokens + offsets[1:] + np.arange(1, len(batch) + 1)
            ids_file.write(np.insert(ids, offsets[1:], eos_id))
            offsets_file.write(ends.astype("<u8"))
            writer.write_batch(batch.select(["doc_id"]))
            num_docs, num_tokens = num_docs + len(batch), int(ends[-1])
    return num_docs, num_tokens


def _read_shard(folder: str, shard: dict) -> Iterator[pa.RecordBatch]:
    """Read one shard in batches, memory-mapping local files and using range reads otherwise."""
    file_system, path = FileSystem.from_uri(f"{folder}/{shard['name']}")
    is_local = isinstance(file_system, LocalFileSystem)
    open_file = pa.memory_map if is_local else file_system.open_input_file
    dtype = np.dtype(shard["dtype"])
    with (
        open_file(f"{path}.bin") as ids_file,
        open_file(f"{path}.idx") as offsets_file,
        open_file(f"{path}.docs") as docs_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(8), "<i8")
        for doc_batch in pq.ParquetFile(docs_file).iter_batches():
            ends = np.frombuffer(offsets_file.read_buffer(8 * len(doc_batch)), "<i8")
            offsets = np.append(offsets[-1], ends)
            chunk_starts = np.unique(offsets[:-1] // _IDS_PER_READ, return_index=True)[
                1
            ]
            for start, stop in itertools.pairwise([*chunk_starts, len(doc_batch)]):
                chunk_offsets = offsets[start : stop + 1] - offsets[start]
                ids = np.frombuffer(
                    ids_file.read_buffer(chunk_offsets[-1] * dtype.itemsize), dtype
                )
                packed_ids = slice_bytes(
                    ids.astype("<u4").view(np.uint8), 4 * chunk_offsets
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_batch["doc_id"][start:stop],
                        "start": shard["base"] + offsets[start:stop],
                        "n_tokens": np.diff(chunk_offsets),
                        "ids": packed_ids.cast(pa.binary()),
                    }
                )
