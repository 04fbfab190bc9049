"""SentencePiece encoding and decoding of full texts, for BPE vocabularies."""

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from sentencepiece import SentencePieceProcessor

from gavel.llm.agenda import BpeMerger
from gavel.llm.texts import map_texts, concat_ranges
from gavel.llm.word_cache import Encoded, WordCache
from gavel.sources.files import read_bytes
from gavel.sources.shipping import ship_library

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Re-encoding a word is cheap, so only frequent words are worth caching in worker memory.
_CACHED_WORDS = 2**17


class PieceCodec:
    """Codec for one model. SentencePiece loads, normalises and decodes; `BpeMerger` merges."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        token_ids = range(processor.vocab_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
            for token_id in token_ids
            if not any(check(token_id) for check in special_checks)
        }
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        if not all(map(processor.is_byte, self._byte_ids.tolist())):
            raise ValueError("The model has no byte fallback")
        if any(" " in piece.lstrip(" ") for piece in vocab):
            raise ValueError("The model has pieces that span words")
        self._agenda = BpeMerger(
            vocab, [processor.get_score(token_id) for token_id in token_ids]
        )
        self._words = WordCache(self._encode_words, len(token_ids), _CACHED_WORDS)

    def encode(self, texts: pa.Array, verify: bool = True) -> pa.ListArray:
        """Each text's ids. With `verify`, ids that differ from the library's raise an error."""
        raw_texts = texts.to_pylist()
        normalised = [
            text.replace(_SPACE_MARK, " ")
            for text in self._library.normalize(raw_texts)
        ]
        ids, offsets = self._words.encode(pa.array(normalised, pa.large_string()))
        if verify:
            expected = self._library.encode_as_numpy(raw_texts, num_threads=1)
            if not all(map(np.array_equal, np.split(ids, offsets[1:-1]), expected)):
                raise ValueError(
                    "The ids differ from the library's; is this a merge vocabulary?"
                )
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        return [self._library.decode(row.values.to_numpy()) for row in ids]

    def _encode_words(self, words: pa.Array) -> Encoded:
        utf32_bytes = "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le")
        symbols, counts = self._agenda.merge(
            np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(words).to_numpy()
        )
        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 byte tokens.
        oov_indices = np.flatnonzero(symbols < 0)
        oov_bytes = [chr(~symbol).encode() for symbol in symbols[oov_indices].tolist()]
        widths = np.ones(len(symbols), np.int64)
        widths[oov_indices] = [len(char_bytes) for char_bytes in oov_bytes]
        ids = np.repeat(symbols, widths)
        starts = np.append(0, np.cumsum(widths))
        fallback_bytes = np.frombuffer(b"".join(oov_bytes), np.uint8)
        ids[concat_ranges(starts[oov_indices], widths[oov_indices])] = self._byte_ids[
            fallback_bytes
        ]
        return ids, starts[np.append(0, np.cumsum(counts))]


@functools.lru_cache(maxsize=1)
def _get_cached_codec(model: bytes) -> PieceCodec:
    """Return the codec, cached so a Python worker reuses it and its word cache across tasks."""
    return PieceCodec(model)


def map_pieces(
    docs: DataFrame,
    model_path: str,
    transform: Callable[[pa.ListArray, PieceCodec], Sequence],
    columns: str,
    verify: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each text and return `doc_id` with the `columns` `transform` computes from the ids.

    No BOS or EOS tokens are added. `verify` checks every batch against the SentencePiece encoder,
    which takes longer than the encoding itself.

    Null and empty texts have no ids, and long texts are not truncated. All rows are preserved,
    including duplicates and null ids. Other columns are ignored; an empty table produces no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        read_bytes(docs.sparkSession, model_path)
    )

    def encode_batch(texts: pa.Array) -> Sequence:
        codec = _get_cached_codec(model.value)
        return transform(codec.encode(texts, verify), codec)

    result_df = map_texts(docs, [id_column], text_column, encode_batch, columns)
    return result_df.toDF("doc_id", *result_df.columns[1:])


def encode_pieces(docs: DataFrame, model_path: str, **options) -> DataFrame:
    """Return `doc_id` and the token `ids` array. See `map_pieces` for behaviour and options."""
    return map_pieces(
        docs, model_path, lambda ids, _: [ids], "ids array<int>", **options
    )


def decode_pieces(
    encoded: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return `doc_id` and decoded `text`. Null arrays count as empty; null elements are skipped."""
    spark = encoded.sparkSession
    ship_library(spark)
    model = spark.sparkContext.broadcast(read_bytes(spark, model_path))
    ids = F.coalesce(F.array_compact(ids_column), F.array()).cast("array<int>")
    ids_df = encoded.select(F.col(id_column).alias("doc_id"), ids.alias("ids"))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(
                _get_cached_codec(model.value).decode(batch["ids"]), pa.string()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    return ids_df.mapInArrow(
        decode_batches, StructType([ids_df.schema["doc_id"]]).add("text", StringType())
    )
