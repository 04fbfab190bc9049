"""Helpers for passing text columns to Python tasks as non-null values in size-bounded batches."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gavel.sources.shipping import ship_library

MEGABYTE = 2**20


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def text_or_empty(column: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `target_bytes` of `text`, keeping each text intact."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(lengths) - lengths) // target_bytes
        _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)


def map_texts(
    docs: DataFrame,
    keep_columns: Sequence[str],
    text_column: str,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
) -> DataFrame:
    """Apply `func` to a text column, returning `keep_columns` and the results for each input row.

    `func` takes an array of texts and returns one sequence per column in the schema `result_ddl`.
    """
    ship_library(docs.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types
    aliases = [f"_{i}" for i in range(len(keep_columns))]
    input_df = docs.select(*keep_columns, text_or_empty(text_column)).toDF(
        *aliases, "text"
    )
    schema = StructType([*input_df.schema[:-1], *result_schema])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, MEGABYTE):
            columns = map(pa.array, func(batch["text"]), arrow_types)
            yield pa.record_batch([*batch.columns[:-1], *columns], names=schema.names)

    return input_df.mapInArrow(map_batches, schema).toDF(
        *keep_columns, *result_schema.names
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the `len(texts) + 1` offsets delimiting them."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of true values, split at `boundaries`."""
    continued = np.zeros(len(mask) + 1, bool)
    continued[1:-1] = mask[1:] & mask[:-1]
    continued[boundaries] = False
    return (
        np.flatnonzero(mask > continued[:-1]),
        np.flatnonzero(mask > continued[1:]) + 1,
    )


def extract_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return `data[start:end]` for each pair of start and end offsets."""
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    return slice_bytes(data, offsets).take(np.arange(0, len(offsets) - 1, 2))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into a single array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
