"""Benchmark contamination detection: finds exact and fuzzy matches of benchmark items in documents.

Every item-sized window of every document is embedded with CGK random walks. Bit-sampling LSH on
the embeddings generates candidate (window, item) pairs, which are verified by exact edit distance.
Walks and LSH tables are added until randomly edited copies of the items reach the target recall.

The benchmark is indexed in blocks of bounded size. Each block is broadcast and the corpus is
scanned against it, so documents are never shuffled and frequent passages cannot create hot keys.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gavel.llm.texts import (
    MEGABYTE,
    split_batches_by_size,
    get_bytes_and_offsets,
    find_true_runs,
    concat_ranges,
    text_or_empty,
    extract_words,
)
from gavel.llm.walks import RandomWalk, find_best_alignment
from gavel.sources.scratch import Scratch
from gavel.sources.shipping import ship_library

# Items whose lengths are within this ratio share a window size.
_SIZE_RATIO = 1.6
# Longer items span several windows, at least one of which has at most its share of the edits.
_MAX_WINDOW_WORDS = 48
_SAMPLINGS_PER_PASS = 4
_MAX_PASSES = 500
# Templated or repetitive items skew into a few buckets, so collisions are expanded in chunks.
_COLLISIONS_PER_LOT = 2**18
_TRIALS = 1000
_TRIAL_WORDS = 4 * _MAX_WINDOW_WORDS


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and tuning parameters for leak detection.

    A document span matches an item of `n` words if their word-level edit distance is at most
    `max_edit_share * n`. Exact copies are always found. `recall` is the minimum recall for copies
    with that many edits at random positions. Items shorter than `min_words` words are skipped
    because they would match by chance. More `samples` per key yield fewer candidates but require
    more walks. Each corpus scan covers `block_chars` characters of items.
    """

    max_edit_share: float = 0.15
    recall: float = 0.95
    min_words: int = 5
    samples: int = 4
    block_chars: int = 4 * MEGABYTE
    seed: int = 0

    def allowed_edits(self, num_words: int) -> int:
        """Return the maximum edit distance at which an item of `num_words` words matches."""
        return math.floor(num_words * self.max_edit_share + 1e-9)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per matching (document, item) pair; `items` must have `item_id` and `text`.

    The output columns are `doc_id`, `item_id`, `distance` (word-level edit distance of the best
    match found) and `end_word` (that match's exclusive end offset in the document, in words). Ties
    resolve to the earliest match. Texts are tokenized with `split_words`.

    Null and empty texts on either side match nothing, and an empty input returns no rows. Texts
    are never truncated. Null ids are passed through, duplicate rows are each reported, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    items = items.select("item_id", text_or_empty("text").alias("text"))
    match_fields = StructType.fromDDL("distance bigint, end_word bigint")
    schema = StructType([docs.schema["doc_id"], items.schema["item_id"], *match_fields])
    scratch = Scratch(spark, "leaks")
    match_dfs = [
        _scan_for_leaks(docs, block, config, schema, scratch)
        for block in _batch_items(items, config.block_chars)
    ]
    return (
        reduce(DataFrame.union, match_dfs)
        if match_dfs
        else spark.createDataFrame([], schema)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, returning a flat array of lowercase words and each text's offsets into it.

    Words are delimited by whitespace and by ASCII, Latin-1 or general punctuation. Each character
    from U+3000 to U+9FFF (scripts written without spaces) is treated as a separate word.
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    lead_positions = np.flatnonzero((data == 0xC2) | (data - 0xE2 < 8))
    latin1_punct = lead_positions[data[lead_positions] == 0xC2]
    general_punct = lead_positions[
        (data[lead_positions] == 0xE2) & (data[lead_positions + 1] <= 0x81)
    ]
    is_word_byte[
        np.concatenate(
            [
                latin1_punct,
                latin1_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = False
    cjk_starts = lead_positions[data[lead_positions] > 0xE2]
    starts, ends = find_true_runs(
        is_word_byte, np.concatenate([offsets, cjk_starts, cjk_starts + 3])
    )
    return extract_words(data, starts, ends), np.searchsorted(starts, offsets)


def _batch_items(items: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    block, size = [], 0
    # Sort so that the blocks, and therefore the random choices, are deterministic across runs.
    for row in items.orderBy("item_id", "text").toLocalIterator():
        block.append(row)
        size += len(row.text) + 1
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _scan_for_leaks(
    docs: DataFrame,
    block: Sequence[Row],
    config: LeakSearchConfig,
    schema: StructType,
    scratch: Scratch,
) -> DataFrame:
    block_item_ids = pa.array(
        [row.item_id for row in block], to_arrow_type(schema["item_id"].dataType)
    )
    item_index = ItemIndex(pa.array([row.text for row in block]), config)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (block_item_ids, item_index)
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, index = broadcast_index.value
        for batch in split_batches_by_size(batches, index.batch_size):
            doc_indices, item_indices, distances, ends = index.matches(batch["text"]).T
            columns = [
                batch["doc_id"].take(doc_indices),
                item_ids.take(item_indices),
                distances,
                ends,
            ]
            yield pa.record_batch(columns, names=schema.names)

    matches_df = scratch.keep(docs.mapInArrow(match_batches, schema))
    broadcast_index.destroy()
    return matches_df


class _LshTable:
    """LSH table for one sampling, mapping each item window's key to its first sampled position."""

    def __init__(
        self, sampled_steps: np.ndarray, keys: np.ndarray, positions: np.ndarray
    ) -> None:
        self.sampled = sampled_steps
        entries = np.unique(keys.astype(np.int64) << 31 | positions)
        self._keys = (entries >> 31).astype(np.uint32)
        self._places = (entries & 2**31 - 1).astype(np.int32)
        self._shift = 32 - min(20, len(entries).bit_length() + 8)
        self._taken = np.zeros(2 ** (32 - self._shift), bool)
        self._taken[self._keys >> self._shift] = True

    def buckets(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up `keys` and return a 3 x N array of hits: position, bucket start, bucket size."""
        candidates = np.flatnonzero(self._taken.take(keys >> self._shift, mode="clip"))
        starts = np.searchsorted(self._keys, keys[candidates], "left")
        counts = np.searchsorted(self._keys, keys[candidates], "right") - starts
        return np.stack([positions[candidates], starts, counts], dtype=np.int32)[
            :, counts > 0
        ]

    def collisions(
        self, buckets: np.ndarray, text_range: tuple[int, int]
    ) -> np.ndarray:
        """Return a 2 x N array of text positions in `text_range` and colliding item positions."""
        positions, starts, counts = buckets[
            :, slice(*np.searchsorted(buckets[0], text_range))
        ]
        return np.stack(
            [np.repeat(positions, counts), self._places[concat_ranges(starts, counts)]]
        )


class ItemIndex:
    """LSH index over one block of items. Words are dictionary-encoded as vocabulary ids."""

    def __init__(self, texts: pa.Array, config: LeakSearchConfig) -> None:
        words, self._bounds = split_words(texts)
        encoded = words.dictionary_encode()
        self._search = config
        self._vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        rng = np.random.default_rng(config.seed)
        self._codes = rng.integers(
            2**32, size=len(self._vocabulary) + 1, dtype=np.uint32
        )
        # The vocabulary is rehashed for every batch, so batches must be large enough to amortize it.
        self.batch_size = max(MEGABYTE // 2, 2 * self._vocabulary.nbytes)
        self.walks: list[tuple[RandomWalk, list[_LshTable]]] = []
        for window_size, item_indices in _size_classes(
            np.diff(self._bounds), config.min_words
        ):
            self._reach_recall(window_size, item_indices, rng)

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Return the best matches as rows of (text index, item index, edit distance, end offset)."""
        words, offsets = split_words(texts)
        word_ids = (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for candidates in self._candidates(word_ids, offsets, self.walks):
            for text_idx, item_idx, start in zip(*candidates.tolist()):
                # A candidate that starts after an exact match cannot improve on it.
                if (text_idx, item_idx) in best_matches and best_matches[
                    text_idx, item_idx
                ] <= (0, start):
                    continue
                if match := self._verify(
                    item_idx, word_ids[offsets[text_idx] : offsets[text_idx + 1]], start
                ):
                    best_matches[text_idx, item_idx] = min(
                        match, best_matches.get((text_idx, item_idx), match)
                    )
        return np.array(
            [pair + match for pair, match in best_matches.items()], np.int64
        ).reshape(-1, 4)

    def _verify(
        self, item_idx: int, text_words: np.ndarray, start: int
    ) -> tuple[int, int] | None:
        """Return (distance, end) for the best match near `start`, or None if over the edit limit."""
        item_words = self._item(item_idx)
        max_edits = self._search.allowed_edits(len(item_words))
        span_start = max(start - max_edits, 0)
        span = text_words[span_start : start + len(item_words) + max_edits].tolist()
        if len(set(item_words).difference(span)) > max_edits:
            return None
        distance, end = find_best_alignment(item_words, span)
        return (distance, span_start + end) if distance <= max_edits else None

    def _item(self, item_idx: int) -> list[int]:
        return self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]].tolist()

    def _candidates(
        self,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        walks: Sequence[tuple[RandomWalk, list[_LshTable]]],
    ) -> Iterator[np.ndarray]:
        """Yield chunks of candidates as 3 x N arrays: text index, item index, estimated start."""
        codes = self._codes[word_ids]
        table_hits = []
        collision_counts = np.zeros(len(word_ids), np.int64)
        for walk, tables in walks:
            window_keys = walk.keys_of_all_windows(
                codes, [table.sampled for table in tables]
            )
            for table, (keys, positions) in zip(tables, window_keys):
                num_in_bounds = np.searchsorted(positions, len(word_ids))
                buckets = table.buckets(keys[:num_in_bounds], positions[:num_in_bounds])
                np.add.at(collision_counts, buckets[0], buckets[2])
                table_hits.append((table, buckets))
        hit_positions = np.flatnonzero(collision_counts)
        _, chunk_starts = np.unique(
            np.cumsum(collision_counts[hit_positions]) // _COLLISIONS_PER_LOT,
            return_index=True,
        )
        for text_range in itertools.pairwise(
            [*hit_positions[chunk_starts], len(word_ids)]
        ):
            text_positions, item_positions = np.hstack(
                [table.collisions(hits, text_range) for table, hits in table_hits]
            )
            text_indices = np.searchsorted(offsets, text_positions, "right") - 1
            item_indices = np.searchsorted(self._bounds, item_positions, "right") - 1
            starts = (
                text_positions
                - offsets[text_indices]
                - (item_positions - self._bounds[item_indices])
            )
            sorted_candidates = np.stack([text_indices, item_indices, starts])[
                :, np.lexsort([starts, item_indices, text_indices])
            ]
            yield sorted_candidates[
                :, np.diff(sorted_candidates, prepend=-1).any(axis=0)
            ]

    def _reach_recall(
        self, window_size: int, item_indices: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Add LSH tables for one size class until recall on edited copies meets the target."""
        trial_items = rng.choice(item_indices, _TRIALS)
        edited_copies = [self._edited_copy(item_idx, rng) for item_idx in trial_items]
        word_ids = np.concatenate(edited_copies)
        offsets = np.cumsum([0, *map(len, edited_copies)])
        expected_misses = (1 - self._search.recall) * _TRIALS
        # Subtract three standard deviations so that a lucky sample does not overestimate recall.
        max_misses = max(0, expected_misses - 3 * math.sqrt(expected_misses))
        is_missed = np.ones(_TRIALS, bool)
        for pass_idx in range(_MAX_PASSES):
            if pass_idx == len(self.walks):
                self.walks.append((RandomWalk(rng, 2 * _MAX_WINDOW_WORDS), []))
            walk, tables = self.walks[pass_idx]
            new_tables = self._tables(walk, window_size, item_indices, rng)
            tables += new_tables
            for trial_indices, candidate_items, _ in self._candidates(
                word_ids, offsets, [(walk, new_tables)]
            ):
                is_missed[
                    trial_indices[trial_items[trial_indices] == candidate_items]
                ] = False
            if is_missed.sum() <= max_misses:
                return
        raise ValueError(
            f"{_MAX_PASSES} walks do not reach the recall; allow fewer edits"
        )

    def _tables(
        self,
        walk: RandomWalk,
        window_size: int,
        item_indices: np.ndarray,
        rng: np.random.Generator,
    ) -> list[_LshTable]:
        """Build LSH tables over sliding windows of each item.

        Only walk steps that stay in bounds for every item's first window are sampled.
        """
        starts = self._bounds[item_indices]
        ends = self._bounds[item_indices + 1]
        stride = max(1, window_size // 8)
        window_counts = (ends - starts - window_size) // stride + 1
        offsets = stride * concat_ranges(np.zeros_like(window_counts), window_counts)
        codes = self._codes[self._words]
        positions = walk.positions(
            codes, np.repeat(starts, window_counts) + offsets, 2 * window_size
        )
        embedding = codes.take(positions, mode="clip")
        in_bounds = positions < np.repeat(ends, window_counts)
        valid_steps = np.flatnonzero(in_bounds[:, offsets == 0].all(axis=1))
        strata = np.array_split(
            valid_steps, min(self._search.samples, len(valid_steps))
        )
        tables = []
        for _ in range(_SAMPLINGS_PER_PASS):
            sampled_steps = np.array([rng.choice(stratum) for stratum in strata])
            is_valid_window = in_bounds[sampled_steps[-1]]
            keys = walk.keys(embedding, sampled_steps)
            tables.append(
                _LshTable(
                    sampled_steps,
                    keys[is_valid_window],
                    positions[sampled_steps[0], is_valid_window],
                )
            )
        return tables

    def _edited_copy(self, item_idx: int, rng: np.random.Generator) -> list[int]:
        """Return a copy of an item with the maximum allowed edits, padded with random words.

        Long items are truncated, which is conservative: a prefix is harder to find than the whole.
        """
        word_ids = self._item(item_idx)[:_TRIAL_WORDS]
        edit_positions = rng.choice(
            len(word_ids), self._search.allowed_edits(len(word_ids)), replace=False
        )
        random_words = rng.integers(
            len(self._codes), size=len(edit_positions) + _MAX_WINDOW_WORDS
        ).tolist()
        for pos in sorted(edit_positions, reverse=True):
            random_word = random_words.pop()
            word_ids[pos : pos + 1] = ([], [random_word], [random_word, word_ids[pos]])[
                rng.integers(3)
            ]
        return random_words[::2] + word_ids + random_words[1::2]


def _size_classes(
    lengths: np.ndarray, min_words: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Group items by length, yielding each group's window size and item indices."""
    remaining = np.flatnonzero(lengths >= max(1, min_words))
    while len(remaining):
        window_size = min(int(lengths[remaining].min()), _MAX_WINDOW_WORDS)
        in_size_class = (lengths[remaining] <= _SIZE_RATIO * window_size) | (
            window_size == _MAX_WINDOW_WORDS
        )
        yield window_size, remaining[in_size_class]
        remaining = remaining[~in_size_class]
