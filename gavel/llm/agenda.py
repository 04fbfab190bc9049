"""Priority-queue byte-pair encoding (BPE) for SentencePiece merge vocabularies.

Each word starts as a sequence of characters. Every adjacent pair that forms a vocabulary piece is
queued with that piece's score. The highest-scoring pair (leftmost on ties) is merged and the two
new adjacent pairs are queued, until the queue is empty.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from gavel.llm.texts import concat_ranges

# Up to this word length, a linear scan of candidate pairs is cheaper than maintaining a heap.
_SHORT_WORD_LENGTH = 48
_NO_MERGE = np.iinfo(np.int32).max


class BpeMerger:
    """Applies BPE merges. A symbol is a piece id, or `~code_point` if out of vocabulary."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]) -> None:
        ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
        self._merges = {
            (ids[piece[:split_pos]], ids[piece[split_pos:]]): (
                ranks[merged_id],
                merged_id,
            )
            for piece, merged_id in ids.items()
            for split_pos in range(1, len(piece))
            if piece[:split_pos] in ids and piece[split_pos:] in ids
        }
        self._pairs = pd.Index(
            [left << 32 | right for left, right in self._merges], np.int64
        )
        self._ranks, self._results = np.array(
            [*self._merges.values(), (_NO_MERGE, 0)], np.int32
        ).T
        self._characters = ~np.arange(0x110000, dtype=np.int32)
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = piece_id

    def merge(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated words. Return the flattened symbols and per-word counts."""
        symbols = self._characters[code_points]
        starts = np.cumsum(lengths) - lengths
        counts = lengths.copy()
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_LENGTH):
            merged = self.merge_one(
                symbols[starts[word_idx] :][: lengths[word_idx]].tolist()
            )
            counts[word_idx] = len(merged)
            symbols[starts[word_idx] :][: len(merged)] = merged

        # Vectorize short words: each iteration applies one merge to words with `width` symbols.
        word_indices = np.zeros(0, np.int64)
        rows, candidates = (
            np.zeros((0, _SHORT_WORD_LENGTH - n), np.int32) for n in (0, 1)
        )
        for width in range(_SHORT_WORD_LENGTH, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_rows = symbols[starts[new_indices, None] + np.arange(width)]
            word_indices = np.append(word_indices, new_indices)
            rows = np.vstack([rows, new_rows])
            candidates = np.vstack(
                [candidates, self._entries(new_rows[:, :-1], new_rows[:, 1:])]
            )
            can_merge = (candidates >= 0).any(axis=1)
            counts[word_indices[~can_merge]] = width
            symbols[starts[word_indices[~can_merge], None] + np.arange(width)] = rows[
                ~can_merge
            ]
            if width > 1:
                word_indices, (rows, candidates) = word_indices[
                    can_merge
                ], self._merge_best(rows[can_merge], candidates[can_merge])
        return symbols[concat_ranges(starts, counts)], counts

    def merge_one(self, symbols: list[int | None]) -> list[int]:
        """Apply merges to a single word of any length, using a heap of candidate pairs."""
        length, heap = len(symbols), []
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))

        def push_pair(left: int) -> None:
            if left >= 0 and next_pos[left] < length:
                pair = symbols[left], symbols[next_pos[left]]
                if pair in self._merges:
                    heapq.heappush(heap, (self._merges[pair][0], left, pair))

        for pos in range(length):
            push_pair(pos)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if right < length and (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = self._merges[pair][1], None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left])
                push_pair(left)
        return [symbol for symbol in symbols if symbol is not None]

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge table, or -1 if it cannot be merged."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel()).astype(np.int32).reshape(left.shape)
        )

    def _merge_best(
        self, rows: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_indices = np.arange(len(rows))
        width = candidates.shape[1]
        best_pos = self._ranks[candidates].argmin(axis=1)
        prefix_mask = np.arange(width) < best_pos[:, None]
        rows = np.where(prefix_mask, rows[:, :-1], rows[:, 1:])
        rows[row_indices, best_pos] = self._results[candidates[row_indices, best_pos]]
        candidates = np.where(
            prefix_mask[:, :-1], candidates[:, :-1], candidates[:, 1:]
        )
        for left in (best_pos - 1, best_pos):
            in_bounds = (left >= 0) & (left < width - 1)
            row_idx = row_indices[in_bounds]
            pos = left[in_bounds]
            candidates[row_idx, pos] = self._entries(
                rows[row_idx, pos], rows[row_idx, pos + 1]
            )
        return rows, candidates
