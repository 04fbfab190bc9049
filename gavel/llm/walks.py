"""The CGK embedding of word sequences, and locality-sensitive hash (LSH) keys sampled from it.

At each step, a random walk emits the word at its pointer, then stays or advances according to a
random bit derived from the step and that word. The emitted words form the embedding. Walks over two
similar sequences diverge at an edit and soon converge again, so a small edit distance becomes a
small Hamming distance (Chakraborty, Goldenberg and Koucky, 2016). A key hashes a few sampled steps.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Walks from adjacent starts are identical once they converge, so deduplicate them at these steps.
_MERGE_STEPS = (2, 8, 24, 64)


class RandomWalk:
    """A random walk of up to `steps` steps over sequences of random 32-bit word codes."""

    def __init__(self, rng: np.random.Generator, steps: int) -> None:
        self._coins, self._weights = (
            rng.integers(2**32, size=(2, steps), dtype=np.uint32) | 1
        )

    def positions(
        self, codes: np.ndarray, starts: np.ndarray, steps: int
    ) -> np.ndarray:
        """Return the pointer at each step for each start. `codes[positions]` is the embedding."""
        visited = [starts]
        for step in range(steps - 1):
            visited.append(
                visited[-1] + self._moves(codes.take(visited[-1], mode="clip"), step)
            )
        return np.stack(visited)

    def keys(self, embedding: np.ndarray, sampled: np.ndarray) -> np.ndarray:
        """Hash the `sampled` steps of each column of `embedding` into an LSH key."""
        return (embedding[sampled] * self._weights[sampled, None]).sum(
            axis=0, dtype=np.uint32
        )

    def keys_of_all_windows(
        self, codes: np.ndarray, step_samples: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each sample of steps, yield the keys and first sampled positions of all windows.

        Converged walks share the remaining computation, so `n` steps from every start cost about
        `sqrt(n)` passes over the words. Walks that converge before the first sampled step share
        a key.
        """
        sampled_steps = {step for sampled in step_samples for step in sampled.tolist()}
        pointers = np.arange(len(codes))
        merge_maps = []
        snapshots = {}
        for step in range(max(sampled_steps) + 1):
            if step in _MERGE_STEPS:
                is_distinct = np.ones(len(pointers), bool)
                is_distinct[1:] = pointers[1:] != pointers[:-1]
                merge_maps.append(np.cumsum(is_distinct) - 1)
                pointers = pointers.take(np.flatnonzero(is_distinct))
            words = codes.take(pointers, mode="clip")
            if step in sampled_steps:
                snapshots[step] = len(merge_maps), pointers, words * self._weights[step]
            pointers = pointers + self._moves(words, step)
        for *earlier_steps, last_step in step_samples:
            level, first_positions, keys = snapshots[last_step]
            for step in reversed(earlier_steps):
                step_level, first_positions, term = snapshots[step]
                for merge_map in reversed(merge_maps[step_level:level]):
                    keys = keys.take(merge_map, mode="clip")
                level, keys = step_level, keys + term
            yield keys, first_positions

    def _moves(self, words: np.ndarray, step: int) -> np.ndarray:
        return (words * self._coins[step]) >> 31


def find_best_alignment(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `text`.

    Uses bit-parallel dynamic programming (Myers, 1999). Bit `i` of `vp` or `vn` marks a vertical
    delta of +1 or -1 from row `i` to row `i + 1` of the current column. `hp` and `hn` mark the
    horizontal deltas, and `d0` marks a diagonal delta of zero.
    """
    match_masks: dict[int, int] = {}
    for i, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        matches = match_masks.get(word, 0)
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        best = min(best, (distance, end))
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
    return best
