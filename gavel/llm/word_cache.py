"""Word-level tokenization cache for tokenizers whose tokens never cross word boundaries."""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from gavel.llm.texts import slice_bytes, get_bytes_and_offsets

# The concatenated token ids of several texts, and the offsets delimiting each text.
Encoded = tuple[np.ndarray, np.ndarray]

_MAX_WORD_BYTES = 48


def word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking the word starts in UTF-8 bytes.

    A word starts at a space that follows a printable ASCII character or a two-byte letter. There
    are no other split points, so any run of whitespace stays attached to the text after it.
    """
    can_end_word = data - 0x21 < 0x5E
    can_end_word[1:] |= data[:-1] - 0xC3 < 0x1D
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[1:] == ord(" ")) & can_end_word[:-1]
    return is_start


class WordCache:
    """Encodes texts word by word, caching the token ids of up to `capacity` short words.

    `encode_words` is called with an array of the distinct words missing from the cache.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], Encoded],
        vocab_size: int,
        capacity: int,
    ) -> None:
        self.dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids of `texts` and the offsets delimiting each text."""
        data, byte_offsets = get_bytes_and_offsets(texts)
        is_split = word_start_mask(data)
        is_split[byte_offsets] = True
        word_offsets = np.flatnonzero(is_split)
        words = slice_bytes(data, word_offsets).dictionary_encode()
        packed, offsets = get_bytes_and_offsets(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        text_offsets = (
            offsets[np.searchsorted(word_offsets, byte_offsets)] // self.dtype.itemsize
        )
        return packed.view(self.dtype), text_offsets

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._known.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(packed, None))
        if len(misses):
            ids, offsets = self._encode_words(
                distinct_words.take(misses).cast(pa.large_string())
            )
            id_bytes = ids.astype(self.dtype).view(np.uint8)
            encoded = slice_bytes(id_bytes, offsets * self.dtype.itemsize)
            packed[misses] = encoded.to_numpy(zero_copy_only=False)
            # No eviction: frequent words appear early, so only rare ones miss a full cache.
            entries = zip(words[misses], packed[misses], strict=True)
            cacheable = (entry for entry in entries if len(entry[0]) <= _MAX_WORD_BYTES)
            self._known.update(
                itertools.islice(cacheable, self._capacity - len(self._known))
            )
        return pa.array(packed, pa.large_binary())
