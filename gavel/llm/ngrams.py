"""Vectorised extraction of binary hashed n-gram features from batches of text."""

import numpy as np
import pyarrow as pa
import xxhash

from gavel.llm.texts import get_bytes_and_offsets, find_true_runs, extract_words

# Word n-grams hash to the lower half of the feature space, word shape n-grams to the upper half.
HASH_BITS = 18
NUM_FEATURES = 2 * 2**HASH_BITS

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte lookup for word shapes: letters and digits map to their class, punctuation to itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs as two parallel arrays.

    Words are split on ASCII whitespace. The features are word 1- and 2-grams and word shape 1- to
    3-grams. A shape encodes the classes of the first and last character and whether the word
    repeats the previous one, so it generalises to words not seen in training.
    """
    content, offsets = get_bytes_and_offsets(texts)
    starts, ends = find_true_runs(content > ord(" "), offsets)
    row_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    encoded = extract_words(content, starts, ends).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    shapes = _BYTE_CLASSES[content[starts]] << 9 | _BYTE_CLASSES[content[ends - 1]] << 1
    shapes[1:] |= (word_hashes[1:] == word_hashes[:-1]) & (row_ids[1:] == row_ids[:-1])

    pairs = []
    for namespace, (tokens, max_n) in enumerate(((word_hashes, 2), (shapes, 3))):
        ngrams = np.zeros(len(tokens) + 1, np.uint64)
        for lag in range(max_n):
            ngrams = ((ngrams ^ ngrams >> 29)[:-1] + tokens[lag:]) * _HASH_MULTIPLIER
            packed = (2 * row_ids[lag:] + namespace) << HASH_BITS | (
                ngrams >> 64 - HASH_BITS
            ).view(np.int64)
            pairs.append(packed[row_ids[lag:] == row_ids[: len(ngrams)]])
    sorted_pairs = np.sort(np.concatenate(pairs))
    distinct_pairs = sorted_pairs[np.diff(sorted_pairs, prepend=-1) > 0]
    return distinct_pairs >> HASH_BITS + 1, distinct_pairs & NUM_FEATURES - 1
