"""Word shingle sets and their sketches for a batch of texts.

Each shingle is represented by a 64-bit hash of its words.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardtape.llm.batches import (
    HASH_BASE,
    sizes_to_offsets,
    hash_byte_ranges,
    expand_ranges,
    splitmix64,
    split_words,
    sum_by_row,
)

PARITY_WORDS = 16


class ShingleSets(NamedTuple):
    """The sorted, distinct shingles of each text, stored as a flat array with per-text offsets."""

    shingles: np.ndarray
    bounds: np.ndarray

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds, self.shingles.view(np.int64))

    def fingerprints(self) -> list[np.ndarray]:
        """Return two 64-bit fingerprints per text. Equal sets have equal fingerprints."""
        terms = (self.shingles, splitmix64(self.shingles))
        return [sum_by_row(term, self.bounds).view(np.int64) for term in terms]

    def half_keys(self, collections: int, hashes: int) -> pa.ListArray:
        """Return each text's LSH keys, each hashing a collection's index and MinHash values."""
        non_empty = np.diff(self.bounds) > 0
        starts = self.bounds[:-1][non_empty]
        values = self.shingles.astype(np.uint32)
        seeds = splitmix64(np.arange(1, collections * hashes + 1, dtype=np.uint64))
        keys = np.tile(seeds[::hashes], (len(non_empty), 1))
        for hash_index, seed in enumerate(seeds.tolist()):
            permuted = values * np.uint32(seed >> 32 | 1) + np.uint32(seed & 0xFFFFFFFF)
            key = keys[:, hash_index // hashes]
            key[non_empty] = splitmix64(
                key[non_empty] ^ np.minimum.reduceat(permuted, starts)
            )
        return _to_list_array(keys)

    def parities(self) -> pa.ListArray:
        """Return a parity bitmap per text, in which each shingle toggles one bit.

        Hamming distance is a lower bound on the size of two sets' symmetric difference. See Sandes
        et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations".
        """
        num_texts = len(self.bounds) - 1
        width = 64 * PARITY_WORDS
        bit_offsets = np.repeat(np.arange(num_texts) * width, np.diff(self.bounds))
        flip_counts = np.zeros(num_texts * width, np.uint8)
        np.add.at(
            flip_counts, bit_offsets + self.shingles.view(np.int64) % width, np.uint8(1)
        )
        return _to_list_array(
            np.packbits(flip_counts & 1)
            .view(np.uint64)
            .reshape(num_texts, PARITY_WORDS)
        )


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of shingles of `width` lowercased words.

    A text with fewer than `width` words has one shingle, and a text with no words has none.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    # Zero-pad between texts so that a short text still forms a full shingle.
    starts = sizes_to_offsets(word_counts + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[expand_ranges(starts[:-1], word_counts)] = hash_byte_ranges(
        words.data, words.starts, words.ends
    )
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        rolling_hashes = (
            rolling_hashes * np.uint64(HASH_BASE)
            + padded_hashes[position : position + len(rolling_hashes)]
        )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = splitmix64(rolling_hashes[expand_ranges(starts[:-1], shingle_counts)])
    offsets = sizes_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return ShingleSets(
        shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]
    )


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(rows) + 1) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.view(np.int64).ravel())
