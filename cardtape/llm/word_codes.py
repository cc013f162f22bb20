"""Encode texts for the language model as chunks of up to five four-bit digits.

A frequent word is encoded as one chunk. More frequent words get shorter codes, and words that share
a prefix get codes that share a prefix. An out-of-vocabulary (OOV) word is encoded as an escape digit
followed by its bytes, using as many chunks as needed. No word is dropped or merged with another, so
the dictionary only reduces the number of predictions. See Skibinski, Grabowski and Deorowicz,
"Revisiting Dictionary-Based Compression", 2005.
"""

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from cardtape.llm.batches import (
    Words,
    sizes_to_offsets,
    expand_ranges,
    splitmix64,
    sum_by_row,
)

DIGITS = 5
CODE_BITS = 4 * DIGITS
# End-of-text marker, lowest chunk value that starts an OOV word, and continuation-chunk flag.
END, ESCAPE, LATER = 0, 0xF0000, 1 << CODE_BITS
DICTIONARY_WORDS = 2**18

# Words seen once use the byte-level fallback, which trains the model to handle unseen words.
_MIN_COUNT = 2
_MAX_VECTORIZED_LENGTH = 64
_PREFIX_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


class Codebook(NamedTuple):
    """Lookup tables from word to code (or `ESCAPE`), code to digit count, and byte to digits.

    The last entry of `codes` is for OOV words. Unused digits of a byte are -1.
    """

    codes: np.ndarray
    lengths: np.ndarray
    spelling: np.ndarray


def build_codebook(
    prefixes: np.ndarray, counts: np.ndarray, dictionary_words: int = DICTIONARY_WORDS
) -> Codebook:
    """Assign codes to the most frequent words. Inputs must be sorted by descending count.

    The code space is split into intervals ordered by prefix and sized by count. A word's code is
    its interval's midpoint, truncated to the fewest digits that distinguish it from both neighbours.
    """
    if not 0 <= dictionary_words < ESCAPE:
        raise ValueError(f"a dictionary holds from 0 to {ESCAPE - 1} words")
    selected = np.argsort(
        prefixes[counts >= _MIN_COUNT][:dictionary_words], kind="stable"
    )
    weights = counts[selected] / counts[selected].sum()
    widths = 1 + (weights * (ESCAPE - 1 - len(selected))).astype(np.int64)
    midpoints = np.concatenate(
        [[END], 1 + sizes_to_offsets(widths)[:-1] + widths // 2, [ESCAPE]]
    )
    unused_digits = (np.frexp(midpoints[1:] ^ midpoints[:-1])[1] - 1) // 4
    unused_digits = np.minimum(unused_digits, np.append(DIGITS, unused_digits[:-1]))
    truncated = midpoints[:-1] >> 4 * unused_digits << 4 * unused_digits
    codes = np.full(len(counts) + 1, ESCAPE, np.uint32)
    lengths = np.full(LATER, DIGITS, np.uint8)
    codes[selected], lengths[truncated] = truncated[1:], DIGITS - unused_digits
    return Codebook(codes, lengths, _build_byte_codes(prefixes))


def fingerprint_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's 64-bit hash and its four-byte prefix as an integer sort key."""
    blocks = np.ndarray(
        len(words.data), "<u8", words.data.tobytes() + bytes(8), strides=1
    )
    sizes = words.ends - words.starts
    first_block = blocks[words.starts] & _PREFIX_MASKS.take(sizes, mode="clip")
    hashes = splitmix64(splitmix64(first_block) + sizes.view(np.uint64))
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _MAX_VECTORIZED_LENGTH, 8):
        remaining = sizes[pending] - offset
        next_block = blocks[words.starts[pending] + offset] & _PREFIX_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = splitmix64(hashes[pending] + next_block)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxh3_64_intdigest(words.data[words.starts[i] : words.ends[i]])
    return hashes.view(np.int64), first_block.astype("<i4").byteswap()


def encode(words: Words, vocab_indices: np.ndarray, codebook: Codebook) -> np.ndarray:
    """Encode all texts as chunks, given each word's codebook index (-1 for OOV words)."""
    chunks = codebook.codes[vocab_indices]
    escaped = np.flatnonzero(chunks == ESCAPE)
    starts = words.starts[escaped]
    sizes = words.ends[escaped] - starts
    word_bytes = words.data[expand_ranges(starts, sizes)]
    digit_counts = sum_by_row(
        (codebook.spelling >= 0).sum(axis=1)[word_bytes], sizes_to_offsets(sizes)
    )
    # The escape digit comes first. At least one zero terminates the word and pads its last chunk.
    extra_chunks = (digit_counts + 1) // DIGITS
    chunk_offsets = sizes_to_offsets(extra_chunks + 1)
    digits = np.zeros(DIGITS * chunk_offsets[-1], np.uint32)
    byte_digits = codebook.spelling.take(word_bytes, axis=0)
    digits[expand_ranges(DIGITS * chunk_offsets[:-1] + 1, digit_counts)] = byte_digits[
        byte_digits >= 0
    ]
    codes = sum(digits[i::DIGITS] << 4 * (DIGITS - 1 - i) for i in range(DIGITS))
    chunks[escaped] |= codes[chunk_offsets[:-1]]
    end_markers = np.full(len(words.bounds) - 1, END, np.uint32)
    insert_positions = np.append((escaped + 1).repeat(extra_chunks), words.bounds[1:])
    return np.insert(
        chunks,
        insert_positions,
        np.append(np.delete(codes, chunk_offsets[:-1]) | LATER, end_markers),
    )


def _build_byte_codes(prefixes: np.ndarray) -> np.ndarray:
    """Assign one digit to the 13 most common prefix bytes, two to the next 16, three to the rest."""
    prefix_bytes = prefixes.astype("<i4").view(np.uint8)
    order = np.argsort(
        -np.bincount(prefix_bytes[prefix_bytes > 0], minlength=256), kind="stable"
    )
    byte_codes = np.empty((256, 3), np.int8)
    byte_codes[order[:13]] = [(digit, -1, -1) for digit in range(1, 14)]
    byte_codes[order[13:29]] = [(14, digit, -1) for digit in range(16)]
    byte_codes[order[29:]] = [(15, *divmod(rank, 16)) for rank in range(29, 256)]
    return byte_codes
