"""The contexts that the language model uses to predict a digit, and their log odds.

Three contexts predict the first chunk of a word: the word prefix, the prefix plus the start of the
previous word, and the prefix plus the entire previous word. Three predict its later chunks: the
last four digits, the last two digits, and the word prefix.

The first two in each group are short contexts. Their counts fit in a fixed-size, collision-free
table that every task can hold in memory. The third is a long context, which is unbounded and
therefore hashed. A chunk's key holds that hash and everything the short contexts need:

    1 bit: later-chunk flag | 16 bits: preceding digits | 27 bits: hash | 20 bits: chunk code
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cardtape.llm.batches import sizes_to_offsets, splitmix64
from cardtape.llm.word_codes import CODE_BITS, DIGITS, ESCAPE, LATER

# Log odds are stored as bytes in units of 1/16 nat, rounded to 1/4 nat, which leaves two bits free.
UNITS_PER_NAT = 16
# A long context's familiarity level is the number of these thresholds that its count exceeds.
_FAMILIARITY_STEPS = (0, 2, 8)
_LEVELS = len(_FAMILIARITY_STEPS) + 1
# A gate combines a familiarity level with a digit's role: its position in a coded word, in the
# first chunk of a spelled-out word, or in a later chunk. Coded and spelled-out words share the role
# of the first digit, since the word type is not yet known at that point.
_DIGIT_ROLES = np.array(
    [[0, 1, 2, 3, 4], [0, 5, 6, 7, 8], [9, 10, 11, 12, 13]], np.uint8
)
GATES = 14 * _LEVELS

# After a word with a code this short, the second short context is as informative as the long one
# for the first `_LEAD` digits. Those go into the hash instead, which splits the context 256 ways.
_FREQUENT_DIGITS, _LEAD = 3, 2
_PRIOR_COUNT = 0.25
_SLICE_SIZE = 2**13

# (previous-word digits, current-word digits) per short context and position in a first chunk.
_FIRST_CHUNK_CONTEXTS = (
    ((0, 1), (0, 2), (0, 3), (0, 4), (0, 5)),
    ((3, 1), (3, 2), (2, 3), (0, 3), (0, 3)),
)
# Window size per short context in a later chunk, in digits up to and including the predicted one.
_LATER_CHUNK_CONTEXTS = (5, 3)
_OFFSETS = sizes_to_offsets(
    [
        16**size
        for size in (*map(sum, sum(_FIRST_CHUNK_CONTEXTS, ())), *_LATER_CHUNK_CONTEXTS)
    ]
).tolist()
OPENINGS, SHORT_CELLS = _OFFSETS[2], _OFFSETS[-1]


class Predictors(NamedTuple):
    """Mixer inputs: each digit's gate and its four bits' log odds per context, packed in 32 bits.

    `openings` holds the word-prefix cell for a word's first two digits, and `OPENINGS` otherwise.
    `sizes` holds the number of digits in each chunk.
    """

    log_odds: np.ndarray
    gates: np.ndarray
    openings: np.ndarray
    sizes: np.ndarray


def build_chunk_keys(chunks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a key per chunk of complete texts. Each text starts with an end-of-text context."""
    codes = (chunks & (LATER - 1)).astype(np.uint64)
    later_indices = np.flatnonzero(chunks >= LATER)
    run_offsets = np.flatnonzero(np.diff(later_indices, prepend=-1) > 1)
    run_starts = run_offsets.repeat(np.diff(run_offsets, append=len(later_indices)))
    word_starts = later_indices[run_starts] - 1
    terms = splitmix64(
        codes[later_indices]
        | ((later_indices - word_starts) << CODE_BITS).view(np.uint64)
    )
    sums = np.cumsum(terms)
    hashes = splitmix64(sums - (sums - terms)[run_starts] + codes[word_starts])

    # Compute the context each chunk provides for the next word, then the contexts of later chunks.
    next_contexts = codes << 23
    next_contexts[later_indices] = codes[word_starts] >> 8 << 31 | hashes >> 33
    contexts = np.roll(next_contexts, 1)
    contexts |= (codes >> 4 * (DIGITS - _LEAD)) * _is_frequent(contexts >> 23, lengths)
    prefix_hashes = (np.roll(hashes, 1) >> 37) * (later_indices - word_starts > 1)
    contexts[later_indices] = (
        codes[later_indices - 1] & 0xFFFF | 0x10000
    ) << 27 | prefix_hashes
    return contexts << CODE_BITS | codes


def count_short_contexts(keys: np.ndarray, counts: np.ndarray) -> None:
    """Add the chunks to `counts` (size `SHORT_CELLS`), skipping cells that can be derived later."""
    tables = np.split(counts, _OFFSETS[1:-1])
    for start in range(0, len(keys), 2 * _SLICE_SIZE):
        batch = keys[start : start + 2 * _SLICE_SIZE].view(np.int64)
        first_keys = batch[batch >= 0]
        later_keys = batch[batch < 0]
        codes = first_keys & (LATER - 1)
        np.add.at(tables[DIGITS - 1], codes, 1)
        np.add.at(tables[DIGITS + 1], first_keys >> 51 << 8 | codes >> 12, 1)
        np.add.at(tables[DIGITS + 2], first_keys >> 55 << 12 | codes >> 8, 1)
        history = later_keys >> 47 << CODE_BITS | later_keys & (LATER - 1)
        for shift in range(0, CODE_BITS, 4):
            np.add.at(tables[2 * DIGITS], history >> shift & (LATER - 1), 1)


def complete_short_counts(counts: np.ndarray, lengths: np.ndarray) -> None:
    """Fill in the cells that `count_short_contexts` skips."""
    tables = np.split(counts, _OFFSETS[1:-1])
    prefix_tables, bigram_tables, (last_four, last_two) = (
        tables[:DIGITS],
        tables[DIGITS:-2],
        tables[-2:],
    )
    for pos in range(DIGITS):
        prefix_counts = (
            (prefix_tables[-1] * (lengths > pos))
            .reshape(len(prefix_tables[pos]), -1)
            .sum(axis=1)
        )
        prefix_tables[pos][:] = prefix_counts
        if not _FIRST_CHUNK_CONTEXTS[1][pos][0]:
            bigram_tables[pos][:] = prefix_counts.reshape(
                -1, len(bigram_tables[pos])
            ).sum(axis=0)
    bigram_tables[0][:] = bigram_tables[1].reshape(-1, 16).sum(axis=1)
    last_two[:] = last_four.reshape(-1, len(last_two)).sum(axis=0)


def short_log_odds(counts: np.ndarray, left_out: int = 0) -> np.ndarray:
    """Return the log odds of each cell's digit, after subtracting `left_out` from its count."""
    packed = np.empty((len(counts), 4), np.int8)
    for start in range(0, len(counts), 16 * _SLICE_SIZE):
        batch = slice(start, start + 16 * _SLICE_SIZE)
        branch_counts = counts[batch].astype(np.float32)
        for bit in range(3, -1, -1):
            sibling_counts = branch_counts.reshape(-1, 2)[:, ::-1].ravel()
            packed[batch, bit] = _log_odds(
                branch_counts, sibling_counts, left_out
            ).repeat(8 >> bit)
            branch_counts = (branch_counts + sibling_counts)[::2]
    return packed.view("<i4").ravel()


def slice_by_context(keys: np.ndarray) -> list[slice]:
    """Split sorted keys into slices sized for the CPU cache, without splitting any context."""
    boundaries = np.searchsorted(keys, keys[::_SLICE_SIZE] >> CODE_BITS << CODE_BITS)
    return [slice(*bounds) for bounds in pairwise([*np.unique(boundaries), len(keys)])]


def count_prefixes(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For sorted keys, count how often each key's context precedes its first 0 to 20 code bits."""
    prefix_counts = np.empty((CODE_BITS + 1, len(keys)), np.float32)
    cumulative_counts = sizes_to_offsets(counts)
    is_boundary = np.ones(len(keys) + 1, bool)
    differences = np.minimum(keys[1:] ^ keys[:-1], LATER).astype(np.int32)
    for prefix_bits, row in enumerate(prefix_counts):
        np.greater_equal(differences, LATER >> prefix_bits, out=is_boundary[1:-1])
        boundaries = np.flatnonzero(is_boundary)
        sums = cumulative_counts.take(boundaries)
        row[:] = (
            (sums[1:] - sums[:-1])
            .astype(np.float32)
            .repeat(boundaries[1:] - boundaries[:-1])
        )
    return prefix_counts


def long_log_odds(
    keys: np.ndarray, nested: np.ndarray, lengths: np.ndarray, left_out: int = 0
) -> np.ndarray:
    """Return long-context log odds, one byte per key and bit, from the prefix counts in `nested`.

    The free bits of each digit's first byte hold its familiarity level.
    """
    log_odds = _log_odds(nested[1:], nested[:-1] - nested[1:], left_out)
    for threshold in _FAMILIARITY_STEPS:
        log_odds[::4] += (nested[:-1:4] > threshold + left_out).view(np.int8)
    is_later = keys >= 1 << 63
    is_predicted = np.arange(CODE_BITS, dtype=np.uint8)[:, None] < 4 * get_chunk_sizes(
        keys, lengths
    )
    is_predicted[: 4 * _LEAD] &= is_later | ~_is_frequent(
        keys >> 43 & (LATER - 1), lengths
    )
    log_odds *= is_predicted.view(np.int8)
    return np.ascontiguousarray(log_odds.T)


def get_chunk_sizes(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the number of digits in each key's chunk."""
    signed = keys.view(np.int64)
    return lengths.take((signed | signed >> 63) & (LATER - 1))


def predictors_of(
    keys: np.ndarray, long: np.ndarray, short: np.ndarray, lengths: np.ndarray
) -> Predictors:
    """Build per-digit predictors from the `long_log_odds` rows and the short-context table."""
    sizes = get_chunk_sizes(keys, lengths)
    num_digits, offset = int(sizes.sum()), 0
    outputs = (
        np.empty((3, num_digits), "<i4"),
        np.empty(num_digits, "u1"),
        np.empty(num_digits, "u2"),
    )
    for start in range(0, len(keys), 2 * _SLICE_SIZE):
        batch = slice(start, start + 2 * _SLICE_SIZE)
        cells, digit_indices, chunk_types = _index_digits(keys[batch], sizes[batch])
        log_odds, gates, openings = (
            values[..., offset : offset + len(digit_indices)] for values in outputs
        )
        long_packed = long[batch].view("<i4").take(digit_indices, mode="wrap")
        log_odds[:2], log_odds[2] = short.take(cells, mode="wrap"), long_packed & ~3
        roles = _DIGIT_ROLES.take(chunk_types, axis=0).take(digit_indices, mode="wrap")
        gates[:] = roles * _LEVELS + (long_packed.astype(np.uint8) & 3)
        openings[:] = np.minimum(cells[0], OPENINGS)
        offset += len(digit_indices)
    return Predictors(*outputs, sizes)


def _index_digits(
    keys: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return short-context cells, flat digit indices (five slots per chunk) and chunk types."""
    codes = (keys & (LATER - 1)).astype(np.int32)
    preceding = (keys >> 47).astype(np.int32)
    later_indices = np.flatnonzero(preceding > 0xFFFF)
    history = (
        preceding[later_indices].astype(np.int64) << CODE_BITS | codes[later_indices]
    )
    cells = np.empty((2, len(keys), DIGITS), np.int32)
    for context, widths in enumerate(_FIRST_CHUNK_CONTEXTS):
        for pos, (prev_digits, current_digits) in enumerate(widths):
            shift = 4 * (DIGITS - 1 - pos)
            cell = codes >> shift & (16**current_digits - 1)
            if prev_digits:
                cell |= preceding >> 4 * (4 - prev_digits) << 4 * current_digits
            cell += _OFFSETS[DIGITS * context + pos]
            window = history >> shift & (16 ** _LATER_CHUNK_CONTEXTS[context] - 1)
            cell[later_indices] = window + _OFFSETS[2 * DIGITS + context]
            cells[context, :, pos] = cell
    is_used = np.tri(DIGITS + 1, DIGITS, -1, bool).take(sizes, axis=0)
    digit_indices = np.flatnonzero(is_used)
    chunk_types = (codes >= ESCAPE).view(np.uint8)
    chunk_types[later_indices] = 2
    return (
        cells.reshape(2, -1).take(digit_indices, axis=1, mode="wrap"),
        digit_indices,
        chunk_types,
    )


def _is_frequent(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return lengths.take(codes.view(np.int64)) <= _FREQUENT_DIGITS


def _log_odds(
    branch_counts: np.ndarray, sibling_counts: np.ndarray, left_out: int
) -> np.ndarray:
    odds = branch_counts + (_PRIOR_COUNT - left_out)
    odds /= sibling_counts + _PRIOR_COUNT
    quarter_nats = np.log(odds.clip(2**-30, 2**30, out=odds), out=odds)
    quarter_nats *= UNITS_PER_NAT / 4
    return np.rint(quarter_nats, out=quarter_nats).astype(np.int8).clip(-31, 31) * 4
