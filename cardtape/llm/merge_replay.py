"""Apply a vocabulary's byte-pair encoding (BPE) merges to a batch of words.

The words are concatenated into a linked list of tokens. An inverted index stores the positions of
every mergeable adjacent pair. Merges are applied in rank order, each to all its positions in one
vectorized step, and only the pairs to the left and right of those positions are reindexed.
"""

import base64
import heapq
import math
from collections.abc import Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardtape.llm.batches import texts_to_bytes

_NO_MERGE = -1


class Merges(NamedTuple):
    """A byte-level BPE vocabulary. A token's id is the rank of the merge that produces it."""

    tokens: pa.Array
    byte_ids: np.ndarray
    # Sorted keys that pack each merge's left and right ids into one integer, and their ranks.
    pairs: np.ndarray
    ranks: np.ndarray
    # Tokens that no merge produces, and tokens consumed by a merge of lower rank than their own.
    # Both are empty unless the vocabulary was edited after training.
    unmerged: list[int]
    out_of_order: frozenset[int]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        idx = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[idx] == pair_keys, self.ranks[idx], _NO_MERGE)


@cache
def load_merges(path: str) -> Merges:
    """Load merges from a rank file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return recover_merges({base64.b64decode(token): int(rank) for token, rank in lines})


def recover_merges(ranks: Mapping[bytes, int]) -> Merges:
    """Recover the merges from a token-to-rank mapping, which must include all 256 single bytes."""
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(f"the vocabulary has no token for the bytes {missing}")
    token_by_id = {rank: token for token, rank in ranks.items()}
    parts_by_rank = {
        rank: _find_merge_pair(token, ranks)
        for token, rank in ranks.items()
        if len(token) > 1
    }
    pair_by_rank = {
        rank: parts for rank, parts in parts_by_rank.items() if len(parts) == 2
    }
    pairs = sorted(
        (left << 32 | right, rank) for rank, (left, right) in pair_by_rank.items()
    )
    pairs, merge_ranks = np.array(
        [*pairs, (np.iinfo(np.int64).max, _NO_MERGE)]
    ).T.copy()
    return Merges(
        tokens=pa.array(map(token_by_id.get, range(max(token_by_id) + 1)), pa.binary()),
        byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        pairs=pairs,
        ranks=merge_ranks.astype(np.int32),
        unmerged=sorted(parts_by_rank.keys() - pair_by_rank.keys()),
        out_of_order=frozenset(
            part for rank in pair_by_rank for part in pair_by_rank[rank] if part > rank
        ),
    )


def replay_merges(words: pa.Array, merges: Merges) -> pa.ListArray:
    """Return each word's token ids after all merges. Overlapping pairs merge leftmost first."""
    data, offsets = texts_to_bytes(words, suffix=" ")
    sentinel_id = len(merges.tokens)
    word_ends = offsets[1:] - 1
    tokens = merges.byte_ids[data]
    tokens[word_ends] = sentinel_id
    all_positions = np.arange(len(tokens))
    prev_pos = np.roll(all_positions, 1)
    next_pos = np.roll(all_positions, -1)
    index = _PairIndex(len(tokens))

    def index_pairs(positions: np.ndarray) -> None:
        index.enter(
            positions, merges.rank_of(tokens[positions], tokens[next_pos[positions]])
        )

    for start in range(0, len(tokens), 2**18):
        index_pairs(all_positions[start : start + 2**18])
    while index.queue:
        rank, positions = index.pop_lowest()
        if not len(positions):
            continue
        if rank in merges.out_of_order:
            # This merge can enable a higher-priority one, so merge one pair per word at a time.
            positions = np.unique(positions)
            index_pairs(positions)
            positions = positions[
                np.diff(word_ends.searchsorted(positions), prepend=-1) > 0
            ]
        elif tokens[positions[0]] == tokens[next_pos[positions[0]]]:
            positions = _drop_overlapping_pairs(np.unique(positions), next_pos)
        right_pos = next_pos[positions]
        successor_pos = next_pos[right_pos]
        tokens[positions], tokens[right_pos], index.rank_at[right_pos] = (
            rank,
            sentinel_id,
            _NO_MERGE,
        )
        next_pos[positions], prev_pos[successor_pos] = successor_pos, positions
        index_pairs(np.concatenate([prev_pos[positions], positions]))
    remaining_pos = np.flatnonzero(tokens != sentinel_id)
    return pa.ListArray.from_arrays(
        remaining_pos.searchsorted(offsets), tokens[remaining_pos]
    )


class _PairIndex:
    """Inverted index from merge rank to pair positions. Stale entries are skipped when popped."""

    def __init__(self, size: int):
        self.rank_at = np.full(size, _NO_MERGE, np.int32)
        self.postings: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []

    def enter(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.rank_at[positions] = ranks
        (mergeable_idx,) = (ranks != _NO_MERGE).nonzero()
        if not len(mergeable_idx):
            return
        mergeable_idx = mergeable_idx[ranks[mergeable_idx].argsort(kind="stable")]
        positions = positions[mergeable_idx]
        ranks = ranks[mergeable_idx]
        (run_ends,) = (ranks[1:] != ranks[:-1]).nonzero()
        for start, stop in pairwise([0, *(run_ends + 1).tolist(), len(ranks)]):
            rank = int(ranks[start])
            if rank not in self.postings:
                heapq.heappush(self.queue, rank)
            self.postings.setdefault(rank, []).append(positions[start:stop])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.queue)
        positions = np.concatenate(self.postings.pop(rank))
        return rank, positions[self.rank_at[positions] == rank]


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, starting with the first."""
    idx = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(idx - np.maximum.accumulate(idx * is_run_start)) % 2 == 0]


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the two ids that merge into `token`, or more if its bytes do not reduce to a pair.

    Wherever a token is produced, its bytes merge as they would in isolation, so the pair is unique.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) == math.inf:
            break
        i = pair_ranks.index(min_rank)
        parts[i] += parts.pop(i + 1)
    return [ranks[part] for part in parts]
