"""Exact counts of 64-bit keys, sharded according to data volume.

Keys are shuffled as packed arrays, one row per text block and shard. They are deduplicated within
each block, so hot keys do not skew a shard. Each row is both a count update and a lookup request,
so keys and lookup results are each shuffled only once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnull, lit

from cardtape.llm.batches import HASH_BASE, sizes_to_offsets, splitmix64
from cardtape.llm.word_codes import CODE_BITS
from cardtape.operators.text_batches import map_texts

COUNTS_SCHEMA = "shard bigint, block bigint, keys binary, counts binary, answers binary"
# Approximate number of key occurrences per shard, which bounds task memory.
SHARD_KEYS = 2**21

_COLUMN_NAMES = ("shard", "block", "keys", "counts", "answers")
_ARROW_SCHEMA = pa.schema(zip(_COLUMN_NAMES, [pa.int64()] * 2 + [pa.binary()] * 3))
_CELLS_PER_ROW = 2**18
# Each task processes this many shards sequentially, so its counts are written less often.
_SHARDS_PER_TASK = 2

KeyCounts = tuple[np.ndarray, np.ndarray]
Batches = Iterable[pa.RecordBatch]


class KeyIndex:
    """Hash index over sorted keys that falls back to binary search on collisions."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._bits = len(keys).bit_length() + 2
        self._places = np.zeros(1 << self._bits, np.uint32)
        self._places[self._slots(keys)] = np.arange(len(keys), dtype=np.uint32)

    def find(self, existing_keys: np.ndarray) -> np.ndarray:
        indices = self._places.take(self._slots(existing_keys)).astype(np.intp)
        collisions = np.flatnonzero(self._keys.take(indices) != existing_keys)
        collisions = collisions[np.argsort(existing_keys[collisions])]
        indices[collisions] = np.searchsorted(self._keys, existing_keys[collisions])
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys >> 29
        slots ^= keys
        slots *= np.uint64(HASH_BASE)
        slots >>= 64 - self._bits
        return slots.view(np.int64)


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard of each key. Keys with the same context share a shard."""
    return ((splitmix64(keys >> CODE_BITS) >> 32) * shards >> 32).view(np.int64)


def count_block_keys(
    keys: np.ndarray, is_counted: np.ndarray, block: int, shards: int
) -> pa.RecordBatch:
    """Build a block's `COUNTS_SCHEMA` rows, which look up all keys but count only flagged ones."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    lookup_only_keys, occurrences = np.unique(keys[~is_counted], return_counts=True)
    counts[np.searchsorted(unique_keys, lookup_only_keys)] -= occurrences
    rows = [
        _build_count_row(shard, unique_keys[idx], counts[idx], block)
        for shard, idx in _group_keys_by_shard(unique_keys, shards)
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def partition_by_shard(counts_df: DataFrame, shards: int) -> DataFrame:
    """Partition by shard, emitting rows twice so aggregation and lookup need not buffer them."""
    is_lookup = explode(array(lit(False), lit(True)))
    cores = counts_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(-(-shards // _SHARDS_PER_TASK), min(shards, cores))
    partitioned = counts_df.repartitionById(
        num_partitions, col("shard").cast("int")
    ).withColumn("asks", is_lookup)
    return partitioned.sortWithinPartitions("shard", "asks")


def answer(
    batches: Batches, describe: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Aggregate counts and resolve the lookups in the output of `partition_by_shard`.

    `describe` takes a shard's keys and counts and returns one row of bytes per key.
    """
    for (shard, is_lookup), rows in groupby(
        iter_rows(batches), itemgetter("shard", "asks")
    ):
        if not is_lookup:
            keys = index = lookup_table = None
            keys, counts = _aggregate_counts(rows)
            lookup_table = describe(keys, counts)
            index = KeyIndex(keys)
            continue
        for row in rows:
            results = lookup_table.take(index.find(_read_keys(row)), axis=0)
            result_row = {
                "shard": shard,
                "block": row["block"],
                "answers": zstandard.compress(results, 1),
            }
            yield pa.RecordBatch.from_pylist([result_row], _ARROW_SCHEMA)


def read_lookup_results(
    keys: np.ndarray, shards: int, answers: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's `answers` (in shard order) into result rows and each key's row index."""
    unique_keys, _ = np.unique(keys, return_counts=True)
    row_indices = np.empty(len(unique_keys), np.uint32)
    row_indices[
        np.concatenate([idx for _, idx in _group_keys_by_shard(unique_keys, shards)])
    ] = np.arange(len(unique_keys))
    results = np.frombuffer(b"".join(map(zstandard.decompress, answers)), np.int8)
    return results.reshape(len(unique_keys), -1), row_indices.take(
        KeyIndex(unique_keys).find(keys)
    )


def cell_counts_to_batches(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Convert a task's count table to `COUNTS_SCHEMA` rows with a null `block`."""
    for shard, start in enumerate(range(0, len(counts), _CELLS_PER_ROW)):
        if len(
            cells := start + np.flatnonzero(counts[start : start + _CELLS_PER_ROW] > 0)
        ):
            yield pa.RecordBatch.from_pylist(
                [_build_count_row(shard, cells, counts[cells])], _ARROW_SCHEMA
            )


def sum_cell_counts(counts_df: DataFrame) -> KeyCounts:
    """Collect nonzero cells and their sums across tasks. The result is at most one table's size."""

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(iter_rows(batches), itemgetter("shard")):
            yield pa.RecordBatch.from_pylist(
                [_build_count_row(shard, *_aggregate_counts(rows))], _ARROW_SCHEMA
            )

    cells_df = counts_df.where(isnull("block")).select("shard", "keys", "counts")
    sums_df = map_texts(
        cells_df.repartition("shard").sortWithinPartitions("shard"),
        sum_partition,
        COUNTS_SCHEMA,
    )
    cells, counts = _aggregate_counts(sums_df.collect())
    return cells.view(np.int64), counts


def iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def pack_byte_planes(values: np.ndarray) -> bytes:
    """Encode values as the largest value's byte width, then compressed byte planes, low to high."""
    width = np.min_scalar_type(int(values.max())).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(planes), level=1)


def unpack_byte_planes(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(planes, axis=1).ravel().view(f"<u{packed[0]}")


def _group_keys_by_shard(
    keys: np.ndarray, shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty shard with the indices of its keys, in order."""
    shard_ids = assign_shards(keys, shards)
    order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
    bounds = sizes_to_offsets(sizes := np.bincount(shard_ids))
    for shard in np.flatnonzero(sizes).tolist():
        yield shard, order[bounds[shard] : bounds[shard + 1]]


def _aggregate_counts(rows: Iterable) -> KeyCounts:
    """Sum counts by key, merging incrementally to handle any number of rows."""
    buffer = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    num_pending = 0
    for row in rows:
        buffer.append(
            (_read_keys(row), unpack_byte_planes(row["counts"]).astype(np.int64))
        )
        num_pending += len(buffer[-1][0])
        if num_pending > SHARD_KEYS:
            buffer, num_pending = [_merge_counts(buffer)], 0
    return _merge_counts(buffer)


def _merge_counts(partial_counts: list[KeyCounts]) -> KeyCounts:
    """Sum partial counts by key, clearing the input list to free memory."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    partial_counts.clear()
    # Nearly all counts are 1 and most others are 0, so sort the keys alone and adjust afterwards.
    unique_keys, sums = np.unique(keys, return_counts=True)
    lookup_only_keys, occurrences = np.unique(
        keys.compress(counts == 0), return_counts=True
    )
    sums[np.searchsorted(unique_keys, lookup_only_keys)] -= occurrences
    repeated_indices = np.flatnonzero(counts > 1)
    np.add.at(
        sums,
        np.searchsorted(unique_keys, keys[repeated_indices]),
        counts[repeated_indices] - 1,
    )
    return unique_keys, sums


def _build_count_row(
    shard: int, keys: np.ndarray, counts: np.ndarray, block: int | None = None
) -> dict:
    deltas = np.diff(keys.view(np.uint64), prepend=np.uint64(0))
    return {
        "shard": shard,
        "block": block,
        "keys": pack_byte_planes(deltas),
        "counts": pack_byte_planes(counts),
    }


def _read_keys(row: dict) -> np.ndarray:
    return np.cumsum(unpack_byte_planes(row["keys"]), dtype=np.uint64)
