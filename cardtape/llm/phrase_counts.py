"""Count frequent phrases per language using the SON algorithm.

See Savasere, Omiecinski and Navathe, "An Efficient Algorithm for Mining Association Rules in Large
Databases", 1995. Texts are hash-partitioned into shards. A phrase that meets the global support
threshold must meet a proportionally lower threshold in at least one shard, so:

1. Mine each shard in full at the local threshold, one phrase length at a time.
2. Take the union of the locally frequent phrases as the candidate set.
3. Count the candidates in one final scan of the whole corpus.

If the shard count reached the support threshold, every phrase would be a candidate. The shard count
is therefore small, and each shard is mined across all tasks. Mining identifies phrases by hash and
broadcasts the candidates as a Bloom filter. Hash collisions and false positives only add
candidates, and do not affect the result because the final count groups by the phrase text.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from cardtape.llm.batches import (
    HASH_BASE,
    SPACE,
    blocks,
    sizes_to_offsets,
    slice_by_offsets,
    splitmix64,
    texts_to_bytes,
)
from cardtape.operators.text_batches import map_texts
from cardtape.sources.scratch import materialize

SHARDS = 3
# Maximum Bloom filter size. Once it is reached, more false positives are counted unnecessarily.
FILTER_BYTES = 2**26
UNKNOWN_LANGUAGE = "und"

_BLOCK_BYTES = 2**23
# Phrases cannot span a character in _BREAKS; characters in _GAPS only separate words.
_BREAKS, _GAPS = b".,;:!?\n\v\f\r", b" \t"
_BREAK_BYTE = ord("\n")
_FOLD_TABLE = bytes.maketrans(
    _BREAKS + _GAPS, b"\n" * len(_BREAKS) + b" " * len(_GAPS)
).lower()
# Each key sets four bits in one 64-bit filter cell, indexed by the key's bits at these offsets.
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)
_KEYS_PER_CELL = 6

BloomFilters = Mapping[int, Broadcast]


def find_frequent_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    shards: int = SHARDS,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Materialize `lang`, `length`, `phrase` and `count` for phrases with `count >= min_count`.

    ASCII letters are lowercased. A phrase is up to `max_words` words joined by spaces, and cannot
    span punctuation or a line break. Overlapping occurrences are counted. The length-0 phrase holds
    the language's total word count. `shards` and `filter_bytes` affect performance only.
    """
    texts = docs.select(
        coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
        col("text").cast("string"),
    ).where(col("text") != "")
    sharded = texts.withColumn("shard", pmod(xxhash64("text"), lit(shards)).cast("int"))
    local_support = -(-min_count // shards)

    filters: dict[int, Broadcast] = {}
    for length in range(2, max_words + 1):
        count_partition = partial(
            _count_partition_keys, length=length, filters=dict(filters)
        )
        partial_counts = map_texts(
            sharded, count_partition, "shard int, key bigint, count bigint"
        )
        shard_counts = partial_counts.groupBy("key", "shard").agg(
            F.sum("count").alias("count")
        )
        candidates = (
            shard_counts.where(col("count") >= local_support).select("key").distinct()
        )
        filters[length] = _bloom_filter(materialize(candidates), filter_bytes)

    count_partition = partial(_count_partition_phrases, filters=filters)
    partial_counts = map_texts(
        texts, count_partition, "lang string, length int, phrase binary, count bigint"
    )
    counts = partial_counts.groupBy("phrase", "lang", "length").agg(
        F.sum("count").alias("count")
    )
    frequent = counts.where(col("count") >= min_count)
    return materialize(
        frequent.select("lang", "length", col("phrase").cast("string"), "count")
    )


class _Block(NamedTuple):
    """A batch of texts flattened into one array of words.

    For each word, `text_of` is the index of its source text and `room` is the number of words
    before the next phrase boundary, including itself.
    """

    words: pa.DictionaryArray
    langs: pa.DictionaryArray
    text_of: np.ndarray
    room: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Block":
        data, text_offsets = texts_to_bytes(batch["text"], _FOLD_TABLE, "\n")
        in_word = (data != SPACE) & (data != _BREAK_BYTE)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        words = slice_by_offsets(
            data[in_word], sizes_to_offsets(boundaries[1::2] - starts)
        ).dictionary_encode()
        segment_ends = starts.searchsorted(np.flatnonzero(data == _BREAK_BYTE)).astype(
            np.int32
        )
        remaining_words = segment_ends.repeat(np.diff(segment_ends, prepend=0))
        remaining_words -= np.arange(len(remaining_words), dtype=np.int32)
        text_indices = np.arange(len(batch), dtype=np.int32).repeat(
            np.diff(starts.searchsorted(text_offsets))
        )
        return cls(
            words, batch["lang"].dictionary_encode(), text_indices, remaining_words
        )

    def grow(
        self, max_length: int, filters: BloomFilters
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate start positions and hash keys for each length from 2 to `max_length`.

        If a length has no filter yet, yield all phrases whose prefix and suffix are both candidates
        of the previous length.
        """
        hashes = _hash_values(self.words)
        starts = np.arange(len(hashes), dtype=np.int32)
        keys = hashes + _hash_values(self.langs)[self.text_of]
        for length in range(2, max_length + 1):
            can_extend = (np.diff(starts, append=-1) == 1) & (
                self.room[starts] >= length
            )
            starts = starts[can_extend]
            keys = splitmix64(
                keys[can_extend] * np.uint64(HASH_BASE) + hashes[starts + length - 1]
            )
            if length in filters:
                is_candidate = _might_contain(filters[length].value, keys)
                starts = starts[is_candidate]
                keys = keys[is_candidate]
            yield starts, keys

    def count(self, starts: np.ndarray, length: int) -> pa.RecordBatch:
        """Count occurrences of each `length`-word phrase at the given positions, by language."""
        word_ids = self.words.indices.to_numpy()
        columns = {
            f"word_{offset}": word_ids[starts + offset] for offset in range(length)
        }
        occurrences = pa.table(
            {"lang": self.langs.indices.take(self.text_of[starts]), **columns}
        )
        grouped = occurrences.group_by(occurrences.column_names, use_threads=False)
        grouped = grouped.aggregate([([], "count_all")])
        lang_ids, *word_ids, counts = (
            column.combine_chunks() for column in grouped.columns
        )
        words = list(map(self.words.dictionary.take, word_ids)) or [
            pa.repeat(b"", len(counts))
        ]
        return pa.record_batch(
            {
                "lang": self.langs.dictionary.take(lang_ids),
                "length": np.full(len(counts), length, np.int32),
                "phrase": pc.binary_join_element_wise(*words, pa.scalar(b" ")),
                "count": counts,
            }
        )


def _count_partition_keys(
    batches: Iterable[pa.RecordBatch], length: int, filters: BloomFilters
) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text", _BLOCK_BYTES):
        block = _Block.of(batch)
        *_, (starts, keys) = block.grow(length, filters)
        shards = batch["shard"].to_numpy()
        key_shards = shards[block.text_of[starts]]
        for shard in np.unique(shards):
            unique_keys, counts = np.unique(
                keys[key_shards == shard].view(np.int64), return_counts=True
            )
            columns = [np.full(len(counts), shard), unique_keys, counts]
            yield pa.record_batch(columns, ["shard", "key", "count"])


def _count_partition_phrases(
    batches: Iterable[pa.RecordBatch], filters: BloomFilters
) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text", _BLOCK_BYTES):
        block = _Block.of(batch)
        for length in (0, 1):
            yield block.count(np.arange(len(block.room)), length)
        for length, (starts, _) in enumerate(block.grow(len(filters) + 1, filters), 2):
            yield block.count(starts, length)


def _hash_values(values: pa.DictionaryArray) -> np.ndarray:
    unique_values = values.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_values), np.uint64, len(unique_values)
    )
    return hashes[values.indices.to_numpy()]


def _bloom_filter(candidates: DataFrame, filter_bytes: int) -> Broadcast:
    """Build and broadcast a Bloom filter, aggregating on executors to avoid collecting the keys."""
    num_cells = min(candidates.count() // _KEYS_PER_CELL + 1, filter_bytes // 8)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    cell_masks = candidates.groupBy(pmod("key", lit(num_cells)).cast("int")).agg(
        bit_or(expr(mask_sql))
    )
    cells = np.zeros(num_cells, np.int64)
    for batch in cell_masks.toArrow().to_batches():
        cells[batch[0].to_numpy()] = batch[1].to_numpy()
    return candidates.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    key_cells = cells[keys.view(np.int64) % len(cells)]
    matches = np.ones(len(keys), np.uint64)
    for shift in _BLOOM_HASH_SHIFTS:
        matches &= key_cells >> (keys >> shift & 63)
    return matches.astype(bool)
