"""Score texts with a context-mixing model and a unigram baseline.

Both models are trained on every training text, and neither has a size limit.

1. Count words. Broadcast the frequent ones, which removes the hot keys from the join that looks up
   the rest.
2. Encode texts as blocks of digits (`word_codes`), and count their short contexts.
3. Shuffle each block's long-context keys to their shards (`count_tables`). Each shard aggregates
   its counts, returns log odds (`contexts`), and collects the statistics used to fit the mixer.
4. Group each block with its lookup results, and score its texts with the mixer (`context_mixing`).
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    log10,
    log2,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardtape.llm import context_mixing as mixing
from cardtape.llm import contexts, count_tables, word_codes
from cardtape.llm.batches import blocks, sizes_to_offsets, split_words, sum_by_row
from cardtape.llm.count_tables import SHARD_KEYS, COUNTS_SCHEMA, Batches, iter_rows
from cardtape.operators.skew import join_lookup
from cardtape.operators.text_batches import map_texts, slices
from cardtape.sources.scratch import materialize

BROADCAST_WORDS = 1_000_000

_WORDS_PER_COUNT = 2**22
_BLOCK_BYTES = 2**22
_SLICE_BYTES, _SLICE_CHUNKS = 2**18, 2**15
_SCORE_COLUMNS = (
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "bits_per_byte",
)
# A word's gain is its log10 likelihood ratio against an unknown word. The last two columns hold
# block-level data and are only populated on each block's first row.
_ENCODED_SCHEMA = (
    "n_words bigint, n_bytes bigint, frequent_gain double, other_words array<bigint>, "
    "row bigint, chunks binary, learned array<boolean>"
)
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Number of passes used to shuffle keys to shards, and lookup results back to blocks. Each pass's
# shuffle files are deleted before the next pass writes its own, which bounds disk usage.
_COUNTING_TURNS, _MIXING_TURNS = 2, 5


@dataclass(frozen=True)
class Vocabulary:
    """Training totals (texts, words, distinct words), per-word frequencies and the codebook."""

    texts: int
    words: int
    distinct: int
    frequent: Broadcast
    rare: DataFrame
    codebook: Broadcast

    @property
    def tokens(self) -> int:
        return self.words + self.texts


@dataclass(frozen=True)
class CorpusModel:
    """A trained model, with the materialized texts to score and their context lookup results."""

    vocabulary: Vocabulary
    short_log_odds: Broadcast
    mixer: mixing.Mixer
    coded: DataFrame
    answers: DataFrame
    shards: int
    carried: list[str]

    def scores(self) -> DataFrame:
        """Replace each row's `text` with scores. Tokens are lowercased words plus one end marker.

        - `n_tokens`, `n_known` (seen in training) and `train_tokens`
        - `base_score`, the log10 probability under a unigram model with add-0.5 smoothing
        - `score`, the log10 probability of the same tokens under the context-mixing model
        - `bits_per_byte`, that model's cross-entropy per byte, including spaces and the end marker

        A null text is treated as empty and has only the end marker. Identical texts get the same
        scores, and empty input gives empty output. Training texts score higher because their own
        counts are part of the model.
        """
        vocabulary = self.vocabulary
        unresolved_df = self.coded.select("row", explode("other_words").alias("word"))
        rare_stats_df = (
            join_lookup(unresolved_df, vocabulary.rare, ["word"])
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(2 * col("count") + 1)).alias("rare_gain"),
            )
        )
        vocab_size = vocabulary.distinct + (vocabulary.texts > 0)
        unknown_log_prob = -math.log10(2 * vocabulary.tokens + vocab_size + 1)
        gain = (
            col("frequent_gain")
            + col("rare_gain")
            + math.log10(2 * vocabulary.texts + 1)
        )
        num_tokens = col("n_words") + 1
        df = self.coded.withColumn("n_frequent", col("n_words") - F.size("other_words"))
        with _enable_shuffle_cleanup(df.sparkSession):
            nats_dfs = [
                materialize(self._nats(pass_idx)) for pass_idx in range(_MIXING_TURNS)
            ]
        df = df.join(reduce(DataFrame.union, nats_dfs), "row").join(
            rare_stats_df, "row", "left"
        )
        return (
            df.fillna(0, ["n_rare", "rare_gain"])
            .select(
                *self.coded.columns[: len(self.carried)],
                num_tokens,
                col("n_frequent") + col("n_rare") + int(vocabulary.texts > 0),
                lit(vocabulary.tokens).cast("bigint"),
                num_tokens * unknown_log_prob + gain,
                -col("nats") / math.log(10),
                col("nats") / math.log(2) / col("n_bytes"),
            )
            .toDF(*self.carried, *_SCORE_COLUMNS)
        )

    def _nats(self, pass_idx: int) -> DataFrame:
        codebook = self.vocabulary.codebook
        short_log_odds = self.short_log_odds
        mixer, num_shards = self.mixer, self.shards

        def score_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
            code_lengths = codebook.value.lengths
            for first_row_id, (block, *result_rows) in groupby(
                iter_rows(batches), itemgetter("block")
            ):
                keys, offsets = _read_block(block, code_lengths)
                results = [row["answers"] for row in result_rows]
                long_log_odds = np.take(
                    *count_tables.read_lookup_results(keys, num_shards, results), axis=0
                )
                predictors = contexts.predictors_of(
                    keys, long_log_odds, short_log_odds.value, code_lengths
                )
                del keys, long_log_odds
                digit_counts = np.add.reduceat(
                    predictors.sizes, offsets[:-1], dtype=np.int64
                )
                nats = mixing.text_nats(
                    predictors, mixer, sizes_to_offsets(digit_counts)
                )
                del predictors
                yield pa.record_batch(
                    [first_row_id + np.arange(len(nats)), nats], ["row", "nats"]
                )

        results_df = self.answers.where(isnotnull("block")).select(
            "block", "shard", "answers"
        )
        combined_df = (
            _build_blocks(self.coded)
            .drop("learned")
            .unionByName(results_df, allowMissingColumns=True)
        )
        combined_df = combined_df.where(
            pmod(xxhash64("block"), lit(_MIXING_TURNS)) == pass_idx
        )
        num_partitions = max(
            num_shards // _MIXING_TURNS,
            combined_df.sparkSession.sparkContext.defaultParallelism,
        )
        combined_df = combined_df.repartition(
            num_partitions, "block"
        ).sortWithinPartitions("block", "shard")
        return map_texts(combined_df, score_blocks, "row bigint, nats double")


def train_corpus_model(
    docs: DataFrame,
    train_condition: Column,
    keys_per_shard: int = SHARD_KEYS,
    max_broadcast_words: int = BROADCAST_WORDS,
) -> CorpusModel:
    """Train on the `text` of rows matching `train_condition`, and prepare all rows for scoring.

    A null text is treated as empty and a null condition as false. Rows are not deduplicated. The
    mixer's initial weights are fitted on every training digit using leave-one-out counts. With no
    training text, every bit has probability 0.5. `keys_per_shard` sizes the tasks that hold the
    counts and does not affect the counts themselves. Each text is processed whole, using up to 40
    times its size in memory, or more if most of its words have to be spelled out.
    """
    spark = docs.sparkSession
    passthrough_cols = docs.drop("text", *_SCORE_COLUMNS).columns
    text = coalesce(col("text").cast("string"), lit(""))
    df = docs.select("*", text, coalesce(train_condition, lit(False))).drop(
        "text", *_SCORE_COLUMNS
    )
    df = df.toDF(
        *(f"kept_{i}" for i in range(len(passthrough_cols))), "text", "learned"
    )
    with _enable_shuffle_cleanup(spark):
        vocabulary = _build_vocabulary(
            df.where("learned").select("text"), max_broadcast_words
        )
        encoded_df = materialize(_encode_texts(df, vocabulary))
        # Prose has about one chunk for every five bytes.
        estimated_chunks = (encoded_df.agg(F.sum("n_bytes")).first()[0] or 0) // 5
        num_shards = max(
            -(-estimated_chunks // keys_per_shard),
            spark.sparkContext.defaultParallelism,
        )
        short_log_odds, loo_short_log_odds = _count_short_contexts(
            encoded_df, vocabulary.codebook
        )
        shard_bounds = sorted(
            {
                num_shards * pass_idx // _COUNTING_TURNS
                for pass_idx in range(_COUNTING_TURNS + 1)
            }
        )
        pass_dfs = [
            materialize(
                _count_long_contexts(
                    encoded_df,
                    vocabulary.codebook,
                    loo_short_log_odds,
                    num_shards,
                    range(*bounds),
                )
            )
            for bounds in pairwise(shard_bounds)
        ]
    results_df = reduce(DataFrame.union, pass_dfs)
    decision_counts = count_tables.sum_cell_counts(results_df)
    mixer = mixing.fit_mixer(
        lambda candidate: mixing.compute_loss_terms(candidate, *decision_counts)
    )
    return CorpusModel(
        vocabulary,
        short_log_odds,
        mixer,
        encoded_df,
        results_df,
        num_shards,
        passthrough_cols,
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a step's shuffle files once its result is materialized."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def _count_partition_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for a partition, aggregating a few million words at a time."""

    def aggregate_counts(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, heads = map(np.concatenate, zip(*buffer))
        word_idx, unique_hashes = pd.factorize(hashes, size_hint=len(hashes) // 8)
        word_heads = np.empty(len(unique_hashes), np.int32)
        word_heads[word_idx] = heads
        return pa.record_batch(
            [unique_hashes, word_heads, np.bincount(word_idx)],
            ["word", "head", "count"],
        )

    buffer, num_buffered = [], 0
    for batch in slices(batches, "text", _SLICE_BYTES):
        buffer.append(word_codes.fingerprint_words(split_words(batch["text"])))
        if (num_buffered := num_buffered + len(buffer[-1][0])) >= _WORDS_PER_COUNT:
            yield aggregate_counts(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield aggregate_counts(buffer)


def _build_vocabulary(texts_df: DataFrame, max_broadcast_words: int) -> Vocabulary:
    partial_counts_df = map_texts(
        texts_df, _count_partition_words, "word bigint, head int, count bigint"
    )
    # Counts are already pre-aggregated per task, so skip Spark's map-side aggregation.
    agg_exprs = F.min("head").alias("head"), F.sum("count").alias("count")
    counts_df = materialize(
        partial_counts_df.repartition("word").groupBy("word").agg(*agg_exprs)
    )
    # Four frequency buckets per doubling of the count give at most a few hundred rows to collect.
    bucket = floor(4 * log2("count")).alias("tier")
    histogram = sorted(
        counts_df.groupBy(bucket).agg(count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    cumulative_sizes = np.cumsum([num_distinct for _, num_distinct, _ in histogram])
    is_frequent = bucket.isin(
        [
            row[0]
            for row, size in zip(histogram, cumulative_sizes)
            if size <= max_broadcast_words
        ]
    )
    words, heads, counts = (
        column.to_numpy() for column in counts_df.where(is_frequent).toArrow()
    )
    order = np.lexsort((words, -counts))
    # Append a zero gain for missing words, whose lookup index is -1.
    gains = np.append(np.log10(2 * counts[order] + 1), 0)
    # Broadcasts pickle classes by name, so the value must not use any class from this package.
    codebook = SimpleNamespace(
        **word_codes.build_codebook(heads[order], counts[order])._asdict()
    )
    broadcast = texts_df.sparkSession.sparkContext.broadcast
    return Vocabulary(
        texts=texts_df.count(),
        words=sum(num_words for _, _, num_words in histogram),
        distinct=sum(num_distinct for _, num_distinct, _ in histogram),
        frequent=broadcast((pd.Index(words[order]), gains)),
        rare=counts_df.where(~is_frequent).drop("head"),
        codebook=broadcast(codebook),
    )


def _encode_texts(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    frequent_words = vocabulary.frequent
    codebook = vocabulary.codebook
    encoded_fields = StructType.fromDDL(_ENCODED_SCHEMA)
    schema = StructType([*df.drop("text", "learned").schema, *encoded_fields])
    column_names = schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in encoded_fields]

    def encode_slice(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        frequent_hashes, gains = frequent_words.value
        words = split_words(batch["text"])
        hashes, _ = word_codes.fingerprint_words(words)
        word_idx = frequent_hashes.get_indexer(hashes)
        return (
            np.diff(words.bounds),
            sum_by_row(words.ends - words.starts + 1, words.bounds) + 1,
            sum_by_row(gains[word_idx], words.bounds),
            sum_by_row((word_idx < 0).astype(np.int64), words.bounds),
            hashes[word_idx < 0],
            word_codes.encode(words, word_idx, codebook.value),
        )

    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        first_row_id = TaskContext.get().partitionId() << 33
        for block in blocks(batches, "text", _BLOCK_BYTES):
            encoded_slices = map(encode_slice, slices([block], "text", _SLICE_BYTES))
            *text_stats, unresolved_counts, unresolved_hashes, chunks = map(
                np.concatenate, zip(*encoded_slices)
            )
            null_padding = [None] * (len(block) - 1)
            values = (
                *text_stats,
                pa.ListArray.from_arrays(
                    sizes_to_offsets(unresolved_counts), unresolved_hashes
                ),
                first_row_id + np.arange(len(block)),
                [count_tables.pack_byte_planes(chunks), *null_padding],
                [block["learned"].to_pylist(), *null_padding],
            )
            yield pa.record_batch(
                [*block.columns[:-2], *map(pa.array, values, arrow_types)], column_names
            )
            first_row_id += len(block)

    return map_texts(df, encode_partition, schema)


def _build_blocks(encoded_df: DataFrame) -> DataFrame:
    """Return one row per block, keyed by the id of the block's first row."""
    return encoded_df.where(isnotnull("chunks")).selectExpr(
        "row AS block", "chunks", "learned"
    )


def _read_block(block: dict, code_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's chunk keys and the per-text offsets into them."""
    chunks = count_tables.unpack_byte_planes(block["chunks"]).astype(np.uint32)
    offsets = np.append(0, np.flatnonzero(chunks == word_codes.END) + 1)
    split_points = offsets[
        np.searchsorted(offsets, range(0, len(chunks), _SLICE_CHUNKS), "right") - 1
    ]
    parts = np.split(chunks, np.unique(split_points)[1:])
    return (
        np.concatenate(
            [contexts.build_chunk_keys(part, code_lengths) for part in parts]
        ),
        offsets,
    )


def _count_short_contexts(
    encoded_df: DataFrame, codebook: Broadcast
) -> list[Broadcast]:
    """Broadcast short-context log odds from the full counts and from leave-one-out (LOO) counts."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        code_lengths = codebook.value.lengths
        counts = np.zeros(contexts.SHORT_CELLS, np.int64)
        for block in iter_rows(batches):
            keys, offsets = _read_block(block, code_lengths)
            is_training = np.repeat(block["learned"], np.diff(offsets))
            contexts.count_short_contexts(keys[is_training], counts)
        yield from count_tables.cell_counts_to_batches(counts)

    cells, totals = count_tables.sum_cell_counts(
        map_texts(_build_blocks(encoded_df), count_partition, COUNTS_SCHEMA)
    )
    counts = np.bincount(cells, totals, contexts.SHORT_CELLS)
    contexts.complete_short_counts(counts, codebook.value.lengths)
    broadcast = encoded_df.sparkSession.sparkContext.broadcast
    return [broadcast(contexts.short_log_odds(counts, left_out)) for left_out in (0, 1)]


def _count_long_contexts(
    encoded_df: DataFrame,
    codebook: Broadcast,
    loo_short_log_odds: Broadcast,
    num_shards: int,
    shard_range: range,
) -> DataFrame:
    """Return lookup results for `shard_range`, plus the decision counts of its training digits."""

    def build_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            keys, offsets = _read_block(block, codebook.value.lengths)
            is_training = np.repeat(block["learned"], np.diff(offsets))
            shard_ids = count_tables.assign_shards(keys, num_shards)
            selected_idx = np.flatnonzero(
                (shard_range.start <= shard_ids) & (shard_ids < shard_range.stop)
            )
            yield count_tables.count_block_keys(
                keys[selected_idx],
                is_training[selected_idx],
                block["block"],
                num_shards,
            )

    def process_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        code_lengths = codebook.value.lengths
        decision_counts = np.zeros(mixing.NUM_DECISION_KEYS, np.int64)

        def process_shard(all_keys: np.ndarray, all_counts: np.ndarray) -> np.ndarray:
            log_odds = np.empty((len(all_keys), word_codes.CODE_BITS), np.int8)
            for key_slice in contexts.slice_by_context(all_keys):
                keys = all_keys[key_slice]
                counts = all_counts[key_slice]
                prefix_counts = contexts.count_prefixes(keys, counts)
                log_odds[key_slice] = contexts.long_log_odds(
                    keys, prefix_counts, code_lengths
                )
                loo_long_log_odds = contexts.long_log_odds(
                    keys, prefix_counts, code_lengths, left_out=1
                )
                predictors = contexts.predictors_of(
                    keys, loo_long_log_odds, loo_short_log_odds.value, code_lengths
                )
                np.add.at(
                    decision_counts,
                    mixing.encode_decision_keys(predictors),
                    counts.repeat(4 * predictors.sizes),
                )
            return log_odds

        yield from count_tables.answer(batches, process_shard)
        yield from count_tables.cell_counts_to_batches(decision_counts)

    requests_df = map_texts(_build_blocks(encoded_df), build_requests, COUNTS_SCHEMA)
    return map_texts(
        count_tables.partition_by_shard(requests_df, num_shards),
        process_requests,
        COUNTS_SCHEMA,
    )
