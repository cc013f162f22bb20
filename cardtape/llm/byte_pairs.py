"""Byte-level BPE encoding and decoding of a corpus.

Instead of encoding each text separately, the merges are applied to the corpus's distinct words,
and each text is then assembled from the token ids of its words.

Words that occur in multiple blocks are deduplicated with a shuffle, encoded once, and broadcast
as a size-limited lexicon. All other words are encoded locally, block by block. The texts are
never shuffled, and even a frequent word contributes only one shuffle row per block.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count, floor, log2, make_valid_utf8

from cardtape.llm.batches import add_columns, blocks, sizes_to_offsets
from cardtape.llm.merge_replay import Merges, replay_merges
from cardtape.llm.pieces import character_classes, pretokenize
from cardtape.operators.text_batches import map_texts, slices
from cardtape.sources.scratch import materialize

BLOCK_BYTES = 2**23
# These two limits cap the lexicon at 44 MB in the worst case of one token id per byte.
LEXICON_WORDS = 2**18
_MAX_SHARED_WORD_LENGTH = 32

# Replaying merges needs about fifty times the size of the input words in memory.
_REPLAY_BYTES = 2**21
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class BytePairCodec(NamedTuple):
    """A BPE codec backed by broadcast merges, character classes and a `word` to `ids` lexicon."""

    merges: Broadcast
    classes: Broadcast
    lexicon: Broadcast
    block_bytes: int

    @classmethod
    def of(
        cls, spark: SparkSession, merges: Merges, block_bytes: int = BLOCK_BYTES
    ) -> "BytePairCodec":
        """Create a codec for any corpus.

        A word that is itself a token gets that token's id, even if no merge produces it.
        """
        unmerged_ids = pa.array([[token] for token in merges.unmerged], _TOKEN_IDS_TYPE)
        lexicon = pa.table(
            {"word": merges.tokens.take(unmerged_ids.values), "ids": unmerged_ids}
        )
        # Use a tuple: broadcasts pickle classes by reference, and executors may lack this package.
        broadcasts = map(
            spark.sparkContext.broadcast, (tuple(merges), character_classes(), lexicon)
        )
        return cls(*broadcasts, block_bytes)

    def for_corpus(
        self, docs_df: DataFrame, max_words: int = LEXICON_WORDS
    ) -> "BytePairCodec":
        """Return a codec with precomputed ids for the words found in the most blocks of `text`.

        `max_words` caps the number of such words. It only affects where ids are computed, not
        their values.
        """
        merges, classes, base_lexicon, block_bytes = self

        def extract_distinct_words(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "text", block_bytes):
                words = _pretokenize(block["text"], classes.value)[0].dictionary
                is_short = pc.less_equal(
                    pc.binary_length(words), _MAX_SHARED_WORD_LENGTH
                )
                yield pa.record_batch({"word": words.filter(is_short)})

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "word", _REPLAY_BYTES):
                yield block.append_column(
                    "ids",
                    _encode_words(block["word"], merges.value, base_lexicon.value),
                )

        texts_df = _with_valid_text(docs_df.select("text").dropna())
        words_df = map_texts(texts_df, extract_distinct_words, "word binary")
        shared_words_df = materialize(
            words_df.groupBy("word").count().where(col("count") > 1)
        )
        top_words_df = _top_by_count(shared_words_df, max_words).select("word")
        encoded = map_texts(
            top_words_df, encode_batches, "word binary, ids array<int>"
        ).toArrow()
        lexicon = pa.concat_tables(
            [base_lexicon.value, encoded.cast(base_lexicon.value.schema)]
        )
        sc = docs_df.sparkSession.sparkContext
        return self._replace(lexicon=sc.broadcast(lexicon.combine_chunks()))

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Add an `ids` column with the token ids of the full `text`, without special tokens.

        Null or empty text yields an empty array, and invalid UTF-8 is replaced with U+FFFD.
        Duplicate rows get identical ids, and empty input yields empty output. Each text, even one
        very long word, is encoded in a single task in near-linear time, using up to sixty times
        its size in memory.
        """
        merges, classes, lexicon, block_bytes = self

        def encode_texts(texts: pa.Array) -> list[pa.Array]:
            words, counts = _pretokenize(texts, classes.value)
            ids = _encode_words(words.dictionary, merges.value, lexicon.value).take(
                words.indices
            )
            return [
                pa.ListArray.from_arrays(
                    ids.offsets.take(sizes_to_offsets(counts)), ids.values
                )
            ]

        df = _with_valid_text(docs_df)
        return add_columns(
            df, "ids array<int>", encode_texts, slice_bytes=block_bytes, gather=True
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, returning null if the array is null or has an unknown id."""
        merges = self.merges

        @arrow_udf("binary")
        def decoded(id_lists: pa.Array) -> pa.Array:
            tokens = Merges(*merges.value).tokens
            flat_ids = id_lists.flatten()
            is_known = pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))
            )
            offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            token_bytes = tokens.take(pc.if_else(is_known, flat_ids, None))
            token_lists = pa.ListArray.from_arrays(
                offsets, token_bytes, mask=id_lists.is_null()
            )
            return pc.binary_join(token_lists, pa.scalar(b""))

        return decoded(ids)


def _pretokenize(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words in order, and the word count of each text."""
    batches = slices([pa.record_batch({"text": texts})], "text")
    words, counts = zip(*(pretokenize(batch["text"], classes) for batch in batches))
    return pa.concat_arrays(words).dictionary_encode(), np.concatenate(counts)


def _encode_words(words: pa.Array, merges: tuple, lexicon: pa.Table) -> pa.ListArray:
    """Encode distinct words by lexicon lookup, replaying the merges for any that are missing."""
    indices = pc.index_in(words, lexicon["word"]).fill_null(-1).to_numpy().copy()
    missing = np.flatnonzero(indices < 0)
    indices[missing] = len(lexicon) + np.arange(len(missing))
    batches = slices(
        [pa.record_batch({"word": words.take(missing)})], "word", _REPLAY_BYTES
    )
    encoded = (replay_merges(batch["word"], Merges(*merges)) for batch in batches)
    return pa.concat_arrays([lexicon["ids"].combine_chunks(), *encoded]).take(indices)


def _with_valid_text(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _top_by_count(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `count`, without sorting the DataFrame."""
    # Eight log-scale buckets per doubling keep the collected histogram to a few hundred rows.
    bucket = floor(8 * log2("count"))
    histogram = sorted(
        counts_df.groupBy(bucket).agg(count("*")).collect(), reverse=True
    )
    running_totals = np.cumsum([size for _, size in histogram])
    return counts_df.where(
        bucket.isin(
            [row[0] for row, total in zip(histogram, running_totals) if total <= limit]
        )
    )
