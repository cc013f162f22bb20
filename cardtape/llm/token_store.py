"""Write a corpus as binary files of token ids and read them back.

Documents are range-partitioned and sorted by id, and each task encodes its partition into files of
bounded size (see `addressable_codes`). Spark writes and commits the files, so failed tasks leave no
partial output and any Spark-supported storage works. A manifest records each file's global offset.

    <folder>/tokens/     binary token files
    <folder>/manifest/   Parquet: file, documents, tokens, and `start`, the file's token offset
"""

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    conv,
    lit,
    substring,
    substring_index,
    xxhash64,
)
from tokenizers import Tokenizer

from cardtape.llm.addressable_codes import HEADER_FIELDS, MAGIC, TokenFile, encode_file
from cardtape.llm.batches import sizes_to_offsets
from cardtape.llm.frames import join_with_auto_broadcast, with_start_offsets
from cardtape.operators.text_batches import BATCH_BYTES, map_texts, slices
from cardtape.sources.scratch import materialize

FILE_TOKENS = 2**21

_WORD_CACHE_BYTES = 24 * 2**20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_WORDS_PER_CALL = 5_000
_LETTERS = re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1"))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{''.join(_LETTERS)}]+)([{_PUNCTUATION}]?)")
_PROBE_TEXT = f"It's  one,\ttwo\n\n3 4 . é\r\n x {' '.join(''.join(_LETTERS) + mark for mark in _PUNCTUATION)}"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids by ascending `doc_id`.

    The folder must not already contain token files. Null text is treated as empty and produces only
    `end_id`. Null document ids sort last. Duplicate rows are preserved, and ties on `doc_id` are
    broken by a hash of the text. Documents are never split, so a file may exceed `file_tokens`.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    # The driver only broadcasts the tokenizer file. Each Python worker builds the tokenizer and a
    # word cache, and reuses both across tasks through its own copy of this dictionary.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"file": Path(tokenizer_path).read_bytes()}
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only increase memory usage.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_state = tokenizer_broadcast.value
        if "loaded" not in worker_state:
            worker_state["loaded"] = _load_tokenizer(worker_state["file"])
        encoded = (
            (
                batch["doc_id"],
                _encode_texts(batch["text"], *worker_state["loaded"], end_id),
            )
            for batch in slices(batches, "text", BATCH_BYTES)
        )
        for sequence, (doc_ids, ids) in enumerate(
            _group_into_files(encoded, file_tokens)
        ):
            content = encode_file(
                TaskContext.get().partitionId(), sequence, doc_ids, ids
            )
            yield pa.record_batch([[content]], ["content"])

    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    partitioned = docs.select(col("doc_id").cast("bigint"), text).repartitionByRange(
        *sort_keys
    )
    files = map_texts(
        partitioned.sortWithinPartitions(*sort_keys), encode_partition, "content binary"
    )
    # Text is the only Spark sink that writes a value's raw bytes. It appends a newline.
    writer = files.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{folder}/tokens", compression="none")

    headers = materialize(
        _read_binary_files(spark, folder).select(
            "file", *map(_parse_header_field, HEADER_FIELDS)
        )
    )
    manifest = with_start_offsets(headers, ["part", "sequence"], "tokens")
    manifest.select("file", "documents", "tokens", "start").write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32 bytes)."""

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(batch["content"], batch["start"].to_pylist()):
                file = TokenFile(content.as_buffer())
                ids = _as_binary(file.read(0, len(file)), file.bounds)
                columns = [
                    file.doc_ids,
                    start + file.bounds[:-1],
                    np.diff(file.bounds),
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    files = join_with_auto_broadcast(
        _read_binary_files(spark, folder), manifest, ["file"]
    ).select("content", "start")
    return map_texts(
        files,
        decode_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files, skipping any zero-length files written by empty partitions."""
    files = (
        spark.read.format("binaryFile")
        .load(f"{folder}/tokens")
        .where(col("length") > 0)
    )
    return files.select(substring_index("path", "/", -1).alias("file"), "content")


def _parse_header_field(field: str) -> Column:
    value = substring("content", 1 + len(MAGIC) + 8 * HEADER_FIELDS.index(field), 8)
    return conv(F.hex(value), 16, 10).cast("bigint").alias(field)


def _group_into_files(
    encoded: Iterable[tuple[pa.Array, pa.ListArray]], file_tokens: int
) -> Iterator[Iterable[pa.Array]]:
    """Group whole documents into files, flushing each once it has at least `file_tokens` tokens."""
    buffer, capacity = [], file_tokens
    for doc_ids, ids in encoded:
        while len(ids):
            end_offsets = np.cumsum(ids.value_lengths().to_numpy())
            num_docs = min(np.searchsorted(end_offsets, capacity) + 1, len(ids))
            buffer.append((doc_ids[:num_docs], ids[:num_docs]))
            doc_ids = doc_ids[num_docs:]
            ids = ids[num_docs:]
            capacity = capacity - end_offsets[num_docs - 1]
            if capacity <= 0:
                yield map(pa.concat_arrays, zip(*buffer))
                buffer, capacity = [], file_tokens
    if buffer:
        yield map(pa.concat_arrays, zip(*buffer))


def _load_tokenizer(file: bytes) -> tuple[Tokenizer, list[pa.RecordBatch] | None]:
    """Return a tokenizer without truncation or padding, and an empty word cache if supported."""
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [] if _supports_word_encoding(tokenizer) else None


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer discards whitespace, so `_tokenize_words` gives identical ids."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    preprocessors = (tokenizer.normalizer, tokenizer.pre_tokenizer)
    if None in preprocessors or any(map(_PLAIN_WORD.match, added_tokens)):
        return False
    ids_per_word = _tokenize_words(tokenizer, _PROBE_TEXT.split()).to_pylist()
    return _tokenize_texts(tokenizer, [_PROBE_TEXT]).to_pylist() == [
        b"".join(ids_per_word)
    ]


def _tokenize_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.BinaryArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return _pack_ids([encoding.ids for encoding in encodings])


def _tokenize_words(tokenizer: Tokenizer, words: list[str]) -> pa.BinaryArray:
    """Tokenize words, passing Latin-letter runs directly to the model to skip costly preprocessing."""
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize

    def encode_with_pipeline(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    translation_table = {
        ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
    }
    punctuation_ids = {mark: encode_with_pipeline(mark) for mark in ("", *_PUNCTUATION)}

    def encode_word(word: str) -> list[int]:
        if match := _PLAIN_WORD.fullmatch(word):
            return [
                token.id for token in tokenize(match[1].translate(translation_table))
            ] + punctuation_ids[match[2]]
        return encode_with_pipeline(word)

    return _pack_ids(list(map(encode_word, words)))


def _pack_ids(ids: list[list[int]]) -> pa.BinaryArray:
    """Pack each list of token ids into a binary value of uint32s."""
    values = np.fromiter(chain.from_iterable(ids), np.uint32)
    return _as_binary(values, sizes_to_offsets(list(map(len, ids))))


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _encode_texts(
    texts: pa.Array,
    tokenizer: Tokenizer,
    word_cache: list[pa.RecordBatch] | None,
    end_id: int,
) -> pa.ListArray:
    """Encode each text and append `end_id`. With a `word_cache`, tokenize only uncached words."""
    if word_cache is None:
        packed_ids = _tokenize_texts(tokenizer, texts.to_pylist())
        row_offsets = np.arange(len(texts) + 1)
    else:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        row_offsets = word_lists.offsets.to_numpy()
        packed_ids = _tokenize_words_cached(
            words.dictionary, tokenizer, word_cache
        ).take(words.indices)
    token_offsets = (
        sizes_to_offsets(pc.binary_length(packed_ids).to_numpy())[row_offsets] // 4
    )
    ids = np.frombuffer(packed_ids.buffers()[2], np.uint32, token_offsets[-1])
    terminated_ids = np.insert(ids, token_offsets[1:], end_id)
    return pa.ListArray.from_arrays(
        token_offsets + np.arange(len(token_offsets)), terminated_ids
    )


def _tokenize_words_cached(
    words: pa.Array, tokenizer: Tokenizer, word_cache: list[pa.RecordBatch]
) -> pa.BinaryArray:
    """Return token ids for distinct `words`, adding misses to `word_cache` until it is full."""
    cache_table = pa.Table.from_batches(word_cache, _WORD_CACHE_SCHEMA)
    hits = cache_table.filter(pc.is_in(cache_table["word"], words)).combine_chunks()
    misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
    chunks = (
        misses[start : start + _WORDS_PER_CALL]
        for start in range(0, len(misses), _WORDS_PER_CALL)
    )
    new_entries = [
        pa.record_batch(
            [chunk, _tokenize_words(tokenizer, chunk.to_pylist())],
            schema=_WORD_CACHE_SCHEMA,
        )
        for chunk in chunks
    ]
    if cache_table.nbytes < _WORD_CACHE_BYTES:
        word_cache += new_entries
    lookup = pa.Table.from_batches(hits.to_batches() + new_entries, _WORD_CACHE_SCHEMA)
    return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))
