"""Count tokens per section by tokenizing each whole document once.

Tokenizing sections separately would produce different boundary tokens than the model sees, so each
token's character span is tracked instead. Tokens and sections are both sorted, so the interval join
between them runs as a merge within the task and needs no shuffle.
"""

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    length,
    lit,
    split,
    transform,
)

from cardtape.llm.batches import add_columns, sizes_to_offsets, texts_to_bytes
from cardtape.llm.frames import private_name

# Pre-tokenization pattern for byte-level BPE vocabularies. The atomic group does not affect
# matches; it prevents a regex stack overflow on very long runs of whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?>(?:\s{256}(?=\s\s))*)\s+(?!\S)|\s+"
)

# Each rule picks an anchor character. The token is attributed to the section that contains it.
ATTRIBUTION_RULES = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last) // 2,
    "last": lambda first, last: last,
}

_SECTION_FIELDS = ("start", "stop", "n_tokens", "n_crossing")
_SECTION = ", ".join(f"{name}: bigint" for name in _SECTION_FIELDS)


def line_lengths(text: Column) -> Column:
    """Return one section length per line of `text`, including the trailing newline."""
    return transform(
        split(coalesce(text, lit("")), "\n"), lambda line: length(line) + 1
    )


def join_fields(fields: Sequence[str], separator: str = "\n") -> tuple[Column, Column]:
    """Return the concatenated fields and their section lengths, including trailing separators."""
    values = array(*(coalesce(col(field).cast("string"), lit("")) for field in fields))
    lengths = transform(values, lambda value: length(value) + len(separator))
    return array_join(values, separator), lengths


def load_encoding(ranks_path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        ranks_path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def attribute_tokens(
    docs: DataFrame,
    section_lengths: Column,
    encoding: tiktoken.Encoding,
    rule: str = "last",
) -> DataFrame:
    """Add the total token count of `text` as `doc_tokens` and per-section counts as `sections`.

    `section_lengths` splits the text into consecutive sections, measured in code points and clipped
    to the end of the text. Each section has `start`, `stop`, `n_tokens` (tokens attributed by
    `rule`) and `n_crossing` (tokens only partly inside it). Each token is attributed to one
    section, so the counts sum to `doc_tokens` when the sections cover the text. The default rule
    attributes a word's token to the section containing the word rather than its leading space.

    Null text is treated as empty, a null lengths array as no sections, and a null or negative
    length as 0. Duplicate rows get identical counts. Each text is tokenized in full by one task,
    regardless of length. Empty input produces empty output.
    """
    select_anchor = ATTRIBUTION_RULES[rule]
    token_byte_lengths = np.zeros(encoding.n_vocab, np.int32)
    for token in encoding.token_byte_values():
        token_byte_lengths[encoding.encode_single_token(token)] = len(token)
    encoding_broadcast = docs.sparkSession.sparkContext.broadcast(
        (encoding, token_byte_lengths)
    )

    def count_tokens(texts: pa.Array, lengths: pa.ListArray) -> tuple:
        first_chars, last_chars, text_offsets = _token_spans(
            texts, *encoding_broadcast.value
        )
        row_offsets, starts, stops = _section_spans(lengths, text_offsets)
        anchors = select_anchor(first_chars, last_chars)
        num_attributed = np.searchsorted(anchors, stops) - np.searchsorted(
            anchors, starts
        )
        num_overlapping = np.searchsorted(first_chars, stops) - np.searchsorted(
            last_chars, starts
        )
        num_contained = np.maximum(
            np.searchsorted(last_chars, stops) - np.searchsorted(first_chars, starts), 0
        )
        text_starts = text_offsets[:-1].repeat(np.diff(row_offsets))
        fields = [
            starts - text_starts,
            stops - text_starts,
            num_attributed,
            (num_overlapping - num_contained) * (stops > starts),
        ]
        sections = pa.StructArray.from_arrays(fields, _SECTION_FIELDS)
        totals = np.diff(np.searchsorted(first_chars, text_offsets))
        return totals, pa.ListArray.from_arrays(row_offsets, sections)

    lengths_col = private_name("lengths")
    docs_with_lengths = docs.withColumn(
        lengths_col, coalesce(section_lengths.cast("array<bigint>"), array())
    )
    schema = f"doc_tokens bigint, sections array<struct<{_SECTION}>>"
    return add_columns(
        docs_with_lengths, schema, count_tokens, ["text", lengths_col]
    ).drop(lengths_col)


def _token_spans(
    texts: pa.Array, encoding: tiktoken.Encoding, token_byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return batch-wide offsets of each token's first and last character, and of text boundaries.

    A token that contains only some bytes of a multi-byte character spans that whole character.
    """
    ids = [
        encoding.encode_to_numpy(text, disallowed_special=())
        for text in texts.to_pylist()
    ]
    token_offsets = sizes_to_offsets(token_byte_lengths[np.concatenate(ids)])
    data, text_byte_offsets = texts_to_bytes(texts)
    cumulative_chars = sizes_to_offsets(data & 0xC0 != 0x80)
    return (
        cumulative_chars[token_offsets[:-1] + 1] - 1,
        cumulative_chars[token_offsets[1:]] - 1,
        cumulative_chars[text_byte_offsets],
    )


def _section_spans(
    lengths: pa.ListArray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    section_counts = lengths.value_lengths().to_numpy()
    row_offsets = sizes_to_offsets(section_counts)
    section_offsets = sizes_to_offsets(
        np.maximum(lengths.flatten().fill_null(0).to_numpy(), 0)
    )
    shifts = (text_offsets - section_offsets[row_offsets])[:-1].repeat(section_counts)
    text_ends = text_offsets[1:].repeat(section_counts)
    return (
        row_offsets,
        np.minimum(section_offsets[:-1] + shifts, text_ends),
        np.minimum(section_offsets[1:] + shifts, text_ends),
    )
