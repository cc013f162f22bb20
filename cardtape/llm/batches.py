"""Vectorised NumPy processing of a text column in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from cardtape.operators.text_batches import SLICE_BYTES, map_texts, slices

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"

# Any odd number works as the base of a polynomial hash modulo a power of two.
HASH_BASE = 0x9E3779B97F4A7C15
_MAX_POLYNOMIAL_HASH_BYTES = 64


def add_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Sequence],
    input_cols: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
    gather: bool = False,
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `compute` to slices of `input_cols`.

    The first input column is the text; its nulls are passed to `compute` as empty strings. With
    `gather`, a slice may span several Arrow batches.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    df = df.withColumn(input_cols[0], col(input_cols[0]).cast("string")).drop(
        *added_schema.names
    )
    text_index, *other_indices = (df.columns.index(name) for name in input_cols)
    # Use positional aliases so columns pass through Arrow regardless of their original names.
    aliases = [f"column_{i}" for i in range(len(df.columns) + len(added_schema))]
    output_schema = StructType()
    for name, field in zip(aliases, [*df.schema, *added_schema]):
        output_schema.add(name, field.dataType)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (blocks if gather else slices)(batches, text_index, slice_bytes):
            values = compute(
                batch[text_index].fill_null(""), *(batch[i] for i in other_indices)
            )
            yield pa.record_batch(
                [*batch.columns, *map(pa.array, values, arrow_types)], aliases
            )

    aliased_df = df.toDF(*aliases[: len(df.columns)])
    return map_texts(aliased_df, process_batches, output_schema).toDF(
        *df.columns, *added_schema.names
    )


def blocks(
    batches: Iterable[pa.RecordBatch], text: int | str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch into blocks of about `block_bytes`, for work that benefits from larger batches."""
    buffer, buffered_bytes = [], 0
    for batch in slices(batches, text, min(block_bytes, SLICE_BYTES)):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            block = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield block
    if buffer:
        yield pa.concat_batches(buffer)


def slice_by_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the byte ranges between consecutive offsets as a binary array, without copying."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_windows(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into windows; return starts, remaining text lengths and per-text offsets."""
    counts = -(-np.diff(offsets) // width)
    starts = (
        offsets[:-1].repeat(counts)
        + expand_ranges(np.zeros_like(counts), counts) * width
    )
    return starts, offsets[1:].repeat(counts) - starts, sizes_to_offsets(counts)


def sum_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets, returning zero for empty rows."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def build_fold_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


def texts_to_bytes(
    texts: pa.Array, table: bytes | None = None, suffix: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Append `suffix` to each text, translate with `table`, and return UTF-8 bytes and offsets."""
    suffixed = pc.binary_join_element_wise(texts.cast(pa.string()), suffix, "")
    offsets = sizes_to_offsets(pc.binary_length(suffixed).to_numpy())
    data = bytearray(suffixed.buffers()[2][: offsets[-1]]).translate(table)
    return np.frombuffer(data, np.uint8), offsets


class Words(NamedTuple):
    """The words of a batch of texts as byte ranges in `data`; `bounds` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Lowercase A-Z and split the texts into words on the separators."""
    data, text_offsets = texts_to_bytes(texts, build_fold_table(separators), " ")
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent 64-bit hash of each byte range."""
    size = len(data)
    powers = np.cumprod(np.full(size + 1, HASH_BASE, np.uint64))
    prefixes = np.zeros(size + 1, np.uint64)
    np.cumsum(
        np.multiply(data + np.uint8(1), powers[:size], out=prefixes[1:]),
        out=prefixes[1:],
    )
    aligned = (prefixes[ends] - prefixes[starts]) * powers[size - starts]
    hashes = splitmix64(aligned * np.uint64(pow(HASH_BASE, -size, 2**64)))
    # Long Thue-Morse words collide under every polynomial hash modulo a power of two.
    for i in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_HASH_BYTES):
        hashes[i] = xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixer with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
