"""A file format that stores token ids as directly addressable codes (DACs).

See Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes", 2013.
Each id is encoded as its frequency rank within the file, and that code is split into bytes.
Level 0 holds the low byte of every code. A continuation bitmap marks the codes with more bytes,
level 1 holds their next byte, and so on. A rank directory of bit counts maps a position in one
level to the next, so any token can be accessed in a few reads without decoding its neighbours.

    magic      8 bytes
    header     big-endian 64-bit part, sequence, document count, token count and section count,
               then the size of each section in bytes
    sections   little-endian, each padded to 8 bytes: document ids (int64), their null mask
               (uint8), document offsets (int64), ids by frequency (uint32), and for each
               level its bytes (uint8), bitmap (uint64) and directory (uint32)

The last level has no bitmap or directory. Trailing bytes after the last section are ignored.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardtape.llm.batches import sizes_to_offsets

MAGIC = b"TOKDAC01"
HEADER_FIELDS = ("part", "sequence", "documents", "tokens", "sections")

# Bitmap words per block. Each directory entry counts the set bits before its block.
_BLOCK_WORDS = 8


class Level(NamedTuple):
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[indices >> 6] >> (indices & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the codes before each index that continue to the next level."""
        word = indices >> 6
        mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(1)
        block, offset = np.divmod(word, _BLOCK_WORDS)
        ranks = self.directory[block].astype(np.int64) + np.bitwise_count(
            self.bitmap[word] & mask
        )
        for i in range(_BLOCK_WORDS - 1):
            ranks += np.bitwise_count(self.bitmap[block * _BLOCK_WORDS + i]) * (
                i < offset
            )
        return ranks


class TokenFile:
    """Reads a token file in place, from bytes or a memory map."""

    def __init__(self, content):
        data = np.frombuffer(content, np.uint8)
        if data[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError("not a token file")
        sizes_offset = len(MAGIC) + 8 * len(HEADER_FIELDS)
        num_sections = int(data[sizes_offset - 8 : sizes_offset].view(">i8")[0])
        sizes = data[sizes_offset : sizes_offset + 8 * num_sections].view(">i8")
        starts = (
            sizes_offset + 8 * num_sections + sizes_to_offsets((sizes + 7) // 8 * 8)
        )
        if starts[-1] > len(data):
            raise ValueError("the token file is cut short")
        doc_ids, null_mask, bounds, symbols, *levels = (
            data[start : start + size] for start, size in zip(starts, sizes)
        )
        self.doc_ids = pa.array(doc_ids.view("<i8"), mask=null_mask.view(bool))
        self.bounds = bounds.view("<i8")
        self.symbols = symbols.view("<u4")
        self.last_chunks = levels.pop()
        self.levels = [
            Level(chunks, bitmap.view("<u8"), directory.view("<u4"))
            for chunks, bitmap, directory in zip(
                levels[0::3], levels[1::3], levels[2::3]
            )
        ]

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def take(self, positions) -> np.ndarray:
        """Return the token ids at the given positions, in constant time per lookup."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError("no token at that position")
        codes = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        for depth, level in enumerate(self.levels):
            codes[pending] |= level.chunks[indices].astype(np.uint32) << 8 * depth
            has_more = level.goes_on(indices)
            pending = pending[has_more]
            indices = level.rank(indices[has_more])
        codes[pending] |= self.last_chunks[indices].astype(np.uint32) << 8 * len(
            self.levels
        )
        return self.symbols[codes]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, such as the range between document `bounds`."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError("no such stretch of tokens")
        return self.symbols.take(self._codes(0, start, stop))

    def _codes(self, depth: int, start: int, stop: int) -> np.ndarray:
        if depth == len(self.levels):
            return self.last_chunks[start:stop].astype(np.uint32)
        level = self.levels[depth]
        packed = level.bitmap.view(np.uint8)[start // 8 : stop // 8 + 1]
        bits = np.unpackbits(packed, bitorder="little")
        pending = np.flatnonzero(bits[start % 8 :][: stop - start].view(bool))
        codes = level.chunks[start:stop].astype(np.uint32)
        codes[pending] |= (
            self._codes(depth + 1, *level.rank(np.array([start, stop]))) << 8
        )
        return codes


def encode_file(
    part: int, sequence: int, doc_ids: pa.Array, token_ids: pa.ListArray
) -> bytes:
    """Serialise tokenised documents to a token file. Files are ordered by `part` and `sequence`."""
    tokens = token_ids.flatten().to_numpy()
    counts = np.bincount(tokens)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[symbols] = np.arange(len(symbols))
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        sizes_to_offsets(token_ids.value_lengths().to_numpy()).astype("<i8"),
        symbols.astype("<u4"),
        *_encode_levels(ranks.take(tokens)),
    ]
    header = [part, sequence, len(token_ids), len(tokens), len(sections)]
    header = np.array([*header, *(section.nbytes for section in sections)], ">i8")
    padded = (section.tobytes() + bytes(-section.nbytes % 8) for section in sections)
    return b"".join([MAGIC, header.tobytes(), *padded])


def _encode_levels(codes: np.ndarray) -> list[np.ndarray]:
    chunks = codes.astype(np.uint8)
    has_more = codes > 255
    if not has_more.any():
        return [chunks]
    # Allocate at least one extra bit so that rank is also defined one position past the end.
    bitmap = np.zeros((len(codes) // (64 * _BLOCK_WORDS) + 1, _BLOCK_WORDS), "<u8")
    packed = np.packbits(has_more, bitorder="little")
    bitmap.view(np.uint8).ravel()[: len(packed)] = packed
    directory = sizes_to_offsets(np.bitwise_count(bitmap).sum(axis=1))[:-1].astype(
        "<u4"
    )
    return [chunks, bitmap, directory, *_encode_levels(codes.compress(has_more) >> 8)]
