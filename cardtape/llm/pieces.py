r"""Pre-tokenize text into the pieces within which byte-level BPE merges are applied.

This is a vectorized equivalent of the standard pre-tokenization regex. It finds boundaries from
the class of each character and its neighbours:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from cardtape.llm.batches import SPACE, slice_by_offsets, texts_to_bytes

# Suffixes that form a separate piece together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _BLANK, _END = range(5)


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses tiktoken's regex engine because Unicode versions classify recently added letters differently.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    encoding_kwargs = {"mergeable_ranks": {bytes([byte]): byte for byte in range(256)}}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_BLANK, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, special_tokens={}, **encoding_kwargs
        )
        classes[_decode_code_points(bytes(matcher.encode_ordinary(all_chars)))] = (
            char_class
        )
    return classes


def pretokenize(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pieces in order, and the number of pieces per text."""
    data, text_offsets = texts_to_bytes(texts, suffix="\0")
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = _decode_code_points(data.tobytes())
    char_classes = classes[code_points]
    char_classes[np.searchsorted(char_offsets, text_offsets[1:] - 1)] = _END

    is_start = np.append(True, char_classes[1:] != char_classes[:-1]) | (
        char_classes == _END
    )
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _BLANK) & (char_classes[1:] < _BLANK)
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace[code_points[last_whitespace] == SPACE] + 1] = False
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(contraction)] = True

    starts = np.flatnonzero(is_start)
    is_end = char_classes[starts] == _END
    pieces = slice_by_offsets(data, np.append(char_offsets[starts], len(data))).filter(
        ~is_end
    )
    return pieces, np.diff(np.flatnonzero(is_end), prepend=-1) - 1


def _decode_code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")
