"""Vectorized tokenization and shingling of text batches, without a Python object per word."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import (
    code_points,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    mix64,
    string_bytes,
)

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The words of text `i` are `strings[offsets[i]:offsets[i + 1]]`."""

    strings: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's `width`-word shingles, in order, with per-text offsets.

        A text with fewer than `width` words yields one shingle, or none if it has no words.
        """
        counts = self.counts
        starts = lengths_to_offsets(counts + width)
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[concat_ranges(starts[:-1], counts)] = word_hashes(self.strings)
        shingle_counts = np.maximum(counts - width + 1, counts > 0)
        hashes = rolling_hashes(padded_hashes, width)[
            concat_ranges(starts[:-1], shingle_counts)
        ]
        return hashes, lengths_to_offsets(shingle_counts)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, reading it in 8-byte chunks."""
    data, offsets = string_bytes(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = np.diff(offsets)
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    chunks = uint64_view[np.repeat(offsets[:-1], chunk_counts) + chunk_offsets]
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks &= _LEADING_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    chunks += remaining_bytes.astype(np.uint64) * _SHINGLE_BASE
    return row_sums(mix64(chunks), lengths_to_offsets(chunk_counts))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute one hash for each sliding window of `width` consecutive hashes."""
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        window_hashes *= _SHINGLE_BASE
        window_hashes += hashes[shift : shift + len(window_hashes)]
    return mix64(window_hashes)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Extract lower-cased tokens of letters, digits and combining marks. Null texts yield none."""
    return split(
        pc.utf8_lower(texts), lambda char: unicodedata.category(char)[0] in "LMN"
    )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Lower-case the texts and split them on whitespace. Null texts yield no tokens."""
    return split(pc.utf8_lower(texts), lambda char: not char.isspace())


def split(texts: pa.Array, is_word_char: Callable[[str], bool]) -> Words:
    """Split texts into maximal runs of characters that satisfy `is_word_char`.

    The predicate must return False for a space.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    data, text_offsets = string_bytes(terminated)
    ascii_table = bytes(code < 128 and is_word_char(chr(code)) for code in range(256))
    word_mask = np.frombuffer(bytearray(data).translate(ascii_table), bool)
    non_ascii_idx = np.flatnonzero(data >= 128)
    codes, inverse = np.unique(code_points(data[non_ascii_idx]), return_inverse=True)
    is_word_code = np.array([is_word_char(chr(code)) for code in codes], bool)
    word_mask[non_ascii_idx] = is_word_code[inverse][
        np.cumsum(data[non_ascii_idx] >= 0xC0) - 1
    ]

    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    strings = pa.LargeStringArray.from_buffers(
        len(starts),
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[word_mask]),
    )
    return Words(strings, np.searchsorted(starts, text_offsets))
