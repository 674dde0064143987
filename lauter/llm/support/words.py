"""Vectorized word tokenization, representing words as UTF-8 byte offsets and 64-bit hashes."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lauter.llm.support.arrays import (
    lengths_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
    splitmix64,
    unpack,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_NGRAM_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, where word i is `data[starts[i]:ends[i]]`.

    `offsets` holds the text boundaries as byte offsets, and `bounds` holds them as word indices.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split on U+0020 and U+0009 to U+000D, without normalizing. Nulls yield no words."""
        data, offsets = unpack(texts, np.uint8)
        return cls._runs(data, offsets, (data != 0x20) & (data - np.uint8(0x09) > 4))

    @classmethod
    def folded(cls, texts: pa.Array | pa.ChunkedArray, categories: str) -> "Words":
        """Lowercase and tokenize into runs of the given major Unicode categories, such as "LN".

        Nulls yield no words.
        """
        data, offsets = unpack(pc.utf8_lower(texts), np.uint8)

        def is_word_char(points: np.ndarray) -> np.ndarray:
            return np.array(
                [unicodedata.category(chr(p))[0] in categories for p in points], bool
            )

        lookup_table = is_word_char(np.arange(256)).tobytes()
        word_mask = np.frombuffer(bytearray(data).translate(lookup_table), bool)
        non_ascii = np.flatnonzero(data >= 0x80)
        points = code_points(data[non_ascii])
        unique_points, inverse = np.unique(points, return_inverse=True)
        widths = 2 + (points >= 0x800) + (points >= 0x10000)
        word_mask[non_ascii] = np.repeat(is_word_char(unique_points)[inverse], widths)
        return cls._runs(data, offsets, word_mask)

    @classmethod
    def _runs(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & word_mask)
        ends = np.flatnonzero(is_boundary[1:] & word_mask) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return bounds_to_row_indices(self.bounds)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every `length`-word window that fits within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts() - length + 1, 0)
        )

    def character_offsets(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Convert word spans `[first, last]` to start and end character offsets in their texts."""
        text_starts = self.offsets[
            np.searchsorted(self.bounds, first, side="right") - 1
        ]
        byte_offsets = np.stack([text_starts, self.starts[first], self.ends[last]])
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        char_offsets = byte_offsets - np.searchsorted(continuations, byte_offsets)
        return (char_offsets[1:] - char_offsets[0]).astype(np.int32)

    def hashes(self) -> np.ndarray:
        """Hash each word in full, processing eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return splitmix64(chunks + bytes_left.view(np.uint64) * _NGRAM_MULTIPLIER)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] = splitmix64(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, lengths_to_bounds(n_tail_chunks)[:-1])
        )
        return hashes


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position. Trailing n-grams have fewer than `n` values."""
    ngrams = hashes.copy()
    for shift in range(1, n):
        ngrams *= _NGRAM_MULTIPLIER
        ngrams[:-shift] += hashes[shift:]
    return splitmix64(ngrams)


def distinct_words(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative position per distinct hash, and each hash's dictionary index."""
    encoded = pa.array(hashes).dictionary_encode()
    indices = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[indices] = np.arange(len(hashes))
    return positions, indices
