"""Convert texts to sets of word shingles.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
size yields a single shingle of all its words, and a text with no words yields none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lauter.llm.support.arrays import (
    lengths_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
)
from lauter.llm.support.words import Words, ngram_hashes


def shingle_set(text: bytes, n_words: int) -> set[tuple[bytes, ...]]:
    """Return the shingles of a text as tuples of words."""
    words = text.lower().split()
    return set(
        zip(*(words[shift:] for shift in range(min(n_words, len(words)))), strict=False)
    )


def shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text bounds."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    word_counts = words.counts()
    shingle_counts = np.maximum(word_counts - n_words + 1, word_counts > 0)
    bounds = lengths_to_bounds(shingle_counts)
    shingles = ngram_hashes(word_hashes, n_words)[
        concat_ranges(words.bounds[:-1], shingle_counts)
    ]
    for length in range(1, n_words):
        short_rows = np.flatnonzero(word_counts == length)
        short_hashes = word_hashes[
            concat_ranges(words.bounds[short_rows], word_counts[short_rows])
        ]
        shingles[bounds[short_rows]] = ngram_hashes(short_hashes, length)[::length]

    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        shingles[start:end].sort()
    distinct_indices = run_bounds(shingles, bounds_to_row_indices(bounds))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)
