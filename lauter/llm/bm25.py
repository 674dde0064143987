"""A BM25 inverted index that finds every entry above a threshold using block-max WAND.

See Ding and Suel (SIGIR 2011). Blocks are ranges of entry ids shared by all terms, as in
Dimopoulos, Nepomnyachiy and Suel (WSDM 2013). The block maxima of many queries can then be summed
in one batch, and cursors only traverse the few blocks whose sum reaches the threshold.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from lauter.llm.support.arrays import (
    index_in,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
)

K1, B = 1.2, 0.75

# A block's most frequent terms are assumed to match every query, up to this share of the threshold.
_ASSUMED_SHARE = 0.2

# Limit on the number of score upper bounds (queries x blocks) held in memory at once.
_MAX_BOUNDS = 2**16


class Bm25Index:
    """An index for a fixed `threshold` over entries given as word `hashes` split at `bounds`.

    A score is an entry's BM25 score for a query, normalized by its score for its own words.
    Entries of similar length should be adjacent, which keeps the block maxima tight.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        bounds: np.ndarray,
        threshold: float,
        block_size: int = 4,
    ):
        lengths = np.diff(bounds)
        n_entries = len(bounds) - 1
        self._threshold = threshold - 1e-9
        self._n_blocks = -(-n_entries // block_size)
        self._vocabulary, terms = np.unique(hashes, return_inverse=True)
        postings, term_freqs = np.unique(
            terms * n_entries + bounds_to_row_indices(bounds), return_counts=True
        )
        terms, self._entries = np.divmod(postings, n_entries)
        self._postings = postings
        self._n_entries = n_entries

        doc_freqs = np.bincount(terms)[terms]
        idf = np.log(1 + (n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * lengths[self._entries] / lengths.mean())
        scores = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        self._scores = scores / np.bincount(self._entries, scores)[self._entries]

        # A run is the part of one term's posting list that falls in one block.
        self._runs = run_bounds(terms, self._entries // block_size)
        run_starts = self._runs[:-1]
        run_terms = terms[run_starts]
        run_blocks = self._entries[run_starts] // block_size
        self._run_keys = run_terms * self._n_blocks + run_blocks
        self._run_maxima = np.maximum.reduceat(self._scores, run_starts)

        # The longest posting lists contribute least, so assuming a match is cheaper than a scan.
        order = np.lexsort((-doc_freqs[run_starts], run_blocks))
        cumsum = np.concatenate([[0], np.cumsum(self._run_maxima[order])])
        block_cumsum = (
            cumsum[1:] - cumsum[np.searchsorted(run_blocks[order], run_blocks[order])]
        )
        read_mask = np.empty(len(order), bool)
        read_mask[order] = block_cumsum > _ASSUMED_SHARE * threshold
        self._assumed = np.bincount(
            run_blocks[~read_mask], self._run_maxima[~read_mask], self._n_blocks
        )
        self._read_blocks, self._read_maxima = (
            run_blocks[read_mask],
            self._run_maxima[read_mask],
        )
        self._read_bounds = np.searchsorted(
            run_terms[read_mask], np.arange(len(self._vocabulary) + 1)
        )

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 if it is out of vocabulary."""
        return index_in(hashes, self._vocabulary)

    def score(self, hashes: np.ndarray, entry: int) -> float:
        """Score one entry for a query of word `hashes`, regardless of the threshold."""

        def find_indices(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
            indices = np.minimum(
                np.searchsorted(sorted_keys, values), len(sorted_keys) - 1
            )
            return indices[sorted_keys[indices] == values]

        terms = find_indices(np.unique(hashes), self._vocabulary)
        postings = find_indices(terms * self._n_entries + entry, self._postings)
        return min(float(self._scores[postings].sum()), 1.0)

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, entry, score) that reaches the threshold.

        The inputs are parallel arrays: query `queries[i]` contains term `terms[i]`.
        """
        pairs = np.sort(queries << 32 | terms)
        pairs = pairs[run_bounds(pairs)[:-1]]
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        bounds = run_bounds(queries)
        batch_size = max(_MAX_BOUNDS // self._n_blocks, 1)
        for start in range(0, len(bounds) - 1, batch_size):
            offsets = bounds[start : start + batch_size + 1]
            for row, block in self._live_blocks(
                terms[offsets[0] : offsets[-1]], offsets
            ).tolist():
                for entry, score in self._wand(
                    terms[offsets[row] : offsets[row + 1]], block
                ):
                    yield int(queries[offsets[row]]), entry, score

    def _live_blocks(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the (query, block) pairs whose summed block maxima reach the threshold."""
        starts = self._read_bounds[terms]
        n_runs = self._read_bounds[terms + 1] - starts
        runs = concat_ranges(starts, n_runs)
        flat_indices = (
            np.repeat(bounds_to_row_indices(bounds) * self._n_blocks, n_runs)
            + self._read_blocks[runs]
        )
        sums = np.bincount(
            flat_indices, self._read_maxima[runs], (len(bounds) - 1) * self._n_blocks
        )
        return np.argwhere(
            sums.reshape(-1, self._n_blocks) + self._assumed >= self._threshold
        )

    def _wand(self, terms: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """Run WAND on a block with one cursor per term, scoring a pivot only once all reach it."""
        keys = terms * self._n_blocks + block
        runs = np.minimum(
            np.searchsorted(self._run_keys, keys), len(self._run_keys) - 1
        )
        runs = runs[self._run_keys[runs] == keys]
        starts = self._runs[runs]
        ends = self._runs[runs + 1]
        maxima = self._run_maxima[runs]
        columns = (self._entries[starts], starts, ends, maxima)
        cursors = list(zip(*(column.tolist() for column in columns), strict=True))
        entry_at = self._entries.item
        score_at = self._scores.item
        while True:
            cursors.sort()
            upper_bounds = zip(
                cursors, accumulate(cursor[3] for cursor in cursors), strict=True
            )
            pivot = next(
                (
                    cursor[0]
                    for cursor, bound in upper_bounds
                    if bound >= self._threshold
                ),
                None,
            )
            if pivot is None:
                return
            if cursors[0][0] == pivot:
                score = sum(
                    score_at(pos) for entry, pos, _, _ in cursors if entry == pivot
                )
                if score >= self._threshold:
                    yield pivot, min(score, 1.0)
                pivot += 1
            advanced = []
            for entry, pos, end, max_score in cursors:
                while entry < pivot and (pos := pos + 1) < end:
                    entry = entry_at(pos)
                if entry >= pivot:
                    advanced.append((entry, pos, end, max_score))
            cursors = advanced
