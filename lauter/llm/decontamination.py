"""Decontamination: detect test set items in training documents.

The items are indexed with BM25 and shipped to the executors, so documents are not shuffled. Every
passage of every document is a query. BM25 ignores word order, so each retrieved item is verified by
the n-gram overlap of its question and answer with the passage. A long verbatim match can be too
small a fraction of its item for BM25 to retrieve, so long n-grams are also looked up by hash.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from lauter.control import create_small_df
from lauter.llm.bm25 import Bm25Index
from lauter.llm.support.arrays import (
    lengths_to_bounds,
    index_in,
    concat_ranges,
    bounds_to_row_indices,
    slice_texts,
)
from lauter.llm.support.frames import select_texts
from lauter.llm.support.words import Words, ngram_hashes
from lauter.scratch import materialize

# Items are indexed in chunks of at most this many words. Passages are sliding windows of twice this
# length with this stride, so every occurrence of a chunk is fully contained in some passage.
STRIDE = 64

INDEX_BYTES = 4 * 2**20

_METRIC_COLUMNS = ("bm25_share", "question_overlap", "answer_overlap")
_LEAK_STRUCT = pa.struct(
    {"item_id": pa.int64(), **dict.fromkeys(_METRIC_COLUMNS, pa.float64())}
)
_LEAK_SCHEMA = pa.schema([("doc_id", pa.int64()), *_LEAK_STRUCT])


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a document contains a test item.

    A passage must reach `min_bm25_share` of the item's score against itself. The *overlap* of a
    question or answer is the fraction of its words covered by `run_words`-grams that also occur in
    the passage. It must reach `min_overlap` in both, or in one that has at least `min_words` words.
    Items with fewer words in total could match by chance and are never reported.

    A partial match is enough in two cases: `min_overlap` of a retrieved chunk, if that covers at
    least `min_words` words, or an exact `verbatim_words`-gram, regardless of overlap and score.
    """

    min_bm25_share: float = 0.5
    min_overlap: float = 0.6
    run_words: int = 4
    min_words: int = 8
    verbatim_words: int = 13


def parse_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split the `text` of test items into `question` and `answer`.

    The answer follows the last "Answer:", or else the last question mark. A text with neither is
    treated as a completion task, whose answer is the last quarter of its words.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.split(F.trim(text), r"\s+")
    prompt_len = F.ceil(F.array_size(words) * 0.75).cast("int")
    completion = [
        F.slice(words, 1, prompt_len),
        F.slice(words, prompt_len + 1, F.array_size(words)),
    ]

    def extract_part(idx: int) -> Column:
        patterns = (r"(?is)\A(.*)\banswer:(.*)", r"(?s)\A(.*\?)(.*)")
        matches = (
            F.when(text.rlike(p), F.regexp_extract(text, p, idx + 1)) for p in patterns
        )
        return F.coalesce(*matches, F.array_join(completion[idx], " "))

    return benchmark.select(
        "item_id", extract_part(0).alias("question"), extract_part(1).alias("answer")
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Find the items (integer `item_id`, `question`, `answer`) contained in each document.

    Words are case-insensitive alphanumeric tokens. Returns one row per match: `doc_id`, `item_id`,
    `bm25_share`, `question_overlap` and `answer_overlap`. The overlap is null for a part that is
    null or has no words. Null and empty texts never match. Duplicate document rows are each
    reported, duplicate items are deduplicated, and an item without an id has a null `item_id`. If
    either table is empty, so is the result.

    Each index holds about `index_bytes` of item text and requires its own pass over the corpus.
    """
    texts = select_texts(documents)
    empty_df = create_small_df(
        documents.sparkSession, [], from_arrow_schema(_LEAK_SCHEMA)
    )
    shard_leaks = (
        texts.select("doc_id", F.inline(searcher.leaks_in("text")))
        for searcher in _build_searchers(items, rule, index_bytes)
    )
    return reduce(DataFrame.union, shard_leaks, empty_df)


def remove_contaminated(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the rows with no `find_leaks` match, keeping all columns and avoiding a shuffle."""
    clean = documents.where(F.col("doc_id").isNotNull())
    for shard_idx, searcher in enumerate(_build_searchers(items, rule, index_bytes)):
        # Materialize between passes so that no task holds two indexes in memory.
        remaining = materialize(clean) if shard_idx else clean
        clean = remaining.where(F.array_size(searcher.leaks_in("text")) == 0)
    return clean


def summarize_contamination(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids` and the maximum of each metric per input row."""
    max_metrics = [F.max(name).alias(name) for name in _METRIC_COLUMNS]
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    leaks_by_doc = leaks.groupBy("doc_id").agg(item_ids, *max_metrics)
    joined = select_texts(documents).join(leaks_by_doc, "doc_id", "left")
    return joined.select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *_METRIC_COLUMNS,
    )


def _build_searchers(
    items: DataFrame, rule: LeakRule, index_bytes: int
) -> Iterator["_Searcher"]:
    """Hash-partition the items into shards of about `index_bytes` and build a searcher for each."""
    text_cols = {name: F.make_valid_utf8(name) for name in ("question", "answer")}
    items = (
        items.select(F.col("item_id").cast("long"), *text_cols)
        .withColumns(text_cols)
        .distinct()
    )
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", *text_cols)) + 16)).first()[0]
        or 0
    )
    n_shards = math.ceil(n_bytes / index_bytes)
    for shard_idx in range(n_shards):
        shard = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_shards)) == shard_idx
        )
        searcher = _Searcher(shard.toArrow(), rule)
        if searcher.index is not None:
            yield searcher


class _Searcher:
    """A search index over one shard of items, with the word hashes needed to verify matches."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        texts = pa.chunked_array(
            items["question"].chunks + items["answer"].chunks, pa.string()
        )
        words = _tokenize(texts.take(np.arange(len(texts)).reshape(2, -1).T.ravel()))
        self.hashes = words.hashes()
        self.part_bounds = words.bounds

        offsets = words.bounds[:-1:2]
        lengths = np.diff(words.bounds[::2])
        n_chunks = np.where(lengths >= rule.min_words, -(-lengths // STRIDE), 0)
        item = np.repeat(np.arange(len(lengths)), n_chunks)
        chunk = concat_ranges(0, n_chunks)
        start, end = (
            offsets[item]
            + np.stack([chunk, chunk + 1]) * lengths[item] // n_chunks[item]
        )
        order = np.argsort(end - start, kind="stable")
        self.item_of = item[order]
        sizes = (end - start)[order]
        chunk_hashes = self.hashes[concat_ranges(start[order], sizes)]
        self.index = (
            Bm25Index(chunk_hashes, lengths_to_bounds(sizes), rule.min_bm25_share)
            if len(item)
            else None
        )
        self.piece_starts = start[order]
        self.piece_ends = end[order]

        # An n-gram belongs to the chunk in which it starts, and may extend into the next.
        starts = concat_ranges(self.piece_starts, sizes)
        chunk_ids = bounds_to_row_indices(lengths_to_bounds(sizes))
        in_bounds = (
            starts + rule.verbatim_words <= (offsets + lengths)[self.item_of[chunk_ids]]
        )
        ngrams = ngram_hashes(self.hashes, rule.verbatim_words)[starts[in_bounds]]
        self.runs, counts = np.unique(ngrams, return_counts=True)
        self.run_owners = chunk_ids[in_bounds][np.argsort(ngrams)]
        self.owner_bounds = lengths_to_bounds(counts)

    def leaks_in(self, text_col: str) -> Column:
        """Return an array column of the items found in `text_col`, each with its metrics."""

        @F.arrow_udf(from_arrow_type(pa.list_(_LEAK_STRUCT)))
        def search(texts: pa.Array) -> pa.Array:
            leaks = [
                matches
                for batch in slice_texts(texts)
                for matches in self._search(batch)
            ]
            return pa.array(leaks, pa.list_(_LEAK_STRUCT))

        return search(F.make_valid_utf8(text_col))

    def _search(self, texts: pa.Array) -> list[list[tuple]]:
        words = _tokenize(texts)
        leaks = [[] for _ in range(len(texts))]
        hashes = words.hashes()
        retrieved = self._retrieve(words, hashes)
        verbatim = self._verbatim(words, hashes)
        for text_idx, item in sorted(retrieved.keys() | verbatim.keys()):
            scores = verbatim.get((text_idx, item), {}) | retrieved.get(
                (text_idx, item), {}
            )
            passage_nums, chunks = map(set, zip(*scores, strict=True))
            text_hashes = hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            # Extend by one stride on each side to capture the answer after a retrieved question.
            passages = [
                text_hashes[max(n - 1, 0) * STRIDE : (n + 3) * STRIDE].tolist()
                for n in passage_nums
            ]
            overlaps, is_leak = self._verify(item, passages)
            if (
                is_leak
                or (text_idx, item) in verbatim
                or self._holds_any(chunks, passages)
            ):
                leaks[text_idx].append(
                    (self.item_ids[item], max(scores.values()), *overlaps)
                )
        return leaks

    def _retrieve(
        self, words: Words, hashes: np.ndarray
    ) -> dict[tuple, dict[tuple, float]]:
        """Return BM25 candidate scores, keyed by (text, item) and then (passage number, chunk)."""
        n_passages = np.maximum(-(-words.counts() // STRIDE) - 1, 1)
        passage_to_text = bounds_to_row_indices(lengths_to_bounds(n_passages))
        passage_to_num = concat_ranges(0, n_passages)
        terms = self.index.terms_of(hashes)
        in_vocab_idx = np.flatnonzero(terms >= 0)
        text_indices = words.text_numbers()[in_vocab_idx]
        strides = (in_vocab_idx - words.bounds[text_indices]) // STRIDE
        passage_nums = np.stack(
            [
                np.maximum(strides - 1, 0),
                np.minimum(strides, n_passages[text_indices] - 1),
            ]
        )
        passages = (lengths_to_bounds(n_passages)[text_indices] + passage_nums).ravel()

        retrieved = defaultdict(dict)
        for passage, chunk, score in self.index.search(
            passages, np.tile(terms[in_vocab_idx], 2)
        ):
            retrieved[passage_to_text[passage], self.item_of[chunk]][
                passage_to_num[passage], chunk
            ] = score
        return retrieved

    def _verbatim(
        self, words: Words, hashes: np.ndarray
    ) -> dict[tuple, dict[tuple, float]]:
        """Score passages and chunks that share a `verbatim_words`-gram, keyed as in `_retrieve`."""
        starts = words.window_starts(self.rule.verbatim_words)
        ngram_ids = index_in(
            ngram_hashes(hashes, self.rule.verbatim_words)[starts], self.runs
        )
        starts = starts[ngram_ids >= 0]
        ngram_ids = ngram_ids[ngram_ids >= 0]
        text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        passage_nums = (starts - words.bounds[text_indices]) // STRIDE

        matches = defaultdict(dict)
        for text_idx, passage_num, ngram_id in np.unique(
            np.stack([text_indices, passage_nums, ngram_ids], 1), axis=0
        ).tolist():
            text_hashes = hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            for chunk in self.run_owners[
                self.owner_bounds[ngram_id] : self.owner_bounds[ngram_id + 1]
            ]:
                scores = matches[text_idx, self.item_of[chunk]]
                if (passage_num, chunk) not in scores:
                    passage = text_hashes[
                        passage_num * STRIDE : (passage_num + 2) * STRIDE
                    ]
                    scores[passage_num, chunk] = self.index.score(passage, chunk)
        return matches

    def _verify(
        self, item: int, passages: Sequence[list[int]]
    ) -> tuple[list[float | None], bool]:
        """Return the question and answer overlaps, and whether they qualify as a leak."""
        start, middle, end = self.part_bounds[2 * item : 2 * item + 3]
        overlaps, n_words = [], 0
        for part in (
            self.hashes[start:middle].tolist(),
            self.hashes[middle:end].tolist(),
        ):
            overlaps.append(
                _compute_overlap(part, passages, self.rule.run_words) if part else None
            )
            if part and overlaps[-1] >= self.rule.min_overlap:
                n_words += len(part)
        return overlaps, n_words >= self.rule.min_words

    def _holds_any(self, chunks: set[int], passages: Sequence[list[int]]) -> bool:
        """Return whether any chunk's overlap with the passages reaches the threshold."""
        for chunk in chunks:
            hashes = self.hashes[
                self.piece_starts[chunk] : self.piece_ends[chunk]
            ].tolist()
            threshold = max(self.rule.min_overlap, self.rule.min_words / len(hashes))
            if _compute_overlap(hashes, passages, self.rule.run_words) >= threshold:
                return True
        return False


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Words:
    return Words.folded(texts, categories="LMN")


def _compute_overlap(
    hashes: list[int], passages: Sequence[list[int]], ngram_size: int
) -> float:
    n = min(ngram_size, len(hashes))

    def iter_ngrams(words: list[int]) -> Iterator[tuple]:
        return zip(*(words[shift:] for shift in range(n)), strict=False)

    passage_ngrams = {ngram for passage in passages for ngram in iter_ngrams(passage)}
    starts = (
        start
        for start, ngram in enumerate(iter_ngrams(hashes))
        if ngram in passage_ngrams
    )
    return len({start + shift for start in starts for shift in range(n)}) / len(hashes)
