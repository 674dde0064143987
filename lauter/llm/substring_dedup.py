"""Substring deduplication: remove passages found in an earlier document, using sharded FM-indexes.

Querying every shard with every document would be quadratic, so shards are partitioned by content.
The *anchor* (minimizer) of a window of words is the minimum hash of its shorter n-grams. Identical
windows have the same anchor, and adjacent windows usually do too. Each document is split into
passages, one per run of windows with the same anchor, and the anchor is the shard key. Passages
whose anchor occurs in no other document are filtered out before the shuffle. Each shard indexes
its passages and queries the index with them. Only the index determines what is a duplicate;
hashes are used for partitioning only.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.llm.fm_index import FMIndex
from lauter.llm.support.arrays import (
    lengths_to_bounds,
    pack,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
    slice_batches,
    unpack,
)
from lauter.llm.support.counting import BLOCK_BYTES, BlockedCorpus, occurrence_counts
from lauter.llm.support.frames import select_texts
from lauter.llm.support.words import Words, ngram_hashes
from lauter.scratch import materialize, workspace

# Longer runs of windows (e.g. a text that repeats one word) are split into multiple passages.
_WINDOWS_PER_PASSAGE = 16

_PASSAGE_SCHEMA = "doc_id long, start int, passage binary, anchor long, n_salts long"
_SPAN_SCHEMA = "doc_id long, start int, end int"


def find_repeated_spans(
    documents: DataFrame,
    min_words: int = 50,
    hot_anchor: int = 8192,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find spans covered by `min_words`-word sequences that also occur under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Returns `doc_id` and
    `spans` (sorted, maximal `[start, end)` word index intervals) for documents with duplicates.
    Repeats within one document, or across rows with the same `doc_id`, are ignored; such rows
    share their spans. Null, empty and too-short texts produce no spans, as does an empty input.

    `hot_anchor` is the passage count above which an anchor is salted across shards. Both it and
    `shard_bytes` are performance settings and never affect the result.
    """
    if min_words < 1:
        raise ValueError("A window needs at least one word")
    with workspace(documents.sparkSession) as store:
        corpus = BlockedCorpus(select_texts(documents), store, shard_bytes)
        anchor_counts = corpus.count(partial(_extract_anchors, window=min_words))
        find_passages = partial(
            _find_shared_passages, window=min_words, hot_anchor=hot_anchor
        )
        passages = store(corpus.join([anchor_counts], find_passages, _PASSAGE_SCHEMA))

        n_bytes = passages.agg(F.sum(F.octet_length("passage"))).first()[0] or 1
        shards = _route_to_shards(passages, math.ceil(n_bytes / shard_bytes)).groupBy(
            "shard"
        )
        matches = shards.applyInArrow(
            lambda shard: _search_shard(shard, min_words), _SPAN_SCHEMA
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
            "spans"
        )
        doc_spans = matches.repartition("doc_id").groupBy("doc_id").agg(sorted_spans)
        return materialize(
            doc_spans.mapInArrow(
                _merge_spans, "doc_id long, spans array<struct<start:int,end:int>>"
            )
        )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans returned by `find_repeated_spans`, preserving surrounding whitespace.

    Returns one row per input row: `doc_id`, the remaining `text` (empty for null), `n_words`
    before removal, and `n_removed`.
    """

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_remove_batch_spans, slice_batches(batches))

    joined = select_texts(documents).join(spans, "doc_id", "left")
    return joined.mapInArrow(
        remove_from_batches, "doc_id long, text string, n_words long, n_removed long"
    )


def _find_anchor_runs(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, first word index and window count of each run of same-anchor windows."""
    ngram_size = (window + 1) // 2
    hashes = ngram_hashes(words.hashes(), ngram_size)
    starts = words.window_starts(window)
    anchors = reduce(
        np.minimum, (hashes[shift:][starts] for shift in range(window - ngram_size + 1))
    )
    runs = run_bounds(anchors, words.text_numbers()[starts])
    n_parts = -(-np.diff(runs) // _WINDOWS_PER_PASSAGE)
    run_starts = (
        np.repeat(runs[:-1], n_parts) + concat_ranges(0, n_parts) * _WINDOWS_PER_PASSAGE
    )
    return (
        anchors[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
    )


def _extract_anchors(block: pa.Table, window: int) -> np.ndarray:
    return _find_anchor_runs(Words.between_spaces(block["text"]), window)[0]


def _find_shared_passages(
    block: pa.Table, totals: list[np.ndarray], window: int, hot_anchor: int
) -> pa.Table:
    """Return passages whose anchor occurs in another document, one per window for hot anchors."""
    words = Words.between_spaces(block["text"])
    anchors, first_words, n_windows = _find_anchor_runs(words, window)
    text_indices = words.text_numbers()[first_words]
    corpus_counts, other_text_counts = occurrence_counts(
        anchors, text_indices, totals[0]
    )

    n_salts = -(-corpus_counts // hot_anchor)
    n_passages = np.where(n_salts > 1, n_windows, 1) * (other_text_counts > 0)
    run_indices = np.repeat(np.arange(len(anchors)), n_passages)
    first = concat_ranges(first_words, n_passages)
    last = first + n_windows[run_indices] // n_passages[run_indices] + window - 2

    data = words.data.tobytes()
    byte_ranges = zip(
        words.starts[first].tolist(), words.ends[last].tolist(), strict=True
    )
    return pa.table(
        {
            "doc_id": block["doc_id"].to_numpy()[text_indices[run_indices]],
            "start": (first - words.bounds[text_indices[run_indices]]).astype(np.int32),
            "passage": pa.array(
                [data[start:end] for start, end in byte_ranges], pa.binary()
            ),
            "anchor": anchors[run_indices].view(np.int64),
            "n_salts": n_salts[run_indices],
        }
    )


def _route_to_shards(passages: DataFrame, n_shards: int) -> DataFrame:
    """Assign each passage to a shard that also has the first occurrence of each of its windows.

    Windows with a hot anchor are partitioned by their full text plus a salt. The first occurrence
    of each such window is replicated to every salt that the window uses.
    """
    normalized = F.regexp_replace(
        F.decode("passage", "ISO-8859-1"), r"[\x20\x09-\x0D]+", " "
    )
    hot_passages = passages.filter(F.col("n_salts") > 1).withColumns(
        {
            "passage": F.encode(normalized, "ISO-8859-1"),
            "salt": F.pmod(F.xxhash64("doc_id"), "n_salts"),
        }
    )
    first_occurrences = (
        hot_passages.groupBy("passage")
        .agg(
            F.min(F.struct("doc_id", "start")).alias("first"),
            F.collect_set("salt").alias("salt"),
        )
        .select("passage", "first.*", F.explode("salt").alias("salt"))
    )

    def assign_shard(df: DataFrame, *keys: str) -> DataFrame:
        shard = F.pmod(F.xxhash64(*keys), F.lit(n_shards)).alias("shard")
        return df.select(shard, "doc_id", "start", "passage")

    return (
        assign_shard(passages.filter(F.col("n_salts") == 1), "anchor")
        .union(assign_shard(hot_passages, "passage", "salt"))
        .union(assign_shard(first_occurrences, "passage", "salt"))
    )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index a shard's distinct passages and return each row's matches of `window` or more words."""
    doc_ids = shard["doc_id"].to_numpy()
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
    passages = shard["passage"].combine_chunks().dictionary_encode()
    passage_ids = passages.indices.to_numpy()
    min_ranks = np.full(len(passages.dictionary), len(doc_ranks), np.int32)
    np.minimum.at(min_ranks, passage_ids, doc_ranks)

    words = pc.ascii_split_whitespace(passages.dictionary.cast(pa.string(), safe=False))
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    bounds = words.offsets.to_numpy()
    index = FMIndex(symbols, bounds, min_ranks)

    # All documents after the first to contain a passage get the same result, so they share a query.
    queries, query_ids = np.unique(
        2 * passage_ids + (doc_ranks > min_ranks[passage_ids]), return_inverse=True
    )
    query_passages, is_later = np.divmod(queries, 2)
    n_words = np.diff(bounds)[query_passages]
    query_bounds = lengths_to_bounds(n_words)
    lengths = index.matching_statistics(
        symbols[concat_ranges(bounds[query_passages], n_words)],
        query_bounds,
        min_ranks[query_passages] + is_later,
    )

    is_maximal = lengths >= np.roll(lengths, 1)
    matches = np.flatnonzero((lengths >= window) & is_maximal)
    match_bounds = np.searchsorted(matches, query_bounds)
    n_matches = np.diff(match_bounds)[query_ids]
    rows = np.repeat(np.arange(len(doc_ranks)), n_matches)
    positions = matches[concat_ranges(match_bounds[query_ids], n_matches)]
    starts = (
        shard["start"].to_numpy()[rows] + positions - query_bounds[query_ids[rows]]
    ).astype(np.int32)
    return pa.table(
        {"doc_id": doc_ids[rows], "start": starts, "end": starts + lengths[positions]}
    )


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = bounds_to_row_indices(
        lengths_to_bounds(pc.list_value_length(spans).fill_null(0).to_numpy())
    )
    starts, ends = spans.flatten().flatten()
    return rows, starts.to_numpy(), ends.to_numpy()


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent spans. The spans must be sorted."""
    for batch in batches:
        rows, starts, ends = _flatten_spans(batch["spans"])
        running_max_end = np.maximum.accumulate(rows << 32 | ends)
        is_new_span = (rows << 32 | starts) > np.concatenate(
            [[-1], running_max_end[:-1]]
        )
        merged_ends = (running_max_end[np.roll(is_new_span, -1)] & 0xFFFFFFFF).astype(
            np.int32
        )
        merged = pa.StructArray.from_arrays(
            [starts[is_new_span], merged_ends], ["start", "end"]
        )
        bounds = np.searchsorted(
            rows[is_new_span], np.arange(batch.num_rows + 1)
        ).astype(np.int32)
        spans = pa.ListArray.from_arrays(bounds, merged)
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})


def _remove_batch_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.between_spaces(batch["text"])
    rows, starts, ends = _flatten_spans(batch["spans"])
    ends = np.minimum(ends, words.counts()[rows])
    rows, starts, ends = (values[starts < ends] for values in (rows, starts, ends))

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, batch.num_rows).astype(np.int64)

    data, offsets = unpack(batch["text"], np.uint8)
    byte_starts = words.starts[words.bounds[rows] + starts]
    n_bytes = words.ends[words.bounds[rows] + ends - 1] - byte_starts
    remaining = pack(
        np.delete(data, concat_ranges(byte_starts, n_bytes)),
        offsets - lengths_to_bounds(sum_by_document(n_bytes)),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": remaining.cast(pa.string(), safe=False),
            "n_words": words.counts(),
            "n_removed": sum_by_document(ends - starts),
        }
    )
