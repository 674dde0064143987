"""Prefix filtering for documents in oversized LSH buckets, avoiding an all-pairs comparison.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes
(Xiao, Wang, Lin and Yu, WWW 2008). Texts that only share boilerplate have disjoint prefixes.
Near-duplicates share a prefix shingle, so each is first compared with a pivot, the most typical
document with that shingle. Only connected components matter, so documents that match the pivot
need not be compared with each other.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.llm.shingles import shingle_hashes
from lauter.llm.support.arrays import bounds_to_row_indices
from lauter.llm.support.counting import BlockedCorpus
from lauter.operators.joins import prefix_columns, with_group_totals
from lauter.scratch import Materializer

_MEMBERS_PER_TILE = 1024


def find_connecting_edges(
    documents: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    verify_pairs: Callable[[DataFrame], DataFrame],
    store: Materializer,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full similarity graph.

    `verify_pairs` takes candidate pairs and returns those that meet the Jaccard `threshold`.
    """
    corpus = BlockedCorpus(documents, store)
    frequencies = corpus.count(
        lambda block: shingle_hashes(block["text"], shingle_words)[0]
    )
    prefixes = corpus.join(
        [frequencies],
        partial(_extract_prefixes, shingle_words=shingle_words, threshold=threshold),
        "shingle long, doc_id long, size long, rest long",
    )
    pivot_sort_key = F.struct(F.col("size") / F.col("rest"), "doc_id")
    totals = [
        F.count("*").alias("n_members"),
        F.min("size").alias("least_size"),
        F.min(pivot_sort_key)["doc_id"].alias("pivot"),
    ]

    def passes_positional_filter(max_overlap: Column, other_size: Column) -> Column:
        scaled_overlap = max_overlap * (threshold.numerator + threshold.denominator)
        return scaled_overlap >= (F.col("size") + other_size) * threshold.numerator

    members = store(
        with_group_totals(store(prefixes), ["shingle"], totals, "doc_id")
        .filter(F.col("doc_id") != F.col("pivot"))
        .filter(passes_positional_filter(F.col("rest"), F.col("least_size")))
        .withColumns(_ordered_pair("doc_id", "pivot"))
    )
    pivot_edges = store(verify_pairs(members.select("a", "b")))

    n_tiles = F.ceil(F.col("n_members") / _MEMBERS_PER_TILE)
    tiled = members.withColumn("tile", F.pmod(F.xxhash64("doc_id"), n_tiles))
    unmatched = members.join(pivot_edges, ["a", "b"], "left_anti")
    joined_pairs = unmatched.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).join(
        prefix_columns(tiled, "other_", keep=["shingle", "tile"]), ["shingle", "tile"]
    )
    candidate_pairs = (
        joined_pairs.filter(F.col("doc_id") != F.col("other_doc_id"))
        .filter(
            passes_positional_filter(F.least("rest", "other_rest"), F.col("other_size"))
        )
        .withColumns(_ordered_pair("doc_id", "other_doc_id"))
    )
    return pivot_edges.union(verify_pairs(candidate_pairs.select("a", "b")))


def _ordered_pair(*id_cols: str) -> dict[str, Column]:
    return {"a": F.least(*id_cols), "b": F.greatest(*id_cols)}


def _extract_prefixes(
    block: pa.Table, totals: list[np.ndarray], shingle_words: int, threshold: Fraction
) -> pa.Table:
    """Return each document's prefix shingles that also occur in another document.

    `rest` counts the shingles from that position to the end of the sorted set, inclusive.
    """
    shingles, bounds = shingle_hashes(block["text"], shingle_words)
    frequencies = totals[0][np.unique(shingles, return_inverse=True)[1]]
    text_indices = bounds_to_row_indices(bounds)
    frequency_order = np.lexsort((frequencies, text_indices))
    sizes = np.diff(bounds)[text_indices]
    n_remaining = bounds[text_indices + 1] - np.arange(len(text_indices))
    in_prefix = n_remaining * threshold.denominator >= sizes * threshold.numerator
    return pa.table(
        {
            "shingle": shingles[frequency_order].view(np.int64),
            "doc_id": block["doc_id"].to_numpy()[text_indices],
            "size": sizes,
            "rest": n_remaining,
        }
    ).filter(in_prefix & (frequencies[frequency_order] > 1))
