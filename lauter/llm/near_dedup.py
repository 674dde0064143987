"""Near-duplicate detection with locality-sensitive hashing (LSH) over SetSketch registers.

Documents with identical shingle sets are reduced to one representative. Representatives become
candidate pairs when a band of their registers matches. A joint likelihood estimate prunes pairs
that are unlikely to reach the threshold, and the rest are verified on the full sets. Buckets too
large for a self-join fall back to an exact prefix filter, so bucket skew does not reduce recall.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.llm.prefix_filter import find_connecting_edges
from lauter.llm.setsketch import (
    REGISTER_DTYPE,
    JointLikelihood,
    band_width,
    compute_sketches,
)
from lauter.llm.shingles import shingle_hashes, shingle_set
from lauter.llm.support.arrays import pack, slice_batches, unpack
from lauter.llm.support.frames import prevent_broadcast, salt, select_texts
from lauter.operators.components import connected_components
from lauter.operators.joins import broadcast_if_small, prefix_columns, with_group_totals
from lauter.scratch import Materializer, materialize, workspace

_PairPredicate = Callable[[pa.RecordBatch, "Similarity"], np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Similarity settings: two documents match if their shingle sets reach the Jaccard `threshold`.

    There are no false positives. Banding and the likelihood estimate each miss a pair exactly at
    the threshold with probability at most `miss_rate`, and more similar pairs far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_registers: int = 256
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so float rounding cannot exclude a pair that ties."""
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    max_bucket_size: int = 8,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest ID in the
    component) and `kept` (`doc_id` equals `component_id`). Null texts and texts without words never
    match. Rows with the same `doc_id` form one node with all of their edges. Empty input gives an
    empty result. `max_bucket_size` is the largest bucket to self-join; it only affects performance.
    """
    texts = select_texts(documents)
    with workspace(documents.sparkSession) as materializer:
        sketches = materializer(
            texts.mapInArrow(
                partial(_sketch_batches, similarity=similarity),
                "doc_id long, n_shingles long, set_digest binary, registers binary",
            )
        )
        # Downstream tables are smaller than the corpus, so they need no more files than it does.
        n_files = max(len(sketches.inputFiles()), 1)

        def store(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
            return materializer(df.repartition(n_files), options)

        nonempty = sketches.filter(F.col("n_shingles") > 0)
        min_doc_id = F.min("doc_id")
        identical_sets = with_group_totals(
            nonempty, ["set_digest"], [min_doc_id.alias("first")], "doc_id"
        )
        representatives = nonempty.groupBy("set_digest", "n_shingles", "registers").agg(
            min_doc_id.alias("doc_id")
        )
        similarity_edges = _find_duplicate_edges(
            store(representatives.drop("set_digest")),
            texts,
            similarity,
            max_bucket_size,
            store,
        )
        edges = similarity_edges.union(
            identical_sets.select("doc_id", "first")
        ).repartition(n_files)
        labels = connected_components(edges)
        min_node_id = F.min("node").alias("component_id")
        components = with_group_totals(labels, ["component"], [min_node_id], "node")
        component_id = F.coalesce("component_id", "doc_id")
        return materialize(
            sketches.join(components, F.col("doc_id") == F.col("node"), "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )


def _find_duplicate_edges(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    max_bucket_size: int,
    store: Materializer,
) -> DataFrame:
    """Return verified edges with the same connected components as the full similarity graph."""

    def apply_filters(pairs: DataFrame, *tests: _PairPredicate) -> DataFrame:
        filter_batches = partial(_filter_pairs, tests=tests, similarity=similarity)
        return pairs.mapInArrow(filter_batches, "a long, b long")

    buckets = _assign_lsh_buckets(sketches, similarity)
    bucket_sizes = buckets.groupBy("bucket").count()
    hot_buckets = broadcast_if_small(
        bucket_sizes.filter(F.col("count") > max_bucket_size).select("bucket")
    )
    small_buckets = buckets.join(hot_buckets, "bucket", "left_anti")
    bucket_pairs = (
        small_buckets.toDF("bucket", "a")
        .join(small_buckets.toDF("bucket", "b"), "bucket")
        .filter("a < b")
    )
    # Each document has few candidates per band, so these joins have no hot keys.
    candidates = _join_pair_entries(bucket_pairs.select("a", "b").distinct(), sketches)
    likely_pairs = store(apply_filters(candidates, _may_meet_threshold))

    # Only the texts that will be compared are shuffled more than once.
    paired_ids = likely_pairs.select(F.explode(F.array("a", "b")), F.lit(False)).toDF(
        "doc_id", "crowded"
    )
    hot_doc_ids = buckets.join(hot_buckets, "bucket", "left_semi").select(
        "doc_id", F.lit(True)
    )
    candidate_ids = (
        paired_ids.union(hot_doc_ids)
        .groupBy("doc_id")
        .agg(F.max("crowded").alias("crowded"))
    )
    candidate_sketches = prevent_broadcast(sketches).join(candidate_ids, "doc_id")
    candidate_docs = store(
        texts.join(prevent_broadcast(candidate_sketches), "doc_id").distinct()
    )
    edges = apply_filters(
        _join_pair_entries(likely_pairs, candidate_docs.select("doc_id", "text")),
        _meets_threshold,
    )

    hot_docs = candidate_docs.filter("crowded").drop("crowded")
    if hot_docs.isEmpty():
        return edges

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        """Verify pairs with a salted join, since a pivot can appear in any number of them."""
        salted_pairs = store(pairs.distinct()).withColumn("salt", salt("a", "b"))
        endpoints = salted_pairs.select(
            F.explode(F.array("a", "b")).alias("doc_id"), "salt"
        ).distinct()
        replicated_docs = endpoints.join(hot_docs, "doc_id")
        return apply_filters(
            _join_pair_entries(salted_pairs, replicated_docs, "salt"),
            _may_meet_threshold,
            _meets_threshold,
        )

    hot_texts = hot_docs.select("doc_id", "text")
    shingle_words = similarity.shingle_words
    threshold = similarity.exact_threshold
    return edges.union(
        find_connecting_edges(hot_texts, shingle_words, threshold, verify_pairs, store)
    )


def _assign_lsh_buckets(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    width = band_width(
        similarity.n_registers, similarity.threshold, similarity.miss_rate
    )
    n_bytes = width * REGISTER_DTYPE.itemsize
    bands = F.explode(F.sequence(F.lit(0), F.lit(similarity.n_registers // width - 1)))
    band_registers = F.substring("registers", F.col("band") * n_bytes + 1, n_bytes)
    bucket = F.xxhash64("band", band_registers).alias("bucket")
    return sketches.withColumn("band", bands).select(bucket, "doc_id")


def _join_pair_entries(
    pairs: DataFrame, entries: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join `entries` to both sides of each pair, prefixing the added columns with `a_` and `b_`."""
    for side in "ab":
        join_keys = [side, *extra_keys]
        prefixed = prefix_columns(
            entries.withColumnRenamed("doc_id", side), f"{side}_", keep=join_keys
        )
        pairs = pairs.join(prevent_broadcast(prefixed), join_keys)
    return pairs


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    n_registers = similarity.n_registers
    for batch in slice_batches(batches, row_bytes=8 * n_registers):
        shingles, bounds = shingle_hashes(batch["text"], similarity.shingle_words)
        registers = compute_sketches(shingles, bounds, n_registers)
        digests = [
            hashlib.blake2b(hashes, digest_size=16).digest()
            for hashes in np.split(shingles, bounds[1:-1])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(bounds),
                "set_digest": digests,
                "registers": pack(
                    registers.ravel(), np.arange(len(bounds)) * n_registers
                ),
            }
        )


def _filter_pairs(
    batches: Iterator[pa.RecordBatch],
    tests: Sequence[_PairPredicate],
    similarity: Similarity,
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        for predicate in tests:
            pairs = pairs.filter(predicate(pairs, similarity))
        yield pairs.select(["a", "b"])


def _may_meet_threshold(pairs: pa.RecordBatch, similarity: Similarity) -> np.ndarray:
    registers = (unpack(pairs[f"{side}_registers"], REGISTER_DTYPE)[0] for side in "ab")
    likelihood = JointLikelihood(
        *(values.reshape(-1, similarity.n_registers) for values in registers),
        *(pairs[f"{side}_n_shingles"].to_numpy() for side in "ab"),
    )
    return likelihood.may_reach(similarity.threshold, similarity.miss_rate)


def _meets_threshold(pairs: pa.RecordBatch, similarity: Similarity) -> np.ndarray:
    get_shingles = lru_cache(maxsize=4)(
        partial(shingle_set, n_words=similarity.shingle_words)
    )
    threshold = similarity.exact_threshold

    def is_match(*texts: pa.Scalar) -> bool:
        a, b = (get_shingles(text.as_buffer().to_pybytes()) for text in texts)
        overlap = len(a & b)
        return overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)

    return np.fromiter(map(is_match, pairs["a_text"], pairs["b_text"]), bool)
