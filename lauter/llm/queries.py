"""Predefined queries, each applying one operator to a full table in a corpus directory."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.llm.backoff import compute_backoff_scores
from lauter.llm.decontamination import (
    parse_benchmark_items,
    summarize_contamination,
    find_leaks,
)
from lauter.llm.domains import predict_domain_posteriors, train_classifier
from lauter.llm.exact_dedup import find_exact_duplicates
from lauter.llm.language_id import identify_languages, train_tagger
from lauter.llm.mixing import sample_copy_counts, fit_sampling_rates
from lauter.llm.near_dedup import Similarity, find_near_duplicates
from lauter.llm.sharding import assign_shards
from lauter.llm.substring_dedup import remove_spans, find_repeated_spans
from lauter.llm.support.frames import select_texts
from lauter.llm.tables import read_domains, read_table

N_SHARDS = 40

# Target fraction of training tokens per domain: all clean text, some noisy text, no toxic text.
TARGET_MIX = {"clean": 0.9, "noisy": 0.1, "toxic": 0.0}


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, which ones, and how much of them."""
    documents = read_table(spark, data_dir, "documents")
    items = parse_benchmark_items(read_table(spark, data_dir, "benchmark"))
    return summarize_contamination(documents, find_leaks(documents, items))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of them `held_out` to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(
        documents, train_tagger(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the latest copy of its text, the copy count and the text hash."""
    documents = read_table(spark, data_dir, "documents")
    digests = select_texts(documents).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256")
    )
    return _with_digests(find_exact_duplicates(documents, keep="largest"), digests)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating duplicates.

    `law` names the balancing metric. A byte-balanced layout is recomputed when shards are added,
    so `grown_shard` is always null.
    """
    documents = read_table(spark, data_dir, "documents")
    digests = select_texts(documents).select(
        "doc_id", F.crc32("text").alias("text_crc32")
    )
    return _with_digests(assign_shards(documents, N_SHARDS), digests).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for `TARGET_MIX`."""
    return build_target_mixture(
        read_table(spark, data_dir, "documents"), read_domains(spark, data_dir)
    )


def build_target_mixture(documents: DataFrame, domains: DataFrame) -> DataFrame:
    """Classify documents using the `domains` labels and sample `TARGET_MIX` without replacement."""
    posteriors = predict_domain_posteriors(
        documents, train_classifier(documents, domains)
    )
    return sample_copy_counts(fit_sampling_rates(posteriors, TARGET_MIX))


def stupid_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Stupid Backoff trigram model of all other documents."""
    return compute_backoff_scores(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 13-word windows found in an earlier document.

    `kept_sha256` is the hash of the remaining words, joined by single spaces.
    """
    documents = read_table(spark, data_dir, "documents")
    deduplicated = remove_spans(documents, find_repeated_spans(documents, min_words=13))
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.withColumn("kept_sha256", F.sha2(normalized_text, 256)).drop(
        "text"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a 0.85 similarity threshold."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, Similarity(shingle_words=3, threshold=0.85))


def load_equivalent_sql(name: str) -> str:
    """Load a query's DuckDB SQL equivalent, which expects each table as a view of the same name."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _with_digests(results: DataFrame, digests: DataFrame) -> DataFrame:
    """Add the digest column, using the smallest digest if a `doc_id` has multiple texts."""
    digest_col = digests.columns[-1]
    return results.join(
        digests.groupBy("doc_id").agg(F.min(digest_col).alias(digest_col)), "doc_id"
    )
