"""Language model scoring with Stupid Backoff (Brants et al., EMNLP 2007).

    S(word | context) = count(context word) / count(context)    if that count is positive
                      = penalty * S(word | shorter context)     otherwise

Each n-gram order has a hash-partitioned count table. The exploded n-grams of the documents are
joined to these tables, and their log scores are summed per document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.llm.support.counting import BLOCK_BYTES, BlockedCorpus, occurrence_counts
from lauter.llm.support.frames import select_texts
from lauter.llm.support.words import Words, ngram_hashes
from lauter.scratch import materialize, workspace

_SCORE_TERMS_SCHEMA = "doc_id long, n_words long, n_unseen long, n_backoffs long, n_unigrams long, log_sum double"


def compute_backoff_scores(
    documents: DataFrame,
    order: int = 3,
    penalty: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document using the n-gram counts of all other documents (leave-one-out).

    Its own counts are excluded, otherwise every n-gram would match and none would back off. Text
    is split on ASCII whitespace without normalization, and n-grams are identified by 64-bit hashes.
    The first words of a text use the available context. A word without context scores its relative
    frequency in the other documents; an unseen word gets a count of 1 and an extra `penalty`.

    Returns one row per input row: `doc_id`, `n_words`, `n_unseen`, `n_backoffs`, `log10_score` and
    `perplexity`. Scores are not normalized, so perplexities are only comparable within a corpus. A
    null or empty text scores 0 and has a null perplexity. A duplicate row counts as a separate
    document. An empty table gives an empty result.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError("The order must be at least 1 and the penalty lie in (0, 1]")
    with workspace(documents.sparkSession) as store:
        corpus = BlockedCorpus(select_texts(documents), store, block_bytes)
        counts = [corpus.count(partial(_hash_ngrams, n=n)) for n in range(1, order + 1)]
        score_terms = materialize(
            corpus.join(counts, _sum_per_document, _SCORE_TERMS_SCHEMA)
        )

    n_corpus_words = score_terms.agg(F.sum("n_words")).first()[0] or 0
    n_other_words = F.greatest(F.lit(n_corpus_words) - F.col("n_words"), F.lit(1))
    score = (
        F.col("log_sum")
        + F.col("n_backoffs") * F.log10(F.lit(penalty))
        - F.col("n_unigrams") * F.log10(n_other_words)
    )
    perplexity = F.pow(10.0, -F.try_divide(score, F.col("n_words")))
    return score_terms.withColumns(
        {"log10_score": score, "perplexity": perplexity}
    ).drop("n_unigrams", "log_sum")


def _hash_ngrams(block: pa.Table, n: int) -> np.ndarray:
    words = Words.between_spaces(block["text"])
    return ngram_hashes(words.hashes(), n)[words.window_starts(n)]


def _sum_per_document(block: pa.Table, totals: list[np.ndarray]) -> pa.Table:
    """Aggregate the score terms per document. The caller divides by the corpus size."""
    words = Words.between_spaces(block["text"])
    hashes = words.hashes()
    text_indices = words.text_numbers()
    ratio = np.ones(len(hashes))
    max_order, matched_order = np.zeros((2, len(hashes)), np.int16)
    context_counts = np.ones(len(hashes), np.int64)
    for n, count_table in enumerate(totals, start=1):
        starts = words.window_starts(n)
        _, counts = occurrence_counts(
            ngram_hashes(hashes, n)[starts], text_indices[starts], count_table
        )
        matched_starts = starts[counts > 0]
        ratio[matched_starts + n - 1] = (
            counts[counts > 0] / context_counts[matched_starts]
        )
        matched_order[matched_starts + n - 1] = n
        max_order[starts + n - 1] = n
        context_counts[starts] = counts

    def sum_by_document(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        return np.bincount(text_indices, values, block.num_rows).astype(dtype)

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts(),
            "n_unseen": sum_by_document(matched_order == 0),
            "n_backoffs": sum_by_document(max_order - matched_order),
            "n_unigrams": sum_by_document(matched_order <= 1),
            "log_sum": sum_by_document(np.log10(ratio), np.float64),
        }
    )
