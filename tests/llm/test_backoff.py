import math
import random
from collections import Counter

import pytest

from lauter.llm.backoff import compute_backoff_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
    words_of,
)


def brute_force_log_scores(texts: list[str | None], order: int) -> list[float]:
    def count_ngrams(words: list[str]) -> Counter:
        spans = (
            (i, i + n) for n in range(1, order + 1) for i in range(len(words) - n + 1)
        )
        return Counter(tuple(words[start:end]) for start, end in spans) + Counter(
            {(): len(words)}
        )

    doc_counts = [count_ngrams(words_of(text)) for text in texts]
    corpus_counts = sum(doc_counts, Counter())

    def score_ngram(ngram: tuple, counts: Counter) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:], counts)
        )

    def compute_log_score(words: list[str], counts: Counter) -> float:
        ngrams = (
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        )
        return sum(math.log10(score_ngram(ngram, counts)) for ngram in ngrams)

    return [
        compute_log_score(words_of(t), corpus_counts - c)
        for t, c in zip(texts, doc_counts, strict=True)
    ]


@pytest.mark.parametrize("order, block_bytes", [(1, 2**20), (3, 2_000), (5, 20_000)])
def test_scores_match_brute_force(spark, order, block_bytes):
    rng = random.Random(order)
    texts = [
        generate_text(rng, rng.randrange(60), vocabulary=9) for _ in range(80)
    ] + list(EDGE_CASE_TEXTS)
    scores_df = compute_backoff_scores(
        make_documents_df(spark, enumerate(texts)), order, block_bytes=block_bytes
    )
    actual = [
        score for _, score in collect_sorted_tuples(scores_df, "doc_id", "log10_score")
    ]
    assert actual == pytest.approx(brute_force_log_scores(texts, order))


def test_scores_match_hand_computed_example(spark):
    rows = [(1, "a b c"), (2, "a b d"), (3, None), (None, "a b c")]
    first_row, _, null_text_row = collect_sorted_tuples(
        compute_backoff_scores(make_documents_df(spark, rows))
    )
    # In the other documents, "a" is one of three words and "b" always follows it; "c" backs off three times.
    score = 1 / 3 * 1 * 0.4**3 / 3
    assert first_row == (
        1,
        3,
        1,
        3,
        pytest.approx(math.log10(score)),
        pytest.approx(score ** (-1 / 3)),
    )
    assert null_text_row == (3, 0, 0, 0, 0.0, None)


def test_duplicate_row_counts_as_separate_document(spark):
    scores_df = compute_backoff_scores(
        make_documents_df(spark, [(1, "a b"), (1, "a b")]), order=2
    )
    assert collect_sorted_tuples(scores_df, "doc_id", "n_unseen", "n_backoffs") == [
        (1, 0, 0),
        (1, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert compute_backoff_scores(make_documents_df(spark, [])).collect() == []
