import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lauter.llm.fm_index import FMIndex
from lauter.llm.substring_dedup import remove_spans, find_repeated_spans
from lauter.llm.support.arrays import lengths_to_bounds
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    collect_sorted_tuples,
    words_of,
)


def strings_with_owners(alphabet: str) -> st.SearchStrategy:
    return st.lists(
        st.tuples(st.text(alphabet, max_size=40), st.integers(0, 4)), min_size=1
    )


@settings(max_examples=300)
@given(strings_with_owners("abc"), strings_with_owners("abcz"))
def test_matching_statistics_equal_brute_force(passages, queries):
    def to_arrays(rows: list[tuple[str, int]]) -> tuple:
        texts, owners = zip(*rows, strict=True)
        symbols = np.array([ord(letter) - 96 for letter in "".join(texts)], np.int64)
        return (
            symbols,
            lengths_to_bounds([len(text) for text in texts]),
            np.array(owners),
        )

    def get_longest_match_length(suffix: str, limit: int) -> int:
        earlier_text = "|".join(text for text, owner in passages if owner < limit)
        return max(n for n in range(len(suffix) + 1) if suffix[:n] in earlier_text)

    expected = [
        get_longest_match_length(text[i:], limit)
        for text, limit in queries
        for i in range(len(text))
    ]
    assert (
        FMIndex(*to_arrays(passages)).matching_statistics(*to_arrays(queries)).tolist()
        == expected
    )


def brute_force_substring_dedup(texts: list[str | None], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        seen.update(ngrams)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results.append((doc_id, remaining_words, len(words), len(removed_indices)))
    return results


@pytest.mark.parametrize(
    "window, hot_anchor, shard_bytes",
    [(13, 8192, 2**22), (13, 3, 5_000), (1, 5, 20_000)],
)
def test_substring_dedup_matches_brute_force(spark, window, hot_anchor, shard_bytes):
    rng = random.Random(hot_anchor)
    base = generate_text(rng, 150)
    footer = generate_text(rng, 20)
    texts = [apply_random_edits(rng, base, rng.randrange(12)) for _ in range(20)]
    texts += [
        f"{generate_text(rng, 9)}\n{footer.replace(' ', sep)} end"
        for sep in [" ", "\t ", "\n"] * 9
    ]
    texts += [generate_text(rng, 120, vocabulary=2) for _ in range(20)] + list(
        EDGE_CASE_TEXTS
    ) * 2
    rng.shuffle(texts)
    documents_df = make_documents_df(spark, enumerate(texts))
    spans_df = find_repeated_spans(documents_df, window, hot_anchor, shard_bytes)
    actual = [
        (i, words_of(t), *n)
        for i, t, *n in collect_sorted_tuples(remove_spans(documents_df, spans_df))
    ]
    assert actual == brute_force_substring_dedup(texts, window)


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [
        (-5, "a b c d"),
        (-5, "a b c d"),
        (2, "e f g e f g"),
        (7, "start\na  b c d e f g\n\nmid b c\tb c d"),
        (None, "mid b c"),
    ]
    documents_df = make_documents_df(spark, rows)
    spans_df = find_repeated_spans(documents_df, min_words=3)
    assert collect_sorted_tuples(spans_df) == [(7, [(1, 8), (11, 14)])]
    assert collect_sorted_tuples(remove_spans(documents_df, spans_df)) == [
        (-5, "a b c d", 4, 0),
        (-5, "a b c d", 4, 0),
        (2, "e f g e f g", 6, 0),
        (7, "start\n\n\nmid b c\t", 14, 10),
    ]


def test_rows_with_same_doc_id_share_spans(spark):
    documents_df = make_documents_df(
        spark, [(1, "a b c"), (2, "x a b c"), (2, "y z"), (2, None)]
    )
    deduplicated_df = remove_spans(
        documents_df, find_repeated_spans(documents_df, min_words=3)
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, "a b c"),
        (2, ""),
        (2, "x "),
        (2, "y "),
    ]


def test_no_documents(spark):
    documents_df = make_documents_df(spark, [])
    assert remove_spans(documents_df, find_repeated_spans(documents_df)).collect() == []
