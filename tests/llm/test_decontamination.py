import math
import random
from collections import Counter

import numpy as np
import pytest

from lauter.control import create_small_df
from lauter.llm.bm25 import Bm25Index
from lauter.llm.decontamination import (
    parse_benchmark_items,
    summarize_contamination,
    find_leaks,
    remove_contaminated,
)
from lauter.llm.support.arrays import lengths_to_bounds
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize(
    "threshold, block_size", [(0.2, 1), (0.5, 4), (0.5, 64), (1.0, 4)]
)
def test_block_max_wand_matches_brute_force(threshold, block_size):
    rng = np.random.default_rng(2)
    entries = [rng.zipf(1.3, rng.integers(1, 25)).tolist() for _ in range(150)]
    queries = [rng.zipf(1.3, 60).tolist() + entry for entry in entries[:60]]

    doc_freq = Counter(word for entry in entries for word in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)

    def score_bm25(entry: list[int], query: list[int]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        return sum(
            math.log(1 + (150.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
            * 2.2
            * tf
            / (tf + length_norm)
            for word, tf in Counter(entry).items()
            if word in query
        )

    expected = {
        (q, e): normalized_score
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
        if (normalized_score := score_bm25(entry, query) / score_bm25(entry, entry))
        >= threshold - 1e-9
    }
    bounds = lengths_to_bounds(list(map(len, entries)))
    index = Bm25Index(np.concatenate(entries), bounds, threshold, block_size)
    term_ids = index.terms_of(np.concatenate(queries))
    query_ids = np.repeat(np.arange(len(queries)), list(map(len, queries)))
    actual = {
        (q, e): score
        for q, e, score in index.search(
            query_ids[term_ids >= 0], term_ids[term_ids >= 0]
        )
    }
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("index_bytes", [2**24, 2_000])
def test_detects_injected_items_at_any_offset(spark, index_bytes):
    rng = random.Random(2)
    items = [
        (n, generate_text(rng, size), generate_text(rng, 3))
        for n, size in enumerate([8, 30, 61, 400] * 2)
    ]
    texts = [
        f"{generate_text(rng, offset)} {question.upper()}?\nA: {answer}. {generate_text(rng, offset % 3 * 70)}"
        for offset in range(200)
        for _, question, answer in [items[offset % 8]]
    ]
    texts += [generate_text(rng, 300) for _ in range(40)] + list(EDGE_CASE_TEXTS)
    documents_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = create_small_df(spark, items, ITEMS_SCHEMA)
    leaks_df = find_leaks(documents_df, benchmark_df, index_bytes=index_bytes)
    assert collect_sorted_tuples(leaks_df) == [
        (n, n % 8, pytest.approx(1.0), 1.0, 1.0) for n in range(200)
    ]
    clean_df = remove_contaminated(documents_df, benchmark_df, index_bytes=index_bytes)
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        documents_df.filter("doc_id >= 200")
    )


def test_verification_distinguishes_question_from_answer_and_requires_word_order(spark):
    rng = random.Random(3)
    question = generate_text(rng, 30)
    answer = generate_text(rng, 4)
    items = [(7, question, answer)] * 2 + [(8, None, None), (9, "too short", "w1")]
    items.append((None, null_id_question := generate_text(rng, 12), None))
    rows = [
        (1, question),
        (2, " ".join(reversed(question.split())) + " " + answer),
        (3, question.replace(question.split()[15], "changed") + " " + answer),
        (4, "too short w1"),
        (5, None),
        (6, null_id_question),
        (6, null_id_question),
        (None, question),
    ]
    documents_df = make_documents_df(spark, rows)
    leaks_df = find_leaks(
        documents_df,
        with_conflicting_columns(create_small_df(spark, items, ITEMS_SCHEMA)),
    )
    assert collect_sorted_tuples(
        summarize_contamination(documents_df, leaks_df).drop("bm25_share")
    ) == [
        (1, True, [7], 1.0, 0.0),
        (2, False, [], None, None),
        (3, True, [7], 29 / 30, 1.0),
        (4, False, [], None, None),
        (5, False, [], None, None),
        (6, True, [], 1.0, None),
        (6, True, [], 1.0, None),
    ]


def test_flags_long_exact_span_or_mostly_matched_chunk_regardless_of_item_coverage(
    spark,
):
    rng = random.Random(4)
    long_item = generate_text(rng, 400).split()
    short_item = generate_text(rng, 59).split()
    items = [
        (0, " ".join(long_item), None),
        (1, " ".join(short_item[:45]), " ".join(short_item[45:])),
    ]
    reworded = [word if n % 10 else "changed" for n, word in enumerate(long_item[:120])]
    excerpts = [
        long_item[100:270],
        short_item[:26],
        long_item[51:64],
        short_item[39:52],
        reworded,
        long_item[51:63],
    ]
    texts = [
        "before " * 60 + " ".join(excerpt) + " after" * 200 for excerpt in excerpts
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        create_small_df(spark, items, ITEMS_SCHEMA),
    )
    assert collect_sorted_tuples(leaks_df.drop("bm25_share")) == [
        (0, 0, 170 / 400, None),
        (1, 1, 26 / 45, 0.0),
        (2, 0, 13 / 400, None),
        (3, 1, 6 / 45, 7 / 14),
        (4, 0, 108 / 400, None),
    ]
    assert leaks_df.filter("doc_id = 3").first().bm25_share == pytest.approx(
        13 / 59, abs=0.03
    )


def test_item_texts_split_into_question_and_answer(spark):
    texts = ["Why? Say.\nANSWER: So", "Who? What? That", "a b c d e f g h", None]
    items_df = parse_benchmark_items(
        create_small_df(spark, enumerate(texts), "item_id long, text string")
    )
    assert collect_sorted_tuples(items_df) == [
        (0, "Why? Say.\n", " So"),
        (1, "Who? What?", " That"),
        (2, "a b c d e f", "g h"),
        (3, "", ""),
    ]


@pytest.mark.parametrize(
    "rows, items",
    [
        ([], [(1, "a b c d e f g h", "i")]),
        ([(1, "a")], []),
        ([(1, "a")], [(1, "a", None)]),
    ],
)
def test_empty_or_too_short_inputs_report_no_contamination(spark, rows, items):
    documents_df = make_documents_df(spark, rows)
    summary_df = summarize_contamination(
        documents_df,
        find_leaks(documents_df, create_small_df(spark, items, ITEMS_SCHEMA)),
    )
    assert collect_sorted_tuples(summary_df, "doc_id", "contaminated") == [
        (doc_id, False) for doc_id, _ in rows
    ]
