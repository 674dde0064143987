import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lauter.llm.exact_dedup import find_exact_duplicates
from lauter.llm.radix_trie import Entry, RadixTrie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


@settings(max_examples=300)
@given(
    st.lists(st.text("ab\x00", max_size=6), min_size=1),
    st.sampled_from([1, 3_000, 10**6]),
)
def test_trie_retains_or_spills_duplicate_keys_together(texts, max_bytes):
    entries = [Entry(text.encode(), -i, 2, 0) for i, text in enumerate(texts)]
    trie = RadixTrie(max_bytes)
    spilled = [evicted for entry in entries for evicted in trie.insert(entry)]
    terminals = list(trie.terminals())

    assert sorted(spilled + [e for t in terminals for e in t.entries]) == sorted(
        entries
    )
    assert 1 <= len(terminals) <= max(max_bytes // 640, 1)
    for terminal in terminals:
        owners = [
            entry.owner for entry in entries if entry.key == terminal.entries[0].key
        ]
        assert (terminal.owner, terminal.weight) == (min(owners), 2 * len(owners))


def test_trie_depth_can_exceed_recursion_limit():
    trie = RadixTrie()
    for length in range(1_500, 0, -1):
        trie.insert(Entry(b"a" * length, length, 1, 0))
    assert sorted(terminal.owner for terminal in trie.terminals()) == list(
        range(1, 1_501)
    )


@pytest.mark.parametrize("keep, trie_bytes", [("smallest", 2**27), ("largest", 20_000)])
def test_canonical_ids_match_brute_force(spark, keep, trie_bytes):
    rng = random.Random(5)
    texts = [generate_text(rng, rng.randrange(4), vocabulary=9) for _ in range(900)]
    rows = list(enumerate(texts + ["hot"] * 400 + list(EDGE_CASE_TEXTS) * 2, start=-50))
    rows += [
        rows[0],
        (3, "another text of one id"),
        (2**63 - 1, "hot"),
        (-(2**63), "hot"),
    ]

    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    pick_canonical = min if keep == "smallest" else max
    expected = [
        (i, pick_canonical(ids), len(ids), i == pick_canonical(ids))
        for ids in ids_by_text.values()
        for i in ids
    ]

    documents_df = make_documents_df(spark, [*rows, (None, "hot")])
    assert collect_sorted_tuples(
        find_exact_duplicates(documents_df, keep, trie_bytes)
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
