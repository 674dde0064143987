"""Tests for the predefined report queries on the sample corpus."""

import re
import zlib
from collections import Counter
from pathlib import Path
from statistics import mean

import duckdb
import pytest

from lauter.llm import queries
from lauter.llm.domains import predict_domain_posteriors, train_classifier
from lauter.llm.tables import read_domains, read_table
from tests.comparison import assert_same_rows, rows_of


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.stupid_backoff,
        queries.substring_dedup,
        queries.near_dedup,
    ],
)
def test_query_matches_equivalent_sql(spark, corpus_dir, query):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        relation = conn.sql(queries.load_equivalent_sql(query.__name__))
        columns = relation.columns
        expected_rows = relation.fetchall()
    result_df = query(spark, corpus_dir)
    assert result_df.columns == columns
    assert_same_rows(
        rows_of(result_df), [dict(zip(columns, row)) for row in expected_rows], columns
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir, sample):
    rows = queries.language_id(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample["documents"])
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    pairs = [
        (row.lang_pred, sample["documents"][row.doc_id]["lang"])
        for row in held_out_rows
    ]
    assert mean(predicted == label for predicted, label in pairs if label) > 0.98


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus_dir, sample
):
    def normalize_texts(table: str) -> dict[int, str]:
        texts = {key: (row["text"] or "").lower() for key, row in sample[table].items()}
        return {key: re.sub(r"\W+", " ", f" {text} ") for key, text in texts.items()}

    items = {
        item_id: text
        for item_id, text in normalize_texts("benchmark").items()
        if text.strip()
    }
    expected = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in normalize_texts("documents").items()
    }
    rows = queries.benchmark_leaks(spark, corpus_dir).collect()
    assert {row.doc_id: row.item_ids for row in rows} == expected
    assert (
        sum(row.contaminated for row in rows) == sum(map(bool, expected.values())) > 0
    )


def test_shards_are_balanced_by_bytes(spark, corpus_dir, sample):
    rows = queries.balanced_shards(spark, corpus_dir).collect()
    shard_bytes = Counter()
    for row in rows:
        text = (sample["documents"][row.doc_id]["text"] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 16,
            zlib.crc32(text),
            "bytes",
        )
        shard_bytes[row.shard] += row.size
    assert sorted(shard_bytes) == list(range(40)) and len(rows) == len(
        sample["documents"]
    )
    # The first shard contains only the two copies of the longest text.
    assert shard_bytes.pop(0) == 2 * 70_016
    assert max(shard_bytes.values()) < 1.005 * min(shard_bytes.values())


def test_mixture_matches_target_and_retains_clean_documents(spark, corpus_dir, sample):
    rows = queries.domain_mixture(spark, corpus_dir).collect()
    domain_tokens = Counter()
    for row in rows:
        domain_tokens.update(
            {
                domain: row.rate * row.n_tokens * p
                for domain, p in row.posteriors.items()
            }
        )
    proportions = {
        domain: count / domain_tokens.total() for domain, count in domain_tokens.items()
    }
    assert proportions == pytest.approx(queries.TARGET_MIX, abs=0.02)

    labelled_copies = [
        (sample["labels"].get(row.doc_id, {}), row.copies) for row in rows
    ]
    assert (
        mean(
            n
            for label, n in labelled_copies
            if label.get("quality") and not label["toxic"]
        )
        > 0.97
    )
    # Toxic texts without an English insult mostly use rare words, which are hard to learn from few labels.
    assert mean(n for label, n in labelled_copies if label.get("toxic")) < 1 / 3
    texts = {doc_id: row["text"] or "" for doc_id, row in sample["documents"].items()}
    assert mean(row.copies for row in rows if "idiot" in texts[row.doc_id]) < 0.1


def test_cross_validated_toxic_recall_exceeds_90_percent(spark, data_dir):
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    documents_df = read_table(spark, large_data_dir, "documents")
    labels_df = read_domains(spark, large_data_dir)
    posteriors = []
    for fold in range(5):
        classifier = train_classifier(
            documents_df, labels_df.filter(f"doc_id % 5 != {fold}")
        )
        held_out_df = labels_df.filter(f"doc_id % 5 = {fold} and domain = 'toxic'")
        rows = predict_domain_posteriors(
            documents_df.join(held_out_df, "doc_id", "semi"), classifier
        ).collect()
        posteriors += [row.posteriors["toxic"] for row in rows]
    assert sum(posterior < 0.5 for posterior in posteriors) < 0.1 * len(posteriors)
