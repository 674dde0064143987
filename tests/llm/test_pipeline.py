"""Tests for the corpus pipeline: each stage on edge cases, and end to end on the sample corpus."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    generate_language_text,
    collect_sorted_tuples,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_deduplicates_decontaminates_and_shards(spark, corpus_dir, sample):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    texts = [row.text for row in rows]
    slots_by_shard = defaultdict(list)
    assert 0.6 * len(sample["documents"]) < len(set(texts)) == len(texts)
    items = [item["text"] for item in sample["benchmark"].values() if item["text"]]
    assert not any(item in text for item in items for text in texts)
    for row in rows:
        assert sample["documents"][row.doc_id].items() <= row.asDict().items()
        slots_by_shard[row.shard].append(row.slot)
    assert len(slots_by_shard) == 40
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("language_id", [1, 1, 2, 5, 6]),
        ("near_dedup", [1, 3, 4, 5, 6]),
        ("decontamination", [1, 1, 2, 3, 4, 6]),
        ("mixing", [1, 1, 2, 3, 4, 5, 6]),
        ("sharding", [1, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, sample, stage, kept
):
    rng, unlabelled_base_id = random.Random(9), 10**9
    text = generate_language_text(rng, "aa", 200)
    long_text = generate_language_text(rng, "aa", 30_000)
    texts = [text, f"{text} kaki", None, "", sample["benchmark"][0]["text"], long_text]
    rows = [
        *enumerate(texts, unlabelled_base_id + 1),
        (unlabelled_base_id + 1, text),
        (None, "taku"),
    ]
    documents_df = make_documents_df(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 1, "aa")
    )

    result_df = STAGES[stage](spark, documents_df, corpus_dir)
    assert collect_sorted_tuples(result_df, "doc_id") == [
        (unlabelled_base_id + offset,) for offset in kept
    ]
    assert sorted(result_df.columns) == sorted(documents_df.columns)
    assert STAGES[stage](spark, documents_df.limit(0), corpus_dir).collect() == []
