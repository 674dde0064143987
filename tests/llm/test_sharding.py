import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lauter.llm.sharding import assign_shards, with_shard_assignments, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
)


def assign_shards_sequentially(sizes: list[int], n_shards: int) -> dict[int, list[int]]:
    shards = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        shards[min(range(n_shards), key=lambda shard: sum(shards[shard]))].append(size)
    return shards


@pytest.mark.parametrize("n_shards", [1, 7])
def test_shards_match_sequential_greedy_assignment(spark, n_shards):
    rng = random.Random(6)
    texts = (
        [generate_text(rng, rng.randrange(1, 9)) for _ in range(1_500)]
        + ["hot"] * 700
        + [*EDGE_CASE_TEXTS]
    )
    rows = collect_sorted_tuples(
        assign_shards(make_documents_df(spark, enumerate(texts)), n_shards)
    )
    assert [size for _, size, _, _ in rows] == [
        len((t or "").encode()) + 16 for t in texts
    ]

    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for doc_id, size, shard, slot in rows:
        group_sizes[texts[doc_id] or "", shard] += size
        slots_by_shard[shard].append(slot)
    assert len(group_sizes) == len({text or "" for text in texts})
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )

    actual = defaultdict(list)
    for (_, shard), size in group_sizes.most_common():
        actual[shard].append(size)
    assert actual == assign_shards_sequentially(list(group_sizes.values()), n_shards)


def test_shard_assignment_is_independent_of_partitioning(spark):
    rows = [(doc_id, f"text {doc_id % 70}") for doc_id in range(200)]
    first, second = (
        collect_sorted_tuples(assign_shards(make_documents_df(spark, rows, n), 5))
        for n in (1, 6)
    )
    assert first == second


def test_custom_group_key_colocates_rows(spark):
    rows = [(1, "aaaa"), (3, "b"), (2, "cc"), (2, "cc"), (None, "d")]
    assignments_df = assign_shards(
        make_documents_df(spark, rows), 4, group=F.col("doc_id") % 2
    )
    assert collect_sorted_tuples(assignments_df, "doc_id", "shard") == [
        (1, 0),
        (2, 1),
        (2, 1),
        (3, 0),
    ]
    assert collect_sorted_tuples(assignments_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_written_shards_are_in_slot_order(spark, tmp_path):
    sharded_df = with_shard_assignments(
        make_documents_df(spark, [(n // 2, f"{n:03}") for n in range(50)]), 2
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    part_df = spark.read.parquet(str(tmp_path / "shards/shard=1/part=2"))
    assert [row.slot for row in part_df.collect()] == [20, 21, 22, 23, 24]
    assignments = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), "shard", "slot"
    )
    assert assignments == [(shard, slot) for shard in range(2) for slot in range(25)]


def test_no_documents(spark):
    assert assign_shards(make_documents_df(spark, []), 3).collect() == []
