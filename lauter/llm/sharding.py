"""Size-balanced sharding using longest-processing-time scheduling (Graham, 1969).

Groups are processed in descending size order, and a heap assigns each to the least-loaded shard.
This step is sequential, but groups of equal size are interchangeable, so it only needs a size
histogram and returns per-shard quotas for each size. Sizes that sum to B have fewer than
sqrt(2 B) distinct values, and the groups themselves are never collected into one partition.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lauter.llm.support.frames import prevent_broadcast, with_group_row_number
from lauter.operators.joins import salted_join
from lauter.scratch import materialize

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16

# For each `size`, `shards[i]` receives the groups with `ends[i - 1] <= rank < ends[i]`.
_QUOTA_SCHEMA = pa.schema(
    {"size": pa.int64(), "shards": pa.list_(pa.int32()), "ends": pa.list_(pa.int64())}
)


def assign_shards(
    documents: DataFrame, n_shards: int, group: Column | None = None
) -> DataFrame:
    """Assign documents to `n_shards` shards of nearly equal byte size without splitting groups.

    Documents with the same `group` value (the text by default) share a shard; null is treated as
    empty. The largest shard is within 4/3 of the optimum, and exceeds the smallest shard by at
    most the size of its own smallest group. Ties go to the lowest shard id.

    Returns one row per input row: `doc_id`, `size` (UTF-8 bytes of the text, 0 for null, plus
    `RECORD_OVERHEAD_BYTES`), `shard`, and `slot` (the zero-based position in the shard, in a
    deterministic pseudo-random order). Duplicate rows each get a slot. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    group_key = text if group is None else F.coalesce(group.cast("string"), F.lit(""))
    doc_sizes = materialize(
        documents.where(F.col("doc_id").isNotNull()).select(
            "doc_id",
            (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
            F.unhex(F.sha2(group_key, 256)).alias("group"),
        )
    )
    groups = materialize(doc_sizes.groupBy("group").agg(F.sum("size").alias("size")))
    assigned = materialize(
        salted_join(
            doc_sizes, _assign_groups_to_shards(groups, n_shards), ["group"], "doc_id"
        )
    )
    with_slots = with_group_row_number(
        assigned.drop("group"), "shard", ["doc_id", "size"], "slot"
    )
    return with_slots.select("doc_id", "size", "shard", "slot")


def with_shard_assignments(documents: DataFrame, n_shards: int) -> DataFrame:
    """Add the `shard` and `slot` columns from `assign_shards`, replacing any existing ones."""
    assignments = assign_shards(documents, n_shards).groupBy("doc_id")
    sorted_assignments = assignments.agg(
        F.sort_array(F.collect_list(F.struct("size", "shard", "slot")))
    )
    packed_rows = documents.select("doc_id", F.struct("*").alias("row"))
    # Rows with the same `doc_id` each get a different one of its assignments.
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.octet_length("row.text"))
    )
    assignment = F.element_at("places", row_num)
    row = (
        F.col("row")
        .withField("shard", assignment["shard"])
        .withField("slot", assignment["slot"])
    )
    joined = packed_rows.join(
        prevent_broadcast(sorted_assignments.toDF("doc_id", "places")), "doc_id"
    )
    return joined.select(row.alias("row")).select("row.*")


def write_shards(df: DataFrame, output_dir: str, rows_per_file: int = 100_000) -> None:
    """Write rows with `shard` and `slot` columns to a new directory as Parquet, in slot order.

    Output is partitioned as `shard=S/part=P`, and the parts of a shard are written in parallel.
    Any existing `part` column is replaced.
    """
    parts = df.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    sorted_parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_parts.write.partitionBy("shard", "part").parquet(output_dir)


def _assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Return the `shard` assigned to each `group`."""
    histogram = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    quotas = histogram.mapInArrow(
        partial(_compute_quotas, n_shards=n_shards), from_arrow_schema(_QUOTA_SCHEMA)
    )
    ranked = materialize(with_group_row_number(groups, "size", ["group"], "rank"))
    quota_index = F.array_size(F.filter("ends", lambda end: end <= F.col("rank")))
    return salted_join(ranked, quotas, ["size"], "group").select(
        "group", F.get("shards", quota_index).alias("shard")
    )


def _compute_quotas(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    heap = [(0, shard) for shard in range(n_shards)]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            quotas = _allocate_to_least_loaded(heap, row["size"], row["count"])
            rows.append(
                row
                | {"shards": list(quotas), "ends": list(accumulate(quotas.values()))}
            )
        yield pa.RecordBatch.from_pylist(rows, _QUOTA_SCHEMA)


def _allocate_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter[int]:
    """Allocate `count` equal-sized groups over the (load, shard) heap and return per-shard counts.

    Allocated one at a time, the least-loaded shard would get at least an equal share of the
    remaining groups, so it gets that share in one batch. The result is the same, in a logarithmic
    number of steps.
    """
    quotas: Counter[int] = Counter()
    while count:
        load, shard = heap[0]
        n_assigned = max(count // len(heap), 1)
        heapq.heapreplace(heap, (load + n_assigned * size, shard))
        quotas[shard] += n_assigned
        count -= n_assigned
    return quotas
