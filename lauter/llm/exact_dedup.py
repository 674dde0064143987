"""Exact deduplication with radix tries, which compare full texts and are safe from hash collisions.

Each input partition is first deduplicated locally, so even a text that makes up a third of the
corpus is shuffled only once per input slice. The remaining texts are partitioned by length and
content hash and inserted into one trie per partition, whose terminal nodes keep the smallest ID.
Subtrees that do not fit in memory are spilled to shared storage and repartitioned for another pass.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lauter.llm.radix_trie import Entry, RadixTrie
from lauter.llm.support.arrays import slice_batches
from lauter.llm.support.frames import select_texts
from lauter.scratch import materialize

# Every stage has one row per document. Among locally merged duplicates, only the representative
# (`delegate`) carries the `text`. Once resolved, it holds the group's canonical ID (`owner`) and
# size (`weight`) instead.
_ROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "fingerprint": pa.int64(),
        "delegate": pa.int64(),
        "text": pa.binary(),
        "weight": pa.int64(),
        "owner": pa.int64(),
    }
)

_MERGE_BYTES = 16 * 2**20


def find_exact_duplicates(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    trie_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Group documents with byte-identical texts and choose one to keep from each group.

    Returns one row per input row: `doc_id`, `keep_id` (the smallest or largest ID with that text),
    `group_size` and `kept` (`doc_id` equals `keep_id`). Null text is treated as empty. Repeated
    rows are each counted and get the same result. Empty input gives an empty result.
    `trie_bytes` limits memory per task, but a task always holds at least one text of any length.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"Cannot keep the {keep!r} id")
    # Bitwise NOT reverses the order of all integers and is its own inverse.
    sort_key = F.bitwise_not if keep == "largest" else F.col
    fingerprint = F.xxhash64(F.octet_length("text"), "text").alias("fingerprint")
    texts = select_texts(documents).select(
        sort_key("doc_id").alias("id"), fingerprint, F.col("text").cast("binary")
    )
    # Sort so that a retried task picks the same representatives.
    locally_deduped = texts.sortWithinPartitions("fingerprint", "id").mapInArrow(
        _deduplicate_batches, from_arrow_schema(_ROW_SCHEMA)
    )

    has_text = F.col("text").isNotNull()
    pending = locally_deduped.repartition("fingerprint", F.when(~has_text, F.col("id")))
    resolved_dfs = []
    while True:
        resolve = partial(_find_canonical_ids, trie_bytes=trie_bytes)
        pass_df = materialize(pending.mapInArrow(resolve, locally_deduped.schema))
        resolved_dfs.append(pass_df.where(~has_text))
        spilled = pass_df.where(has_text)
        n_bytes = spilled.agg(
            F.sum(F.octet_length("text") + F.lit(1024).cast("long"))
        ).first()[0]
        if n_bytes is None:
            break
        partition_key = F.xxhash64("fingerprint", F.lit(len(resolved_dfs)))
        pending = spilled.repartition(
            math.ceil(2 * n_bytes / trie_bytes), partition_key
        )

    group_window = Window.partitionBy("fingerprint", "delegate")
    resolved = reduce(DataFrame.union, resolved_dfs).withColumns(
        {name: F.max(name).over(group_window) for name in ("owner", "weight")}
    )
    return resolved.select(
        sort_key("id").alias("doc_id"),
        sort_key("owner").alias("keep_id"),
        F.col("weight").alias("group_size"),
        (F.col("id") == F.col("owner")).alias("kept"),
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _MERGE_BYTES):
        trie, rows = RadixTrie(), []
        for row in batch.to_pylist():
            trie.insert(Entry(row["text"], row["id"], 1, row["fingerprint"]))
        for terminal in trie.terminals():
            representative, *duplicates = terminal.entries
            rows.append(
                _entry_to_row(
                    representative, text=representative.key, weight=terminal.weight
                )
            )
            rows += [
                _entry_to_row(entry, delegate=representative.owner)
                for entry in duplicates
            ]
        yield _to_record_batch(rows)


def _find_canonical_ids(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    trie = RadixTrie(trie_bytes)
    for batch in slice_batches(batches):
        yield batch.filter(batch["text"].is_null()).cast(_ROW_SCHEMA)
        spilled = []
        for row in batch.filter(batch["text"].is_valid()).to_pylist():
            spilled += trie.insert(
                Entry(row["text"], row["id"], row["weight"], row["fingerprint"])
            )
        yield _to_record_batch(
            _entry_to_row(entry, text=entry.key, weight=entry.weight)
            for entry in spilled
        )
    yield _to_record_batch(
        _entry_to_row(entry, owner=terminal.owner, weight=terminal.weight)
        for terminal in trie.terminals()
        for entry in terminal.entries
    )


def _entry_to_row(entry: Entry, **overrides: object) -> dict:
    return {
        "id": entry.owner,
        "fingerprint": entry.fingerprint,
        "delegate": entry.owner,
        **overrides,
    }


def _to_record_batch(rows: Iterable[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(rows), _ROW_SCHEMA)
