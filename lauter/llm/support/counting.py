"""Corpus-wide counts of hashed keys, such as n-grams, joined back to the documents.

One row per occurrence would make the shuffle many times larger than the corpus and skew it on hot
keys such as "the". Instead, documents are stored in blocks of a few megabytes, and the join runs
between blocks and hash partitions of the count table:

1. Each block explodes its documents into keys, pre-aggregates them, and emits one packed row of
   partial counts per partition. A key is emitted once per block, regardless of its frequency.
2. Each partition sums the partial counts, joins the totals to the keys it received, and returns
   only the totals for each block, in the original key order.
3. The totals are cogrouped with their block, where they align with its sorted keys.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.llm.support.arrays import pack, run_bounds, slice_batches, unpack
from lauter.scratch import Materializer

BLOCK_BYTES = 4 * 2**20

# By default, Parquet buffers 100 rows (here, whole blocks) before its first size check.
_BLOCK_FILE_OPTIONS = {
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class BlockedCorpus:
    """Documents materialized as blocks, so every downstream step sees the same rows per block."""

    def __init__(
        self, documents: DataFrame, store: Materializer, block_bytes: int = BLOCK_BYTES
    ):
        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in slice_batches(batches, block_bytes):
                yield pa.record_batch(
                    {"n_bytes": [block.nbytes], "rows": [_serialize(block)]}
                )

        blocks = documents.mapInArrow(to_blocks, "n_bytes long, rows binary")
        blocks_with_ids = blocks.withColumn("block", F.monotonically_increasing_id())
        self._store = store
        self._blocks = store(blocks_with_ids, _BLOCK_FILE_OPTIONS)
        n_bytes = self._blocks.agg(F.sum("n_bytes")).first()[0] or 1
        self._n_partitions = math.ceil(n_bytes / block_bytes)

    def count(self, extract_keys: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Compute corpus-wide counts of the uint64 hashes that `extract_keys` returns per block."""
        n_partitions = np.uint64(self._n_partitions)

        def count_block_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, rows in zip(batch["block"], batch["rows"], strict=True):
                    keys, counts = np.unique(
                        extract_keys(_deserialize(rows)), return_counts=True
                    )
                    partitions = (keys >> np.uint64(32)) * n_partitions >> np.uint64(32)
                    bounds = run_bounds(partitions)
                    yield pa.record_batch(
                        {
                            "block": pa.repeat(block_id, len(bounds) - 1),
                            "partition": partitions[bounds[:-1]].astype(np.int64),
                            "keys": pack(keys, bounds),
                            "counts": pack(counts.astype(np.uint32), bounds),
                        }
                    )

        partial_counts = self._blocks.mapInArrow(
            count_block_keys, "block long, partition long, keys binary, counts binary"
        )
        block_totals = partial_counts.groupBy("partition").applyInArrow(
            _sum_partial_counts, "block long, partition long, totals binary"
        )
        return self._store(block_totals)

    def join(
        self,
        counts: Sequence[DataFrame],
        process_block: Callable[[pa.Table, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `process_block` with each block and its sorted keys' totals per `count` result."""
        n_tables = len(counts)

        def join_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
            block_totals = block_totals.sort_by(
                [("table", "ascending"), ("partition", "ascending")]
            )
            totals, bounds = unpack(block_totals["totals"], np.int64)
            splits = bounds[
                np.searchsorted(
                    block_totals["table"].to_numpy(), np.arange(1, n_tables)
                )
            ]
            return process_block(
                _deserialize(block["rows"][0]), np.split(totals, splits)
            )

        tagged_counts = (
            df.withColumn("table", F.lit(i)) for i, df in enumerate(counts)
        )
        grouped_totals = reduce(DataFrame.unionByName, tagged_counts).groupBy("block")
        return (
            self._blocks.groupBy("block")
            .cogroup(grouped_totals)
            .applyInArrow(join_block, schema)
        )


def occurrence_counts(
    keys: np.ndarray, text_indices: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus-wide count and the count in other texts for each key in a block.

    `text_indices` maps each key to its text, and `totals` comes from `BlockedCorpus.join`.
    """
    ranks = np.unique(keys, return_inverse=True)[1]
    order = np.sort(ranks << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    run_lengths = np.diff(run_bounds(ranks[order], text_indices[order]))
    same_text_counts = np.empty(len(keys), np.int64)
    same_text_counts[order] = np.repeat(run_lengths, run_lengths)
    corpus_counts = totals[ranks]
    return corpus_counts, corpus_counts - same_text_counts


def _sum_partial_counts(shares: pa.Table) -> pa.Table:
    keys, bounds = unpack(shares["keys"], np.uint64)
    counts, _ = unpack(shares["counts"], np.uint32)
    key_indices = np.unique(keys, return_inverse=True)[1]
    count_table = np.bincount(key_indices, counts).astype(np.int64)
    totals = pack(count_table[key_indices], bounds)
    return shares.select(["block", "partition"]).append_column("totals", totals)


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize(serialized: pa.Scalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(serialized.as_buffer(), options=options).read_all()
