"""Exact text similarity join using the Jaccard index of trigram sets.

Texts are deduplicated and then assigned to buckets, initially one per block. Prefix filtering
(Xiao, Wang, Lin and Yu, WWW 2008) guarantees that two sets with enough overlap share one trigram
among their rarest few, two if that prefix is extended by one, and so on. An oversized bucket can
therefore be split by trigram, repeatedly if needed, without losing a similar pair. Within a bucket
a 64-bit bitmap filter prunes nearly all pairs (Sandes, Teodoro and Melo, 2017), and the remaining
candidates are verified exactly.

A block that fits in one task is shuffled once, as texts. Its trigrams and candidate pairs, which
grow faster than the block, stay local to that task. Only larger blocks span multiple tasks.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions.text import trigrams
from lauter.operators.components import connected_components
from lauter.operators.joins import (
    salted_join,
    look_up,
    prefix_columns,
    tile_skewed_keys,
    with_group_totals,
)
from lauter.operators.key_filter import key_filter, key_hash, split_by
from lauter.scratch import materialize
from lauter.session import scoped_setting

# Average characters of text per task, and the maximum a task receives from a single block.
TEXT_LENGTH_PER_TASK = 2**20
MAX_BLOCK_LENGTH = 2**22

# Buckets with more texts than this are split until their key has MAX_KEY_TRIGRAMS trigrams.
MAX_BUCKET = 1000
MAX_KEY_TRIGRAMS = 4

# Texts with more trigrams than this are split only once, to limit fan-out across buckets.
MAX_SPLIT_SIZE = 64

# Duplicates of a text are paired in tiles of roughly TILE_SIZE x TILE_SIZE rows.
TILE_SIZE = 500

_ENTRY_COLUMNS = ("text_no", "size", "digest", "room")


def find_similar_pairs(
    items: DataFrame, block: Sequence[str], threshold: float
) -> DataFrame:
    """Find pairs of (`id`, `text`) rows with equal `block` values and similar texts.

    Returns `left_id`, a greater `right_id` and their `similarity`, which is at least `threshold`.
    """
    items = _filter_comparable_items(items, block)
    texts = _deduplicate_texts(items)
    is_duplicate = F.col("copies") > 1
    self_matches = texts.filter(is_duplicate).select(
        "text_id", "copies", "text_id", "copies", F.lit(1.0)
    )
    prefiltered = _prefilter_by_keys(
        items, texts.filter(is_duplicate), ["block", "text"]
    )
    duplicates = with_group_totals(
        prefiltered,
        ["block", "text"],
        _text_id_and_count_aggs(),
        "id",
        having=is_duplicate,
    )
    matches = _match_texts(texts, threshold)
    text_pairs = _join_texts(matches, _prefilter_paired_texts(texts, matches)).select(
        "a_text_id", "a_copies", "b_text_id", "b_copies", "similarity"
    )
    return _expand_to_id_pairs(text_pairs.union(self_matches), duplicates)


def find_similar_groups(
    items: DataFrame, block: Sequence[str], threshold: float
) -> DataFrame:
    """Cluster the (`id`, `text`) rows that `find_similar_pairs` would match, returning each once.

    Identical texts in a block form a group, and transitively similar groups form a cluster. Adds
    `group_id`, `cluster_id` (the minimum id in each), `group_size` and `cluster_size`. Only groups
    are compared, so duplicates of a text cost one row each and are never expanded into pairs.
    """
    items = _filter_comparable_items(items, block, keep=items.columns)
    texts = _deduplicate_texts(items)
    edges = (
        _match_texts(texts, threshold).select("a_text_no", "b_text_no").toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "text_no")
    linked = _prefilter_by_keys(texts.filter("copies = 1"), components, ["text_no"])
    groups = linked.union(texts.filter("copies > 1")).join(
        components, "text_no", "left"
    )
    groups = groups.filter("component IS NOT NULL OR copies > 1").select(
        "block",
        "text",
        F.col("text_id").alias("group_id"),
        F.col("copies").alias("group_size"),
        F.coalesce("component", "text_no").alias("component"),
    )
    cluster_aggs = [
        F.min("group_id").alias("cluster_id"),
        F.sum("group_size").alias("cluster_size"),
    ]
    groups = materialize(groups)
    clustered = with_group_totals(groups, ["component"], cluster_aggs, "group_id")
    members = _prefilter_by_keys(items, groups, ["block", "text"])
    return salted_join(members, clustered, ["block", "text"], "id").drop(
        "block", "component"
    )


def _prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop nearly all rows whose key is not in `keys_df` before a join, as few texts match."""
    return split_by(rows, key_filter(keys_df.select(key_hash(keys))), keys)[0]


def _filter_comparable_items(
    items: DataFrame, block: Sequence[str], keep: Sequence[str] = ("id", "text")
) -> DataFrame:
    """Keep items with at least one trigram and pack the blocking keys into a `block` struct."""
    blocked = items.select(*keep, F.struct(*block).alias("block"))
    return materialize(blocked).filter(F.length("text") >= 3)


def _text_id_and_count_aggs() -> list[Column]:
    return [F.min("id").alias("text_id"), F.count("*").alias("copies")]


def _deduplicate_texts(items: DataFrame) -> DataFrame:
    """Deduplicate texts per block and add `text_no`, a compact surrogate key for bucket entries."""
    return materialize(
        items.groupBy("block", "text")
        .agg(*_text_id_and_count_aggs())
        .withColumn("text_no", F.monotonically_increasing_id())
    )


def _match_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each similar pair once, as `a_text_no`, `b_text_no` and `similarity`."""
    texts = texts.select(
        "block", "text", "text_no", F.xxhash64("block").alias("bucket")
    )
    lengths = materialize(
        texts.groupBy("bucket").agg(F.sum(F.length("text")).alias("length"))
    )
    is_large = F.col("length") > MAX_BLOCK_LENGTH
    large_buckets = F.broadcast(lengths.filter(is_large))
    total_length = lengths.filter(~is_large).agg(F.sum("length")).first()[0] or 0
    if large_buckets.isEmpty():
        return _match_within_partitions(texts, threshold, total_length)
    small_blocks, large_blocks = (
        texts.join(large_buckets, "bucket", how) for how in ("left_anti", "left_semi")
    )
    candidates = materialize(
        _generate_candidate_pairs(
            _build_bucket_entries(large_blocks, threshold), threshold
        )
    )
    large_block_matches = _verify(
        _join_texts(candidates, _prefilter_paired_texts(texts, candidates)), threshold
    )
    return _match_within_partitions(small_blocks, threshold, total_length).union(
        materialize(large_block_matches)
    )


def _match_within_partitions(
    texts: DataFrame, threshold: float, total_length: int
) -> DataFrame:
    """Repartition by block and match texts within each partition.

    Every downstream key includes `bucket`, so no further shuffle is needed.
    """
    spark = texts.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_length / TEXT_LENGTH_PER_TASK),
    )
    partitioned = texts.repartition(n_partitions, "bucket")
    a, b = (
        F.inline("entries").alias(*(side + name for name in _ENTRY_COLUMNS))
        for side in ("a_", "b_")
    )
    candidates = (
        _build_trigram_entries(partitioned, threshold)
        .groupBy("gram", "bucket")
        .agg(F.collect_list(F.struct(*_ENTRY_COLUMNS)).alias("entries"))
        .select("*", a)
        .filter(_may_be_shorter(threshold, "a_"))
        .select("*", b)
        .filter(_may_match(threshold))
        .select("a_text_no", "b_text_no", "bucket")
        .distinct()
    )
    # Without this setting, Spark would reshuffle both sides on the full set of join keys.
    with scoped_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        return materialize(
            _verify(_join_texts(candidates, partitioned, ["bucket"]), threshold)
        )


def _build_trigram_entries(texts: DataFrame, threshold: float) -> DataFrame:
    """Build one entry per text and rare `gram`. All texts in a small block share one `gram`."""
    keys = F.when(F.col("is_split"), F.col("grams")).otherwise(F.array(F.lit("")))
    frequency_window = Window.partitionBy("text_no", "bucket").orderBy(
        F.desc("crowd"), "gram"
    )
    max_overlap = F.when(
        F.col("is_split"), F.row_number().over(frequency_window)
    ).otherwise(F.col("size"))

    def drop_singletons(rows: DataFrame, *group_keys: str) -> DataFrame:
        group_size = F.count("*").over(Window.partitionBy(*group_keys))
        return rows.withColumn("crowd", group_size).filter(F.col("crowd") > 1)

    grams = (
        _with_trigrams(drop_singletons(texts, "bucket", "block"))
        .withColumn("is_split", F.col("crowd") > MAX_BUCKET)
        .withColumn("gram", F.explode(keys))
        .withColumn("gram", F.xxhash64("bucket", "gram"))
    )
    entries = drop_singletons(grams, "gram", "bucket").withColumn("room", max_overlap)
    return entries.filter(
        F.col("room") >= _ceil_with_tolerance(threshold * F.col("size"))
    )


def _with_trigrams(texts: DataFrame) -> DataFrame:
    summaries = {"size": F.size("grams"), "digest": _trigram_bitmap("grams")}
    return texts.withColumn("grams", trigrams("text")).withColumns(summaries)


def _trigram_bitmap(grams_col: str) -> Column:
    """Build a 64-bit bitmap by flipping one bit per trigram.

    The Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
    """

    def flip_bit(bitmap: Column, gram: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(gram).bitwiseAND(63)
        )
        return bitmap.bitwiseXOR(bit)

    return F.aggregate(grams_col, F.lit(0).cast("long"), flip_bit)


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up, without letting floating-point error push an integer to the next one."""
    return F.ceil(value - 1e-9)


def _with_bucket_sizes(entries: DataFrame) -> DataFrame:
    """Add each entry's bucket size as `crowd` and drop buckets that contain a single text."""
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    return look_up(entries, bucket_sizes, ["bucket"], "inner")


def _select_rare_trigrams(entries: DataFrame, min_overlap: Column) -> DataFrame:
    """Select each text's trigrams for bucket splitting, with a `rank` by descending frequency."""
    grams = entries.withColumn("gram", F.explode(trigrams("text"))).select(
        "text_no", "size", F.xxhash64("bucket", "gram").alias("bucket")
    )
    frequency_window = Window.partitionBy("text_no").orderBy(F.desc("crowd"), "bucket")
    return (
        _with_bucket_sizes(grams)
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") + MAX_KEY_TRIGRAMS > min_overlap)
        .select("text_no", F.col("bucket").alias("gram"), "rank")
    )


def _build_bucket_entries(texts: DataFrame, threshold: float) -> DataFrame:
    """Build one entry per text and bucket.

    `room` is an upper bound on the text's trigram overlap with another text, assuming that the
    trigrams in the bucket key are the rarest they share.
    """
    size = F.col("size")
    min_overlap = _ceil_with_tolerance(threshold * F.col("size"))
    is_oversized = F.col("crowd") > MAX_BUCKET
    columns = ("bucket", *_ENTRY_COLUMNS)
    blocks = _with_trigrams(texts).withColumn("room", size)
    entries = materialize(_with_bucket_sizes(blocks.select(*columns, "text")))
    rare_trigrams, finalized = None, []
    for depth in range(MAX_KEY_TRIGRAMS):
        to_split = entries.filter(
            is_oversized & ((min_overlap <= MAX_SPLIT_SIZE) | (depth == 0))
        )
        if to_split.isEmpty():
            break
        if rare_trigrams is None:
            rare_trigrams = materialize(_select_rare_trigrams(to_split, min_overlap))
        # Keep a pair in the parent bucket if it needs no further trigram or both texts are long.
        keep_in_parent = (min_overlap <= depth) | (
            (size > MAX_SPLIT_SIZE) & (depth > 0)
        )
        finalized.append(
            entries.filter(~is_oversized | keep_in_parent).select(*columns)
        )
        max_overlap = F.col("rank") + depth
        child_entries = (
            to_split.join(rare_trigrams, "text_no")
            .filter(max_overlap.between(min_overlap, F.col("room")))
            .withColumns({"bucket": F.xxhash64("bucket", "gram"), "room": max_overlap})
        )
        entries = materialize(_with_bucket_sizes(child_entries.select(*columns)))
    return reduce(DataFrame.union, finalized, entries.select(*columns))


def _may_be_shorter(threshold: float, side: str = "") -> Column:
    """Return whether an entry's overlap bound allows a match with a text at least as large."""
    overlap_ratio = threshold / (1 + threshold)
    return F.col(f"{side}room") >= _ceil_with_tolerance(
        2 * overlap_ratio * F.col(f"{side}size")
    )


def _may_match(threshold: float) -> Column:
    """Return whether two entries, ordered shorter first, can reach the required trigram overlap."""
    min_overlap = _ceil_with_tolerance(
        threshold / (1 + threshold) * (F.col("a_size") + F.col("b_size"))
    )
    bitmap_bound = F.expr("(a_size + b_size - bit_count(a_digest ^ b_digest)) / 2")
    is_ordered = F.expr("a_size < b_size OR a_size = b_size AND a_text_no < b_text_no")
    return (F.least(bitmap_bound, "a_room", "b_room") >= min_overlap) & is_ordered


def _generate_candidate_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    shorter = entries.filter(_may_be_shorter(threshold))
    # Tile the skewed buckets that could not be split by trigram.
    shorter, entries = tile_skewed_keys(shorter, entries, "bucket", spread_by="text_no")
    keys = ["bucket", "tile"]
    return (
        prefix_columns(shorter, "a_", keep=keys)
        .join(prefix_columns(entries, "b_", keep=keys), keys)
        .filter(_may_match(threshold))
        .select("a_text_no", "b_text_no")
        .distinct()
    )


def _prefilter_paired_texts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    paired_keys = pairs.select(
        F.explode(F.array("a_text_no", "b_text_no")).alias("text_no")
    )
    return _prefilter_by_keys(texts, paired_keys, ["text_no"])


def _join_texts(
    pairs: DataFrame, texts: DataFrame, shared_keys: Sequence[str] = ()
) -> DataFrame:
    for side in ("a_", "b_"):
        pairs = pairs.join(
            prefix_columns(texts, side, keep=shared_keys),
            [f"{side}text_no", *shared_keys],
        )
    return pairs


def _verify(pairs: DataFrame, threshold: float) -> DataFrame:
    def jaccard(sets: Column) -> Column:
        overlap = F.size(F.array_intersect(sets["a"], sets["b"]))
        return overlap / (F.size(sets["a"]) + F.size(sets["b"]) - overlap)

    # Pass the sets to a higher-order function so each is evaluated once, not once per reference.
    sets = F.struct(trigrams("a_text").alias("a"), trigrams("b_text").alias("b"))
    similarity = F.explode(F.transform(F.array(sets), jaccard)).alias("similarity")
    return (
        pairs.filter(F.col("a_block") == F.col("b_block"))
        .select("a_text_no", "b_text_no", similarity)
        .filter(F.col("similarity") >= threshold)
    )


def _expand_to_id_pairs(matches: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Expand text pairs into id pairs. Tiling spreads heavily duplicated texts across tasks."""

    def n_tiles(count_col: str) -> Column:
        return F.ceil(F.col(count_col) / TILE_SIZE)

    tiled = duplicates.select(
        "id", "text_id", F.pmod(F.hash("id"), n_tiles("copies")).alias("tile")
    )
    for side in ("a_", "b_"):
        tiles = F.explode(F.sequence(F.lit(0), n_tiles(f"{side}copies") - 1))
        singleton_id = F.when(F.col(f"{side}copies") == 1, F.col(f"{side}text_id"))
        matches = (
            matches.withColumn(f"{side}tile", tiles)
            .join(
                prefix_columns(tiled, side), [f"{side}text_id", f"{side}tile"], "left"
            )
            .withColumn(f"{side}id", F.coalesce(f"{side}id", singleton_id))
            .filter(F.col(f"{side}id").isNotNull())
        )
    return matches.filter("a_text_id != b_text_id OR a_id < b_id").select(
        F.least("a_id", "b_id").alias("left_id"),
        F.greatest("a_id", "b_id").alias("right_id"),
        "similarity",
    )
