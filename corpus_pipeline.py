"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage takes the Spark session, the previous stage's output, and the table directory.
All but the last filter their input and preserve its schema. Rows with a null `doc_id` are
dropped, duplicate rows are treated consistently, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lauter.llm.decontamination import parse_benchmark_items, remove_contaminated
from lauter.llm.language_id import predict_language, train_tagger
from lauter.llm.near_dedup import find_near_duplicates
from lauter.llm.queries import N_SHARDS, build_target_mixture
from lauter.llm.sharding import with_shard_assignments
from lauter.llm.support.frames import filter_by_doc_ids
from lauter.llm.tables import read_domains, read_table
from lauter.scratch import materialize, workspace

MIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a dominant language, using a tagger trained on their `lang` labels.

    Drops null text and text without letters. If no document is labeled, nothing else is dropped.
    """
    tagger = train_tagger(docs)
    if tagger.languages:
        is_identified = predict_language("text", tagger)["score"] >= MIN_LANGUAGE_SHARE
    else:
        is_identified = F.col("text").rlike(r"\p{L}")
    return docs.filter(F.col("doc_id").isNotNull() & is_identified)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% 5-word shingle similarity, keeping one row for each group's lowest id.

    Documents with null text or no words never count as near-duplicates and are kept.
    """
    retained_df = filter_by_doc_ids(docs, find_near_duplicates(docs).filter("kept"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    ranked_df = retained_df.select(
        F.struct("*").alias("row"), row_number.alias("number")
    )
    return ranked_df.filter("number = 1").select("row.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null text never matches."""
    return remove_contaminated(
        docs, parse_benchmark_items(read_table(spark, sf_dir, "benchmark"))
    )


def keep_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target domain mixture, learning domains from the `labels` table."""
    return filter_by_doc_ids(
        docs,
        build_target_mixture(docs, read_domains(spark, sf_dir)).filter("copies > 0"),
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot`, overwriting any existing columns with those names."""
    return with_shard_assignments(docs, N_SHARDS)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", keep_target_mix),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
