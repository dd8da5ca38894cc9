"""Pipeline that converts raw documents into training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Every stage except the last preserves its input columns, including any extra ones.
Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from veedor.llm import packing, repeats
from veedor.llm.decontamination import drop_contaminated
from veedor.llm.frames import workspace
from veedor.llm.near_duplicates import drop_near_duplicates
from veedor.llm.quality import drop_low_quality
from veedor.llm.queries import END_OF_DOCUMENT, read_table, tokenizer_path
from veedor.operators.staging import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster; a text with no words forms its own cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, drop documents left empty, and recompute ``n_chars``.

    Rows with no ID or text are not trimmed.
    """
    trimmed_df = repeats.drop_spans(docs, repeats.find_repeats(docs))
    return trimmed_df.withColumn("n_chars", length("text").cast("long"))


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table; rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into token ID sequences; null text yields only the end token."""
    sequences_df = packing.pack(docs, tokenizer_path(), END_OF_DOCUMENT)
    return sequences_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_overlaps),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with workspace(spark) as checkpoint:
        for stage_fn in filter_stages:
            docs = checkpoint(stage_fn(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
