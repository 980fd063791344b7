"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near-duplicates, sample to the target mixture weights, and
pack the sample into sequences. Each stage takes the Spark session, the previous stage's output and
the input table directory. All but the last return rows of ``documents``, passing any extra columns
through unchanged. Every stage processes the full text and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from civitally.llm.jobs import (
    build_balanced_mix,
    packed_sequences,
    read_table,
    train_toxicity_grammar,
)
from civitally.llm.near_duplicates import drop_near_duplicates
from civitally.llm.toxicity.grammar import drop_toxic
from civitally.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a grammar trained on the labels in ``sf_dir``. Keep empty ones."""
    return drop_toxic(
        docs, train_toxicity_grammar(read_table(spark, sf_dir, "documents"), sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each near-duplicate cluster.

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents into a balanced mix. A null source or language is treated as empty."""
    return build_balanced_mix(docs).where("selected").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences. Skip documents with no words."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
