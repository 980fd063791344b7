"""Jobs that run the operators with production settings on a folder of corpus tables.

The tables are ``documents``, ``labels``, ``embeddings`` and ``pages``, each in ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.llm.columns import fingerprint, text_or_empty, word_count
from civitally.llm.licences.scan import scan_licences
from civitally.llm.mixing import Margin, keyword_topic, mix
from civitally.llm.near_duplicates import near_duplicate_classes
from civitally.llm.neighbours import build_index, nearest_neighbours
from civitally.llm.packing import pack_best_fit
from civitally.llm.pivots import link_similar_vectors
from civitally.llm.token_counts import count_tokens
from civitally.llm.toxicity.grammar import THRESHOLD, Grammar, score_toxicity
from civitally.llm.toxicity.learning import fit_grammar
from civitally.llm.warc.archives import GAP, read_archives, write_archives
from civitally.sources.files import remove_at_exit
from civitally.sources.scratch import new_scratch_path

CONTEXT_TOKENS = 2_048
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours, excluding self, of each vector with an id divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    neighbours = nearest_neighbours(
        build_index(embeddings), embeddings.where("vec_id % 100 = 0")
    )
    return neighbours.toDF("query_id", "rank", "vec_id", "score").orderBy(
        "query_id", "rank"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster same-label vectors at 0.93 cosine similarity, with link counts and a ``kept`` flag."""
    linked = link_similar_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )
    return linked.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split used to evaluate accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_grammar(documents: DataFrame, folder: str) -> Grammar:
    """Fit the toxicity grammar on the labels in ``folder``, excluding the holdout split."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return fit_grammar(documents, labels.where(~is_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, prediction (score >= 0.7) and matched clause count."""
    documents = read_table(spark, folder, "documents")
    toxicity = score_toxicity("text", train_toxicity_grammar(documents, folder))
    return documents.select("doc_id", toxicity.alias("judged")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "judged.score",
        (F.col("judged.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("judged.clauses").alias("n_clauses"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences as an SPDX expression, or null if none is detected."""
    return scan_licences(read_table(spark, folder, "documents")).selectExpr(
        "id AS doc_id",
        "nullif(array_join(licences, ' AND '), '') AS licence",
        "size(licences) AS n_licences",
        "is_licence_text",
        "digest",
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    clusters = near_duplicate_classes(read_table(spark, folder, "documents"))
    return clusters.selectExpr("id AS doc_id", "class_id", "id = class_id AS kept")


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``output`` and read them back, failing on corruption.

    Without ``output``, the archives go to the shared scratch folder and are deleted on exit.
    """
    archive_path = output or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    if output is None:
        remove_at_exit(spark, archive_path)
    error_message = F.format_string("%s at byte %d of %s", "reason", "offset", "file")
    corruption_check = F.when(F.col("record_type") == GAP, F.raise_error(error_message))
    return read_archives(spark, archive_path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        corruption_check.otherwise(F.col("record_type")).alias("record_type"),
        "refers_to",
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = Path(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path
    ).selectExpr(
        "id AS doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def build_balanced_mix(documents: DataFrame) -> DataFrame:
    """Sample half of the corpus by word count using ``mix``.

    Rebalancing is strongest by source, weaker by language and slight by topic.
    """
    margins = [
        Margin("source", exponent=0.5),
        Margin("lang", exponent=0.7),
        Margin(keyword_topic("text"), exponent=0.95),
    ]
    return mix(documents, margins, word_count("text"), fraction=0.5)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated probability and selection flag from ``build_balanced_mix``."""
    return build_balanced_mix(read_table(spark, folder, "documents")).select(
        "document.doc_id",
        "document.source",
        "document.lang",
        F.col("cell")[2].alias("topic"),
        word_count("document.text").alias("n_tokens"),
        "probability",
        "selected",
    )


def packed_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-word sequences, keeping duplicate texts in separate sequences."""
    text_hash = fingerprint(F.lower(F.trim(text_or_empty("text"))))
    packed = pack_best_fit(
        documents, word_count("text"), text_hash, capacity=CONTEXT_TOKENS
    )
    return packed.withColumnsRenamed(
        {"id": "doc_id", "start": "token_start", "length": "n_tokens"}
    )


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position that ``packed_sequences`` assigns to each document chunk."""
    return packed_sequences(read_table(spark, folder, "documents"))
