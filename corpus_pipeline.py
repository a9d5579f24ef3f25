"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is written as Parquet to the
shared checkpoint directory and read back, so losing an executor never recomputes an earlier stage.
See each operator for how it handles null texts, duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.llm.hash_index import drop_exact_duplicates
from edgeloom.llm.jaccard_join import drop_near_duplicates
from edgeloom.llm.language_id import drop_unidentified_languages, fit_language_model
from edgeloom.llm.quality_rules import filter_by_quality_rules
from edgeloom.llm.queries import build_training_pieces
from edgeloom.plans.workspace import ScratchDirectory
from edgeloom.sources.tables import read_table


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality_rules(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts it cannot identify.

    Classification uses only the text, so a null or incorrect ``lang`` does not drop a document.
    """
    return drop_unidentified_languages(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts sharing 80% of their five-word shingles and keep each cluster's smallest id."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split token ids into pieces that pack 2048-token sequences, grouping similar documents."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``, and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        scratch_dir = ScratchDirectory(spark)
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir.path}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir.path}/{name}")
        if previous_dir:
            previous_dir.remove()
        previous_dir = scratch_dir
    return docs
