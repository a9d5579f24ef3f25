"""Predefined queries that run each operator on a directory's ``documents`` or ``pages`` table.

Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable. A SQL constant next to a query is its DuckDB reference implementation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.byte_bpe import encode_documents
from edgeloom.llm.hash_index import find_exact_duplicates
from edgeloom.llm.jaccard_join import find_near_duplicates
from edgeloom.llm.language_id import fit_language_model, identify_languages
from edgeloom.llm.packing import pack_documents
from edgeloom.llm.quality_rules import apply_quality_rules
from edgeloom.llm.token_counts import count_tokens
from edgeloom.llm.token_files import read_token_files, write_token_files
from edgeloom.llm.url_filter import apply_url_rules
from edgeloom.llm.weak_labels import fit_quality_model, score_quality
from edgeloom.plans.workspace import ScratchDirectory
from edgeloom.sources.tables import read_table

CONTEXT_LIMIT = 4096

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
_URL_RULE_VALUES = f"VALUES {', '.join(map(str, URL_RULES))}"


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token files, read them back and summarize each document."""
    path = f"{ScratchDirectory(spark).path}/tokens"
    vocab_path = get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), path, vocab_path, end_id=0
    )
    tokens_df = read_token_files(spark, path)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 80% of their five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed ``CONTEXT_LIMIT``."""
    model_path = get_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), model_path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests to compare against another tokenizer."""
    vocab_path = get_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    docs_df = read_table(spark, data_dir, "documents")
    return encode_documents(docs_df, vocab_path, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(ends, -1), 0)) AS n_chars",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the corpus and use it to score every document."""
    docs_df = read_table(spark, data_dir, "documents")
    return score_quality(docs_df, fit_quality_model(docs_df))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each document and list the text quality rules it fails."""
    verdicts_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return verdicts_df.withColumn("failed_rules", F.array_join("failed_rules", ","))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest one (highest ``doc_id``) with the same text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = """
WITH texts AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS normalised
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(normalised) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY normalised)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``."""
    rules_df = spark.sql(_URL_RULE_VALUES).toDF("verdict", "host", "path")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS ({_URL_RULE_VALUES}),
parsed AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page.*, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parsed page LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, rules.verdict
    FROM rules
    WHERE ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
    ORDER BY length(rules.host || rules.path) DESC
    LIMIT 1
) best ON true
"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return each piece's position."""
    return build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def build_training_pieces(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its ids and checksum."""
    pieces_df = pack_documents(
        docs_df, get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=1
    )
    return pieces_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(cast(doc_id AS string)) % 4 <=> 2")
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
