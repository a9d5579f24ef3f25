"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

import hashlib
import itertools
import zlib

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from edgeloom.llm import queries
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    replace_words,
    junk,
    prose,
    vocabulary,
)
from tests.llm.test_byte_bpe import by_ranks
from tests.llm.test_jaccard_join import (
    brute_force_clusters as similarity_by_brute_force,
)
from tests.llm.test_quality import expected_base_counts


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def sql(folder):
    connection = duckdb.connect()
    for name in ("documents", "pages", "labels"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def texts(sql):
    return dict(sql("SELECT doc_id, text FROM documents ORDER BY doc_id"))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicate_groups(spark, folder, sql):
    assert sort_rows(queries.exact_duplicate_groups(spark, folder)) == sort_rows(
        sql(queries.EXACT_DUPLICATE_GROUPS_SQL)
    )


def test_url_verdicts(spark, folder, sql):
    assert sort_rows(queries.url_verdicts(spark, folder)) == sort_rows(
        sql(queries.URL_VERDICTS_SQL)
    )


def test_token_file_contents(spark, folder, texts, ids_of):
    ids = [ids_of(text) + [0] for text in texts.values()]
    start_offsets = itertools.accumulate(map(len, ids), initial=0)
    expected = zip(texts, start_offsets, map(len, ids), map(checksum, ids))
    assert sort_rows(queries.token_file_contents(spark, folder)) == sort_rows(expected)


def test_near_duplicate_classes(spark, folder, texts):
    expected = similarity_by_brute_force(list(texts.items()))
    assert sort_rows(queries.near_duplicate_classes(spark, folder)) == expected


def test_document_token_counts(spark, folder, texts):
    tokenizer = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    counts = {id_: len(tokenizer.encode(text)) for id_, text in texts.items()}
    expected = [
        (id_, len(texts[id_].encode()), n, n > 4096) for id_, n in counts.items()
    ]
    assert sort_rows(queries.document_token_counts(spark, folder)) == sort_rows(
        expected
    )


def test_encoding_digests(spark, folder, texts):
    expected = [
        (id_, len(ids), sha256(" ".join(map(str, ids))), sha256(text), len(text))
        for id_, text in texts.items()
        for ids in [by_ranks("byte_bpe_50k.tiktoken")(text)]
    ]
    assert sort_rows(queries.encoding_digests(spark, folder)) == sort_rows(expected)


def test_quality_rule_verdicts(spark, folder, texts):
    verdicts_df = queries.quality_rule_verdicts(spark, folder)
    expected = [(id_, *expected_base_counts(text)) for id_, text in texts.items()]
    assert sort_rows(verdicts_df.drop("kept", "failed_rules")) == sort_rows(expected)
    assert verdicts_df.filter("kept AND base_failed").isEmpty()


@pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.quality_rule_verdicts]
)
def test_quality_predictions_agree_with_held_out_labels(spark, folder, sql, query):
    predictions = dict(query(spark, folder).select("doc_id", "kept").collect())
    labels = sql("SELECT doc_id, quality FROM labels")
    assert np.mean([predictions[id_] == quality for id_, quality in labels]) > 0.92


def test_packed_pieces(spark, folder, texts, ids_of):
    ids = {id_: ids_of(text) + [1] for id_, text in texts.items()}
    pieces = queries.packed_pieces(spark, folder).collect()
    total_tokens = sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert max(piece.sequence_id for piece in pieces) == (total_tokens - 1) // 2048


def test_language_predictions(spark, folder, sql):
    languages = dict(sql("SELECT doc_id, lang FROM documents"))
    rows = queries.language_predictions(spark, folder).collect()
    held_out = [(id_, zlib.crc32(str(id_).encode()) % 4 == 2) for id_ in languages]
    assert sort_rows(row[:2] for row in rows) == sort_rows(held_out)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_each_stage_drops_expected_documents(spark):
    rows = [
        (n, prose(n, 200, lang), lang) for n, lang in enumerate(["en", "de", "fr"] * 8)
    ]
    # Add low-quality text, text mapped to Cyrillic, an exact duplicate and a near-duplicate.
    rows += [
        (30, junk(0), "en"),
        (31, prose(50, 40).translate({n: n + 975 for n in range(97, 123)}), None),
        (32, rows[0][1].capitalize(), "en"),
        (33, replace_words(rows[3][1], 7), "en"),
    ]
    docs, dropped_ids = create_documents_df(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs, "").checkpoint()
        assert filtered_df.columns == docs.columns
        dropped_ids.append(
            [row.doc_id for row in docs.exceptAll(filtered_df).collect()]
        )
        docs = filtered_df
    assert dropped_ids == [[30], [31], [0], [33]]


def test_pipeline_filters_and_packs_edge_case_rows(spark, rows, tmp_path):
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed_ids_df = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").select("doc_id")
    )
    expected_ids = [-(2**63), 1000, 1001, 1002, 2000, 2001, 2001, None] if rows else []
    assert sort_rows(packed_ids_df) == sort_rows((id_,) for id_ in expected_ids)
