from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from edgeloom.llm import token_counts
from edgeloom.llm.token_counts import CountingTransducer, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_documents_df,
    prose,
    vocabulary,
)


@pytest.fixture(scope="module")
def model():
    return Path(vocabulary("piece_bpe_32k.model")).read_bytes()


@pytest.fixture(scope="module")
def pieces(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module", params=[3, 128], ids="chunks_of_{}".format)
def transducer(request, model):
    return CountingTransducer(model, request.param)


def assert_token_counts(transducer, tokenizer, texts):
    assert transducer.count(texts).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_counts_match_sentencepiece(spark, rows, pieces):
    texts = [(id_, text or "") for id_, text, _ in rows]
    expected = [
        (id_, len(text.encode()), len(pieces.encode(text))) for id_, text in texts
    ]
    counts_df = count_tokens(
        create_documents_df(spark, rows), vocabulary("piece_bpe_32k.model")
    )
    assert sort_rows(counts_df) == sort_rows(expected)


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text() | st.text(" \nathe=-.▁ing"), min_size=1))
def test_counts_match_for_arbitrary_text(transducer, pieces, texts):
    assert_token_counts(transducer, pieces, texts)


def test_counts_match_for_concatenated_vocabulary_pieces(transducer, pieces):
    texts = [
        "".join(pieces.id_to_piece(list(range(n, len(pieces), 1000))))
        for n in range(1000)
    ]
    assert_token_counts(transducer, pieces, texts[::10])


def test_counts_match_for_repeated_patterns_spanning_chunks(transducer, pieces):
    patterns = ["a", "=", " ", "ab", "-*", "0"]
    assert_token_counts(
        transducer,
        pieces,
        ["x" * n + pattern * 4001 for pattern in patterns for n in range(3)],
    )


def test_state_is_preserved_across_scans_and_recompilations(model, pieces, monkeypatch):
    monkeypatch.setattr(token_counts, "_CHUNKS_PER_SCAN", 5)
    monkeypatch.setattr(token_counts, "_MAX_TRANSITIONS", 50)
    monkeypatch.setattr(token_counts, "_TABLE_BITS", 4)
    assert_token_counts(
        CountingTransducer(model, 7), pieces, [*EDGE_CASE_TEXTS[1:], prose(1)]
    )
