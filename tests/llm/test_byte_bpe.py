import base64
import functools
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm import byte_bpe
from edgeloom.llm.byte_bpe import (
    ByteBpe,
    decode_documents,
    encode_documents,
    read_tokenizer_json,
)
from tests.llm.corpus import sort_rows, create_documents_df, prose, vocabulary

# Pre-tokenization regex for the rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


@functools.cache
def by_ranks(name):
    lines = (line.split() for line in Path(vocabulary(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@functools.cache
def tokenizer(name):
    return ByteBpe(read_tokenizer_json(vocabulary(name)))


def test_ids_and_offsets_match_reference_tokenizer(spark, rows, library):
    encodings = [(id_, library.encode(text or "")) for id_, text, _ in rows]
    expected = [
        (id_, e.ids, [start for start, _ in e.offsets], [end for _, end in e.offsets])
        for id_, e in encodings
    ]
    encoded = encode_documents(
        create_documents_df(spark, rows), vocabulary("byte_bpe_50k.json")
    )
    assert sort_rows(encoded) == sort_rows(expected)


def test_rank_file_encoding_matches_tiktoken_and_round_trips(spark, rows):
    path = vocabulary(RANK_FILES[0])
    encoded = encode_documents(create_documents_df(spark, rows), path, offsets=False)
    decoded = decode_documents(
        encoded.selectExpr("*", "ids AS `a.b`", "1 AS decoded"), path
    )
    texts = [(id_, text or "") for id_, text, _ in rows]
    encode = by_ranks(RANK_FILES[0])
    assert sort_rows(decoded) == sort_rows(
        (id_, encode(text), text.encode(), text) for id_, text in texts
    )


@pytest.mark.parametrize("name", RANK_FILES)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from(" \n\t'stlreé1².,-\u00a0\u0085я日😀\x1f\u0301")),
        min_size=1,
    )
)
def test_pretokenization_preserves_token_ids(name, texts):
    ids, bounds = tokenizer(name).encode(pa.array(texts))
    actual = [ids[start:stop].tolist() for start, stop in zip(bounds, bounds[1:])]
    assert actual == [by_ranks(name)(text) for text in texts]


def test_pretokenization_matches_regex_for_low_code_points():
    text = "".join(f"a{c} b{c}. {c}'s{c}\n" for c in map(chr, range(0x3100)))
    ids, _ = tokenizer(RANK_FILES[0]).encode(pa.array([text]))
    assert ids.tolist() == by_ranks(RANK_FILES[0])(text)


def test_cache_collisions_and_evictions_preserve_token_ids(monkeypatch, ids_of):
    monkeypatch.setattr(byte_bpe, "_MAX_REMEMBERED_BYTES", 5000)
    monkeypatch.setattr(byte_bpe, "_SLOT_BITS", 5)
    small_cache_tokenizer = ByteBpe(
        read_tokenizer_json(vocabulary("byte_bpe_50k.json"))
    )
    for text in map(prose, range(8)):
        assert small_cache_tokenizer.encode(pa.array([text]))[0].tolist() == ids_of(
            text
        )


def test_partial_utf8_and_unknown_ids_decode_to_replacement_characters(spark, ids_of):
    ids = ids_of("a😀")
    token_rows = [
        (0, ids),
        (1, ids[:-1]),
        (2, ids[-1:]),
        (3, [None, -5, 10**6]),
        (4, None),
    ]
    df = spark.createDataFrame(token_rows, "n int, ids array<int>")
    full, head, tail, unknown, null = sort_rows(
        decode_documents(df, vocabulary("byte_bpe_50k.json"))
    )
    assert head[1] + tail[1] == full[1] and full[2] == "a😀"
    assert (head[2], unknown[2], null[2]) == ("a\ufffd", "\ufffd" * 3, "")


def test_invalid_utf8_is_replaced_before_encoding(spark, ids_of):
    docs = spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text")
    assert encode_documents(
        docs, vocabulary("byte_bpe_50k.json")
    ).first().ids == ids_of("a\ufffdb")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(vocabulary("word_bpe_49k.json"))
