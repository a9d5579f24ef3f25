import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm.range_coder import MAX_ALPHABET, MAX_SYMBOLS
from edgeloom.llm.token_files import (
    decode_block,
    encode_block,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import sort_rows, create_documents_df, vocabulary

RNG = np.random.default_rng(1)


def bits_per_id(ids):
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


def markov_chain(order, length=200_000):
    """Generate token IDs below 32 from a Markov chain of the given order.

    Each context has two random successors, so the entropy is about one bit per ID.
    """
    rng = np.random.default_rng(order)
    successors = rng.integers(32, size=(32,) * order + (2,))
    ids = [0] * order
    for successor_index in rng.integers(2, size=length).tolist():
        ids.append(successors[(*ids[-order:], successor_index)])
    return np.array(ids)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 300_000), min_size=1),
    st.integers(1, 60),
)
def test_block_encoding_round_trips(ids, repeats):
    bits_per_id(np.array(ids * repeats))


def test_compression_bounds_on_extreme_blocks():
    assert bits_per_id(np.zeros(MAX_SYMBOLS, np.int64)) < 0.2
    assert bits_per_id(RNG.permutation(1 << 19)) < 20
    assert bits_per_id(RNG.permutation(MAX_SYMBOLS) % MAX_ALPHABET) < 21
    assert (
        bits_per_id(
            np.where(np.arange(MAX_SYMBOLS) % 256 == 255, np.arange(MAX_SYMBOLS), 0)
        )
        < 1
    )


@pytest.mark.parametrize("order", [1, 2])
def test_context_mixing_adapts_to_markov_order(order):
    ids = markov_chain(order)
    assert bits_per_id(ids) < 1.6 < 3.5 < bits_per_id(RNG.permutation(ids))


def test_both_checksums_detect_corruption():
    block = encode_block(RNG.integers(50, size=2000))
    for position in (0, 5, 9, len(block) - 1):
        with pytest.raises(ValueError, match="damaged"):
            decode_block(
                block[:position] + bytes([block[position] ^ 1]) + block[position + 1 :]
            )
    body = block[8:12] + bytes(4) + block[16:]
    with pytest.raises(ValueError, match="does not decode"):
        decode_block(block[:4] + zlib.crc32(body).to_bytes(4, "little") + body)


@pytest.mark.parametrize("block_tokens", [3000, MAX_SYMBOLS])
def test_token_files_round_trip_in_document_order(
    spark, rows, ids_of, tmp_path, configure, block_tokens
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    docs = create_documents_df(spark, rows)
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, vocabulary("byte_bpe_50k.json"), 7, block_tokens)
    stored_rows = read_token_files(spark, path).orderBy("start").collect()

    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (id_, ids_of(text) + [7]) for id_, text, _ in rows
    )
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    end_offsets = list(itertools.accumulate(len(ids) for _, ids in actual))
    assert [(row.start, row.start + row.n_tokens) for row in stored_rows] == list(
        zip([0, *end_offsets], end_offsets)
    )
