import itertools

import numpy as np
import pytest

from edgeloom.llm.packing import (
    assemble_sequences,
    compute_hilbert_keys,
    pack_documents,
)
from tests.llm.corpus import (
    SYLLABLES,
    sort_rows,
    create_documents_df,
    prose,
    vocabulary,
)


def run_packing(docs, sequence_length):
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"), 1, sequence_length)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("length", [64, 2048])
def test_packs_each_token_once_into_full_sequences(
    spark, rows, ids_of, slices_of, length
):
    slices_of(10)
    pieces_df = run_packing(create_documents_df(spark, rows), length)
    token_stream, rebuilt_docs = [], []
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.sequence_id, piece.offset) == divmod(len(token_stream), length)
        assert 0 < piece.length == len(ids) <= length - piece.offset
        if piece.start == 0:
            rebuilt_docs.append((piece.curve_key, piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            rebuilt_docs[-1][1],
            len(rebuilt_docs[-1][3]),
        )
        rebuilt_docs[-1][3].extend(ids)
        token_stream.extend(ids)
    expected = [(id_, ids_of(text) + [1]) for id_, text, _ in rows]
    assert sort_rows(doc[1:] for doc in rebuilt_docs) == sort_rows(
        (id_, len(ids), ids) for id_, ids in expected
    )
    assert all(a[0] <= b[0] for a, b in itertools.pairwise(rebuilt_docs))

    sequences = (
        assemble_sequences(pieces_df, 9, length).orderBy("sequence_id").collect()
    )
    assembled_ids = np.frombuffer(
        b"".join(row.ids for row in sequences), "<u4"
    ).tolist()
    assert assembled_ids == token_stream + [9] * (-len(token_stream) % length)


def test_clusters_similar_documents_regardless_of_partitioning(spark):
    languages = list(SYLLABLES) * 60
    docs = create_documents_df(
        spark, [(n, prose(n, 400, lang), lang) for n, lang in enumerate(languages)]
    )
    pieces_df = run_packing(docs, 2048)
    first_pieces = (
        pieces_df.filter("start = 0").orderBy("sequence_id", "offset").collect()
    )
    n_language_runs = len(
        list(itertools.groupby(languages[piece.doc_id] for piece in first_pieces))
    )
    assert n_language_runs < len(languages) / 8
    assert sort_rows(pieces_df) == sort_rows(run_packing(docs.repartition(7), 2048))


def test_packing_uses_shuffled_hash_join_instead_of_sort_merge_join(
    spark, capsys, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    run_packing(
        create_documents_df(spark, [(n, prose(n, 50, "en"), "en") for n in range(9)]),
        64,
    ).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
