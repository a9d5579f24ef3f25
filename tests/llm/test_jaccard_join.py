import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from edgeloom.llm import jaccard_join
from edgeloom.llm.gram_sets import NgramSets
from edgeloom.llm.jaccard_join import (
    SimilarityConfig,
    choose_banding,
    drop_near_duplicates,
    find_near_duplicates,
)
from edgeloom.llm.words import Words
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    replace_words,
    to_document_rows,
    prose,
)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_clusters(rows, n=5, threshold=Fraction(4, 5)):
    sets = [shingles(row[1], n) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for i, j in itertools.combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        is_similar = overlap and overlap >= threshold * (
            len(sets[i]) + len(sets[j]) - overlap
        )
        if is_similar or (rows[i][1] or "") == (rows[j][1] or ""):
            n_links[i] += 1
            n_links[j] += 1
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    cluster_ids = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in clusters
    ]
    return sort_rows(
        (row[0], cluster_id, link_count, len(members), row[0] == cluster_id)
        for row, cluster_id, link_count, members in zip(
            rows, cluster_ids, n_links, clusters
        )
    )


def make_near_duplicates():
    """Build a dense cluster, a chain with dissimilar ends, many exact copies and non-duplicates."""
    dense_cluster = [replace_words(prose(1), n, 3 * n) for n in range(60)]
    chain = [
        replace_words(prose(2, 200), *range(0, 10 * n, 10)) for n in range(0, 20, 3)
    ]
    shared_prefix_texts = [prose(3, 80) + " " + prose(n, 30) for n in range(10, 30)]
    return to_document_rows(
        [
            *dense_cluster,
            *chain,
            *shared_prefix_texts,
            *[dense_cluster[0]] * 150,
            "One two",
            "one  TWO",
            "one",
        ]
    )


def make_text_variants(seed, count, edit_counts):
    """Generate variants of one text, drawing the number of replaced words from ``edit_counts``."""
    rng = random.Random(seed)
    words = prose(seed, 150).split()
    texts = []
    for variant_id in range(count):
        positions = rng.sample(range(len(words)), rng.choice(edit_counts))
        texts.append(
            " ".join(
                f"v{variant_id}" if n in positions else word
                for n, word in enumerate(words)
            )
        )
    return texts


@pytest.fixture
def texts_in_tiles(monkeypatch):
    """Record how many text copies each join sends to tiles for pairwise verification."""
    original_verify, counts = jaccard_join._verify, []

    def verify_spy(candidates, config):
        counts.append(candidates.selectExpr("explode(blocks)").count())
        return original_verify(candidates, config)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    return counts


def test_matches_brute_force_on_edge_cases(spark, rows):
    assert sort_rows(
        find_near_duplicates(create_documents_df(spark, rows))
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize("block_nodes", [4, 512])
def test_links_and_clusters_are_independent_of_tile_size(spark, slices_of, block_nodes):
    slices_of(20 * block_nodes)
    rows = make_near_duplicates()
    clusters = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(block_nodes=block_nodes)
    )
    assert sort_rows(clusters) == brute_force_clusters(rows)


def test_prunes_templated_pages_from_large_buckets_without_losing_links(
    spark, monkeypatch
):
    pages = [f"{prose(0, 150)} {prose(n, 50)}" for n in range(1, 700)]
    rows = to_document_rows(
        [*pages, replace_words(pages[0], 170), prose(0, 150), f"{prose(0, 150)} more"]
    )
    original_prune = jaccard_join._without_loners
    large_bucket_node_counts = []

    def prune_spy(bucket_entries, *args):
        remaining = original_prune(bucket_entries, *args)
        for entries in (bucket_entries, remaining):
            large_bucket_node_counts.append(
                entries.filter(jaccard_join._IS_LARGE_BUCKET)
                .select("node")
                .distinct()
                .count()
            )
        return remaining

    monkeypatch.setattr(jaccard_join, "_without_loners", prune_spy)
    assert sort_rows(
        find_near_duplicates(create_documents_df(spark, rows))
    ) == brute_force_clusters(rows)
    assert large_bucket_node_counts[0] > 650 and large_bucket_node_counts[1] == 4


def test_counts_dense_cluster_links_without_pairwise_verification(
    spark, texts_in_tiles
):
    docs = create_documents_df(
        spark, to_document_rows(make_text_variants(1, 3000, [1]))
    )
    clusters = find_near_duplicates(docs, SimilarityConfig(block_nodes=32))
    assert sort_rows(clusters) == sort_rows(
        (n, 0, 2999, 3000, n == 0) for n in range(3000)
    )
    assert texts_in_tiles == [0]


def test_sparse_clusters_keep_all_links_and_deduplicate_with_fewer_tiles(
    spark, texts_in_tiles
):
    variants = (
        make_text_variants(2, 400, [1, 2, 3])
        + make_text_variants(3, 200, [1, 2])
        + make_text_variants(2, 3, [7])
    )
    rows = to_document_rows(variants + variants[::7])
    config = SimilarityConfig(block_nodes=32)
    docs = create_documents_df(spark, rows)
    expected = brute_force_clusters(rows)
    assert sort_rows(find_near_duplicates(docs, config)) == expected
    deduped = drop_near_duplicates(docs, config).select("doc_id")
    assert sort_rows(deduped) == sort_rows(
        {(cluster_id,) for _, cluster_id, *_ in expected}
    )
    assert 4 * texts_in_tiles[1] < texts_in_tiles[0]


@pytest.mark.parametrize("least", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10)])
def test_all_pairs_near_cluster_centre_are_linked(least):
    texts = make_text_variants(4, 200, range(8))
    texts += [" ".join(text.split()[n:]) for n, text in enumerate(texts[:60])]
    texts += [f"{text} {prose(n, n)}" for n, text in enumerate(texts[:60])]
    sets = NgramSets(pa.array(texts), 5)
    is_near = sets.near_centre(np.arange(len(texts)) < 9, least)
    assert 20 < is_near.sum() < len(texts)
    assert sets.links(least)[is_near][:, is_near].sum() == is_near.sum() * (
        is_near.sum() - 1
    )


def test_custom_ngram_size_and_threshold(spark):
    rows = make_near_duplicates()[55:95]
    clusters = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(n=2, threshold=0.55)
    )
    assert sort_rows(clusters) == brute_force_clusters(rows, 2, Fraction(11, 20))


def test_finds_pairs_at_threshold_but_not_below(spark):
    def make_text(pair_id, n_grams):
        return " ".join(f"w{pair_id}x{n}" for n in range(n_grams + 4))

    texts = [
        make_text(pair_id, size)
        for pair_id in range(600)
        for size in (100, 80 - pair_id % 2)
    ]
    linked = find_near_duplicates(
        create_documents_df(spark, to_document_rows(texts))
    ).filter("n_links = 1")
    assert {row.doc_id for row in linked.collect()} == {
        n for n in range(1200) if n % 4 < 2
    }


@pytest.mark.parametrize("threshold", [0.02, 0.5, 0.8, 0.95, 1.0])
def test_banding_uses_minimum_bands_for_target_recall(threshold):
    n_bands, rows_per_band = choose_banding(threshold, 0.999)
    band_miss_prob = 1 - threshold**rows_per_band
    assert band_miss_prob**n_bands <= 0.001 < band_miss_prob ** (n_bands - 1)


def test_ngram_ids_do_not_collide_for_large_vocabulary():
    texts = [" ".join(map(str, range(start, start + 20_000))) for start in (0, 5000)]
    ngram_ids, _ = Words.of(pa.array(texts)).gram_sets(5)
    assert (len(ngram_ids), len(set(ngram_ids))) == (2 * 19_996, 24_996)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, rows):
    docs = create_documents_df(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and set(sort_rows(deduped)) <= set(
        sort_rows(docs)
    )
    clusters = brute_force_clusters(rows)
    assert deduped.count() == sum(Fraction(1, size) for _, _, _, size, _ in clusters)
    assert {row.doc_id for row in deduped.collect()} == {
        cluster_id for _, cluster_id, *_ in clusters
    }


def test_drop_near_duplicates_avoids_joining_clusters_to_all_rows(spark, monkeypatch):
    first, second, third = (prose(n, 200) for n in range(3))
    rows = [(5, first), (5, first), (None, first), (9, replace_words(first, 7))]
    rows += [(None, second), (None, second), (None, replace_words(second, 7))]
    rows += [
        (None, third),
        (-(2**63), replace_words(third, 7)),
        (4, replace_words(third, 7)),
    ]
    join_keys = []
    original_join = jaccard_join.join_groups
    monkeypatch.setattr(
        jaccard_join,
        "join_groups",
        lambda *args: join_keys.append(args[2]) or original_join(*args),
    )
    deduped = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    assert sort_rows(deduped.select("doc_id")) == sort_rows(
        [(5,), (None,), (-(2**63),)]
    )
    assert not {"component", "digest"} & set(join_keys)
