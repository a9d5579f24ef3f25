import collections
import random

import pytest
from pyspark.sql import functions as F

from edgeloom.operators import block_matching, learning, matching, overlaps
from edgeloom.operators.augmentation import augment_matching, find_augmentable_edges
from edgeloom.operators.cooccurrence import match_by_cooccurrence
from edgeloom.operators.graph import simple_edges
from edgeloom.operators.repair import merge_matchings
from edgeloom.plans.snapshots import snapshot
from tests import graphs, models
from tests.graphs import collect_sorted, table

WEIGHT_SCHEMA = "id bigint, weight double"


@pytest.mark.parametrize("smallest", [10**6, 1], ids=["all at once", "in stretches"])
def test_sliced_sweep_matches_sequential_greedy_per_graph(spark, slices_of, smallest):
    rng = random.Random(1)
    # The graphs share vertex IDs so that any leakage between them fails the test.
    rows = [
        (f"g{n}", *edge, rng.randrange(12))
        for n in range(25)
        for edge in rng.sample(graphs.random_graph(30, 200, 0), rng.randrange(1, 90))
    ]
    rows += [("hub", *edge, rng.randrange(12)) for edge in graphs.mixed_graph(1)]
    slices_of(100, at_least=smallest)
    edges = table(spark, rows, "name string, src bigint, dst bigint, score int")
    result = collect_sorted(
        matching.resolve_matching(edges, [F.desc("score")], ["name"])
    )
    for name, graph_rows in models.group_by_first(rows).items():
        scores = {(a, b): value for a, b, value in graph_rows}
        expected = models.greedy_matching(
            scores, lambda edge, scores=scores: -scores[edge]
        )
        assert [row[1:3] for row in result if row[0] == name] == expected


def test_path_graph_takes_about_one_pass_per_slice(spark, slices_of, caplog):
    slices_of(1000)
    caplog.set_level("INFO", "edgeloom.plans.peeling")
    path_edges = graphs.path(range(3001))
    assert (
        collect_sorted(matching.resolve_matching(table(spark, path_edges)))
        == path_edges[::2]
    )
    assert 3 <= len(caplog.records) <= 5


def test_matching_preserves_input_columns(spark):
    edges = table(
        spark,
        [(0, 1, 2, "a"), (1, 2, 1, None)],
        "src int, dst int, rank int, id string",
    )
    assert collect_sorted(matching.resolve_matching(edges, ["rank"])) == [
        (1, 2, 1, None)
    ]


def test_matching_excludes_self_loops_and_duplicates(spark):
    edges = table(spark, [(0, 0), (1, 2), (1, 2), (3, 3)])
    assert collect_sorted(matching.resolve_matching(edges)) == [(1, 2)]


@pytest.mark.parametrize(
    ("weights", "expected"),
    [
        ([(0, 0.1), (1, 0.2), (2, 0.3)], [(0, 1), (2, 3)]),
        ([(0, 0.5), (1, None), (2, 0.5)], [(1, 2)]),
    ],
)
def test_greedy_matching_prioritizes_lowest_source_weight(spark, weights, expected):
    edges = table(spark, graphs.path(range(4)))
    result = matching.greedy_matching(edges, table(spark, weights, WEIGHT_SCHEMA))
    assert collect_sorted(result) == expected


def test_random_matching_depends_only_on_seed(spark, slices_of):
    edges = graphs.mixed_graph(2)
    baseline = collect_sorted(matching.random_matching(table(spark, edges)))
    models.assert_maximal_matching(edges, baseline)
    assert (
        collect_sorted(matching.random_matching(table(spark, edges), seed=-1))
        != baseline
    )
    slices_of(30, at_least=1)
    shuffled_df = simple_edges(
        table(spark, graphs.make_dirty_edges(edges, 2)).repartition(5)
    )
    assert collect_sorted(matching.random_matching(shuffled_df)) == baseline


def test_source_boundary_of_star_includes_all_edges(spark):
    star = graphs.star(0, [1, 2, 3])
    sources, boundary = block_matching.greedy_source_boundary(table(spark, star))
    assert (collect_sorted(sources), collect_sorted(boundary)) == ([(0,)], star)


def test_edge_with_single_shared_free_neighbor_is_not_augmentable(spark):
    edges = table(spark, [*graphs.clique([0, 1, 2]), *graphs.clique([5, 6, 7]), (5, 8)])
    pairs = snapshot(table(spark, [(0, 1), (5, 6)]))
    assert collect_sorted(find_augmentable_edges(edges, pairs)) == [(5, 6, 2, 1)]


def test_augmentation_resolves_conflicts_over_free_vertices(spark):
    pairs = [(n, n + 1) for n in range(0, 40, 2)]
    edges = [
        *pairs,
        *((matched, free) for matched in range(40) for free in range(100, 111)),
    ]
    augmented = collect_sorted(
        augment_matching(table(spark, edges), snapshot(table(spark, pairs)))
    )
    models.assert_maximal_matching(edges, augmented)
    assert len(augmented) == 25 and models.endpoints(pairs) <= models.endpoints(
        augmented
    )


def test_merge_keeps_larger_matching_per_component(spark, slices_of):
    ids = graphs.random_ids(130, 4)
    long_path = graphs.path(ids[:100])
    cycle = graphs.cycle(ids[100:120])
    short_path = graphs.path(ids[120:124])
    first = [*long_path[1::2], *cycle[::2], *short_path[::2]]
    second = [*long_path[::2], *cycle[1::2], *short_path[1::2]]
    slices_of(40)
    merged = merge_matchings(table(spark, first), table(spark, second))
    assert collect_sorted(merged) == sorted(
        [*long_path[::2], *cycle[::2], *short_path[::2]]
    )


@pytest.mark.parametrize("window", [1, 16])
def test_windowed_cooccurrence_matching_is_exact_for_large_baskets(spark, window):
    rng = random.Random(5)
    items = graphs.random_ids(30, 5)
    baskets = [rng.sample(items, size) for size in [22, 9, 8, *[2, 3] * 4]]
    pair_counts = collections.Counter(
        pair for basket in baskets for pair in graphs.clique(basket)
    )
    expected = models.greedy_matching(pair_counts, lambda pair: -pair_counts[pair])
    rows = [
        (n, item)
        for n, basket in enumerate(baskets)
        for item in [*basket, basket[0], None]
    ]
    basket_items = table(spark, rows, "basket bigint, id bigint")
    result = match_by_cooccurrence(basket_items, max_listed_basket=3, window=window)
    assert collect_sorted(result) == [(*pair, pair_counts[pair]) for pair in expected]


def test_large_basket_is_matched_without_enumerating_all_pairs(spark):
    basket_items = spark.range(20_000).selectExpr("0L AS basket", "id")
    assert collect_sorted(match_by_cooccurrence(basket_items, window=2)) == [
        (n, n + 1, 1) for n in range(0, 20_000, 2)
    ]


def test_repeated_overlaps_require_at_least_two_shared_baskets(spark):
    # Each grid row and column share one item. The number of additional baskets varies by item.
    rng, items = random.Random(6), range(900)
    baskets = [
        *(items[n::30] for n in range(30)),
        *(items[n : n + 30] for n in items[::30]),
    ]
    baskets += [rng.sample(items, 40) for _ in range(5)]
    baskets += [{0, rng.randrange(9), rng.choice(items)} for _ in range(50)]
    pair_counts = collections.Counter(
        (a, b) for basket in baskets for a in basket for b in basket
    )
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    basket_items = table(spark, rows, "basket bigint, id bigint")
    overlap_rows = collect_sorted(overlaps.find_repeated_overlaps(basket_items))
    assert overlap_rows == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n > 1
    )
    assert len(overlap_rows) < len(pair_counts) / 20
    expected = models.greedy_matching(
        models.simplify_edges(pair_counts), lambda pair: -pair_counts[pair]
    )
    result = match_by_cooccurrence(basket_items, max_listed_basket=2, window=40)
    assert collect_sorted(result) == [(*pair, pair_counts[pair]) for pair in expected]


def test_salted_self_join_distributes_skewed_baskets_across_partitions(spark):
    item_baskets = snapshot(
        spark.range(3000).selectExpr("id", "array(1, 2) AS baskets")
    ).frame
    partition_stats = (
        overlaps._salted_self_join(item_baskets)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    counts = [row["count"] for row in partition_stats]
    assert sum(counts) == 3000 * 2999 / 2 and max(counts) < sum(counts) / 3


def test_binning_training_examples_approximates_exact_risks(spark):
    edges = graphs.random_graph(900, 1500, 7)
    edges_df = table(spark, edges)
    training_matching = table(spark, models.greedy_matching(edges))
    binned, exact = (
        collect_sorted(
            learning.predict_unmatched_risk(edges_df, training_matching, width)
        )
        for width in (0.5, 0)
    )
    assert (
        0 < sum(abs(a[-1] - b[-1]) for a, b in zip(binned, exact)) < 0.02 * len(exact)
    )


def test_edges_are_sorted_once_for_all_group_counts(spark, monkeypatch):
    edges = table(spark, graphs.random_graph(20, 50, 5))
    weights = edges.selectExpr("src AS id", "pmod(src, 7) / 7 AS weight").distinct()
    expected = [
        (k, *row)
        for k in (1, 3)
        for row in collect_sorted(
            block_matching.select_in_blocks(edges, "greedy", k, weights).selected
        )
    ]
    sort_sizes, original_ranked = [], matching.ranked

    def ranked_spy(df, order):
        sort_sizes.append(df.count())
        return original_ranked(df, order)

    monkeypatch.setattr(matching, "ranked", ranked_spy)
    combined = block_matching.select_in_blocks(edges, "greedy", [1, 3], weights)
    assert collect_sorted(combined.selected) == expected and sort_sizes == [50]
