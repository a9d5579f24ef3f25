import pytest

from edgeloom.operators import hub_first, independent_sets, random_sets
from edgeloom.operators.coloring import color_by_independent_sets
from edgeloom.operators.graph import graph_vertices, simple_edges
from edgeloom.operators.neighborhoods import VertexSets
from edgeloom.operators.repair import repair_independent_sets
from edgeloom.plans import sweeps
from tests import graphs, models
from tests.graphs import collect_sorted, table


def create_id_df(spark, ids):
    return table(spark, [(vertex,) for vertex in ids], "id bigint")


@pytest.mark.parametrize("smallest", [10**6, 1], ids=["all at once", "in stretches"])
def test_sliced_independent_set_matches_sequential_greedy(spark, slices_of, smallest):
    # The first and last vertices are both hubs whose edges span several slices.
    first = graphs.SMALLEST_ID
    last = graphs.LARGEST_ID
    edges = models.simplify_edges(
        [
            *graphs.mixed_graph(1),
            *graphs.path(range(150)),
            *graphs.star(first, range(100, 400)),
            *graphs.star(last, range(200, 400)),
        ]
    )
    slices_of(90, at_least=smallest)
    edges_df = table(spark, edges)
    result = independent_sets.ordered_independent_set(
        graph_vertices(edges_df), edges_df
    )
    expected = models.greedy_independent_set(edges, sorted(models.endpoints(edges)))
    assert collect_sorted(result) == sorted((vertex,) for vertex in expected)


@pytest.mark.parametrize("rule", [random_sets.lowest_draw, random_sets.marks_and_coins])
def test_random_independent_set_is_maximal_deterministic_and_traced(spark, rule):
    edges = graphs.random_graph(14, 22, 2)
    vertices = {*models.endpoints(edges), 9}
    extra_vertices = create_id_df(spark, [9])
    result = random_sets.maximal_independent_set(
        table(spark, edges), extra_vertices, rule=rule
    )
    rows = collect_sorted(result.vertices)
    models.assert_selection_history(edges, vertices, rows)
    for step, counts in enumerate(result.trace):
        remaining = {vertex for vertex, _, round_num in rows if round_num > step}
        n_selected = sum(
            selected and round_num == step for _, selected, round_num in rows
        )
        assert counts == (
            step,
            n_selected,
            len(remaining),
            sum(remaining.issuperset(e) for e in edges),
        )
    assert result.trace[-1].n_vertices_left == 0
    shuffled_df = simple_edges(
        table(spark, graphs.make_dirty_edges(edges, 2)).repartition(3)
    )
    rerun = random_sets.maximal_independent_set(shuffled_df, extra_vertices, rule=rule)
    assert collect_sorted(rerun.vertices) == rows


def test_hub_selection_respects_higher_priority_two_hop_neighbors(spark, slices_of):
    edges = [*graphs.star(0, [1, 2, 3, 4]), (1, 5), (2, 5), (5, 6), (6, 7)]
    slices_of(2)
    assert collect_sorted(
        hub_first.max_degree_independent_set(table(spark, edges))
    ) == [(0, 4), (6, 2)]


@pytest.mark.parametrize(
    "edges", [graphs.mixed_graph(3), graphs.random_graph(160, 330, 3)]
)
@pytest.mark.parametrize("rows_per_slice", [1000, 140, 90])
def test_sliced_hub_selection_matches_sequential_selection(
    spark, slices_of, edges, rows_per_slice
):
    slices_of(rows_per_slice)
    result = hub_first.max_degree_independent_set(table(spark, edges))
    assert collect_sorted(result) == sorted(
        step[:2] for step in models.hub_removal_order(edges)
    )


def test_overlapping_large_hubs_are_resolved_in_one_pass(spark, slices_of, caplog):
    # Each large hub shares a neighbor with the previous one, so it must be resolved after it.
    neighbors_by_hub = {
        n: [*range(1000 * n, 1000 * n + 300 - n), 1000 * (n + 1)] for n in range(1, 21)
    }
    stars = map(graphs.star, neighbors_by_hub, neighbors_by_hub.values())
    edges = [*(edge for star in stars for edge in star), *graphs.path(range(-150, 0))]
    slices_of(200, at_least=10**6)
    caplog.set_level("INFO", "edgeloom.plans.peeling")
    result = hub_first.max_degree_independent_set(table(spark, edges))
    assert collect_sorted(result) == sorted(
        step[:2] for step in models.hub_removal_order(edges)
    )
    assert [record.args[0] for record in caplog.records] == [len(edges), 149]


def test_including_isolated_vertices_makes_hub_set_maximal(spark):
    edges = table(spark, graphs.path(range(4)))
    assert collect_sorted(hub_first.max_degree_independent_set(edges)) == [(1, 2)]
    assert collect_sorted(hub_first.max_degree_independent_set(edges, True)) == [
        (1, 2),
        (3, 0),
    ]


def test_coloring_is_independent_of_slice_count(spark, slices_of):
    edges = graphs.mixed_graph(4)
    baseline = collect_sorted(color_by_independent_sets(table(spark, edges)))
    models.assert_layered_coloring(edges, baseline)
    for rows_per_slice in (200, 60):
        slices_of(rows_per_slice)
        assert (
            collect_sorted(color_by_independent_sets(table(spark, edges))) == baseline
        )


def test_coloring_dense_core_avoids_full_graph_scans(spark, slices_of, caplog):
    edges = [
        *graphs.clique(range(40)),
        *((leaf % 40, leaf) for leaf in range(100, 500)),
    ]
    slices_of(200)
    caplog.set_level("INFO", "edgeloom.operators.coloring")
    colors = collect_sorted(color_by_independent_sets(table(spark, edges)))
    models.assert_layered_coloring(edges, colors)
    scan_sizes = [record.args[0] for record in caplog.records]
    n_rows = len(edges) + len(colors)
    assert max(scan_sizes) < n_rows / 2 and sum(scan_sizes) < 2 * n_rows


def test_cross_slice_lookup_is_limited_to_one_source_per_slice(
    spark, slices_of, monkeypatch
):
    edges = [*((n, 1000 + n) for n in range(250)), *graphs.star(500, range(2000, 2150))]
    slices_of(100, at_least=10**6)
    lookup_sizes, original_lookup = [], sweeps.lookup
    monkeypatch.setattr(
        sweeps,
        "lookup",
        lambda ids: lookup_sizes.append(ids.count()) or original_lookup(ids),
    )
    edges_df = table(spark, edges)
    result = independent_sets.ordered_independent_set(
        graph_vertices(edges_df), edges_df
    )
    assert (
        collect_sorted(result) == [(n,) for n in [*range(250), 500]]
        and sum(lookup_sizes) <= 4
    )
