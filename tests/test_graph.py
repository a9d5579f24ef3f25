import pytest

from edgeloom.operators import blocks, graph, neighborhoods
from edgeloom.operators.components import component_sizes, connected_components
from edgeloom.operators.degrees import vertex_degrees
from edgeloom.plans.snapshots import snapshot
from tests import graphs, models
from tests.graphs import collect_sorted, table


def test_canonicalize_edges_drops_rows_with_null_endpoints(spark):
    df = table(spark, [(2, 1), (1, 2), (3, 3), (None, 5), (5, None)], "a int, b int")
    assert collect_sorted(graph.canonicalize_edges(df, "a", "b")) == [
        (1, 2),
        (1, 2),
        (3, 3),
    ]


def test_self_loop_adds_two_to_degree(spark):
    assert collect_sorted(vertex_degrees(table(spark, [(3, 3), (3, 4), (3, 4)]))) == [
        (3, 4),
        (4, 2),
    ]


def test_block_assignment_uses_signed_remainders(spark):
    edges = table(spark, [(-1, 6), (graphs.SMALLEST_ID, graphs.LARGEST_ID)])
    assert [row[:2] for row in collect_sorted(blocks.assign_edge_blocks(edges))] == [
        (-1, 2),
        (0, 3),
    ]
    with pytest.raises(ValueError, match="positive"):
        blocks.assign_edge_blocks(edges, 0)


def test_random_weights_depend_on_seed_not_partitioning(spark):
    weights = collect_sorted(graph.random_vertex_weights(spark.range(0, 50, 1, 1)))
    assert (
        collect_sorted(graph.random_vertex_weights(spark.range(0, 50, 1, 7))) == weights
    )
    assert not set(
        collect_sorted(graph.random_vertex_weights(spark.range(50), seed=1))
    ) & set(weights)


def test_component_labels_and_bipartition_are_consistent_across_slices(
    spark, slices_of
):
    ids = graphs.random_ids(1500, 1)
    edges = graphs.path(ids[:900]) + graphs.cycle(ids[900:1200])
    edges += graphs.star(ids[-1], ids[1200:-1])
    slices_of(250)
    result = connected_components(snapshot(table(spark, edges)))
    labels = {row[0]: row[1:] for row in collect_sorted(result)}
    for component in models.components(edges):
        (label,) = {labels[vertex][0] for vertex in component}
        assert label in component
    assert len(labels) == len(ids) and all(
        labels[a][1] != labels[b][1] for a, b in edges
    )


def test_bipartiteness_distinguishes_long_odd_and_even_cycles(spark, slices_of):
    ids = [4 * (n * 173 % 401) for n in range(401)]
    slices_of(150)
    edges = table(spark, [*graphs.cycle(ids[:200]), *graphs.cycle(ids[200:]), (1, 2)])
    assert collect_sorted(blocks.block_bipartiteness(edges)) == [
        (0, 0, 2, 1, False),
        (1, 2, 1, 0, True),
    ]


def test_remove_vertices_keeps_newly_isolated_vertices(spark):
    edges = table(spark, [(0, 1), (1, 2), (2, 3), (2, 3), (3, 3), (1, 1)])
    members = neighborhoods.VertexSets(
        table(spark, [(1,), (1,), (9,), (None,)], "id bigint")
    )
    remaining = neighborhoods.remove_vertices(
        edges, members, vertices=spark.range(8, 10)
    )
    assert collect_sorted(remaining.vertices) == [(0, 0), (2, 2), (3, 4), (8, 0)]
    assert collect_sorted(remaining.edges) == [(2, 3), (2, 3), (3, 3)]


def test_components_are_independent_of_partition_count(spark, monkeypatch):
    edges = graphs.mixed_graph(8)[::2]
    df_class = type(spark.range(0))
    original_repartition = df_class.repartitionByRange
    monkeypatch.setattr(
        df_class,
        "repartitionByRange",
        lambda df, _, *cols: original_repartition(df, 24, *cols),
    )
    expected = sorted(
        (min(component), len(component)) for component in models.components(edges)
    )
    assert [
        row[:2] for row in collect_sorted(component_sizes(table(spark, edges)))
    ] == expected
