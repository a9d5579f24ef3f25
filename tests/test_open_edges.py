import pytest

from edgeloom.operators.neighborhoods import VertexSets, remove_vertices, residual_graph
from edgeloom.operators.repair import repair_independent_sets, repair_matchings
from edgeloom.plans import joins
from tests import graphs
from tests.graphs import collect_sorted, table

EDGES = [*graphs.star(0, range(1, 5)), *graphs.path(range(4, 8))]
MEMBER_SCHEMA = "set_id bigint, id bigint"


@pytest.fixture
def joined(monkeypatch):
    """Record the input edge count of each join that filters out edges."""
    counts, original_join = [], joins.join_on_end

    def join_spy(edges, *args):
        counts.append(edges.count())
        return original_join(edges, *args)

    monkeypatch.setattr(joins, "join_on_end", join_spy)
    return counts


def create_vertex_sets(spark, rows):
    return VertexSets(table(spark, rows, MEMBER_SCHEMA), "set_id")


def expected_residual_edges(member):
    covered = {endpoint for edge in EDGES if member in edge for endpoint in edge}
    return [edge for edge in EDGES if covered.isdisjoint(edge)]


@pytest.mark.parametrize(("n_sets", "n_words"), [(6, 1), (64, 1), (65, 2), (128, 2)])
def test_residual_graph_joins_edges_once_per_bitmask_word(
    spark, slices_of, joined, n_sets, n_words
):
    slices_of(100)
    members = [(n, n % 10) for n in range(n_sets)]
    result = residual_graph(table(spark, EDGES), create_vertex_sets(spark, members))
    assert collect_sorted(result) == [
        (n, *edge) for n, id_ in members for edge in expected_residual_edges(id_)
    ]
    assert max(joined) == n_words * len(EDGES)


def test_edges_removed_by_all_sets_skip_later_joins(spark, joined):
    sets = create_vertex_sets(spark, [(1, 0), (1, 0), (2, 0), (2, 6), (2, None)])
    remaining = remove_vertices(table(spark, [*EDGES, (4, 5), (7, 7)]), sets)
    common_edges = [(n, *edge) for n in (1, 2) for edge in [(4, 5), (4, 5), (7, 7)]]
    assert collect_sorted(remaining.edges) == sorted(
        [*common_edges, (1, 5, 6), (1, 6, 7)]
    )
    assert joined == [9, 5]


def test_repair_independent_sets_joins_edges_once_for_all_sets(spark, joined):
    result = repair_independent_sets(
        table(spark, EDGES), create_vertex_sets(spark, [(1, 0), (2, 4)])
    )
    expected_added = [(1, 5), (1, 7), (2, 1), (2, 2), (2, 3), (2, 6)]
    assert (
        collect_sorted(result.filter("is_added").select("set_id", "id"))
        == expected_added
    )
    assert max(joined) == len(EDGES)


def test_repair_matchings_joins_edges_once_for_all_claims(spark, joined):
    claims = table(
        spark, [(1, 0, 4), (2, 0, 2)], "claim_id bigint, src bigint, dst bigint"
    )
    result = repair_matchings(table(spark, EDGES), claims, "claim_id")
    assert collect_sorted(result.filter("is_added").drop("is_added")) == [
        (1, 5, 6),
        (2, 4, 5),
        (2, 6, 7),
    ]
    assert max(joined) == len(EDGES)


def test_residual_graph_keeps_all_edges_for_empty_set_or_null_set_id(spark):
    result = residual_graph(
        table(spark, EDGES), create_vertex_sets(spark, [(1, None), (None, 0)])
    )
    for condition in ("set_id = 1", "set_id IS NULL"):
        assert collect_sorted(result.filter(condition).drop("set_id")) == EDGES


def test_residual_graph_is_empty_without_sets(spark):
    assert (
        collect_sorted(
            residual_graph(table(spark, EDGES), create_vertex_sets(spark, []))
        )
        == []
    )


def test_remove_vertices_only_affects_edges_with_same_set_id(spark):
    edges = table(
        spark,
        [(1, 0, 1), (1, 1, 2), (2, 0, 1)],
        "set_id bigint, src bigint, dst bigint",
    )
    remaining = remove_vertices(edges, create_vertex_sets(spark, [(1, 0), (2, 2)]))
    assert collect_sorted(remaining.edges) == [(1, 1, 2), (2, 0, 1)]
