from edgeloom.operators import neighborhoods
from tests import graphs
from tests.graphs import collect_sorted, table


def test_covered_vertices_are_shuffled_between_join_and_aggregation(
    spark, slices_of, monkeypatch, capsys
):
    slices_of(100)
    original_lookup = neighborhoods.lookup
    monkeypatch.setattr(
        neighborhoods, "lookup", lambda df: df.explain() or original_lookup(df)
    )
    edges = table(spark, [*graphs.star(0, range(1, 50)), *graphs.path(range(49, 53))])
    sets = neighborhoods.VertexSets(
        table(spark, [(7, 0)], "set_id bigint, id bigint"), "set_id"
    )
    assert collect_sorted(neighborhoods.residual_graph(edges, sets)) == [
        (7, 50, 51),
        (7, 51, 52),
    ]
    post_join_plan = capsys.readouterr().out.partition("Join")[0]
    assert "Exchange" in post_join_plan.rpartition("HashAggregate")[2]
