import pytest

from edgeloom.operators import neighborhoods
from edgeloom.operators.graph import adjacency
from edgeloom.operators.neighborhoods import VertexSets
from tests import graphs
from tests.graphs import collect_sorted, table

LEAVES = range(1, 8)


@pytest.fixture
def joins(monkeypatch):
    """Capture the result of each join between edges and set members during a test."""
    joined_dfs = []
    original_join = neighborhoods.join_on_end

    def join_spy(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(neighborhoods, "join_on_end", join_spy)
    return joined_dfs


def sets_with_hub(spark, n_sets):
    """Create vertex sets that each contain hub 0 (duplicated), a null ID and one leaf."""
    rows = [
        (n, member) for n in range(n_sets) for member in (0, 0, None, LEAVES[n % 7])
    ]
    return VertexSets(table(spark, rows, "set_id bigint, id bigint"), "set_id")


@pytest.mark.parametrize(("n_sets", "n_words"), [(3, 1), (64, 1), (70, 2)])
def test_closed_neighborhood_joins_hub_edges_once_per_bitmask_word(
    spark, joins, n_sets, n_words
):
    edges = table(spark, graphs.star(0, LEAVES))
    result = neighborhoods.closed_neighborhood(edges, sets_with_hub(spark, n_sets))
    expected = [
        (n, id_, id_ in (0, LEAVES[n % 7]))
        for n in range(n_sets)
        for id_ in (0, *LEAVES)
    ]
    assert collect_sorted(result) == expected
    assert joins[0].filter("neighbor = 0").count() == n_words * len(LEAVES)


@pytest.mark.parametrize(("n_sets", "n_words"), [(64, 1), (70, 2)])
def test_remove_vertices_counts_hub_edges_once_per_bitmask_word(
    spark, joins, n_sets, n_words
):
    edges = table(spark, [*graphs.star(0, LEAVES), *graphs.clique(LEAVES) * 2])
    remaining = neighborhoods.remove_vertices(edges, sets_with_hub(spark, n_sets))
    expected = [
        (n, id_, 10) for n in range(n_sets) for id_ in LEAVES if id_ != LEAVES[n % 7]
    ]
    assert collect_sorted(remaining.vertices) == expected
    assert joins[0].filter("neighbor = 0").count() == n_words * len(LEAVES)


@pytest.mark.parametrize(
    "members", [(0, 1), (1, 40_001)], ids=["the hub", "its leaves"]
)
def test_mask_propagation_avoids_partition_skew_on_hub(
    spark, slices_of, configure, members
):
    slices_of(100)
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    adjacency_df = adjacency(
        spark.range(1, 40_001, 1, 8).selectExpr("0L AS src", "id AS dst")
    )
    masks = VertexSets(spark.range(*members)).masks(adjacency_df)
    partition_sizes = (
        neighborhoods._propagate_masks_to_neighbors(adjacency_df, masks)
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 15_000
