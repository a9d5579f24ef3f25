import random

import pytest

from edgeloom.operators import maximum
from edgeloom.plans.snapshots import snapshot
from tests import graphs, models
from tests.graphs import collect_sorted, table


@pytest.fixture(params=[False, True], ids=["default slices", "tiny slices"])
def any_slices(request, slices_of):
    if request.param:
        slices_of(200, at_least=10**6)


def chain_of_five_cycles(n_cycles):
    """Build linked 5-cycles. Greedy leaves a free vertex in each, reached only around the cycle."""
    cycles = (
        graphs.cycle([n, n + 1, n + 2, n + 4, n + 3]) for n in range(0, 5 * n_cycles, 5)
    )
    return [
        *graphs.path(range(4, 5 * n_cycles, 5)),
        *(edge for cycle in cycles for edge in cycle),
    ]


def test_bipartite_matching_is_maximum_in_small_and_large_components(spark, slices_of):
    rng = random.Random(2)
    large = [(a, b) for a in range(45) for b in rng.sample(range(1000, 1040), 3)]
    small = [(a, b) for a in range(100, 103) for b in range(2000, 2005)]
    four_cycle = [(200, 3000), (200, 3001), (201, 3000), (201, 3001)]
    edges = [*large, *small, *four_cycle, (300, 4000), (301, 4000)]
    slices_of(60)
    result = maximum.maximum_two_sided_matching(table(spark, edges))
    pairs = collect_sorted(result.matching)
    cover = models.endpoints(collect_sorted(result.cover))
    models.assert_matching(edges, pairs)
    assert len(pairs) == len(cover) and not any(
        cover.isdisjoint(edge) for edge in edges
    )


def test_meets_approximation_ratio_on_chained_odd_cycles(spark, any_slices):
    edges = chain_of_five_cycles(400)
    pairs = collect_sorted(maximum.near_maximum_matching(snapshot(table(spark, edges))))
    models.assert_maximal_matching(edges, pairs)
    assert len(pairs) >= 970


def test_meets_approximation_ratio_when_core_exceeds_slice_size(spark, slices_of):
    edges = [
        *graphs.random_graph(80, 200, 4),
        *graphs.clique(range(2 * 10**6, 2 * 10**6 + 5)),
    ]
    slices_of(100)
    pairs = collect_sorted(maximum.near_maximum_matching(snapshot(table(spark, edges))))
    models.assert_maximal_matching(edges, pairs)
    assert len(pairs) >= 0.97 * models.maximum_matching_size(edges)


def test_matching_size_of_skewed_core_equals_hub_count(spark, slices_of):
    edges = [
        *graphs.clique(range(3)),
        *((hub, neighbor) for hub in range(3) for neighbor in range(10, 60)),
    ]
    slices_of(100)
    assert maximum.near_maximum_matching(snapshot(table(spark, edges))).count() == 3


def greedy_adversarial_graph(size):
    """Build a leafless graph whose maximum matching pairs each clique vertex with an outer one."""
    outer_edges = [
        (inner % size, size + n) for n in range(size) for inner in (n, n + 1)
    ]
    return [*graphs.clique(range(size)), *outer_edges]


def test_size_estimate_is_within_tolerance_on_greedy_worst_case(spark):
    edges = table(spark, greedy_adversarial_graph(120))
    [(n_vertices, estimate)] = collect_sorted(maximum.estimate_matching_size(edges))
    assert n_vertices == 240 and 0.8 * 120 <= estimate <= 120
