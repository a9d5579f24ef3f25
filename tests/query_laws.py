"""Python property checks for queries that have no reference SQL."""

import collections
import itertools

import numpy as np

from edgeloom.queries import (
    changes,
    claims,
    graph,
    history,
    independent_sets,
    matchings,
    streams,
)
from tests import models

PROPERTY_CHECKS = {}

# With fewer held-out examples per class, sampling noise dominates model quality metrics.
_MIN_EXAMPLES_PER_CLASS = 400


def register_property_check(*queries):
    def register(check):
        PROPERTY_CHECKS.update(dict.fromkeys(queries, check))
        return check

    return register


def _count_endpoints(data):
    rows = models.canonicalize_edges(data.rows("friend_edges"))
    return collections.Counter(vertex for row in rows for vertex in row)


def _group_by_graph(rows, data):
    rows_by_graph = models.group_by_first(rows)
    assert set(rows_by_graph) == {
        name for name, edges in data.readable_graphs.items() if edges
    }
    return [
        (data.readable_graphs[name], graph_rows)
        for name, graph_rows in rows_by_graph.items()
    ]


@register_property_check(graph.random_vertex_weights)
def uniform_weights(rows, data):
    assert [vertex for vertex, _ in rows] == sorted(_count_endpoints(data))
    if rows:
        weights = np.array([weight for _, weight in rows])
        sampling_error = len(rows) ** -0.5
        ranks = np.arange(len(rows))
        assert 0 <= weights.min() and weights.max() < 1
        assert np.abs(np.sort(weights) - ranks / len(rows)).max() <= 3 * sampling_error
        assert (
            abs(np.corrcoef(weights.argsort().argsort(), ranks)[0, 1])
            <= 5 * sampling_error
        )


@register_property_check(graph.block_bipartiteness)
def bipartiteness(rows, data):
    expected = []
    for block, edges in models.group_by_first(
        (models.edge_block(e), *e) for e in data.edges
    ).items():
        adjacency, components = models.neighbors(edges), models.components(edges)
        n_non_bipartite = sum(
            any(depth[a] == depth[b] for a in depth for b in adjacency[a])
            for depth in components
        )
        expected.append(
            (*block, len(components), n_non_bipartite, n_non_bipartite == 0)
        )
    assert rows == sorted(expected)


@register_property_check(graph.component_matching_bounds)
def component_bounds(rows, data):
    assert rows == sorted(
        (
            min(component),
            len(component),
            sum(map(data.degree, component)) // 2,
            len(component) // 2,
        )
        for component in models.components(data.edges)
    )


@register_property_check(independent_sets.mark_vertices)
def marks(rows, data):
    vertices = sorted({*data.neighbors, *data.weights})
    assert [row[:2] for row in rows] == [
        (vertex, data.degree(vertex)) for vertex in vertices
    ]
    assert all(row[2] for row in rows if row[1] <= 1)
    for low, high in itertools.combinations([2, 3, 5, 10, np.inf], 2):
        degree_bucket = [row for row in rows if low <= row[1] < high]
        models.assert_near_expectation(
            sum(row[2] for row in degree_bucket),
            sum(1 / row[1] for row in degree_bucket),
        )


def _assert_unbiased_marking(data, marked, selected):
    conflicts = {
        vertex: data.neighbors.get(vertex, set()) & marked for vertex in marked
    }
    assert selected <= marked
    models.assert_independent(data.edges, selected)
    for vertex, marked_neighbors in conflicts.items():
        if all(
            len(marked_neighbors) == len(conflicts[neighbor]) == 1
            for neighbor in marked_neighbors
        ):
            assert len({vertex, *marked_neighbors} & selected) == 1
    models.assert_near_expectation(
        len(selected), sum(0.5 ** len(c) for c in conflicts.values())
    )
    return conflicts


@register_property_check(independent_sets.resolve_marks)
def coins(rows, data):
    marked = {vertex for vertex, _, is_marked in data.rows("vertex_attrs") if is_marked}
    conflicts = _assert_unbiased_marking(
        data, marked, {row[0] for row in rows if row[2]}
    )
    assert [row[:2] for row in rows] == sorted(
        (v, len(marked_neighbors)) for v, marked_neighbors in conflicts.items()
    )


@register_property_check(independent_sets.independent_set_round)
def marks_then_coins(rows, data):
    marks(rows, data)
    _assert_unbiased_marking(
        data, *({row[0] for row in rows if row[flag_index]} for flag_index in (2, 3))
    )


@register_property_check(
    independent_sets.maximal_independent_set, independent_sets.coin_toss_independent_set
)
def selection_history(rows, data):
    models.assert_selection_history(data.edges, {*data.neighbors, *data.weights}, rows)


@register_property_check(independent_sets.max_degree_independent_set)
def hubs(rows, data):
    assert rows == sorted(step[:2] for step in models.hub_removal_order(data.edges))


@register_property_check(independent_sets.round_trace)
def hub_trace(rows, data):
    expected = [(0, 0, len(data.neighbors), len(data.edges))]
    for _, degree, n_removed_edges in models.hub_removal_order(data.edges):
        round_num, _, n_vertices, n_edges = expected[-1]
        expected.append(
            (
                round_num + 1,
                degree + 1,
                n_vertices - degree - 1,
                n_edges - n_removed_edges,
            )
        )
    assert rows == expected


@register_property_check(independent_sets.low_degree_independent_set)
def low_degree_set(rows, data):
    order = sorted(sorted(data.neighbors), key=data.degree)
    selected = models.greedy_independent_set(data.edges, order)
    assert rows == sorted((vertex, data.degree(vertex)) for vertex in selected)


@register_property_check(independent_sets.resumable_independent_set)
def weighted_set(rows, data):
    order = sorted(sorted({*data.neighbors, *data.weights}), key=data.weight)
    assert rows == sorted(
        (vertex,) for vertex in models.greedy_independent_set(data.edges, order)
    )


@register_property_check(independent_sets.repair_independent_set)
def repaired_sets(rows, data):
    expected = []
    for set_id, member_rows in models.group_by_first(data.rows("vertex_sets")).items():
        members = {vertex for (vertex,) in member_rows} & set(data.neighbors)
        order = [*sorted(members), *sorted(set(data.neighbors) - members)]
        selected = models.greedy_independent_set(data.edges, order)
        expected += [(set_id, vertex, vertex not in members) for vertex in selected]
    assert rows == sorted(expected)


@register_property_check(independent_sets.independent_set_coloring)
def coloring(rows, data):
    models.assert_layered_coloring(data.edges, rows)


@register_property_check(matchings.luby_matching)
def maximal_pairs(rows, data):
    models.assert_maximal_matching(data.edges, rows)


@register_property_check(matchings.block_order_matching)
def block_order_pairs(rows, data):
    models.assert_lower_blocks_first(data.edges, rows)


def _group_edges_by_block(data):
    return models.group_by_first(
        (models.edge_block(edge), *edge) for edge in data.edges
    ).items()


@register_property_check(matchings.block_greedy_matching)
def block_greedy_pairs(rows, data):
    candidates = []
    for block, edges in _group_edges_by_block(data):
        priorities = {
            (a, b): (
                models.vertex_random_value("weight", block, a) >> 20,
                models.vertex_random_value("tie", (), b) % 2**20,
            )
            for a, b in edges
        }
        sources = {src for src, _ in models.greedy_matching(edges, priorities.get)}
        candidates += [edge for edge in edges if edge[0] in sources]
    models.assert_lower_blocks_first(candidates, rows)


@register_property_check(matchings.mis_matching)
def block_independent_set_pairs(rows, data):
    candidates = []
    for block, edges in _group_edges_by_block(data):
        priorities = {
            vertex: models.vertex_random_value("turn", block, vertex)
            for vertex in models.endpoints(edges)
        }
        selected = models.greedy_independent_set(
            edges, sorted(priorities, key=priorities.get)
        )
        candidates += [edge for edge in edges if edge[0] in selected]
    models.assert_lower_blocks_first(candidates, rows)


@register_property_check(matchings.random_maximal_matching)
def maximal_mates(rows, data):
    maximal_pairs(models.pairs_from_mates(data.edges, rows), data)


@register_property_check(matchings.matching_vertex_cover)
def minimal_cover(rows, data):
    maximal_mates([row[:2] for row in rows], data)
    assert all(mate is not None for _, mate, in_cover in rows if in_cover)
    models.assert_maximal_independent(
        data.edges, {row[0] for row in rows if not row[2]}
    )


@register_property_check(matchings.leaf_reduction)
def leaves(rows, data):
    n_pairs, core = models.leaf_reduction(data.edges)
    pairs = models.pairs_from_mates(data.edges, [row[::2] for row in rows])
    core_adjacency = models.neighbors(core)
    matched = models.endpoints(pairs)
    assert len(pairs) == n_pairs
    assert [edge for edge in data.edges if matched.isdisjoint(edge)] == core
    assert all(
        degree == len(core_adjacency.get(vertex, ())) for vertex, degree, _ in rows
    )


@register_property_check(matchings.near_maximum_matching)
def near_maximum(rows, data):
    maximal_mates(rows, data)
    assert len(models.simplify_edges(rows)) >= int(
        0.97 * models.maximum_matching_size(data.edges)
    )


@register_property_check(matchings.maximum_bipartite_matching)
def certified_maximum(rows, data):
    follows = {row for row in data.rows("follow_edges") if None not in row}
    edges = [
        (("channel", channel), ("follower", follower)) for follower, channel in follows
    ]
    opposite_side = {"channel": "follower", "follower": "channel"}
    mates = [
        ((side, v), None if mate is None else (opposite_side[side], mate))
        for side, v, mate, _ in rows
    ]
    cover = {row[:2] for row in rows if row[3]}
    assert len(models.pairs_from_mates(edges, mates)) == len(cover)
    assert not any(cover.isdisjoint(edge) for edge in edges)


@register_property_check(claims.augmented_matching)
def augmented(rows, data):
    original_pairs = models.pairs_from_mates(data.edges, [row[:2] for row in rows])
    augmented_pairs = models.pairs_from_mates(data.edges, [row[::2] for row in rows])
    assert original_pairs == models.valid_pairs(data.edges, data.first_claim)
    assert models.endpoints(original_pairs) <= models.endpoints(augmented_pairs)
    models.assert_maximal_matching(data.edges, augmented_pairs)
    models.assert_no_augmenting_swap(data.edges, augmented_pairs)


@register_property_check(claims.merge_two_matchings)
def merged(rows, data):
    pairs = [
        (*pair, claim_id)
        for claim_id in list(data.claims)[:2]
        for pair in models.valid_pairs(data.edges, data.claims[claim_id])
    ]
    components = models.components([pair[:2] for pair in pairs])
    component_by_vertex = {
        vertex: n for n, component in enumerate(components) for vertex in component
    }
    expected = []
    for component_pairs in models.group_by_first(
        (component_by_vertex[pair[0]], *pair) for pair in pairs
    ).values():
        [(best_claim_id, _)] = collections.Counter(
            pair[2] for pair in component_pairs
        ).most_common(1)
        expected += [pair for pair in component_pairs if pair[2] == best_claim_id]
    assert rows == sorted(expected)


@register_property_check(streams.stream_dynamic_matching)
def maximal_after_changes(rows, data):
    final_edges_table = data.sql(changes.MERGE_EDGE_CHANGES_SQL)
    edges = list(
        zip(final_edges_table["src"].to_pylist(), final_edges_table["dst"].to_pylist())
    )
    models.assert_maximal_matching(edges, models.pairs_from_mates(edges, rows))


def _has_enough_examples(labels):
    return min(sum(labels), len(labels) - sum(labels)) >= _MIN_EXAMPLES_PER_CLASS


@register_property_check(history.choose_matching_variant)
def advice(rows, data):
    assert [row[:4] for row in rows] == sorted(
        (
            name,
            len(models.endpoints(edges)),
            len(edges),
            max(map(len, models.neighbors(edges).values())),
        )
        for name, edges in data.readable_graphs.items()
        if edges
    )
    for _, n_vertices, _, _, variant, size, seconds, n_similar in rows:
        if variant == "random_order":
            assert (size, seconds, n_similar) == (None, None, 0)
        else:
            assert variant in ("block_greedy", "block_order")
            assert 0 < size <= n_vertices / 2 and seconds > 0 and n_similar > 0
