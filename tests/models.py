"""Sequential reference implementations of the operators and invariants for non-unique results."""

import collections
import heapq
import struct

import numpy as np
import xxhash

from edgeloom.functions.draws import DEFAULT_SEED

_PRIME = 2**31 - 1


def canonicalize_edges(rows):
    return [(min(row), max(row)) for row in rows if None not in row]


def simplify_edges(rows):
    return sorted({(a, b) for a, b in canonicalize_edges(rows) if a != b})


def neighbors(edges):
    adjacency = collections.defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return dict(adjacency)


def endpoints(edges):
    return {vertex for edge in edges for vertex in edge}


def group_by_first(rows):
    """Group rows by their first field, collecting the remaining fields as tuples."""
    groups = collections.defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def edge_block(edge, k=4):
    return tuple(
        sorted(vertex % k if vertex >= 0 else -(-vertex % k) for vertex in edge)
    )


def vertex_random_value(salt, block, vertex):
    """Return the deterministic pseudorandom value for a vertex in a block.

    Mirrors Spark's ``xxhash64``, which seeds each value's hash with the previous
    hash, starting at 42.
    """
    parts = [struct.pack("<q", DEFAULT_SEED), salt.encode()]
    parts += [*(struct.pack("<i", group) for group in block), struct.pack("<q", vertex)]
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest - 2**64 * (digest >= 2**63)


def greedy_matching(edges, key=None):
    matched, matching = set(), []
    for edge in sorted(sorted(edges), key=key):
        if matched.isdisjoint(edge):
            matched.update(edge)
            matching.append(edge)
    return sorted(matching)


def greedy_candidates(edges, weight):
    candidates = []
    for block_edges in group_by_first(
        (edge_block(edge), *edge) for edge in edges
    ).values():
        sources = {
            a for a, _ in greedy_matching(block_edges, lambda edge: weight(edge[0]))
        }
        candidates += [edge for edge in block_edges if edge[0] in sources]
    return candidates


def greedy_independent_set(edges, order):
    adjacency, selected = neighbors(edges), set()
    for vertex in order:
        if selected.isdisjoint(adjacency.get(vertex, ())):
            selected.add(vertex)
    return selected


def _remove_vertices(adjacency, vertices):
    """Remove vertices from an adjacency map in place and return the number of edges removed."""
    n_removed_edges = 0
    for vertex in vertices:
        for neighbor in adjacency.pop(vertex):
            adjacency[neighbor].remove(vertex)
            n_removed_edges += 1
    return n_removed_edges


def hub_removal_order(edges):
    """Repeatedly remove the highest-degree vertex and its neighbors until no edges remain.

    Return a ``(hub, degree, n_removed_edges)`` tuple for each step.
    """
    adjacency, removals = neighbors(edges), []
    heap = sorted((-len(adjacent), vertex) for vertex, adjacent in adjacency.items())
    while heap:
        priority, hub = heapq.heappop(heap)
        degree = len(adjacency.get(hub, ()))
        if degree == -priority:
            removals.append(
                (hub, degree, _remove_vertices(adjacency, [hub, *adjacency[hub]]))
            )
        elif degree:
            heapq.heappush(heap, (-degree, hub))
    return removals


def leaf_reduction(edges):
    """Apply Karp-Sipser leaf removal and return the matched pair count and the core's edges."""
    adjacency, n_pairs = neighbors(edges), 0
    stack = list(adjacency)
    while stack:
        leaf = stack.pop()
        if len(adjacency.get(leaf, ())) == 1:
            (mate,) = adjacency[leaf]
            stack += adjacency[mate]
            _remove_vertices(adjacency, [leaf, mate])
            n_pairs += 1
    return n_pairs, sorted((a, b) for a in adjacency for b in adjacency[a] if a < b)


def components(edges):
    """Return each connected component as a map from vertex to BFS depth."""
    adjacency = neighbors(edges)
    visited = set()
    depth_maps = []
    for root in adjacency:
        if root not in visited:
            depth, queue = {root: 0}, [root]
            for vertex in queue:
                for neighbor in adjacency[vertex]:
                    if neighbor not in depth:
                        depth[neighbor] = depth[vertex] + 1
                        queue.append(neighbor)
            visited.update(depth)
            depth_maps.append(depth)
    return depth_maps


def maximum_matching_size(edges):
    """Compute the maximum matching size using leaf reduction and a randomized Tutte matrix.

    Each component of the core contributes half the rank of a random skew-symmetric
    matrix over its edges (Tutte, 1947).
    """
    size, core = leaf_reduction(edges)
    adjacency = neighbors(core)
    rng = np.random.default_rng(0)
    for component in components(core):
        index = {vertex: n for n, vertex in enumerate(component)}
        matrix = np.zeros((len(index), len(index)), np.int64)
        for a in component:
            columns = [index[b] for b in adjacency[a]]
            matrix[index[a], columns] = rng.integers(_PRIME, size=len(columns))
        size += _rank((matrix - matrix.T) % _PRIME) // 2
    return size


def _rank(matrix):
    rank = 0
    for column in range(len(matrix)):
        rows = np.flatnonzero(matrix[:, column])
        if len(rows):
            pivot = (
                matrix[rows[0]] * pow(int(matrix[rows[0], column]), -1, _PRIME) % _PRIME
            )
            nonzero_cols = np.flatnonzero(pivot)
            cells = np.ix_(rows, nonzero_cols)
            matrix[cells] = (
                matrix[cells] - np.outer(matrix[rows, column], pivot[nonzero_cols])
            ) % _PRIME
            rank += 1
    return rank


def valid_pairs(edges, claimed_pairs):
    existing_pairs = set(simplify_edges(claimed_pairs)) & set(edges)
    adjacency = neighbors(existing_pairs)
    return sorted(
        (a, b) for a, b in existing_pairs if len(adjacency[a]) == len(adjacency[b]) == 1
    )


def pairs_from_mates(edges, mates):
    """Validate that ``(id, mate)`` rows describe a matching and return its pairs.

    Every endpoint of ``edges`` must have exactly one row, with a null mate if unmatched.
    """
    mate_by_vertex = dict(mates)
    assert len(mate_by_vertex) == len(mates)
    assert set(mate_by_vertex) == endpoints(edges)
    assert all(mate is None or mate_by_vertex[mate] == vertex for vertex, mate in mates)
    pairs = simplify_edges(mates)
    assert_matching(edges, pairs)
    return pairs


def assert_matching(edges, pairs):
    assert set(pairs) <= set(edges)
    assert len(endpoints(pairs)) == 2 * len(pairs)


def assert_maximal_matching(edges, pairs):
    assert_matching(edges, pairs)
    matched = endpoints(pairs)
    assert [edge for edge in edges if matched.isdisjoint(edge)] == []


def assert_lower_blocks_first(candidates, pairs):
    assert_matching(candidates, pairs)
    block_by_vertex = {vertex: edge_block(pair) for pair in pairs for vertex in pair}
    for edge in candidates:
        assert any(
            vertex in block_by_vertex and block_by_vertex[vertex] <= edge_block(edge)
            for vertex in edge
        )


def assert_no_augmenting_swap(edges, pairs):
    adjacency = neighbors(edges)
    matched = endpoints(pairs)
    for a, b in pairs:
        unmatched_left = adjacency[a] - matched
        unmatched_right = adjacency[b] - matched
        assert not (
            unmatched_left
            and unmatched_right
            and len(unmatched_left | unmatched_right) > 1
        )


def assert_independent(edges, selected):
    assert [edge for edge in edges if selected.issuperset(edge)] == []


def assert_maximal_independent(edges, selected):
    assert_independent(edges, selected)
    assert all(
        vertex in selected or adjacent & selected
        for vertex, adjacent in neighbors(edges).items()
    )


def assert_layered_coloring(edges, rows):
    colors = dict(rows)
    assert len(colors) == len(rows) and set(colors) == endpoints(edges)
    for vertex, adjacent in neighbors(edges).items():
        neighbor_colors = {colors[neighbor] for neighbor in adjacent}
        assert colors[vertex] >= 1 and colors[vertex] not in neighbor_colors
        assert neighbor_colors >= set(range(1, colors[vertex]))


def assert_selection_history(edges, vertices, rows):
    """Assert that ``(id, selected, round)`` rows are a valid maximal independent set trace."""
    assert sorted(row[0] for row in rows) == sorted(vertices)
    adjacency = neighbors(edges)
    round_by_vertex = {vertex: round_num for vertex, _, round_num in rows}
    selected = {vertex for vertex, is_selected, _ in rows if is_selected}
    assert_independent(edges, selected)
    for vertex in vertices:
        adjacent = adjacency.get(vertex, set())
        if vertex in selected:
            assert (
                1
                <= round_by_vertex[vertex]
                <= max((round_by_vertex[neighbor] for neighbor in adjacent), default=0)
                + 1
            )
        else:
            assert round_by_vertex[vertex] == min(
                round_by_vertex[neighbor] for neighbor in adjacent & selected
            )


def assert_near_expectation(count, expected):
    assert abs(count - expected) <= 5 + 5 * expected**0.5


def area_under_curve(scores, labels):
    scores, labels = np.array(scores, float), np.array(labels, bool)
    negatives = np.sort(scores[~labels])
    n_lower, n_lower_or_equal = (
        negatives.searchsorted(scores[labels], side) for side in ("left", "right")
    )
    return (n_lower + n_lower_or_equal).mean() / 2 / len(negatives)
