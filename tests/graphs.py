"""Small graphs for tests, and conversions between Python rows and DataFrames."""

import itertools
import random

from edgeloom.sources.tables import create_summary_table

EDGE_SCHEMA = "src bigint, dst bigint"
SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1


def table(spark, rows, schema=EDGE_SCHEMA):
    return create_summary_table(spark, rows, schema)


def collect_sorted(df):
    """Collect all rows as tuples, sorted with nulls first."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted(
        zip(*columns), key=lambda row: [(value is not None, value) for value in row]
    )


def path(ids):
    return [(min(pair), max(pair)) for pair in itertools.pairwise(ids)]


def cycle(ids):
    ids = list(ids)
    return path([*ids, ids[0]])


def clique(ids):
    return list(itertools.combinations(sorted(ids), 2))


def star(center, leaves):
    return [(min(center, leaf), max(center, leaf)) for leaf in leaves]


def random_ids(count, seed):
    """Return shuffled distinct ids, with negatives, int64 limits and ids that collide as doubles."""
    rng = random.Random(seed)
    ids = [
        SMALLEST_ID,
        LARGEST_ID,
        2**53,
        2**53 + 1,
        *rng.sample(range(-(10**6), 10**6), count),
    ]
    ids = ids[:count]
    rng.shuffle(ids)
    return ids


def random_graph(n_vertices, n_edges, seed):
    return sorted(
        random.Random(seed).sample(clique(random_ids(n_vertices, seed)), n_edges)
    )


def mixed_graph(seed):
    """Build a sparse graph with a hub on a third of all edges, a path, two cycles and a clique."""
    rng = random.Random(seed)
    ids = random_ids(200, seed)
    return sorted(
        {
            *rng.sample(clique(ids[:150]), 200),
            *star(ids[0], ids[1:130]),
            *path(ids[149:170]),
            *cycle(ids[170:181]),
            *cycle(ids[181:193]),
            *clique(ids[193:200]),
        }
    )


def make_dirty_edges(edges, seed):
    """Return ``edges`` shuffled, with reversed edges, duplicates, self-loops and nulls."""
    rng = random.Random(seed)
    rows = [
        edge[::-1] if rng.random() < 0.5 else edge for edge in [*edges, *edges[::7]]
    ]
    for vertex, _ in edges[::25]:
        rows += [(vertex, vertex), (vertex, None), (None, vertex)]
    rng.shuffle(rows)
    return [*rows, (None, None)]
