"""Datasets for the query tests, and a plain-Python view of a dataset directory."""

import datetime
import functools
import random
import re

import duckdb
import pyarrow.parquet as pq

from edgeloom.sources.tables import SCHEMAS
from tests import graphs, models

_ALL_SCHEMAS = {
    **SCHEMAS,
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}


def parse_line(text):
    fields = text.split(",")[:2]
    if len(fields) < 2 or not all(
        re.fullmatch("[+-]?[0-9]+", field) for field in fields
    ):
        return None
    src, dst = sorted(map(int, fields))
    return (
        (src, dst) if graphs.SMALLEST_ID <= src and dst <= graphs.LARGEST_ID else None
    )


class Dataset:
    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, name):
        columns = [
            declaration.split()[0] for declaration in _ALL_SCHEMAS[name].split(", ")
        ]
        table = pq.read_table(f"{self.folder}/{name}.parquet", columns=columns)
        return list(zip(*(column.to_pylist() for column in table.columns)))

    def sql(self, query):
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for name in _ALL_SCHEMAS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            return connection.sql(query).to_arrow_table()

    @functools.cached_property
    def edges(self):
        return models.simplify_edges(self.rows("friend_edges"))

    @functools.cached_property
    def neighbors(self):
        return models.neighbors(self.edges)

    @functools.cached_property
    def weights(self):
        return {vertex: weight for vertex, weight, _ in self.rows("vertex_attrs")}

    @functools.cached_property
    def claims(self):
        """Claimed edges grouped by claim id, in ascending id order."""
        return dict(sorted(models.group_by_first(self.rows("claimed_edges")).items()))

    @functools.cached_property
    def files(self):
        """The parsed lines of each graph file, with None for each malformed line."""
        lines = models.group_by_first(
            (name, text) for _, name, text in self.rows("graph_lines")
        )
        return {
            name: [parse_line(text) for (text,) in texts]
            for name, texts in lines.items()
        }

    @functools.cached_property
    def readable_graphs(self):
        return {
            name: models.simplify_edges(rows)
            for name, rows in self.files.items()
            if None not in rows
        }

    @property
    def first_claim(self):
        return next(iter(self.claims.values()), [])

    def weight(self, vertex):
        return self.weights.get(vertex) or 0.0

    def degree(self, vertex):
        return len(self.neighbors.get(vertex, ()))


def write_dataset(spark, folder, tables):
    """Write every table as Parquet; any table missing from ``tables`` is written empty."""
    for name, schema in _ALL_SCHEMAS.items():
        df = graphs.table(spark, tables.get(name, []), schema)
        pq.write_table(df.toArrow(), f"{folder}/{name}.parquet")
    return Dataset(folder)


def make_dirty_tables():
    """Generate synthetic rows with nulls, duplicates, ties, extreme ids and unusual names."""
    rng = random.Random(7)
    edges = graphs.mixed_graph(7)
    ids = sorted(models.endpoints(edges))
    unknown_id, isolated_id = 5_000_001, 5_000_002
    matching = models.greedy_matching(edges, lambda _: rng.random())
    claims = {
        -3: [*matching[5:], (None, ids[0])],
        0: graphs.make_dirty_edges(models.greedy_matching(edges), 1),
        4: [(None, None)],
        5: [*matching[:9], (unknown_id, ids[3])],
        6: edges[:40],
        7: [(isolated_id, isolated_id)],
        graphs.LARGEST_ID: matching[5:],
    }
    sets = {
        -1: [None],
        1: [*models.greedy_independent_set(edges, ids), unknown_id],
        2: [*ids[::2], *ids[::6], None],
        3: [isolated_id],
    }
    return {
        "friend_edges": [
            *graphs.make_dirty_edges(edges, 7),
            (isolated_id, isolated_id),
            *[edges[3]] * 150,
        ],
        "vertex_attrs": [
            (
                vertex,
                rng.choice([None, 0.0, 0.5, rng.random()]),
                rng.choice([None, True, False]),
            )
            for vertex in [*ids[10:], unknown_id]
        ],
        "vertex_sets": [
            (key, vertex) for key, members in sets.items() for vertex in members
        ],
        "claimed_edges": [
            (key, *edge) for key, rows in claims.items() for edge in rows
        ],
        "candidate_edges": [
            (*edge, rng.choice([None, -(2**31), 0, 1, 2**31 - 1]))
            for edge in graphs.make_dirty_edges(
                [*edges[::2], (unknown_id, isolated_id)], 2
            )
        ],
        "follow_edges": graphs.make_dirty_edges(graphs.random_graph(40, 110, 3), 3),
        "edge_changes": _make_dirty_changes(
            rng, [*edges[::5], *graphs.star(unknown_id, ids[::20])]
        ),
        "lineitem": [
            (
                rng.choice([0, 1, rng.randrange(90)]),
                rng.choice([None, *ids[:150]]),
                quantity,
            )
            for quantity in [None, float("nan"), 39.9, 40.0, 41.0, 45.0, 50.0] * 100
        ],
        "run_history": _make_dirty_runs(rng),
        **_make_dirty_files(edges, matching),
    }


def _make_dirty_runs(rng):
    column_values = [
        ["a", "A", "a ", *map(str, range(20))],
        [None, 0, 200, 200],
        [None, 0, 30, 400, graphs.LARGEST_ID],
        [None, 0, 9, 9],
        [None, "BLOCK_ORDER", "block_order ", *["block_order", "block_greedy"] * 3],
        [None, 0, graphs.SMALLEST_ID, 70, 70, 80, graphs.LARGEST_ID],
        [None, 0.0, -1.0, float("nan"), float("inf"), 1e300, 1.5, 1.5, 2.0],
        [None, True, *[False] * 20],
    ]
    return [(run_id, *map(rng.choice, column_values)) for run_id in range(900)]


def _make_dirty_changes(rng, edges):
    start = datetime.datetime(2024, 3, 1, tzinfo=datetime.UTC)
    changes = []
    for change_id, edge in enumerate(graphs.make_dirty_edges(edges * 3, 4)):
        changed_at = start + datetime.timedelta(minutes=30 * rng.randrange(8))
        delay = datetime.timedelta(
            seconds=rng.choice([0, 60, 3600, 3600.000001, 400_000])
        )
        op = rng.choice(["add", "add", "remove", "remove", "ADD", None])
        changes.append((change_id, changed_at, changed_at + delay, op, *edge))
    return [*changes, *changes[::9]]


def _make_dirty_files(edges, matching):
    def to_lines(pairs):
        return [f"{dst},{src}" for src, dst in pairs]

    base_graph = "plain"
    # The malformed lines and adversarial names are synthetic test data.
    graph_files = {
        base_graph: to_lines([*edges, *edges[:9], (4, 4)]),
        "Plain": ["+1,002,extra", "2,3,", "-0,3", f"{'0' * 30}7,1"],
        "007": to_lines(graphs.path(range(30))),
        "_a b+c%2F=*[é]:": to_lines(graphs.clique(range(-3, 4))),
        "..": to_lines(graphs.star(0, range(1, 9))),
        "loops": ["5,5", "-6,-6"],
        "broken": [
            "1,2",
            "a,b",
            "",
            "7",
            " 3,\t4 ",
            "1.5,2",
            f"{2**63},1",
            "1,2\u0085",
            "١,٢",
        ],
    }
    matching_files = {
        "maximal": (base_graph, to_lines(matching)),
        "partial": (base_graph, to_lines(matching[:4])),
        "empty": (base_graph, []),
        "repeated": (base_graph, to_lines([*matching, matching[0][::-1]])),
        "overlapping": (base_graph, to_lines(edges)),
        "loop": ("loops", ["5,5"]),
        "cut short": (base_graph, [*to_lines(matching), "12"]),
        "of broken": ("broken", ["1,2"]),
        "of nothing": ("absent", ["1,2"]),
        "nothing of nothing": ("absent", []),
    }
    requests = [
        (base_graph, "BipartiteAlgo", "out"),
        ("007", "alonitai", "out"),
        ("broken", "alonitai", "out"),
        ("loops", "alonitai", "loops"),
        ("..", "bipartitealgo", "_x: *"),
        ("PLAIN", "alonitai", "case"),
        ("", "alonitai", "blank"),
        ("*", "alonitai", "wildcard"),
        (base_graph, "alonitai ", "padded"),
        (base_graph, "lubyalgo", "other"),
        ("absent", "", "empty"),
        (None, "nonsense", "out"),
        (base_graph, None, "out"),
        (base_graph, "alonitai", None),
    ]

    def to_numbered_rows(files):
        rows = [(name, text) for name, texts in files.items() for text in texts]
        return [(3 * n, *row) for n, row in enumerate(rows)]

    return {
        "graph_lines": to_numbered_rows(graph_files),
        "matching_lines": to_numbered_rows(
            {name: texts for name, (_, texts) in matching_files.items()}
        ),
        "matching_files": [
            (name, graph) for name, (graph, _) in matching_files.items()
        ],
        "run_requests": [(n, *request) for n, request in enumerate(requests)],
    }
