"""Greedy maximal independent sets that process vertices in a fixed order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from edgeloom.functions.draws import DEFAULT_SEED, random_long
from edgeloom.operators.degrees import vertex_degrees
from edgeloom.operators.graph import edge_triplets, graph_vertices
from edgeloom.plans.ordering import ranked
from edgeloom.plans.snapshots import Snapshot, snapshot
from edgeloom.plans.sweeps import EXCLUSION_SWEEP, sweep

# Maps an endpoint, "src" or "dst", to the SQL expression for its priority. Lower values go first.
Priority = Callable[[str], str]


def by_id(end: str) -> str:
    return end


def priority_by_attribute(name: str) -> Priority:
    """Return a priority that reads the columns ``src_<name>`` and ``dst_<name>``."""
    return lambda end: f"{end}_{name}"


def rank_conflicts(
    edges: DataFrame, priority: Priority, keys: Sequence[str] = ()
) -> DataFrame:
    """Orient each canonical edge in ``priority`` order and rank it by its earlier endpoint."""
    src_priority = priority("src")
    dst_priority = priority("dst")
    directed = edges.filter("src != dst").selectExpr(
        *keys,
        f"least({src_priority}, {dst_priority}) AS priority",
        f"if({src_priority} <= {dst_priority}, src, dst) AS src",
        f"if({src_priority} <= {dst_priority}, dst, src) AS dst",
    )
    return ranked(directed, ["priority", "src", "dst"]).drop("priority")


def find_excluded_vertices(
    edges: DataFrame, priority: Priority, keys: Sequence[str] = ()
) -> Snapshot:
    """Return the vertices that are excluded because a neighbour was selected before them."""
    return sweep(rank_conflicts(edges, priority, keys), EXCLUSION_SWEEP, keys)


def ordered_independent_set(
    vertices: DataFrame,
    edges: DataFrame,
    priority: Priority = by_id,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Greedily select vertices by ``priority``, then id, skipping any with a selected neighbour."""
    excluded = find_excluded_vertices(edges, priority, keys)
    return vertices.join(excluded.for_join(), [*keys, "id"], "left_anti")


def random_order_independent_set(
    edges: DataFrame,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = (),
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Return a maximal independent set of the vertices of ``edges``, selected in random order."""

    def random_priority(end: str) -> str:
        return random_long(seed, "turn", *salt_columns, end)

    return ordered_independent_set(
        graph_vertices(edges, keys), edges, random_priority, keys
    )


def low_degree_independent_set(edges: DataFrame) -> DataFrame:
    """Return a large maximal independent set of materialized simple edges, lowest degree first."""
    degrees = snapshot(vertex_degrees(edges))
    triplets = edge_triplets(edges, degrees, {"degree": 0})
    return ordered_independent_set(
        degrees.frame, triplets, priority_by_attribute("degree")
    )
