"""Matchings and independent sets of large undirected graphs, as Spark DataFrame jobs."""

from edgeloom.operators.graph import simple_edges
from edgeloom.operators.matching import (
    greedy_matching,
    random_matching,
    resolve_matching,
)
from edgeloom.operators.random_sets import maximal_independent_set
from edgeloom.plans.snapshots import snapshot
from edgeloom.session import build_session

__all__ = [
    "build_session",
    "greedy_matching",
    "maximal_independent_set",
    "random_matching",
    "resolve_matching",
    "simple_edges",
    "snapshot",
]
