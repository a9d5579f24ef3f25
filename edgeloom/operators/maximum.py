"""Maximum matchings, exact or with a guaranteed approximation ratio.

Leaves are matched first, which preserves optimality and reduces the graph to a core that is
usually much smaller. A greedy matching of the core is then extended along augmenting paths.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from edgeloom.functions.draws import DEFAULT_SEED
from edgeloom.operators.alternating_paths import augment_along_paths
from edgeloom.operators.augmentation import augment_matching
from edgeloom.operators.graph import graph_vertices
from edgeloom.operators.leaves import WORTHWHILE_GAIN, leaf_reduction
from edgeloom.operators.matching import (
    low_degree_first_matching,
    matched_pairs,
    materialize_random_matching,
)
from edgeloom.operators.scarcity import matching_upper_bound, neediness
from edgeloom.plans.snapshots import Snapshot, snapshot, table_snapshot
from edgeloom.plans.tallies import count_rows_by_group


class CertifiedMatching(NamedTuple):
    matching: DataFrame
    cover: DataFrame


def near_maximum_matching(
    edges: Snapshot, min_ratio: float = 0.97, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a maximal matching of simple edges with at least ``min_ratio`` of the maximum size.

    The ratio is always guaranteed, either by an upper bound on the matching size or by a search
    that finds no short augmenting path.
    """
    if not 0 < min_ratio <= 1:
        raise ValueError("The share must lie in (0, 1]")
    leaf_pairs, core = leaf_reduction(edges, min_gain=WORTHWHILE_GAIN)

    def compute_target_size(core_bound: int) -> int:
        return math.ceil(min_ratio * (leaf_pairs.rows + core_bound)) - leaf_pairs.rows

    initial_matching = low_degree_first_matching(core.frame)
    target_size = compute_target_size(graph_vertices(core.frame).count() // 2)
    # A tighter bound takes many scans and can only lower the target, so compute it only if needed.
    if initial_matching.count() < target_size:
        target_size = compute_target_size(
            matching_upper_bound(core.frame, neediness(core.frame))
        )
    augmented = augment_along_paths(
        core.frame, initial_matching, min_ratio, target_size, seed
    )
    return leaf_pairs.frame.select("src", "dst").unionByName(matched_pairs(augmented))


def maximum_two_sided_matching(
    edges: DataFrame, seed: int = DEFAULT_SEED
) -> CertifiedMatching:
    """Return a maximum bipartite matching of simple edges; no id may be both ``src`` and ``dst``.

    ``cover`` is a vertex cover with one vertex per matched pair, which certifies optimality.
    """
    leaf_pairs, core = leaf_reduction(table_snapshot(edges), min_gain=WORTHWHILE_GAIN)
    augmented = augment_along_paths(
        core.frame, low_degree_first_matching(core.frame), seed=seed
    )
    core_cover = augmented.filter("if(reached, NOT even, id < mate)").select("id")
    return CertifiedMatching(
        leaf_pairs.frame.select("src", "dst").unionByName(matched_pairs(augmented)),
        leaf_pairs.frame.selectExpr("partner AS id").union(core_cover),
    )


def estimate_matching_size(
    edges: DataFrame,
    keys: Sequence[str] = (),
    groups: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``n_vertices`` and an ``estimate`` of the maximum matching size per simple graph.

    The true size lies between bounds that differ by a factor of at most 3/2, so their harmonic
    mean is within 20% of it. One leaf reduction pass and a greedy matching usually give such
    bounds, and the matching is augmented only if they do not. ``groups`` lists keys that get a row
    even if they have no edges.
    """
    edge_snapshot = table_snapshot(edges)
    leaf_pairs, core = leaf_reduction(edge_snapshot, keys, min_gain=1)

    def compute_bounds(core_matching: DataFrame, endpoints_per_pair: int) -> Snapshot:
        """Compute lower and upper bounds on the maximum matching size.

        Assumes a maximum matching of the core has at most ``endpoints_per_pair`` endpoints for
        each pair in ``core_matching``.
        """
        counts = count_rows_by_group(
            keys,
            groups,
            n_vertices=graph_vertices(edge_snapshot.frame, keys),
            n_leaf_pairs=leaf_pairs.frame,
            n_core_vertices=graph_vertices(core.frame, keys),
            n_core_pairs=core_matching,
        ).selectExpr(
            *keys,
            "n_vertices",
            "n_leaf_pairs + n_core_pairs AS low",
            f"n_leaf_pairs + least(n_core_vertices, {endpoints_per_pair} * n_core_pairs) div 2 AS high",
        )
        return snapshot(counts, n_too_wide="count_if(2 * high > 3 * low)")

    initial_matching = materialize_random_matching(core.frame, seed, keys)
    bounds = compute_bounds(initial_matching.frame, endpoints_per_pair=4)
    if bounds.measures["n_too_wide"]:
        bounds = compute_bounds(
            augment_matching(core.frame, initial_matching, seed, keys),
            endpoints_per_pair=3,
        )
    harmonic_mean = "if(low = high, double(low), 2D * low * high / (low + high))"
    return bounds.frame.selectExpr(*keys, "n_vertices", f"{harmonic_mean} AS estimate")
