"""Change data capture (CDC) feeds of edge additions and removals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.graph import canonicalize_edges


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return canonical adds and removes, excluding self-loops; ``present`` is true for adds."""
    valid_changes = changes.filter("op IN ('add', 'remove') AND src != dst")
    return canonicalize_edges(
        valid_changes, keep=["* EXCEPT (op, src, dst)", "op = 'add' AS present"]
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each edge's latest change by ``(changed_at, change_id)``. Supports streaming input."""
    return (
        filter_valid_changes(changes)
        .groupBy("src", "dst")
        .agg(F.expr("max(struct(changed_at, change_id, present)) AS latest"))
        .select("src", "dst", "latest.present", "latest.changed_at", "latest.change_id")
    )


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the latest change for each edge into the simple ``edges``."""
    merged = edges.join(get_latest_changes(changes), ["src", "dst"], "full")
    return merged.filter("coalesce(present, true)").select("src", "dst")
