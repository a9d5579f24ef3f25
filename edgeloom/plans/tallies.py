"""Count the rows of multiple tables in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.plans.snapshots import union_all


def count_rows_by_group(
    keys: Sequence[str], groups: DataFrame | None = None, **tables: DataFrame
) -> DataFrame:
    """Return row counts grouped by ``keys``, with one column named after each table.

    A single shuffle of partial counts avoids a chain of outer joins. Keys in ``groups`` get a row
    even if they appear in no table. If ``keys`` is empty, the result is a single row.
    """
    tagged = [
        frame.selectExpr(*keys, f"{i} AS _table")
        for i, frame in enumerate(tables.values())
    ]
    if groups is not None:
        tagged.append(groups.selectExpr(*keys, "-1 AS _table"))
    counts = (
        F.expr(f"count_if(_table = {i}) AS {name}") for i, name in enumerate(tables)
    )
    return union_all(tagged).groupBy(*keys).agg(*counts)
