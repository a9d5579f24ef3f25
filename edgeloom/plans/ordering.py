"""Global ranks and running totals, computed without an unpartitioned window over all rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.plans.snapshots import Snapshot, lookup, snapshot

SortOrder = Sequence[Column | str]

# monotonically_increasing_id uses this many low bits for the row number, below the partition id.
_ROW_BITS = 33
_SAMPLES_PER_BATCH = 1000


def ranked(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort by ``order`` and add a monotonically increasing ``_rank``, which may have gaps.

    Later steps compare this integer instead of the full sort key. The gaps are nondeterministic
    across evaluations, so materialize the result before using it.
    """
    return rows.orderBy(*order).selectExpr(
        "*", "monotonically_increasing_id() AS _rank"
    )


class RankedBatchQueue:
    """A queue of materialized rows in ``count`` similarly sized batches, by ascending ``_rank``.

    ``cuts`` holds the rank boundaries of the remaining batches, with None meaning unbounded. Pass
    the ``cuts`` of an earlier queue to resume where it stopped.
    """

    def __init__(
        self, ordered: Snapshot, count: int, cuts: list[float | None] | None = None
    ):
        self.cuts = cuts or [None, *_quantiles(ordered, count), None]
        self._rows = ordered.frame
        self._rows_per_stretch = max(ordered.rows, 1) / count

    def __bool__(self) -> bool:
        return len(self.cuts) > 1

    def take(self, target_rows: int = 0) -> DataFrame:
        """Dequeue the next batch, or enough batches to reach approximately ``target_rows``."""
        count = min(
            max(1, math.ceil(target_rows / self._rows_per_stretch)), len(self.cuts) - 1
        )
        start, stop, self.cuts = self.cuts[0], self.cuts[count], self.cuts[count:]
        rows = (
            self._rows if start is None else self._rows.filter(F.col("_rank") > start)
        )
        return rows if stop is None else rows.filter(F.col("_rank") <= stop)


def _quantiles(ordered: Snapshot, count: int) -> list[float]:
    if count == 1:
        return []
    fraction = min(1.0, _SAMPLES_PER_BATCH * count / ordered.rows)
    sample = ordered.frame.select("_rank").sample(fraction, seed=0)
    boundaries = sample.agg(
        F.percentile_approx("_rank", [n / count for n in range(1, count)])
    )
    return boundaries.first()[0] or []


def with_row_number(rows: DataFrame, order: SortOrder, name: str) -> Snapshot:
    """Add a column of consecutive row numbers, starting at 1 and sorted by ``order``."""
    ordered = snapshot(ranked(rows, order))
    numbered = _with_partition_offsets(ordered.frame, {name: "1"}).withColumn(
        name, F.expr(f"{name} + _rank - shiftleft(_range, {_ROW_BITS}) + 1")
    )
    return Snapshot(numbered.drop("_rank", "_range"), ordered.rows)


def with_running_totals(
    rows: DataFrame, order: SortOrder, totals: Mapping[str, str]
) -> Snapshot:
    """Add an inclusive cumulative sum for each column name and SQL expression in ``totals``."""
    ordered = snapshot(ranked(rows, order))
    window_sql = "OVER (PARTITION BY _range ORDER BY _rank ROWS UNBOUNDED PRECEDING)"
    summed = _with_partition_offsets(ordered.frame, totals).withColumns(
        {
            name: F.expr(f"{name} + sum({expr}) {window_sql}")
            for name, expr in totals.items()
        }
    )
    return Snapshot(summed.drop("_rank", "_range"), ordered.rows)


def _with_partition_offsets(ordered: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    """Add the totals of all preceding range partitions, using a window over one row for each."""
    ranges = ordered.selectExpr("*", f"shiftright(_rank, {_ROW_BITS}) AS _range")
    offsets = (
        ranges.groupBy("_range")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()))
        .selectExpr(
            "_range",
            *(
                f"sum({name}) OVER (ORDER BY _range) - {name} AS {name}"
                for name in totals
            ),
        )
    )
    return ranges.join(lookup(offsets), "_range")
