"""Durable intermediate results with row counts.

A snapshot truncates the lineage of an iterative job and survives executor loss. Rows are counted
during the write, so convergence checks and join size checks need no extra scan.
"""

from __future__ import annotations

import dataclasses
import functools
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgeloom.plans.settings import BROADCAST_MAX_ROWS, shuffle_partitions
from edgeloom.plans.workspace import ScratchDirectory, get_checkpoint_dir
from edgeloom.session import SKEW_SETTINGS, apply_defaults

_MIN_ROWS_PER_TASK = 25_000
_MAX_CORES_PER_TASK = 16
_MAX_UNCOMPACTED_PARTS = 16
# IDs rarely repeat within a page, so dictionary encoding only slows the write down. Entropy coding
# best compresses their unused bits and the deltas between ranks, even at the fastest zstd level.
TABLE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame, or a cheap view of one, with an upper bound on its row count."""

    frame: DataFrame
    rows: int
    measures: Mapping[str, int] = dataclasses.field(default_factory=dict)
    scratch: ScratchDirectory | None = None

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    def for_join(self, n_joins: int = 1) -> DataFrame:
        """Return the DataFrame prepared as the lookup side of a join.

        Small snapshots are broadcast and larger ones are shuffled. For a join repeated in a loop,
        the threshold is divided by ``n_joins``, since every broadcast goes through the driver.
        """
        if self.rows * n_joins <= BROADCAST_MAX_ROWS.get(self.spark):
            return F.broadcast(self.frame)
        return self.for_shuffled_join()

    def for_shuffled_join(self) -> DataFrame:
        """Return the DataFrame prepared as the lookup side of a shuffle join.

        A plain shuffle gives the plan shape that adaptive query execution needs to split partitions
        skewed by high-degree vertices. If there are few rows per partition, a shuffle hash join is
        hinted to avoid sorting the other side.
        """
        apply_defaults(self.spark, SKEW_SETTINGS)
        if self.rows <= BROADCAST_MAX_ROWS.get(self.spark) * shuffle_partitions(
            self.spark
        ):
            return self.frame.hint("shuffle_hash")
        return self.frame

    def ids(
        self, columns: Sequence[str] = ("src", "dst"), keys: Sequence[str] = ()
    ) -> Snapshot:
        """Return a view that explodes the given vertex columns into a single ``id`` column."""
        ids = self.frame.selectExpr(
            *keys, f"explode(array({', '.join(columns)})) AS id"
        )
        return Snapshot(ids, self.rows * len(columns))

    def release(self) -> None:
        """Delete the files backing a table snapshot, which must not be read afterwards."""
        if self.scratch:
            self.scratch.remove()


class SnapshotBuffer:
    """Accumulates the snapshots produced by the iterations of a loop.

    Once there are too many parts, the smaller half is compacted into one to keep query plans small.
    """

    def __init__(self) -> None:
        self._parts: list[Snapshot] = []

    def __bool__(self) -> bool:
        return bool(self._parts)

    def add(self, part: Snapshot) -> None:
        self._parts.append(part)
        if len(self._parts) > _MAX_UNCOMPACTED_PARTS:
            self._parts.sort(key=lambda part: -part.rows)
            to_compact = concatenate(self._parts[_MAX_UNCOMPACTED_PARTS // 2 :])
            self._parts[_MAX_UNCOMPACTED_PARTS // 2 :] = [snapshot(to_compact.frame)]

    def whole(self) -> Snapshot:
        return concatenate(self._parts)


def snapshot(frame: DataFrame, **measures: str) -> Snapshot:
    """Write ``frame`` to a reliable checkpoint and collect the SQL aggregates in ``measures``."""
    get_checkpoint_dir(frame.sparkSession)
    observed, observation = _observe_metrics(frame, measures)
    checkpointed = observed.checkpoint()
    return _coalesce_snapshot(checkpointed, observation.get)


def table_snapshot(frame: DataFrame, **measures: str) -> Snapshot:
    """Snapshot ``frame`` to a Parquet table that is deleted on release or application exit.

    A table costs more to create than a checkpoint but much less to scan, which suits edges. It also
    resets the plan's size estimate, which repeated self-joins would inflate without bound.
    """
    scratch = ScratchDirectory(frame.sparkSession)
    saved = saved_snapshot(frame, f"{scratch.path}/rows", **measures)
    return dataclasses.replace(saved, scratch=scratch)


def saved_snapshot(frame: DataFrame, path: str, **measures: str) -> Snapshot:
    """Snapshot ``frame`` to a new, persistent Parquet table at ``path``."""
    observed, observation = _observe_metrics(frame, measures)
    observed.write.options(**TABLE_OPTIONS).parquet(path)
    return _coalesce_snapshot(
        frame.sparkSession.read.schema(frame.schema).parquet(path), observation.get
    )


def lookup(frame: DataFrame) -> DataFrame:
    """Materialize and count a vertex table for use as the lookup side of a join with edges."""
    return snapshot(frame).for_join()


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)


def concatenate(parts: Sequence[Snapshot]) -> Snapshot:
    return Snapshot(
        union_all(part.frame for part in parts), sum(part.rows for part in parts)
    )


def _observe_metrics(
    frame: DataFrame, measures: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    exprs = (
        F.expr(f"{sql} AS {name}")
        for name, sql in {"n_rows": "count(1)", **measures}.items()
    )
    return frame.observe(observation, *exprs), observation


def _coalesce_snapshot(frame: DataFrame, measures: Mapping[str, int]) -> Snapshot:
    """Coalesce based on row count, keeping enough partitions that no task opens every file."""
    n_rows = measures["n_rows"]
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(
        max(n_rows / _MIN_ROWS_PER_TASK, n_cores / _MAX_CORES_PER_TASK)
    )
    return Snapshot(frame.coalesce(n_partitions), n_rows, measures)
