"""Long-running sweeps that checkpoint every pass, so a new application can resume them.

A checkpoint directory is tied to one input and sort order, and is rejected for any other. The
result is published only after the final pass.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators.graph import explode_endpoints, edge_triplets
from edgeloom.operators.independent_sets import priority_by_attribute, rank_conflicts
from edgeloom.operators.matching import rank_candidates
from edgeloom.plans.ordering import SortOrder
from edgeloom.plans.peeling import Peeling, PeelingRule
from edgeloom.plans.snapshots import Snapshot, saved_snapshot
from edgeloom.plans.sweeps import (
    EXCLUSION_SWEEP,
    MATCHING_SWEEP,
    batch_by_rank,
    start_sweep,
)
from edgeloom.sources import filesystem
from edgeloom.sources.edge_files import write_edges
from edgeloom.sources.versioned import CommitLog

# Always split the first pass, so even a short run has a checkpoint to resume from.
_FIRST_PASS_SLICES = 2


class CheckpointedSweep:
    """Runs the passes of ``rule`` and checkpoints them in one directory.

    Each pass commits its decisions, the unresolved edges and how much input has been consumed. It
    then deletes the previous pass's unresolved edges, if they were written by the same run.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str, rule: PeelingRule):
        self.spark = spark
        self.log = CommitLog(spark, checkpoint_dir)
        self.rule = rule

    def start(
        self, fingerprint: str, build_inputs: Callable[[], Mapping[str, DataFrame]]
    ) -> None:
        """Save the input tables, including the ranked ``edges``, unless already committed."""
        if commits := self.log.commits():
            if (
                filesystem.read_text(self.spark, f"{commits[0].folder}/fingerprint")
                != fingerprint
            ):
                raise ValueError(
                    f"{self.log.path} holds the progress of another input or order"
                )
            return
        with self.log.committing(0, "input") as commit_dir:
            for name, table in build_inputs().items():
                table.write.parquet(f"{commit_dir}/{name}")
            filesystem.write_text(self.spark, f"{commit_dir}/fingerprint", fingerprint)

    def advance(self, max_passes: int | None = None) -> bool:
        """Run up to ``max_passes`` more passes. Return True if the sweep finishes in fewer."""
        latest = self.log.commits()[-1]
        peeling = self._resume(latest.folder) if latest.version else self._begin()
        previous_edges_path = None
        for version in itertools.islice(
            itertools.count(latest.version + 1), max_passes
        ):
            if peeling is None or peeling.finished:
                return True
            with self.log.committing(version, "pass") as commit_dir:
                peeling.advance(
                    functools.partial(saved_snapshot, path=f"{commit_dir}/decisions"),
                    functools.partial(saved_snapshot, path=f"{commit_dir}/edges"),
                )
                state = {"finished": peeling.finished, "cuts": peeling.backlog.cuts}
                filesystem.write_text(
                    self.spark, f"{commit_dir}/state", json.dumps(state)
                )
            if previous_edges_path:
                filesystem.remove(self.spark, previous_edges_path)
            previous_edges_path = f"{commit_dir}/edges"
        return False

    def saved_input(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.log.commits()[0].folder}/{name}")

    def decisions(self) -> DataFrame:
        pass_commits = self.log.commits()[1:]
        return self.spark.read.parquet(
            *(f"{commit.folder}/decisions" for commit in pass_commits)
        )

    def _begin(self) -> Peeling:
        peeling = start_sweep(_to_snapshot(self.saved_input("edges")), self.rule)
        peeling.n_slices = max(peeling.n_slices, _FIRST_PASS_SLICES)
        return peeling

    def _resume(self, commit_dir: str) -> Peeling | None:
        state = json.loads(filesystem.read_text(self.spark, f"{commit_dir}/state"))
        if state["finished"]:
            return None
        backlog = batch_by_rank(_to_snapshot(self.saved_input("edges")), state["cuts"])
        unresolved_edges = _to_snapshot(self.spark.read.parquet(f"{commit_dir}/edges"))
        peeling = Peeling(unresolved_edges, self.rule, backlog=backlog)
        peeling.decisions.add(_to_snapshot(self.decisions()))
        return peeling


def run_resumable_matching(
    edges: DataFrame,
    checkpoint_dir: str,
    output_path: str,
    order_by: SortOrder = (),
    max_passes: int | None = None,
) -> bool:
    """Start or resume a greedy matching of canonical edges, ordered by ``order_by`` or else by id.

    Returns True once finished, in which case ``output_path`` holds it as ``src,dst`` lines.
    """
    sweep = CheckpointedSweep(edges.sparkSession, checkpoint_dir, MATCHING_SWEEP)
    fingerprint = _compute_fingerprint(["matching", *map(str, order_by)], [edges])
    sweep.start(fingerprint, lambda: {"edges": rank_candidates(edges, order_by)})
    finished = sweep.advance(max_passes)
    if finished:
        write_edges(sweep.decisions(), output_path, overwrite=True)
    return finished


def run_resumable_independent_set(
    edges: DataFrame,
    weights: DataFrame,
    checkpoint_dir: str,
    output_path: str,
    max_passes: int | None = None,
) -> bool:
    """Start or resume a maximal independent set by ascending ``weight`` (0.0 if missing or null).

    The vertices are the endpoints of the canonical ``edges`` plus all ids in ``weights``. Returns
    True once finished, in which case ``output_path`` holds the selected ids as a Parquet table.
    """

    def build_inputs() -> dict[str, DataFrame]:
        weighted_edges = edge_triplets(edges, weights, {"weight": 0.0})
        return {
            "edges": rank_conflicts(weighted_edges, priority_by_attribute("weight")),
            "vertices": explode_endpoints(edges).union(weights.select("id")).distinct(),
        }

    sweep = CheckpointedSweep(edges.sparkSession, checkpoint_dir, EXCLUSION_SWEEP)
    sweep.start(
        _compute_fingerprint(
            ["independent set"], [edges, weights.select("id", "weight")]
        ),
        build_inputs,
    )
    finished = sweep.advance(max_passes)
    if finished:
        selected = sweep.saved_input("vertices").join(
            sweep.decisions(), "id", "left_anti"
        )
        selected.write.mode("overwrite").parquet(output_path)
    return finished


def _compute_fingerprint(job_spec: Sequence[str], tables: Sequence[DataFrame]) -> str:
    """Fingerprint a job and its input rows, independent of row order and partitioning."""
    checksum_exprs = ("count(1)", "string(sum(cast(xxhash64(*) AS decimal(38, 0))))")
    checksums = [(df.columns, df.selectExpr(*checksum_exprs).first()) for df in tables]
    return json.dumps([job_spec, checksums])


def _to_snapshot(saved_df: DataFrame) -> Snapshot:
    return Snapshot(saved_df, saved_df.count())
