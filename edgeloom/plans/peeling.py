"""Peeling loop for greedy operators: each pass finalizes decisions and removes their vertices."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.plans.joins import edges_avoiding
from edgeloom.plans.ordering import RankedBatchQueue
from edgeloom.plans.sieves import bloom_split, should_use_bloom_filter
from edgeloom.plans.slices import STALL_THRESHOLD, choose_slice_count
from edgeloom.plans.snapshots import SnapshotBuffer, Snapshot, snapshot, table_snapshot

log = logging.getLogger(__name__)

_ADMITTED_PER_DECISION = 4

SnapshotFactory = Callable[..., Snapshot]


@dataclass(frozen=True)
class PeelingRule:
    """Configuration for one pass of a greedy operator.

    ``decide(edges, n_slices, keys)`` returns decisions that are final regardless of the other
    edges, and must return at least one while any remain. ``uses`` names the decision columns that
    hold the vertices to remove. If ``one_slice_suffices``, a pass over a single slice is guaranteed
    to resolve every edge.

    If ``most_stay_open``, only edges possibly incident to a removed vertex are shuffled after a pass.

    ``rank`` is a SQL expression that recomputes ``_rank`` from other columns to avoid shuffling it.
    """

    decide: Callable[[Snapshot, int, Sequence[str]], DataFrame]
    uses: tuple[str, ...]
    one_slice_suffices: bool = True
    most_stay_open: bool = False
    rank: str | None = None

    def still_open(
        self, edges: DataFrame, decisions: Snapshot, keys: Sequence[str]
    ) -> DataFrame:
        removed_ids = decisions.ids(self.uses, keys)
        if self.most_stay_open and should_use_bloom_filter(removed_ids):
            candidates, unaffected = bloom_split(
                edges, removed_ids, [*keys, "src"], [*keys, "dst"]
            )
            return edges_avoiding(candidates, removed_ids.for_join(), keys).unionByName(
                unaffected
            )
        remaining = edges_avoiding(edges, removed_ids.for_join(), keys)
        return (
            remaining.withColumn("_rank", F.expr(self.rank)) if self.rank else remaining
        )


class Peeling:
    """Apply a rule one pass at a time, tracking its ``decisions`` and the active ``edges``.

    ``backlog`` holds pending edges that cannot affect decisions about earlier ones. After each
    pass, a batch is activated that is large enough to amortize its join against all prior decisions.
    No batch is added while progress is stalled, since its edges would just be rewritten each pass.
    """

    def __init__(
        self,
        edges: Snapshot,
        rule: PeelingRule,
        keys: Sequence[str] = (),
        backlog: RankedBatchQueue | None = None,
    ):
        self.rule = rule
        self.keys = keys
        self.backlog = backlog
        # Start from a non-owning view so that this loop never releases the caller's files.
        self.edges = Snapshot(edges.frame, edges.rows)
        self.n_slices = choose_slice_count(edges)
        self.decisions = SnapshotBuffer()
        self.finished = self._stalled = False

    def advance(
        self,
        save_decisions: SnapshotFactory = snapshot,
        save_edges: SnapshotFactory = table_snapshot,
    ) -> None:
        """Run one pass, materializing its decisions and active edges with the given functions."""
        rule = self.rule
        edges = self.edges
        n_slices = self.n_slices
        decisions = save_decisions(rule.decide(edges, n_slices, self.keys))
        self.decisions.add(decisions)
        log.info(
            "%d open edges in %d slices: %d decisions",
            edges.rows,
            n_slices,
            decisions.rows,
        )
        if not self.backlog and (
            not decisions.rows or (n_slices == 1 and rule.one_slice_suffices)
        ):
            self.finished = True
            return
        active_edges = rule.still_open(edges.frame, decisions, self.keys)
        is_carried_over, rows_before = "true", edges.rows
        if self.backlog and not self._stalled:
            is_carried_over = f"_rank <= {self.backlog.cuts[0]!r}"
            rows_before = math.inf
            all_decisions = self.decisions.whole()
            batch = self.backlog.take(_ADMITTED_PER_DECISION * all_decisions.rows)
            active_edges = active_edges.unionByName(
                rule.still_open(batch, all_decisions, self.keys)
            )
        self.edges = save_edges(active_edges, n_left=f"count_if({is_carried_over})")
        edges.release()
        self._stalled = self.edges.measures["n_left"] > STALL_THRESHOLD * edges.rows
        self.n_slices = choose_slice_count(self.edges, rows_before)
        self.finished = not self.edges.rows and not self.backlog

    def finish(self) -> Snapshot:
        """Run all remaining passes and return all decisions."""
        while not self.finished:
            self.advance()
        self.edges.release()
        return self.decisions.whole()
