"""Store a graph and its matching as tables, and update them incrementally from change batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators.changes import get_latest_changes
from edgeloom.operators.repair import find_missing_pairs
from edgeloom.plans.joins import flag_edges
from edgeloom.plans.snapshots import Snapshot, snapshot
from edgeloom.sources.versioned import KeyedTable

EDGE_KEY_COLUMNS = ["src", "dst"]
_STATE_SCHEMA = (
    "src bigint, dst bigint, present boolean, changed_at timestamp, change_id bigint"
)


class StoredGraph:
    """A table of every known edge and its latest change.

    A deleted edge is kept as a tombstone (``present`` is false), so an older, late-arriving insert
    cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _STATE_SCHEMA, EDGE_KEY_COLUMNS)

    def create(self, edges: DataFrame) -> None:
        """Store simple edges as the initial graph."""
        null_change_cols = (
            "timestamp(NULL) AS changed_at",
            "bigint(NULL) AS change_id",
        )
        self.table.create(
            edges.selectExpr(*EDGE_KEY_COLUMNS, "true AS present", *null_change_cols)
        )

    def edges(self, before_version: int | None = None) -> DataFrame:
        """Return non-deleted edges, each with the ``changed_at`` of its latest change, if any."""
        return (
            self.table.read(before_version)
            .filter("present")
            .select(*EDGE_KEY_COLUMNS, "changed_at")
        )

    def merge(self, changes: DataFrame, version: int | None = None) -> Snapshot:
        """Upsert a batch of changes as one atomic version. This operation is idempotent.

        Returns the changes that are newer than the stored state, each with a ``was_present``
        flag. Replaying the same ``version`` returns the same rows.
        """
        if version is None:
            version = self.table.log.next_version()
        latest_changes = snapshot(get_latest_changes(changes))
        stored_state = self.table.read(version, only=latest_changes).selectExpr(
            *EDGE_KEY_COLUMNS,
            "present AS was_present",
            "struct(changed_at, change_id) AS stored",
        )
        updates = snapshot(
            latest_changes.frame.join(stored_state, EDGE_KEY_COLUMNS, "left")
            .filter(
                "stored.change_id IS NULL OR struct(changed_at, change_id) > stored"
            )
            .drop("stored")
            .fillna(False, ["was_present"])
        )
        if updates.rows:
            self.table.merge(version, updates.frame.drop("was_present"))
        return updates


def get_matching_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "src bigint, dst bigint", EDGE_KEY_COLUMNS)


def update_matching(table: KeyedTable, edges: DataFrame) -> DataFrame:
    """Make a stored matching maximal in the stored simple ``edges``, keeping all valid pairs.

    Returns each pair with a ``status`` of kept, dropped or added. New pairs are chosen in id order.
    """
    existing_pairs = snapshot(
        flag_edges(table.read(), edges, "is_edge"), n_kept="count_if(is_edge)"
    )
    valid_pairs = Snapshot(
        existing_pairs.frame.filter("is_edge"), existing_pairs.measures["n_kept"]
    )
    new_pairs = find_missing_pairs(edges.select(EDGE_KEY_COLUMNS), valid_pairs)
    if new_pairs.rows or valid_pairs.rows < existing_pairs.rows:
        table.merge(
            table.log.next_version(),
            new_pairs.frame,
            existing_pairs.frame.filter("NOT is_edge"),
        )
    return existing_pairs.frame.selectExpr(
        *EDGE_KEY_COLUMNS, "if(is_edge, 'kept', 'dropped') AS status"
    ).unionByName(new_pairs.frame.selectExpr(*EDGE_KEY_COLUMNS, "'added' AS status"))
