import itertools
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from edgeloom.operators.graph import edge_triplets
from edgeloom.operators.matching import resolve_matching
from edgeloom.plans.joins import GroupKeys
from edgeloom.plans.ordering import (
    RankedBatchQueue,
    with_row_number,
    with_running_totals,
)
from edgeloom.plans.peeling import Peeling
from edgeloom.plans.settings import BROADCAST_MAX_ROWS, SLICE_MAX_ROWS
from edgeloom.plans.slices import choose_slice_count
from edgeloom.plans.snapshots import SnapshotBuffer, Snapshot, snapshot, table_snapshot
from edgeloom.plans.sweeps import MATCHING_SWEEP
from edgeloom.plans.workspace import (
    CHECKPOINT_SETTING,
    new_persistent_path,
    new_checkpoint_path,
    get_checkpoint_dir,
)
from edgeloom.session import SKEW_SETTINGS
from tests.graphs import collect_sorted


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_checkpoint_path_is_under_configured_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_checkpoint_path(spark, "example")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_persistent_path_defaults_to_temp_dir_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = SimpleNamespace(sparkContext=SimpleNamespace(master="local[2]"), conf={})
    assert Path(new_persistent_path(session, "progress")).parent == tmp_path


def test_skew_setting_is_applied_to_external_session_only_if_unset(spark):
    [key], session = SKEW_SETTINGS, spark.newSession()
    session.conf.unset(key)
    for expected in ("true", "false"):
        Snapshot(session.range(1), 10**9).for_join()
        assert session.conf.get(key) == expected
        session.conf.set(key, "false")


def test_snapshot_buffer_keeps_all_rows_and_bounds_plan_size(spark, capsys):
    buffer = SnapshotBuffer()
    for n in range(40):
        buffer.add(Snapshot(spark.range(n, n + 1), 1))
    assert collect_sorted(buffer.whole().frame) == [(n,) for n in range(40)]
    assert len(get_final_plan(buffer.whole().frame, capsys).splitlines()) < 30


def test_backlog_is_not_dequeued_while_active_edges_stall(spark, slices_of):
    slices_of(20)
    path_edges = snapshot(
        spark.range(3200).selectExpr("id AS src", "id + 1 AS dst", "id AS _rank")
    )
    backlog = RankedBatchQueue(path_edges, count=8)
    peeling = Peeling(snapshot(backlog.take()), MATCHING_SWEEP, backlog=backlog)
    for _ in range(4):
        peeling.advance()
    assert len(backlog.cuts) == 7 and peeling.edges.rows < 800


def test_snapshot_records_row_count_and_metrics(spark):
    result = snapshot(spark.range(10), total="sum(id)")
    assert (result.rows, result.measures["total"], result.frame.count()) == (10, 45, 10)


def test_sweep_cleans_up_scratch_tables(spark, slices_of):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    paths_before = set(checkpoint_dir.glob("scratch-*"))
    slices_of(20)
    pairs = resolve_matching(spark.range(50).selectExpr("0L AS src", "id + 1 AS dst"))
    assert set(checkpoint_dir.glob("scratch-*")) == paths_before and collect_sorted(
        pairs
    ) == [(0, 1)]


@pytest.mark.parametrize(
    ("limit", "join"),
    [(100, "BroadcastHashJoin"), (99, "ShuffledHashJoin"), (9, "SortMergeJoin")],
)
def test_join_strategy_depends_on_broadcast_row_limit(
    spark, configure, capsys, limit, join
):
    configure(
        {BROADCAST_MAX_ROWS.key: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    joined = spark.range(1000).join(snapshot(spark.range(100)).for_join(), "id")
    assert join in get_final_plan(joined, capsys)


@pytest.mark.parametrize("limit", [0, 20_000], ids=["sorted", "hashed"])
def test_skewed_join_partition_is_split(spark, configure, capsys, limit):
    configure(
        {
            BROADCAST_MAX_ROWS.key: limit,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    edges = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "id + 1 AS dst"
    )
    vertices = spark.range(90_000).selectExpr("id", "0.5D AS weight")
    triplets = edge_triplets(edges, vertices, {"weight": 0.0})
    assert "skew=true" in get_final_plan(
        triplets.selectExpr("sum(src_weight + dst_weight)"), capsys
    )


@pytest.mark.parametrize("rows", [0, 1, 10**6, 10**6 + 1, 5 * 10**12])
@pytest.mark.parametrize("shrinkage", [1, 2])
def test_slice_size_is_bounded_for_any_row_count(spark, rows, shrinkage):
    n_slices = choose_slice_count(Snapshot(spark.range(0), rows), rows * shrinkage)
    assert n_slices >= 1 and rows / n_slices <= SLICE_MAX_ROWS.default


def test_row_numbers_and_running_totals_span_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(500)
    descending = range(499, -1, -1)
    positions = with_row_number(df, [F.desc("id")], "position").frame
    assert collect_sorted(positions) == sorted(zip(descending, itertools.count(1)))
    totals = with_running_totals(df, [F.desc("id")], {"total": "id"}).frame
    assert collect_sorted(totals) == sorted(
        zip(descending, itertools.accumulate(descending))
    )


def test_batch_queue_returns_each_row_once_in_rank_order(spark):
    backlog = RankedBatchQueue(
        snapshot(spark.range(400).selectExpr("id div 3 AS _rank")), count=4
    )
    batches = [
        collect_sorted(backlog.take(target_rows)) for target_rows in (0, 150, 10**6)
    ]
    assert not backlog and [round(len(batch), -2) for batch in batches] == [
        100,
        200,
        100,
    ]
    assert [row for batch in batches for row in batch] == [
        (n // 3,) for n in range(400)
    ]


@pytest.mark.parametrize("n_owners", [0, 3, 200])
def test_rows_are_replicated_for_each_group_key(spark, n_owners):
    keys_df = spark.range(2 * n_owners).selectExpr("id div 2 AS owner")
    replicated_df = GroupKeys(keys_df, "owner").give_each(spark.range(2))
    assert collect_sorted(replicated_df) == list(
        itertools.product(range(2), range(n_owners))
    )


def test_stored_ranks_take_less_than_two_bytes_each(spark):
    files = table_snapshot(spark.range(200_000)).frame.inputFiles()
    assert (
        sum(Path(name.removeprefix("file:")).stat().st_size for name in files) < 400_000
    )
