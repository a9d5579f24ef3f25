"""Streaming jobs must produce the same final tables regardless of batch failures and replays."""

import datetime

import pytest
from edgeloom.plans.settings import BUCKET_ROWS
from edgeloom.sources.tables import SCHEMAS
from edgeloom.sources.versioned import CommitLog
from edgeloom.streaming.dynamic_graph import DynamicMatching, VertexDegrees
from edgeloom.streaming.ingest import EdgeFileIngest, read_edge_file_stream
from edgeloom.streaming.verdicts import ClaimVerdicts
from tests.datasets import make_dirty_tables, write_dataset
from tests.graphs import collect_sorted, table


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_dataset(spark, tmp_path_factory.mktemp("feed"), make_dirty_tables())


def test_ingest_processes_files_added_after_query_start(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    staging_dir = tmp_path / "outside"
    (staging_dir / "name=two+words").mkdir(parents=True)
    (staging_dir / "name=two+words" / "edges.csv").write_text("2,1\n1,2\n")
    input_dir.mkdir()
    job = EdgeFileIngest(spark, str(tmp_path / "job"))
    query = job.start(
        read_edge_file_stream(spark, str(input_dir)), processingTime="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        staging_dir.rename(input_dir / "delivery=1")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result()) == [("two words", 1, 2, 2)]


@pytest.mark.parametrize(
    "kind", [VertexDegrees, DynamicMatching, ClaimVerdicts, EdgeFileIngest]
)
def test_single_edge_batch_avoids_full_table_scans(
    spark, tmp_path, configure, monkeypatch, kind
):
    configure({BUCKET_ROWS.key: 100})
    edges_df = spark.range(6400).selectExpr("2 * id AS src", "2 * id + 1 AS dst")
    if kind is EdgeFileIngest:
        lines_df = edges_df.selectExpr(
            "'g' AS graph_name", "concat(src, ',', dst) AS line_text"
        )
        job = kind(spark, str(tmp_path))
        batch_df = lines_df.filter("line_text = '0,1'")
        job.apply(lines_df, 1)
    elif kind is ClaimVerdicts:
        job = kind(spark, str(tmp_path), edges_df)
        batch_df = job.prepare(table(spark, [(1, 0, 1)], SCHEMAS["claimed_edges"]))
    else:
        job = kind(spark, str(tmp_path), edges_df)
        timestamp = datetime.datetime(2024, 1, 1)
        batch_df = table(
            spark, [(1, timestamp, timestamp, "remove", 0, 1)], SCHEMAS["edge_changes"]
        )
    original_read, row_counts = CommitLog.read, []

    def read_and_count_rows(*args):
        row_counts.append((df := original_read(*args)).count())
        return df

    monkeypatch.setattr(CommitLog, "read", read_and_count_rows)
    job.apply(batch_df, 2)
    assert 0 < sum(row_counts) < 6400 / 10
