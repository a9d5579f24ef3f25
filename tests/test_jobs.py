import datetime
import time

import pytest

from edgeloom import cli
from edgeloom.jobs import advisor, resumable
from edgeloom.jobs.publish import publish_best_matchings
from edgeloom.jobs.stored_graph import StoredGraph, get_matching_table, update_matching
from edgeloom.sources.tables import SCHEMAS
from tests import graphs, models
from tests.graphs import collect_sorted, table


@pytest.fixture
def text_file(tmp_path):
    def write(name, *lines):
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        return str(tmp_path / name)

    return write


def read_saved_lines(output_dir):
    (part_file,) = output_dir.glob("part-*")
    return sorted(part_file.read_text().splitlines())


def test_cli_computes_and_verifies_matching(spark, tmp_path, text_file, caplog):
    graph = text_file("graph.csv", "0,1", "2,1", "2,3")
    output = str(tmp_path / "out")
    assert cli.main(["compute", graph, output, "fastest"]) == 1
    assert cli.main(["verify", graph, output]) == 1
    assert cli.main(["compute", graph, output, "alonitai"]) == 0
    assert cli.main(["verify", graph, output]) == 0
    assert "A valid matching of size 2" in caplog.text
    assert cli.main(["verify", graph, graph]) == 1


def test_export_does_not_overwrite_existing_output(spark, tmp_path, text_file):
    assert cli.main(["export", text_file("star.csv", "0,1", "2,0")]) == 0
    assert cli.main(["export", text_file("star.csv", "5,6")]) == 1
    assert read_saved_lines(tmp_path / "star.csv_matching_output") == ["0,1", "0,2"]


def test_publishes_largest_valid_matching(spark, tmp_path, text_file):
    files = {
        "gap": text_file("gap.csv", "0,1", "1,6", "5,6"),
        "bad": text_file("bad.csv", "x"),
    }
    weights = table(spark, [(1, 0.1), (5, 0.9)], "id bigint, weight double")
    results = publish_best_matchings(spark, files, str(tmp_path / "out"), weights)
    assert collect_sorted(
        results.selectExpr("variant", "size", "is_valid", "is_best", "seconds > 0")
    ) == [
        ("block_greedy", 1, True, False, True),
        ("block_order", 2, True, True, True),
    ]
    assert read_saved_lines(tmp_path / "out/solutions/gap") == ["0,1", "5,6"]


@pytest.mark.parametrize("smallest", [120, 1], ids=["all at once", "in stretches"])
def test_matching_resumed_after_each_pass_equals_uninterrupted_run(
    spark, slices_of, tmp_path, smallest
):
    edges = graphs.mixed_graph(1)
    output = tmp_path / "matching"
    paths = (str(tmp_path / "progress"), str(output))
    slices_of(120, at_least=smallest)
    assert not resumable.run_resumable_matching(
        table(spark, edges), *paths, max_passes=0
    )
    n_interruptions = 0
    while not resumable.run_resumable_matching(
        table(spark, edges[::-1]), *paths, max_passes=1
    ):
        n_interruptions += 1
        assert not output.exists()
    lines = [
        line for part in output.glob("part-*") for line in part.read_text().splitlines()
    ]
    assert n_interruptions > 1
    assert sorted(lines) == sorted(f"{a},{b}" for a, b in models.greedy_matching(edges))


def test_incomplete_independent_set_is_not_published(spark, tmp_path):
    weights = table(spark, [(9, 0.5), (0, 0.5)], "id bigint, weight double")
    output = tmp_path / "set"
    job_args = (
        table(spark, graphs.path(range(5))),
        weights,
        str(tmp_path / "progress"),
        str(output),
    )
    assert (
        not resumable.run_resumable_independent_set(*job_args, max_passes=1)
        and not output.exists()
    )
    assert resumable.run_resumable_independent_set(*job_args)
    assert collect_sorted(spark.read.parquet(str(output))) == [(1,), (3,), (9,)]


def test_merge_is_idempotent_and_ignores_stale_changes(spark, tmp_path):
    def create_changes_df(*changes):
        rows = [
            (day, *[datetime.datetime(2024, 1, day)] * 2, *fields)
            for day, *fields in changes
        ]
        return table(spark, rows, SCHEMAS["edge_changes"])

    graph = StoredGraph(spark, str(tmp_path))
    graph.create(table(spark, [(1, 2), (2, 3)]))
    batch = create_changes_df((5, "remove", 2, 1), (6, "add", 3, 4))
    assert [
        graph.merge(df).rows
        for df in (batch, batch, create_changes_df((4, "add", 1, 2)))
    ] == [2, 0, 0]
    assert collect_sorted(graph.edges().drop("changed_at")) == [(2, 3), (3, 4)]
    assert graph.table.log.next_version() == 2


def test_update_matching_is_idempotent(spark, tmp_path):
    matching_table = get_matching_table(spark, str(tmp_path))
    edges = table(spark, [(0, 1), (1, 2), (3, 4)])
    matching_table.create(table(spark, [(1, 2), (3, 9)]))
    changes = collect_sorted(update_matching(matching_table, edges))
    assert changes == [(1, 2, "kept"), (3, 4, "added"), (3, 9, "dropped")]
    assert collect_sorted(update_matching(matching_table, edges)) == [
        (1, 2, "kept"),
        (3, 4, "kept"),
    ]
    assert (
        collect_sorted(matching_table.read()),
        matching_table.log.next_version(),
    ) == ([(1, 2), (3, 4)], 2)


def test_recommendations_account_for_similarity_size_time_and_memory(spark):
    # The graph profiles and run history are synthetic.
    mesh = (1000, 2000, 4)
    large_mesh = (40_000, 80_000, 4)
    star = (1000, 1100, 900)
    profiles = table(
        spark,
        [
            ("large mesh", 41_000, 82_000, 4),
            ("mesh", 990, 2010, 4),
            ("star", 1050, 1200, 950),
        ],
        "graph_name string, n_vertices bigint, n_edges bigint, max_degree bigint",
    )
    runs = [
        (*mesh, "block_order", 480, 9.0, False),
        (*mesh, "block_greedy", 400, 1.0, False),
        (*mesh, "block_greedy", 500, float("nan"), False),
        (*large_mesh, "block_order", 20_000, 30.0, True),
        (*large_mesh, "block_greedy", 16_000, 30.0, None),
        (*star, "block_order", 50, 9.0, False),
        (*star, "block_greedy", 50, 1.0, False),
    ]

    def recommend(past_runs):
        rows = [(run_id, "old", *run) for run_id, run in enumerate(past_runs)]
        history = table(spark, rows, SCHEMAS["run_history"])
        return collect_sorted(
            advisor.recommend_variants(profiles, history, min_similar_graphs=1)
        )

    assert [row[4] for row in recommend(runs)] == [
        "block_greedy",
        "block_order",
        "block_greedy",
    ]
    assert recommend(runs[::-1] * 3) == recommend(runs)
    assert [row[4] for row in recommend([])] == ["random_order"] * 3


def test_publish_reads_weights_once_for_all_graphs(spark, tmp_path, text_file):
    n_read = spark.sparkContext.accumulator(0)
    weights_rdd = spark.sparkContext.range(5, numSlices=1).map(
        lambda n: n_read.add(1) or (n, -float(n))
    )
    weights = spark.createDataFrame(weights_rdd, "id bigint, weight double")
    files = {
        name: text_file(name, "0,4", "4,8", "8,12") for name in ("first", "second")
    }
    results = publish_best_matchings(spark, files, str(tmp_path / "out"), weights)
    sizes = collect_sorted(results.select("variant", "size").distinct())
    assert sizes == [("block_greedy", 1), ("block_order", 2)] and n_read.value == 5
