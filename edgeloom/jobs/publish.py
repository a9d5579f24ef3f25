"""Run several variants on each graph, verify their output and publish the best matching."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.advisor import compute_graph_profiles
from edgeloom.jobs.verify import Claim, verify_files
from edgeloom.operators.variants import BLOCK_GREEDY, BLOCK_ORDER, Variant
from edgeloom.plans.concurrency import side_by_side
from edgeloom.plans.snapshots import Snapshot, table_snapshot
from edgeloom.sources.edge_files import EdgeFiles, read_edges, write_edges
from edgeloom.sources.filesystem import child_path
from edgeloom.sources.tables import create_summary_table

log = logging.getLogger(__name__)

RESULTS_SCHEMA = (
    "run_id bigint, graph_name string, variant string, size bigint, seconds double, "
    "out_of_memory boolean, path string, n_vertices bigint, n_edges bigint, max_degree bigint, "
    "is_valid boolean, is_best boolean"
)


class _RunResult(NamedTuple):
    graph_name: str
    variant: str
    size: int | None
    seconds: float
    out_of_memory: bool
    path: str | None


def publish_best_matchings(
    spark: SparkSession,
    graphs: Mapping[str, str],
    output_dir: str,
    weights: DataFrame | None = None,
    variants: Sequence[Variant] = (BLOCK_GREEDY, BLOCK_ORDER),
    single_file: bool = True,
) -> DataFrame:
    """Match the named graph files and return a results table the advisor can use as run history.

    Writes ``runs/<variant>/<graph>``, ``solutions/<graph>`` and ``results`` under ``output_dir``.
    Ties on matching size go to the earlier variant. Runs execute sequentially, so ``seconds`` is
    the time a single run took to match its parsed graph and write the pairs.
    """
    files = EdgeFiles(spark, graphs.values())
    graphs = {name: path for name, path in graphs.items() if files.n_edges[path]}
    weights_snapshot = None
    if weights is not None:
        # All runs share one weights lookup table, which may be larger than any of the graphs.
        weights_snapshot = table_snapshot(weights.select("id", "weight"))
    runs = [
        _run_timed_matching(
            name, files.edges([path]), variant, weights_snapshot, f"{output_dir}/runs"
        )
        for name, path in graphs.items()
        for variant in variants
    ]
    if weights_snapshot:
        weights_snapshot.release()
    saved_runs = [run for run in runs if run.path]
    verifications = verify_files(
        spark, [Claim(graphs[run.graph_name], run.path) for run in saved_runs]
    )
    valid_runs = [
        run
        for run, verification in zip(saved_runs, verifications)
        if verification.size == run.size
    ]
    best_runs: dict[str, _RunResult] = {}
    for run in sorted(valid_runs, key=lambda run: -run.size):
        best_runs.setdefault(run.graph_name, run)

    def publish(run: _RunResult) -> None:
        solution_path = child_path(f"{output_dir}/solutions", run.graph_name)
        write_edges(
            read_edges(spark, run.path),
            solution_path,
            overwrite=True,
            single_file=single_file,
        )

    side_by_side(spark, publish, best_runs.values())
    for path in files.refused:
        log.warning("%s", files.refusal(path))
    profile_rows = compute_graph_profiles(
        files.edges(graphs.values()), "file_id"
    ).collect()
    profiles = {files.paths[file_id]: profile for file_id, *profile in profile_rows}
    rows = [
        (
            run_id,
            *run,
            *profiles[graphs[run.graph_name]],
            run in valid_runs,
            run in best_runs.values(),
        )
        for run_id, run in enumerate(runs)
    ]
    results = create_summary_table(spark, rows, RESULTS_SCHEMA)
    results.coalesce(1).write.mode("overwrite").parquet(f"{output_dir}/results")
    return spark.read.schema(RESULTS_SCHEMA).parquet(f"{output_dir}/results")


def _run_timed_matching(
    name: str,
    edges: DataFrame,
    variant: Variant,
    weights: Snapshot | None,
    runs_dir: str,
) -> _RunResult:
    """Compute and write one matching. Out-of-memory errors are recorded; others are raised."""
    path = child_path(f"{runs_dir}/{variant.name}", name)
    start_time = time.monotonic()
    try:
        matching = variant.select(edges.select("src", "dst"), weights).resolve(
            seed=None
        )
        write_edges(matching.frame, path, overwrite=True, single_file=False)
    except (Py4JJavaError, PySparkException) as error:
        if "MemoryError" not in str(error):
            raise
        return _RunResult(
            name, variant.name, None, time.monotonic() - start_time, True, None
        )
    return _RunResult(
        name, variant.name, matching.rows, time.monotonic() - start_time, False, path
    )
