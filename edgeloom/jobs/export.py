"""Graph-only job that exports the edges from greedily matched sources to other vertices."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from edgeloom.functions.draws import DEFAULT_SEED
from edgeloom.operators.block_matching import greedy_source_boundary
from edgeloom.plans.concurrency import side_by_side
from edgeloom.plans.snapshots import snapshot
from edgeloom.plans.tallies import count_rows_by_group
from edgeloom.sources.edge_files import EdgeFiles, require_absent, write_edges

log = logging.getLogger(__name__)

# Appended to a graph's path to form its output directory.
OUTPUT_SUFFIX = "_matching_output"


class ExportCounts(NamedTuple):
    n_sources: int = 0
    n_edges: int = 0


class ExportResult(NamedTuple):
    """The exported ``edges`` by ``file_id``, and the ``counts`` for each accepted input path."""

    files: EdgeFiles
    edges: DataFrame
    counts: dict[str, ExportCounts]


def output_path(graph_path: str) -> str:
    return graph_path.rstrip("/") + OUTPUT_SUFFIX


def export_source_boundaries(
    spark: SparkSession,
    graph_paths: Sequence[str],
    weights: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
    single_file: bool = True,
) -> ExportResult:
    """Write each graph's source boundary next to its input. Fails fast if any output exists."""
    require_absent(spark, map(output_path, graph_paths))
    files = EdgeFiles(spark, graph_paths)
    edges = files.edges(files.readable)
    sources, boundary = greedy_source_boundary(edges, weights, seed, "file_id")
    boundary = snapshot(boundary).frame

    def write_boundary(path: str) -> None:
        file_edges = boundary.filter(f"file_id = {files.ids[path]}")
        write_edges(file_edges, output_path(path), single_file=single_file)

    side_by_side(spark, write_boundary, files.readable)
    counts = dict.fromkeys(files.readable, ExportCounts())
    for file_id, *row_counts in count_rows_by_group(
        ["file_id"], n_sources=sources, n_edges=boundary
    ).collect():
        counts[files.paths[file_id]] = ExportCounts(*row_counts)
    for path, count in counts.items():
        log.info(
            "Saved %d edges from %d sources to %s", *reversed(count), output_path(path)
        )
    for path in files.refused:
        log.warning("%s", files.refusal(path))
    return ExportResult(files, boundary, counts)
