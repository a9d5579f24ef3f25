"""Checks that read each batch query's saved output without Spark and compare it to its rows."""

import collections
from urllib.parse import unquote

import pyarrow.parquet as pq

from edgeloom.jobs.stored_graph import StoredGraph, get_matching_table
from edgeloom.queries import (
    changes,
    graph,
    independent_sets,
    matchings,
    neighborhoods,
)
from tests import models
from tests.graphs import collect_sorted

OUTPUT_CHECKS = {}


def register_output_check(*queries):
    def register(check):
        OUTPUT_CHECKS.update(dict.fromkeys(queries, check))
        return check

    return register


def read_table_rows(path, *columns):
    assert path.is_dir()
    rows = pq.read_table(path).to_pylist()
    return collections.Counter(tuple(row[name] for name in columns) for row in rows)


def read_edge_lines(path):
    assert path.is_dir()
    lines = (
        line for part in path.glob("part-*") for line in part.read_text().splitlines()
    )
    return sorted(tuple(map(int, line.split(","))) for line in lines)


def read_edge_files(folder):
    return {unquote(path.name): read_edge_lines(path) for path in folder.glob("*")}


@register_output_check(graph.canonical_edge_blocks)
def blocked_edges(spark, folder, rows, data):
    saved = read_table_rows(folder / "edges", "src", "dst", "block_lo", "block_hi")
    assert saved == collections.Counter(
        (r.src, r.dst, r.block_lo, r.block_hi) for r in rows
    )


@register_output_check(neighborhoods.remove_vertices)
def surviving_edges(spark, folder, rows, data):
    edges = models.canonicalize_edges(data.rows("friend_edges"))
    remaining_by_set = {
        key: models.endpoints(ids)
        for key, ids in models.group_by_first(r[:2] for r in rows).items()
    }
    expected = (
        (key, *e)
        for key, ids in remaining_by_set.items()
        for e in edges
        if ids.issuperset(e)
    )
    saved = read_table_rows(folder / "surviving_edges", "set_id", "src", "dst")
    assert saved == collections.Counter(expected)


@register_output_check(
    independent_sets.maximal_independent_set, independent_sets.coin_toss_independent_set
)
def trace(spark, folder, rows, data):
    expected = []
    for step in range(max((row.round for row in rows), default=0) + 1):
        remaining = {row.id for row in rows if row.round > step}
        n_selected = sum(row.selected and row.round == step for row in rows)
        expected.append(
            (
                step,
                n_selected,
                len(remaining),
                sum(map(remaining.issuperset, data.edges)),
            )
        )
    saved = read_table_rows(
        folder / "trace", "round", "n_selected", "n_vertices_left", "n_edges_left"
    )
    assert saved == collections.Counter(expected)


@register_output_check(matchings.coarsen_by_matching)
def id_map(spark, folder, rows, data):
    saved = read_table_rows(folder / "id_map", "id", "new_id")
    new_ids = dict(saved.keys())
    assert set(new_ids) == set(data.neighbors) and saved.total() == len(new_ids)
    edge_counts = collections.Counter(
        models.canonicalize_edges((new_ids[a], new_ids[b]) for a, b in data.edges)
    )
    assert (
        sorted((a, b, count) for (a, b), count in edge_counts.items() if a != b) == rows
    )


@register_output_check(matchings.leaf_reduction)
def core_edges(spark, folder, rows, data):
    core = {row.id for row in rows if row.core_degree}
    saved = read_table_rows(folder / "core_edges", "src", "dst")
    assert saved == collections.Counter(filter(core.issuperset, data.edges))


@register_output_check(matchings.resumable_id_order_matching)
def resumed_matching(spark, folder, rows, data):
    assert read_edge_lines(folder / "matching") == rows


@register_output_check(independent_sets.resumable_independent_set)
def resumed_set(spark, folder, rows, data):
    assert read_table_rows(folder / "independent_set", "id") == collections.Counter(
        rows
    )


@register_output_check(changes.merge_edge_changes)
def merged_graph(spark, folder, rows, data):
    assert collect_sorted(StoredGraph(spark, f"{folder}/graph").edges()) == rows


@register_output_check(changes.update_matching_after_changes)
def updated_matching(spark, folder, rows, data):
    current = [row[:2] for row in rows if row.status != "dropped"]
    assert (
        collect_sorted(get_matching_table(spark, f"{folder}/matching").read())
        == current
    )
