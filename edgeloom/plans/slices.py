"""Slices are sorted range partitions of bounded size, each scanned by one task as an Arrow table.

Greedy rules create dependency chains in which each decision depends on the previous one. Joins
resolve one dependency per shuffle, whereas a scan resolves all those within a slice at once. Spark
handles partitioning, shuffles and joins; a scan function only ever receives its own slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import edgeloom
from edgeloom.plans.settings import SLICE_MAX_ROWS, SLICE_MIN_ROWS
from edgeloom.plans.snapshots import Snapshot

# Serialize scan functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(edgeloom)

# A pass has stalled if it leaves more than this fraction of its rows unresolved.
STALL_THRESHOLD = 0.75


def choose_slice_count(edges: Snapshot, rows_before: float = math.inf) -> int:
    """Choose enough slices to respect the size limit, and one per core if the data justifies it.

    If a pass over ``rows_before`` edges left most of them unresolved, their dependency chains span
    many slices, so use as few slices as the size limit allows.
    """
    spark = edges.spark
    min_slices = max(1, math.ceil(edges.rows / SLICE_MAX_ROWS.get(spark)))
    if edges.rows > STALL_THRESHOLD * rows_before:
        return min_slices
    max_useful_slices = math.ceil(edges.rows / SLICE_MIN_ROWS.get(spark))
    return max(
        min_slices, min(max_useful_slices, spark.sparkContext.defaultParallelism)
    )


def map_sorted_slices(
    df: DataFrame,
    n_slices: int,
    partition_by: Sequence[str],
    scan_fn: Callable[[pa.Table], pa.Table],
    schema: StructType | str | None = None,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Range-partition ``df`` by ``partition_by``, then sort each slice and apply ``scan_fn``.

    Rows with equal partition keys share a slice. ``schema`` defaults to the schema of ``df``, and
    ``sort_by`` defaults to ``partition_by``.
    """

    def scan_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if table := _drain_to_sorted_table(list(batches), sort_by or partition_by):
            table = scan_fn(table)
            pa.default_memory_pool().release_unused()
            yield from table.to_batches()

    return df.repartitionByRange(n_slices, *partition_by).mapInArrow(
        scan_slice, schema or df.schema
    )


def extend_schema(df: DataFrame, columns: Sequence[str], extra_ddl: str) -> StructType:
    """Build a schema from the given ``columns`` of ``df``, then the fields in ``extra_ddl``."""
    return StructType(
        [*(df.schema[name] for name in columns), *StructType.fromDDL(extra_ddl)]
    )


def index_vertices(
    table: pa.Table, endpoints: tuple[str, str], keys: Sequence[str] = ()
) -> tuple[np.ndarray, np.ndarray, int]:
    """Index a slice's vertices from 0, returning both endpoint index arrays and the vertex count.

    Indices follow order of first appearance. Equal ids with different ``keys`` are distinct vertices.
    """
    indices = _factorize_in_place(
        np.concatenate([table[end].to_numpy() for end in endpoints], dtype=np.int64)
    )
    for key in keys:
        groups = table[key].combine_chunks().dictionary_encode(null_encoding="encode")
        if len(groups.dictionary) > 1:
            by_endpoint = indices.reshape(2, -1)
            by_endpoint *= len(groups.dictionary)
            by_endpoint += groups.indices.to_numpy()
            indices = _factorize_in_place(indices)
    return indices[: len(table)], indices[len(table) :], int(indices.max()) + 1


def build_vertex_table(
    table: pa.Table,
    src: np.ndarray,
    dst: np.ndarray,
    n_vertices: int,
    keys: Sequence[str] = (),
) -> pa.Table:
    """Build a table with the ``keys`` and ``id`` of each indexed vertex in a slice of edges."""
    row_indices = np.empty(n_vertices, np.int64)
    ids = np.empty(n_vertices, np.int64)
    for vertex_indices, end in ((src, "src"), (dst, "dst")):
        row_indices[vertex_indices] = np.arange(len(table))
        ids[vertex_indices] = table[end].to_numpy()
    return pa.table({**{key: table[key].take(row_indices) for key in keys}, "id": ids})


def build_vertex_lookup(
    vertices: np.ndarray, values: np.ndarray, n_vertices: int
) -> Callable[[int], list[int]]:
    """Return a function that maps a vertex index to its associated ``values``.

    Values are stored in one array (CSR layout), since a list per vertex uses far more memory.
    """
    grouped = memoryview(values[np.argsort(vertices, kind="stable")])
    offsets = memoryview(
        np.pad(np.bincount(vertices, minlength=n_vertices).cumsum(), (1, 0))
    )
    return lambda vertex: grouped[offsets[vertex] : offsets[vertex + 1]].tolist()


def _drain_to_sorted_table(
    batches: list[pa.RecordBatch], sort_by: Sequence[str]
) -> pa.Table | None:
    """Drain ``batches`` into one sorted table, freeing each intermediate copy once replaced."""
    if not batches:
        return None
    table = pa.Table.from_batches(batches).combine_chunks()
    batches.clear()
    sort_indices = pc.sort_indices(table, [(column, "ascending") for column in sort_by])
    for n, field in enumerate(table.schema):
        table = table.set_column(n, field, table[n].take(sort_indices))
        pa.default_memory_pool().release_unused()
    return table


def _factorize_in_place(values: np.ndarray) -> np.ndarray:
    """Overwrite ``values`` with 0-based codes. Sorting needs far less memory than a hash table."""
    order = np.argsort(values).astype(np.int32)
    values.sort()
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    first_seen = np.minimum.reduceat(order, np.flatnonzero(is_new))
    codes = np.empty(len(first_seen) + 1, np.int32)
    codes[1:][np.argsort(first_seen)] = np.arange(len(first_seen), dtype=np.int32)
    values[:] = is_new
    values[order] = codes[np.cumsum(values, out=values)]
    return values
