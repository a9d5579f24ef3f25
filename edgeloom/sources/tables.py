"""Schemas and helpers for input tables, stored as ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "friend_edges": "src bigint, dst bigint",
    "vertex_attrs": "id bigint, weight double, marked boolean",
    "vertex_sets": "set_id bigint, id bigint",
    "claimed_edges": "claim_id bigint, src bigint, dst bigint",
    "candidate_edges": "src bigint, dst bigint, score int",
    "follow_edges": "follower_id bigint, channel_id bigint",
    "edge_changes": (
        "change_id bigint, changed_at timestamp, arrived_at timestamp, op string, "
        "src bigint, dst bigint"
    ),
    "graph_lines": "line_id bigint, graph_name string, line_text string",
    "matching_lines": "line_id bigint, matching_name string, line_text string",
    "matching_files": "matching_name string, graph_name string",
    "run_requests": (
        "request_id bigint, graph_name string, algorithm_name string, output_name string"
    ),
    "run_history": (
        "run_id bigint, graph_name string, n_vertices bigint, n_edges bigint, max_degree bigint, "
        "variant string, size bigint, seconds double, out_of_memory boolean"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema, if any, to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def create_summary_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame (e.g. one row per file) as a local relation."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
