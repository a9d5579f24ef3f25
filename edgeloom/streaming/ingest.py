"""Streaming ingestion of edge files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.lines import parse_lines
from edgeloom.plans.snapshots import snapshot
from edgeloom.sources.versioned import AppendTable, KeyedTable
from edgeloom.streaming.job import StreamJob

_EDGE_KEY_COLUMNS = ["graph_name", "src", "dst"]


def read_edge_file_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream ``graph_name`` and ``line_text`` from files in ``delivery=<n>/name=<URL-encoded>``."""
    raw_lines = spark.readStream.schema(
        "value string, delivery bigint, name string"
    ).text(landing_dir)
    return raw_lines.selectExpr("url_decode(name) AS graph_name", "value AS line_text")


class EdgeFileIngest(StreamJob):
    """Upserts each graph's undirected edges with ``n_lines`` and quarantines malformed lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edges = KeyedTable(
            spark,
            f"{folder}/edges",
            "graph_name string, src bigint, dst bigint, n_lines bigint",
            _EDGE_KEY_COLUMNS,
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "graph_name string, line_text string, problem string",
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        lines = parse_lines(batch)
        self.quarantine.append(version, lines.filter("src IS NULL").drop("src", "dst"))
        batch_counts = snapshot(
            lines.filter("src IS NOT NULL")
            .groupBy(_EDGE_KEY_COLUMNS)
            .agg(F.expr("count(1) AS n_lines"))
        )
        counts = batch_counts.frame.unionByName(
            self.edges.read(version, only=batch_counts.for_join())
        )
        self.edges.merge(
            version,
            counts.groupBy(_EDGE_KEY_COLUMNS).agg(F.expr("sum(n_lines) AS n_lines")),
        )

    def result(self) -> DataFrame:
        return self.edges.read()
