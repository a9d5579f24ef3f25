"""Replay stored rows to a streaming job as incremental file deliveries, for backfills or tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.sources import filesystem
from edgeloom.streaming.ingest import read_edge_file_stream
from edgeloom.streaming.job import StreamJob

DEFAULT_DELIVERIES = 3


def replay_rows(
    job: StreamJob, df: DataFrame, arrival: str, n_deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay ``df`` as Parquet, in ascending ranges of the numeric SQL expression ``arrival``."""
    quantiles = [n / n_deliveries for n in range(1, n_deliveries + 1)]
    bounds = df.agg(F.percentile_approx(F.expr(arrival), quantiles)).first()[0] or []
    delivery_expr = " + ".join(
        ["0", *(f"int({arrival} > {bound})" for bound in bounds)]
    )
    df.selectExpr("*", f"{delivery_expr} AS delivery").write.partitionBy(
        "delivery"
    ).parquet(f"{job.folder}/waiting")
    reader = job.spark.readStream.schema(df.schema).option(
        "recursiveFileLookup", "true"
    )
    return _run_deliveries(job, reader.parquet)


def replay_changes(job: StreamJob, changes: DataFrame) -> DataFrame:
    """Replay a change feed in ``arrived_at`` order."""
    return replay_rows(job, changes, "unix_micros(arrived_at)")


def replay_lines(
    job: StreamJob, lines: DataFrame, n_deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay the lines of each ``graph_name`` as text files, hash-partitioned across deliveries."""
    lines.selectExpr(
        f"pmod(xxhash64(line_id), {n_deliveries}) AS delivery",
        "url_encode(graph_name) AS name",
        "line_text",
    ).write.partitionBy("delivery", "name").text(f"{job.folder}/waiting")
    return _run_deliveries(
        job, lambda landing_dir: read_edge_file_stream(job.spark, landing_dir)
    )


def _run_deliveries(
    job: StreamJob, read_stream: Callable[[str], DataFrame]
) -> DataFrame:
    """Move deliveries to the landing directory one at a time, restarting the job for each."""
    staging_dir = f"{job.folder}/waiting"
    landing_dir = f"{job.folder}/inbox"
    filesystem.make_dirs(job.spark, landing_dir)
    names = filesystem.list_names(job.spark, staging_dir)
    deliveries = [name for name in names if name.startswith("delivery=")]
    for name in sorted(
        deliveries, key=lambda name: int(name.removeprefix("delivery="))
    ):
        filesystem.move(job.spark, f"{staging_dir}/{name}", f"{landing_dir}/{name}")
        job.start(read_stream(landing_dir)).awaitTermination()
    return job.result()
