"""Size limits read from the Spark session config. They affect execution, not results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class RowLimit(NamedTuple):
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A table is broadcast only if its measured row count is within this limit.
BROADCAST_MAX_ROWS = RowLimit("spark.edgeloom.broadcast.maxRows", 500_000)
# Below this many edges, a slice takes longer to schedule than to scan.
SLICE_MIN_ROWS = RowLimit("spark.edgeloom.slice.minRows", 200_000)
# Target maximum number of edges per slice, which bounds Python worker memory.
SLICE_MAX_ROWS = RowLimit("spark.edgeloom.slice.maxRows", 1_000_000)
# Target number of rows per bucket of a keyed table. A lookup reads at least one full bucket.
BUCKET_ROWS = RowLimit("spark.edgeloom.table.bucketRows", 100_000)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
