"""Base class for streaming jobs: checkpoint and table location, and exactly-once processing."""

from __future__ import annotations

import abc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from edgeloom.plans.snapshots import snapshot
from edgeloom.session import STATE_SETTINGS, apply_defaults


class StreamJob(abc.ABC):
    """Commits each micro-batch to the job's tables as one numbered version.

    After a failure, Spark replays the last batch with the same batch id. A job reads its tables as
    of the preceding version and commits each version once, so no rows are lost or duplicated.
    No job sets a watermark, so late data is never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. Without a ``trigger``, process all available data and stop."""
        apply_defaults(stream.sparkSession, STATE_SETTINGS)
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._on_batch)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which can use Spark's state store."""
        return stream

    @abc.abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Commit one batch. Versions start at 1; version 0 is reserved for the initial load."""

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.output_mode == "update":
            # The state store commits only if the batch is fully consumed, even on a replay.
            batch = snapshot(batch).frame
        self.apply(batch, batch_id + 1)
