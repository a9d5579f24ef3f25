"""Where checkpoints and working files go: the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import functools
import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

from edgeloom.sources.filesystem import contains, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="edgeloom-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, initializing it on first use.

    Only a local session may fall back to a temporary directory, which is deleted when Python exits.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if current_dir and (
        not configured_dir or contains(spark, configured_dir, current_dir)
    ):
        return current_dir
    if not configured_dir and not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_dir or _get_local_temp_dir().name)
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    log.info("Files of %s go to %s", label, path)
    return path


def new_persistent_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for files that must outlive the application, even in local mode."""
    if spark.conf.get(CHECKPOINT_SETTING, None) or not _is_local(spark):
        return new_checkpoint_path(spark, label)
    path = tempfile.mkdtemp(prefix=f"edgeloom-{label}-")
    log.info("Files of %s go to %s", label, path)
    return path


def _is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


class ScratchDirectory:
    """A temporary directory for intermediate data, deleted when the application exits."""

    def __init__(self, spark: SparkSession):
        self.path = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._filesystem, self._location = resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
