"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import contextlib
import re
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

_WILDCARDS = re.compile(r"[\\*?\[\]{}]")


class PathMatch(NamedTuple):
    """A glob match, with the escaped ``path`` for readers and the ``uri`` reported by scans."""

    path: str
    uri: str


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def expand_glob(spark: SparkSession, pattern: str) -> list[PathMatch]:
    """Return the files and directories matching ``pattern``, using Spark's glob syntax."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    paths = [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]
    return [
        PathMatch(
            _WILDCARDS.sub(r"\\\g<0>", path), _location(spark, path).toUri().toString()
        )
        for path in paths
    ]


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never observe a partial write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for paths generated and written by the current job."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so paths can be compared."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def contains(spark: SparkSession, directory: str, path: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, directory).rstrip('/')}/"
    )


def child_path(directory: str, name: str, prefix: str = "") -> str:
    """Build the path of a direct child of ``directory``, percent-encoding ``name`` as needed.

    Plain names are unchanged. A leading dot is escaped to prevent path traversal via ``..``, and
    an empty name becomes ``%`` so that it cannot resolve to the directory itself.
    """
    escaped = re.sub(r"^\.", "%2E", quote(name, safe=" "))
    return f"{directory}/{prefix}{escaped or '%'}"


def _location(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _location(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
