"""Versioned Parquet tables with atomic commits.

Each commit is written to its own directory and becomes visible only once its marker file exists,
so an interrupted write never exposes partial data. Commits are idempotent per version, which makes
it safe to replay a micro-batch. Concurrent writers are not supported.
"""

from __future__ import annotations

import contextlib
import math
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeloom.plans.settings import BUCKET_ROWS
from edgeloom.plans.sieves import bloom_split_for_join
from edgeloom.plans.snapshots import TABLE_OPTIONS, Snapshot, table_snapshot
from edgeloom.sources import filesystem
from edgeloom.sources.tables import create_summary_table

# Limits the bucket directories per layer and the bucket IDs that a lookup collects to the driver.
_MAX_BUCKET_BITS = 18

KeyFilter = DataFrame | Snapshot | None


class Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class CommitLog:
    """Tracks the completed commits under a table directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: set[str] = set()

    def commits(self, before: int | None = None) -> list[Commit]:
        """List commits sorted by version and kind, optionally only versions below ``before``."""
        commits = []
        for name in filesystem.list_names(self.spark, f"{self.path}/commits"):
            version, kind, _ = name.split("-")
            if before is None or int(version) < before:
                commits.append(Commit(int(version), kind, f"{self.path}/data/{name}"))
        return sorted(commits)

    def next_version(self) -> int:
        commits = self.commits()
        return commits[-1].version + 1 if commits else 0

    @contextlib.contextmanager
    def committing(self, version: int, kind: str) -> Iterator[str]:
        """Yield a new output directory and commit it if the block exits without an exception."""
        name = f"{version:010d}-{kind}-{uuid.uuid4().hex}"
        yield f"{self.path}/data/{name}"
        filesystem.create_marker(self.spark, f"{self.path}/commits/{name}")
        self._written.add(name)

    def discard(self, commit: Commit) -> None:
        """Delete a superseded commit if this instance wrote it. Other runs' commits are kept."""
        name = commit.folder.rpartition("/")[2]
        if name in self._written:
            filesystem.remove(self.spark, f"{self.path}/commits/{name}")
            filesystem.remove(self.spark, commit.folder)
            self._written.remove(name)

    def read(self, paths: Sequence[str], schema: str) -> DataFrame:
        if not paths:
            return create_summary_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class AppendTable:
    """An append-only table that stores one batch of rows per version."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.log = CommitLog(spark, path)
        self.schema = schema

    def read(self, before: int | None = None) -> DataFrame:
        return self.log.read(
            [commit.folder for commit in self.log.commits(before)], self.schema
        )

    def append(self, version: int, df: DataFrame) -> None:
        if version >= self.log.next_version():
            with self.log.committing(version, "rows") as commit_dir:
                df.write.parquet(commit_dir)


class _DeltaLayer(NamedTuple):
    """Net changes from version ``first`` through ``commit.version``, stored in 2**bits buckets."""

    commit: Commit
    first: int
    rows: int
    bits: int


class KeyedTable:
    """A table with one row per key that supports upserts and deletes.

    Each version stores only its changed rows, as a delta layer hash-bucketed by ``lookup_keys``
    (all keys by default). Lookups read only the matching buckets. Once there are ``compact_after``
    layers, the newest are compacted, stopping at the first layer much larger than their combined
    size, so each row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        lookup_keys: Sequence[str] | None = None,
        compact_after: int = 16,
    ):
        self.log = CommitLog(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.lookup_keys = list(lookup_keys or keys)
        self.compact_after = compact_after

    def exists(self) -> bool:
        return bool(self.log.commits())

    def create(self, data: DataFrame | Snapshot) -> None:
        """Write the initial data as version 0. A ``Snapshot`` needs no intermediate copy."""
        if self.exists():
            raise FileExistsError(f"{self.log.path} already holds a table")
        if isinstance(data, Snapshot):
            versioned_df = data.frame.selectExpr(
                "*", "false AS _deleted", "0L AS _version"
            )
            self._write_counted(0, 0, Snapshot(versioned_df, data.rows))
        else:
            self.merge(0, data)

    def read(self, before: int | None = None, only: KeyFilter = None) -> DataFrame:
        """Read the current table state, or its state prior to version ``before``.

        ``only`` filters by lookup key. Passing a ``Snapshot`` keeps most non-matching rows out of
        the shuffle. Consume the result before the second subsequent merge, whose compaction may
        delete the underlying files.
        """
        latest = self._latest(self._layers(before), only)
        return latest.filter("NOT _deleted").drop("_deleted", "_version")

    def merge(
        self, version: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply ``upserts`` and delete the keys in ``deletes``. Keys must be unique across both."""
        if version < self.log.next_version():
            return
        changes = upserts.selectExpr("*", "false AS _deleted")
        if deletes is not None:
            tombstones = deletes.selectExpr(*self.keys, "true AS _deleted")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(
            version, version, changes.selectExpr("*", f"{version}L AS _version")
        )
        # Exclude the new version from compaction so that a replay can still read the prior state.
        if len(prior_layers := self._layers(version)) >= self.compact_after:
            self._compact(prior_layers)

    def _layers(self, before: int | None) -> list[_DeltaLayer]:
        """Return the fewest layers that cover all versions below ``before``, oldest first."""
        all_layers = [
            _DeltaLayer(c, *map(int, c.kind.split("."))) for c in self.log.commits()
        ]
        layers = []
        covered_from = math.inf if before is None else before
        for layer in sorted(
            all_layers, key=lambda layer: (-layer.commit.version, layer.first)
        ):
            if layer.commit.version < covered_from:
                layers.insert(0, layer)
                covered_from = layer.first
            elif layer.first < covered_from:
                raise LookupError(
                    f"The versions of {self.log.path} below {before} were compacted"
                )
        return layers

    def _latest(
        self, layers: Sequence[_DeltaLayer], only: KeyFilter = None
    ) -> DataFrame:
        """Return the latest row per key without aggregating the oldest (and largest) layer."""
        bits = max((layer.bits for layer in layers), default=0)
        lookup_buckets = key_snapshot = None
        if isinstance(only, Snapshot):
            key_snapshot = Snapshot(only.frame.select(self.lookup_keys), only.rows)
            only = key_snapshot.for_join()
        if only is not None and bits:
            lookup_buckets = [
                bucket
                for (bucket,) in only.select(self._bucket(bits)).distinct().collect()
            ]

        def list_bucket_paths(layer: _DeltaLayer) -> list[str]:
            names = filesystem.list_names(self.log.spark, layer.commit.folder)
            buckets = {
                int(name.partition("=")[2])
                for name in names
                if name.startswith("bucket=")
            }
            if lookup_buckets is not None:
                buckets &= {bucket >> bits - layer.bits for bucket in lookup_buckets}
            return [
                f"{layer.commit.folder}/bucket={bucket}" for bucket in sorted(buckets)
            ]

        def scan_layers(selected_layers: Sequence[_DeltaLayer]) -> DataFrame:
            schema = f"{self.schema}, _deleted boolean, _version bigint"
            df = self.log.read(
                [
                    path
                    for layer in selected_layers
                    for path in list_bucket_paths(layer)
                ],
                schema,
            )
            if only is None:
                return df
            if key_snapshot is not None:
                df = bloom_split_for_join(df, key_snapshot).possible
            return df.join(only.select(self.lookup_keys), self.lookup_keys, "semi")

        base = scan_layers(layers[:1])
        if len(layers) <= 1:
            return base
        changes = scan_layers(layers[1:])
        value_columns = [name for name in base.columns if name not in self.keys]
        latest = changes.groupBy(self.keys).agg(
            *(F.max_by(name, "_version").alias(name) for name in value_columns)
        )
        changed_keys = changes.select(self.keys)
        if only is None:
            n_changed = sum(layer.rows for layer in layers[1:])
            base, unchanged = bloom_split_for_join(
                base, Snapshot(changed_keys, n_changed)
            )
            latest = latest.unionByName(unchanged)
        return base.join(changed_keys, self.keys, "left_anti").unionByName(latest)

    def _compact(self, layers: list[_DeltaLayer]) -> None:
        to_compact = layers[-2:]
        older_layers = layers[:-2]
        while older_layers and older_layers[-1].rows <= 2 * sum(
            layer.rows for layer in to_compact
        ):
            to_compact.insert(0, older_layers.pop())
        df = self._latest(to_compact)
        df = df if older_layers else df.filter("NOT _deleted")
        self._write(to_compact[0].first, to_compact[-1].commit.version, df)
        for layer in to_compact:
            self.log.discard(layer.commit)

    def _write(self, first_version: int, version: int, df: DataFrame) -> None:
        snapshot = table_snapshot(df)
        self._write_counted(first_version, version, snapshot)
        snapshot.release()

    def _write_counted(
        self, first_version: int, version: int, snapshot: Snapshot
    ) -> None:
        n_buckets = math.ceil(snapshot.rows / BUCKET_ROWS.get(self.log.spark))
        bits = min(max(n_buckets - 1, 0).bit_length(), _MAX_BUCKET_BITS)
        bucketed_df = snapshot.frame.withColumn("bucket", self._bucket(bits))
        # Sorted keys compress better.
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys
        )
        with self.log.committing(
            version, f"{first_version}.{snapshot.rows}.{bits}"
        ) as commit_dir:
            sorted_df.write.options(**TABLE_OPTIONS).partitionBy("bucket").parquet(
                commit_dir
            )

    def _bucket(self, bits: int) -> Column:
        """Derive the bucket ID from the leading hash bits so finer buckets nest in coarser ones."""
        fields = StructType.fromDDL(self.schema)
        key_hash = F.xxhash64(
            *(F.col(key).cast(fields[key].dataType) for key in self.lookup_keys)
        )
        return F.shiftright(F.shiftrightunsigned(key_hash, 1), 63 - bits)
