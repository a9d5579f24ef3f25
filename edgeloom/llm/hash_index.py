"""Exact deduplication using an extendible hash index on shared storage.

Each distinct text has one entry, assigned to a bucket by the leading bits of its key. A bucket
covers a key range and is stored as a folder of files. An oversized bucket is split on the next
bit, and the directory doubles if that exceeds its global depth. Each bucket is processed by one
task, which chains entries with the same key and merges only those with identical bytes.

Inserting a batch rewrites only the affected buckets. They are written to a new version folder and
become visible only on commit, so a failed run leaves the index unchanged.
"""

from __future__ import annotations

import collections
import dataclasses
import hashlib
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.batches import ddl_to_arrow_schema, doc_id, map_values, split_batches
from edgeloom.llm.groups import join_groups, deduplicate_by_group, text_digest
from edgeloom.llm.literals import long_array
from edgeloom.plans.snapshots import snapshot
from edgeloom.plans.workspace import ScratchDirectory
from edgeloom.sources.filesystem import create_marker, list_names
from edgeloom.sources.tables import create_summary_table

_KEY_BITS = 63
# The directory is sent with every job. At this depth it takes 2 MB, so buckets stop splitting.
_MAX_DEPTH = 18
_ENTRY_SCHEMA = (
    "key bigint, n_bytes bigint, text_sha256 string, keep_id bigint, group_size bigint, "
    "normalised binary"
)
_BYTES_PER_ENTRY = 256
# A text counts for at most 1/N of a bucket; otherwise splitting could never make a huge one fit.
_MIN_KEYS_PER_BUCKET = 16
_COMBINER_BYTES = 32 << 20
_OUTPUT_BYTES = 4 << 20


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are compared byte for byte after ASCII lowercasing, with null treated as empty. Each
    duplicate group keeps its largest id, or a null id if it has no other. Duplicate rows are each
    counted and returned. Extra columns are ignored, and empty input gives empty output.
    """
    return _index_and_look_up(docs, ScratchDirectory(docs.sparkSession)).drop("digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one full row per distinct text, even if ids are null or duplicated."""
    scratch = ScratchDirectory(docs.sparkSession)
    deduped_df = deduplicate_by_group(
        docs, _index_and_look_up(docs, scratch).filter("kept"), "text_sha256"
    )
    scratch.remove()
    return deduped_df


def _index_and_look_up(docs: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    index = HashIndex(docs.sparkSession, scratch.path)
    index.insert(docs)
    return index.look_up(docs)


class BucketDirectory:
    """Maps the leading bits of a key to its bucket.

    A bucket id is a 1 bit followed by the common prefix of its keys. Bucket 1 therefore covers
    all keys, and bucket ``b`` splits into ``2b`` and ``2b + 1``.
    """

    def __init__(self, slots: Iterable[int] = (1,)):
        self.slots = np.fromiter(slots, np.int64)

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    def split(self, bucket: int, levels: int = 1) -> None:
        """Split ``bucket`` into ``2 ** levels`` buckets, growing the directory as needed."""
        local_depth = bucket.bit_length() - 1
        while self.depth < local_depth + levels:
            self.slots = np.repeat(self.slots, 2)
        bucket_slots = self.slots.reshape(1 << local_depth, 1 << levels, -1)[
            bucket ^ 1 << local_depth
        ]
        bucket_slots[:] = np.arange(bucket << levels, bucket + 1 << levels)[:, None]

    def bucket_of(self, key: str) -> Column:
        return long_array(self.slots)[self._slot_of(key)]

    def deal(self, entries: DataFrame) -> DataFrame:
        """Repartition ``entries`` into one partition per bucket."""
        buckets, slot_partitions = np.unique(self.slots, return_inverse=True)
        partition_id = long_array(slot_partitions)[self._slot_of("key")].cast("int")
        return entries.repartitionById(len(buckets), partition_id)

    def _slot_of(self, key: str) -> Column:
        return F.shiftright(key, _KEY_BITS - self.depth).cast("int")


class HashIndex:
    """Extendible hash index stored under ``path``, empty until the first insert.

    Concurrent writers are not supported. ``bucket_bytes`` is the text size at which a bucket
    splits; tasks stream their bucket, so it need not fit in memory. Only the first ``key_bits``
    bits of each hash are used as its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = 32 << 20,
        key_bits: int = _KEY_BITS,
    ):
        self._spark, self._path = spark, path
        self._bucket_bytes = bucket_bytes
        self._key_bits = key_bits
        self._versions = list_names(spark, f"{path}/commits")
        self.directory = BucketDirectory()
        self._homes = {}
        if self._versions:
            slots = sorted(
                spark.read.parquet(f"{path}/{self._versions[-1]}/directory").collect()
            )
            self.directory = BucketDirectory(slot.bucket for slot in slots)
            self._homes = {slot.bucket: slot.version for slot in slots if slot.version}

    def entries(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the entries of the given buckets, or of all buckets by default."""
        bucket_ids = (
            self._homes.keys() if buckets is None else self._homes.keys() & buckets
        )
        paths = (
            f"{self._path}/{self._homes[n]}/buckets/bucket={n}"
            for n in sorted(bucket_ids)
        )
        if not bucket_ids:
            return create_summary_table(self._spark, [], _ENTRY_SCHEMA)
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def insert(self, docs: DataFrame) -> None:
        """Upsert ``docs`` into the index. Not idempotent: reinserted documents count again."""
        keys = snapshot(self._probes(docs).select("key", "n_bytes").distinct()).frame
        bucket_rows = keys.select(self.directory.bucket_of("key")).distinct().collect()
        affected_buckets = {bucket for (bucket,) in bucket_rows}
        existing_df = self.entries(affected_buckets)
        self._make_room(
            snapshot(keys.union(existing_df.select("key", "n_bytes")).distinct()).frame
        )

        key_bits = self._key_bits
        schema = ddl_to_arrow_schema(_ENTRY_SCHEMA)
        incoming_df = docs.select(doc_id(), _text_bytes()).mapInArrow(
            lambda batches: _to_record_batches(
                _combine_duplicates(batches, key_bits), schema
            ),
            _ENTRY_SCHEMA,
        )
        version = f"{len(self._versions):08}-{uuid.uuid4().hex}"
        (
            self.directory.deal(incoming_df.union(existing_df))
            .sortWithinPartitions("key")
            .mapInArrow(
                lambda batches: _to_record_batches(_merge_chains(batches), schema),
                _ENTRY_SCHEMA,
            )
            .withColumn("bucket", self.directory.bucket_of("key"))
            .write.parquet(f"{self._path}/{version}/buckets", None, "bucket", "zstd")
        )
        self._commit(version, affected_buckets)

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return ``find_exact_duplicates`` output plus ``digest`` for docs with indexed text."""
        entries = self.entries().selectExpr(
            "text_sha256", "keep_id", "group_size AS n_members"
        )
        probes = self._probes(docs).select("doc_id", "digest", "text_sha256")
        return join_groups(probes, entries, "text_sha256").selectExpr(
            "doc_id",
            "keep_id",
            "n_members AS group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
            "digest",
        )

    def _probes(self, docs: DataFrame) -> DataFrame:
        key_bits = self._key_bits

        def fingerprint_texts(texts: pa.Array) -> Iterable[tuple]:
            return zip(
                *(
                    _compute_fingerprint(text.lower(), key_bits)
                    for text in texts.to_pylist()
                )
            )

        hashed_df = docs.select(doc_id(), text_digest().alias("digest"), _text_bytes())
        return map_values(
            hashed_df,
            fingerprint_texts,
            "key bigint, n_bytes bigint, text_sha256 string",
        )

    def _make_room(self, keys: DataFrame) -> None:
        """Split oversized buckets until the distinct ``keys`` fit or no split is possible."""
        max_entry_bytes = self._bucket_bytes // _MIN_KEYS_PER_BUCKET
        load = F.sum(
            F.least(F.col("n_bytes") + _BYTES_PER_ENTRY, F.lit(max_entry_bytes))
        )
        while oversized_buckets := (
            keys.groupBy(self.directory.bucket_of("key").alias("bucket"))
            .agg(
                (load / self._bucket_bytes).alias("fill"),
                F.expr("min(key) < max(key) AS mixed"),
            )
            .filter(f"fill > 1 AND mixed AND bucket < {1 << _MAX_DEPTH}")
            .collect()
        ):
            for bucket, load_factor, _ in oversized_buckets:
                bits_left = _MAX_DEPTH + 1 - bucket.bit_length()
                self.directory.split(
                    bucket, min(math.ceil(math.log2(load_factor)), bits_left)
                )

    def _commit(self, version: str, rewritten: set[int]) -> None:
        names = list_names(self._spark, f"{self._path}/{version}/buckets")
        written = (
            name.removeprefix("bucket=") for name in names if name.startswith("bucket=")
        )
        bucket_versions = {
            bucket: v for bucket, v in self._homes.items() if bucket not in rewritten
        }
        bucket_versions.update((int(bucket), version) for bucket in written)
        slots = enumerate(self.directory.slots.tolist())
        rows = ((slot, bucket, bucket_versions.get(bucket)) for slot, bucket in slots)
        directory_df = create_summary_table(
            self._spark, rows, "slot bigint, bucket bigint, version string"
        )
        directory_df.coalesce(1).write.parquet(f"{self._path}/{version}/directory")
        create_marker(self._spark, f"{self._path}/commits/{version}")
        self._versions, self._homes = [*self._versions, version], bucket_versions


@dataclasses.dataclass
class _IndexEntry:
    key: int
    n_bytes: int
    text_sha256: str
    keep_id: int | None
    group_size: int
    normalised: bytes

    def join(self, chain: list[_IndexEntry]) -> bool:
        """Merge into the ``chain`` entry with equal bytes, or append. Return True if appended."""
        for other in chain:
            if other.normalised == self.normalised:
                ids = (id_ for id_ in (other.keep_id, self.keep_id) if id_ is not None)
                other.keep_id = max(ids, default=None)
                other.group_size += self.group_size
                return False
        chain.append(self)
        return True


def _text_bytes() -> Column:
    return F.expr("cast(coalesce(text, '') AS binary) AS text")


def _compute_fingerprint(normalised: bytes, key_bits: int) -> tuple[int, int, str]:
    digest = hashlib.sha256(normalised).hexdigest()
    return (
        int(digest[:16], 16) >> 64 - key_bits << _KEY_BITS - key_bits,
        len(normalised),
        digest,
    )


def _combine_duplicates(
    batches: Iterator[pa.RecordBatch], key_bits: int
) -> Iterator[_IndexEntry]:
    """Combine duplicates map-side so that each task emits a frequent text only once.

    When the hash table is full, the least recently used chains are evicted and emitted.
    """
    chains: collections.OrderedDict[int, list[_IndexEntry]] = collections.OrderedDict()
    buffered_bytes = 0
    for batch in split_batches(batches):
        for id_, text in zip(*batch.to_pydict().values()):
            normalised = text.lower()
            entry = _IndexEntry(
                *_compute_fingerprint(normalised, key_bits), id_, 1, normalised
            )
            if entry.join(chains.setdefault(entry.key, [])):
                buffered_bytes += entry.n_bytes + _BYTES_PER_ENTRY
            chains.move_to_end(entry.key)
        while buffered_bytes > _COMBINER_BYTES:
            _, chain = chains.popitem(last=False)
            buffered_bytes -= sum(entry.n_bytes + _BYTES_PER_ENTRY for entry in chain)
            yield from chain
    yield from itertools.chain.from_iterable(chains.values())


def _merge_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[_IndexEntry]:
    """Merge duplicates in a partition sorted by key, buffering one collision chain at a time."""
    rows = (zip(*batch.to_pydict().values()) for batch in split_batches(batches))
    entries = itertools.starmap(_IndexEntry, itertools.chain.from_iterable(rows))
    for _, key_entries in itertools.groupby(entries, lambda entry: entry.key):
        chain: list[_IndexEntry] = []
        for entry in key_entries:
            entry.join(chain)
        yield from chain


def _to_record_batches(
    entries: Iterator[_IndexEntry], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for entry in entries:
        rows.append(vars(entry))
        batch_bytes += entry.n_bytes + _BYTES_PER_ENTRY
        if batch_bytes > _OUTPUT_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
