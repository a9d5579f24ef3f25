"""Compressed token id files, sorted by document id.

A token directory holds two Parquet tables, so Spark can commit and split it on any file system.

``records``
    Batches of consecutive documents: their ``doc_ids``, ``lengths`` and token ids as range-coded
    ``blocks``. A record has one block unless a single document needs more. ``offset`` is the number
    of tokens that precede the record in its ``shard``.
``shards``
    For each ``shard``, the total number of tokens in all preceding shards. Written last.

Each block can be decoded independently. Its little-endian layout is: magic bytes, a CRC-32 of the
rest of the block, the token count, a CRC-32 of the token ids, the alphabet's length in bytes, the
alphabet (distinct ids, delta-encoded and deflated) and each id's range-coded alphabet index.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm import range_coder
from edgeloom.llm.batches import (
    CLEAN_TEXT_SQL,
    ddl_to_arrow_schema,
    binary_array,
    doc_id,
    lengths_to_offsets,
    split_batches,
)
from edgeloom.llm.byte_bpe import broadcast_tokenizer
from edgeloom.plans.snapshots import lookup

_MAGIC = b"TKB1"
_HEADER_FORMAT = "<III"
_RECORD_SCHEMA = (
    "offset bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Records are large and already compressed. Small row groups keep a reader's batches small.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

Document = tuple[int | None, np.ndarray]


def write_token_files(
    docs_df: DataFrame,
    path: str,
    vocab_path: str,
    end_id: int,
    block_size: int = range_coder.MAX_SYMBOLS,
) -> None:
    """Tokenize documents, append ``end_id`` to each and write them to a new directory at ``path``.

    Null or empty text produces only ``end_id``. Null document ids sort first, and rows with
    duplicate ids are all written, ordered by text hash. Extra columns are ignored. Empty input
    produces a directory that reads back as empty.
    """
    if not 0 < block_size <= range_coder.MAX_SYMBOLS:
        raise ValueError(f"A block holds 1 to {range_coder.MAX_SYMBOLS} ids")
    spark = docs_df.sparkSession
    tokenizer = broadcast_tokenizer(spark, vocab_path)
    schema = ddl_to_arrow_schema(_RECORD_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
        for batch in split_batches(batches):
            ids, offsets = tokenizer.get().encode_with_end(batch["text"], end_id)
            yield from zip(batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for doc_batch in _batch_documents(tokenize(batches), block_size):
            doc_ids, token_arrays = zip(*doc_batch)
            ids = np.concatenate(token_arrays)
            blocks = map(
                encode_block, np.split(ids, range(block_size, len(ids), block_size))
            )
            record = (offset, doc_ids, list(map(len, token_arrays)), list(blocks))
            yield pa.record_batch([[value] for value in record], schema=schema)
            offset += len(ids)

    # Sort before tokenizing so that Spark's range partition sampling does not rerun the tokenizer.
    sorted_df = docs_df.select(doc_id(), F.expr(CLEAN_TEXT_SQL).alias("text"))
    sorted_df = sorted_df.orderBy("doc_id", F.xxhash64("text"))
    records_df = sorted_df.mapInArrow(encode_partition, _RECORD_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    records_df.write.options(**_WRITE_OPTIONS).parquet(f"{path}/records")
    (
        _read_records(spark, path)
        .groupBy("shard")
        .agg(F.expr("sum(aggregate(lengths, 0L, (total, n) -> total + n)) AS n_tokens"))
        .selectExpr(
            "shard", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS shard_start"
        )
        .write.parquet(f"{path}/shards")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    schema = ddl_to_arrow_schema(_DOCUMENT_SCHEMA)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = itertools.chain.from_iterable(
            zip(*batch.columns) for batch in batches
        )
        for start, doc_ids, lengths, blocks in records:
            ids = np.concatenate([decode_block(block) for block in blocks.as_py()])
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            starts = start.as_py() + offsets[:-1]
            columns = [
                doc_ids.values,
                starts,
                lengths.values,
                binary_array(ids, offsets),
            ]
            yield pa.record_batch(columns, schema=schema)

    return (
        _read_records(spark, path)
        .join(lookup(spark.read.parquet(f"{path}/shards")), "shard")
        .selectExpr("shard_start + offset AS start", "doc_ids", "lengths", "blocks")
        .mapInArrow(decode_partition, _DOCUMENT_SCHEMA)
    )


def encode_block(ids: np.ndarray) -> bytes:
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    alphabet = np.flatnonzero(is_present)
    deltas = zlib.compress(np.diff(alphabet, prepend=0).astype("<u4"))
    encoded = range_coder.encode(
        (is_present.cumsum(dtype=np.uint32) - 1)[ids], len(alphabet)
    )
    body = (
        struct.pack(
            _HEADER_FORMAT, len(ids), zlib.crc32(ids.astype("<u4")), len(deltas)
        )
        + deltas
        + encoded
    )
    return _build_checksum_prefix(body) + body


def decode_block(block: bytes) -> np.ndarray:
    checksum_prefix, body = block[:8], block[8:]
    if checksum_prefix != _build_checksum_prefix(body):
        raise ValueError("A token block is damaged: its checksum does not match")
    n_ids, checksum, deltas_length = struct.unpack_from(_HEADER_FORMAT, body)
    payload = body[struct.calcsize(_HEADER_FORMAT) :]
    deltas = np.frombuffer(zlib.decompress(payload[:deltas_length]), "<u4")
    ids = deltas.cumsum(dtype="<u4").take(
        range_coder.decode(payload[deltas_length:], n_ids, len(deltas))
    )
    if zlib.crc32(ids) != checksum:
        raise ValueError(
            "A token block does not decode to the ids that its checksum promises"
        )
    return ids


def _build_checksum_prefix(body: bytes) -> bytes:
    return _MAGIC + zlib.crc32(body).to_bytes(4, "little")


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_RECORD_SCHEMA}, shard int").parquet(f"{path}/records")


def _batch_documents(
    documents: Iterator[Document], max_tokens: int
) -> Iterator[list[Document]]:
    """Batch consecutive documents up to ``max_tokens``. A longer document gets its own batch."""
    batch, n_tokens = [], 0
    for document_id, ids in documents:
        if batch and n_tokens + len(ids) > max_tokens:
            yield batch
            batch, n_tokens = [], 0
        batch.append((document_id, ids))
        n_tokens += len(ids)
    if batch:
        yield batch
