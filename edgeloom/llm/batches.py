"""Helpers for running vectorised code over full texts in size-bounded Arrow batches."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeloom.plans.slices import extend_schema

# Input text for operators: nulls become empty strings and invalid UTF-8 is replaced by U+FFFD.
CLEAN_TEXT_SQL = "make_valid_utf8(coalesce(text, ''))"

# Intermediate arrays use tens of bytes per byte of text, so Spark's batches are split further.
_BATCH_BYTES = 2 << 20
_BYTES_PER_ROW = 1024

# Odd multipliers near 2**32 and 2**64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)

Tool = TypeVar("Tool")


class WorkerResource(Generic[Tool]):
    """A resource, such as a tokenizer, built once per Python worker and cached across tasks.

    ``build`` is broadcast with its closure, so executors do not need model files.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], Tool]):
        self._cell = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Tool:
        cache = self._cell.value
        if "tool" not in cache:
            cache["tool"] = pickle.loads(cache["build"])()
        return cache["tool"]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def map_values(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to the last column of ``df``, replacing it with the ``output_ddl`` columns."""
    schema = extend_schema(df, df.columns[:-1], output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            *passthrough_cols, values = batch.columns
            yield pa.record_batch(
                [*passthrough_cols, *func(values)], schema=arrow_schema
            )

    return df.mapInArrow(map_batches, schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Return each document's ``doc_id`` and the columns that ``func`` computes from its text."""
    return map_values(
        docs.select(doc_id(), F.expr(CLEAN_TEXT_SQL).alias("text")), func, output_ddl
    )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by the size of their last column. Values are never split."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            np.diff(get_offsets(batch.columns[-1])) + _BYTES_PER_ROW
        )
        split_points = np.flatnonzero(np.diff(cumulative_bytes // _BATCH_BYTES)) + 1
        for start, stop in itertools.pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the zero-based start offset of each string or list, plus the final end offset."""
    offsets = _get_raw_offsets(values)
    return offsets.astype(np.int64) - offsets[0]


def get_value_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings in ``values``."""
    offsets = _get_raw_offsets(values)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments of ``data`` delimited by ``offsets``."""
    byte_offsets = offsets if data.itemsize == 1 else offsets * data.itemsize
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(byte_offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, for segments delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting integers is several times faster than hashing."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def _get_raw_offsets(values: pa.Array) -> np.ndarray:
    is_large_type = values.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large_type else np.int32
    )
    return offsets[values.offset : values.offset + len(values) + 1]
