"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's hashed token counts are projected to a low-dimensional point. A Hilbert curve
preserves locality, so a range sort by Hilbert key places related documents together. The resulting
token stream is split every ``seq_length`` tokens, so only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.batches import (
    HASH_MULTIPLIER_32,
    ddl_to_arrow_schema,
    binary_array,
    get_value_bytes,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_batches,
    concat_ranges,
)
from edgeloom.llm.byte_bpe import broadcast_tokenizer
from edgeloom.plans.ordering import with_running_totals
from edgeloom.plans.workspace import ScratchDirectory

_DIMENSIONS = 6
_BITS_PER_DIMENSION = 10
_SLOT_BITS = 10
# The count vectors of this many documents fit in one core's cache.
_DOCS_PER_STEP = 16
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, curve_key bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    seq_length: int = 2048,
    seed: int = 42,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split them into pieces at sequence boundaries.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length``, the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, the document's
    ``curve_key``, and ``ids`` as little-endian unsigned 32-bit integers. Sequence ids start at 0.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed.
    Documents with equal keys are ordered by id, nulls first. Duplicate rows are each packed. Extra
    columns are ignored, and empty input produces empty output.
    """
    if seq_length < 1:
        raise ValueError("A sequence must hold at least one id")
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, vocabulary)
    schema = ddl_to_arrow_schema(_PIECE_SCHEMA)

    def tokenize_with_keys(texts: pa.Array) -> list:
        token_ids, offsets = tokenizer.get().encode_with_end(texts, end_id)
        keys = compute_hilbert_keys(
            _project_to_grid(token_ids, offsets, seed), _BITS_PER_DIMENSION
        )
        # Until documents are split, store token ids in the smallest dtype the vocabulary allows.
        downcast_ids = token_ids.astype(
            np.min_scalar_type(max(tokenizer.get().size, end_id))
        )
        return [keys, np.diff(offsets), binary_array(downcast_ids, offsets)]

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(_split_documents(batch, seq_length), schema=schema)

    tokenized = map_texts(
        docs, tokenize_with_keys, "curve_key bigint, doc_tokens bigint, ids binary"
    )
    tokenized = tokenized.selectExpr(
        "*", "crc32(ids) AS crc", "monotonically_increasing_id() AS row"
    )
    path = f"{ScratchDirectory(spark).path}/tokens"
    tokenized.write.option("parquet.block.size", 16 << 20).parquet(
        path, compression="zstd"
    )
    tokens = spark.read.schema(tokenized.schema).parquet(path)
    # Sort only the keys and lengths, then join the resulting positions back to the token ids.
    sort_columns = ["curve_key", "doc_id", "crc", "row"]
    positions = with_running_totals(
        tokens.drop("ids"), sort_columns, {"line_end": "doc_tokens"}
    )
    # A hash join built on positions streams the ids; a sort-merge join would sort and spill them.
    return (
        tokens.join(positions.for_shuffled_join().select("row", "line_end"), "row")
        .select("doc_id", "curve_key", "doc_tokens", "line_end", "ids")
        .mapInArrow(split_into_pieces, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, seq_length: int = 2048
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into padded sequences.

    Returns ``sequence_id``, ``n_tokens`` and the padded ``ids`` per sequence.
    """
    concatenated_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    padded_ids = F.rpad(
        concatenated_ids, 4 * seq_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded_ids.alias("ids")
    )


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = points.T.astype(np.int64)
    gray_code = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            upper_half = axis >> level & 1
            gray_code = gray_code << 1 | upper_half
            # Reorient the lower bits so the curve enters this cell where it left the previous one.
            swap_mask = (axes[0] ^ axis) & low_bits_mask * (1 - upper_half)
            axes[0] ^= swap_mask | low_bits_mask * upper_half
            axis ^= swap_mask
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code


def _project_to_grid(
    token_ids: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Randomly project the square roots of each document's hashed token counts onto a grid.

    The products are integer-valued, so a document's coordinates do not depend on its batch.
    """
    projection_matrix = np.random.default_rng(seed).choice(
        [-1.0, 1.0], (1 << _SLOT_BITS, _DIMENSIONS)
    )
    projected = np.empty((len(offsets) - 1, _DIMENSIONS))
    for start in range(0, len(projected), _DOCS_PER_STEP):
        chunk_offsets = offsets[start : start + _DOCS_PER_STEP + 1]
        flat_indices = (
            offsets_to_segment_ids(chunk_offsets) << _SLOT_BITS
            | token_ids[chunk_offsets[0] : chunk_offsets[-1]] * HASH_MULTIPLIER_32
            >> 32 - _SLOT_BITS
        )
        counts = np.bincount(
            flat_indices, minlength=len(chunk_offsets) - 1 << _SLOT_BITS
        )
        vectors = np.rint(16 * np.sqrt(counts)).reshape(-1, 1 << _SLOT_BITS)
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        projected[start : start + _DOCS_PER_STEP] = (
            vectors @ projection_matrix / norms[:, None]
        )
    unit_coords = (1 + projected / (1 + np.abs(projected))) / 2
    return (unit_coords * (1 << _BITS_PER_DIMENSION)).astype(np.int64)


def _split_documents(batch: pa.RecordBatch, seq_length: int) -> list:
    """Split documents wherever the token stream position is a multiple of ``seq_length``."""
    doc_tokens = batch["doc_tokens"].to_numpy()
    doc_ends = batch["line_end"].to_numpy()
    doc_starts = doc_ends - doc_tokens
    token_bytes = get_value_bytes(batch["ids"])
    token_ids = token_bytes.view(f"u{len(token_bytes) // doc_tokens.sum()}").astype(
        "<u4"
    )
    n_pieces = (doc_ends - 1) // seq_length - doc_starts // seq_length + 1
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(n_pieces))
    sequence_ids = concat_ranges(doc_starts // seq_length, n_pieces)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * seq_length)
    piece_ends = np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * seq_length)
    return [
        batch["doc_id"].take(doc_indices),
        piece_starts - doc_starts[doc_indices],
        piece_ends - piece_starts,
        doc_tokens[doc_indices],
        sequence_ids,
        piece_starts % seq_length,
        batch["curve_key"].take(doc_indices),
        binary_array(token_ids, lengths_to_offsets(piece_ends - piece_starts)),
    ]
