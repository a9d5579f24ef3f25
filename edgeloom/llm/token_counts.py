"""Exact SentencePiece token counts using a finite-state transducer, without materializing tokens.

A state is the suffix of the input so far whose token boundaries a later character could still
change. A transition consumes one character and outputs the number of tokens it finalizes. The full
transducer would be far too large, so each worker compiles transitions lazily and clears its cache
when it grows past a limit.

Texts are split into short chunks that are processed in parallel. Each chunk maps its possible entry
states to an exit state and a token count, and a parallel prefix scan composes these maps.
"""

from __future__ import annotations

import functools
import itertools
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from edgeloom.llm.batches import (
    HASH_MULTIPLIER_64,
    WorkerResource,
    map_texts,
    lengths_to_offsets,
    get_offsets,
)

_CHUNK_LENGTH = 128
_CHUNKS_PER_SCAN = 1 << 14
_LOOK_BACK = 16
_MAX_TRANSITIONS = 750_000
_TABLE_BITS = 21
_CODE_POINT_BITS = 21
_START = 0
# End-of-text sentinel that also pads the last chunk. As a surrogate, it never occurs in valid text.
_END = "\ud800"


def count_tokens(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding BOS/EOS) per document.

    ``model_path`` points to a SentencePiece BPE model with byte fallback. Null or empty text has
    zero bytes and tokens, and long text is not truncated. Each input row produces one output row,
    including duplicates and null ids, so empty input gives empty output. Extra columns are ignored.
    """
    model_proto = Path(model_path).read_bytes()
    transducer = WorkerResource(
        docs_df.sparkSession, lambda: CountingTransducer(model_proto)
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [np.diff(get_offsets(texts)), transducer.get().count(texts.to_pylist())]

    return map_texts(docs_df, count_batch, "n_bytes bigint, n_tokens bigint")


class CountingTransducer:
    """A lazily compiled deterministic transducer that counts tokens for one model."""

    def __init__(self, model_proto: bytes, chunk_length: int = _CHUNK_LENGTH):
        processor = SentencePieceProcessor(model_proto=model_proto)
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        self._scores = {
            processor.id_to_piece(id_): processor.get_score(id_)
            for id_ in range(len(processor))
            if not any(check(id_) for check in special_token_checks)
        }
        has_integer_scores = all(score.is_integer() for score in self._scores.values())
        if not has_integer_scores or not processor.is_byte(
            processor.piece_to_id("<0x00>")
        ):
            raise ValueError("Only BPE models with byte fallback can be compiled")
        self._normalize = processor.normalize
        self._chunk_length = chunk_length
        self._unfinished = {
            piece[:n] for piece in self._scores for n in range(1, len(piece))
        }
        self._boundaries = functools.lru_cache(1 << 16)(self._merge)
        self._forget()

    def count(self, texts: list[str]) -> np.ndarray:
        chunk_length = self._chunk_length
        normalized = map(self._normalize, texts)
        padded = [
            text + _END * (chunk_length - len(text) % chunk_length)
            for text in normalized
        ]
        stream = "".join(padded)
        state = ""
        totals = [np.zeros(1, np.int64)]
        for start in range(0, len(stream), chunk_length * _CHUNKS_PER_SCAN):
            if len(self._transitions) > _MAX_TRANSITIONS:
                self._forget()
            segment = stream[start : start + chunk_length * _CHUNKS_PER_SCAN]
            code_points = np.array(segment, f"<U{len(segment)}", ndmin=1).view("<u4")
            cumulative_counts, state = self._scan(
                code_points.reshape(-1, chunk_length).T, state
            )
            totals.append(totals[-1][-1] + cumulative_counts)
        chunk_offsets = lengths_to_offsets(
            np.array([len(text) // chunk_length for text in padded], np.int64)
        )
        return np.diff(np.concatenate(totals)[chunk_offsets])

    def _scan(self, chunks: np.ndarray, entry_state: str) -> tuple[np.ndarray, str]:
        """Return cumulative token counts per chunk (one chunk per column) and the final state."""
        predicted_exits, _ = self._run(
            np.full(chunks.shape[1], _START), chunks[-_LOOK_BACK:]
        )
        predicted_states = np.append(self._state(entry_state), predicted_exits)
        successors, emitted, entry_states = self._chunk_maps(chunks, predicted_states)
        for level in range(math.ceil(math.log2(len(successors)))):
            stride = 1 << level
            indices = successors[:-stride]
            emitted[stride:] = emitted[:-stride] + np.take_along_axis(
                emitted[stride:], indices, axis=1
            )
            successors[stride:] = np.take_along_axis(
                successors[stride:], indices, axis=1
            )
        final_state = entry_states.get(predicted_states[-1], predicted_states[-1:])[
            successors[-1, 0]
        ]
        return emitted[:, 0], self._pending[final_state]

    def _chunk_maps(
        self, chunks: np.ndarray, predicted_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, dict[int, list[int]]]:
        """Map each chunk and entry state to the next chunk's entry index and a token count.

        A chunk's first entry state is predicted from the preceding characters. On a misprediction,
        the observed state is added as an entry state of every chunk with the same prediction, until
        all exit states are covered. This keeps the number of passes low on long periodic input.
        """
        entry_states: dict[int, list[int]] = {}
        lanes = np.arange(chunks.shape[1])
        states = predicted_states[:-1]
        columns, results = np.zeros_like(lanes), []
        while len(lanes):
            exit_states, counts = self._run(states, chunks[:, lanes])
            next_columns, worklist = np.zeros_like(lanes), []
            for i in np.flatnonzero(exit_states != predicted_states[lanes + 1]):
                prediction, state = predicted_states[lanes[i] + 1], exit_states[i]
                known_states = entry_states.setdefault(prediction, [prediction])
                if state not in known_states:
                    matching_lanes = np.flatnonzero(predicted_states[:-1] == prediction)
                    worklist += [
                        (lane, len(known_states), state) for lane in matching_lanes
                    ]
                    known_states.append(state)
                next_columns[i] = known_states.index(state)
            results.append((lanes, columns, next_columns, counts))
            lanes, columns, states = np.array(worklist, np.int64).reshape(-1, 3).T
        width = max(map(len, entry_states.values()), default=1)
        successors, emitted = np.zeros((2, chunks.shape[1], width), np.int64)
        for lanes, columns, next_columns, counts in results:
            successors[lanes, columns], emitted[lanes, columns] = next_columns, counts
        return successors, emitted, entry_states

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer on each column of code points and return exit states and counts."""
        counts = np.zeros(len(states), np.int64)
        for code_points in np.ascontiguousarray(chunks):
            keys = states << _CODE_POINT_BITS | code_points
            slots = (
                keys.view(np.uint64) * HASH_MULTIPLIER_64 >> np.uint64(64 - _TABLE_BITS)
            ).view(np.int64)
            cached_keys, transitions = self._table.take(slots, axis=0).T
            misses = np.flatnonzero(cached_keys != keys)
            if len(misses):
                transitions[misses] = [
                    self._transition(key) for key in keys[misses].tolist()
                ]
                self._table[slots[misses]] = np.column_stack(
                    [keys[misses], transitions[misses]]
                )
            states = transitions >> 32
            counts += transitions & 0xFFFFFFFF
        return states, counts

    def _transition(self, key: int) -> int:
        """Return the packed (next state, token count) for a packed (state, code point) key."""
        if key not in self._transitions:
            state, code_point = divmod(key, 1 << _CODE_POINT_BITS)
            text = self._pending[state] + chr(code_point).replace(_END, "")
            boundaries = self._boundaries(text)
            # The final tokenization splits either after this character or before an incomplete
            # piece. Only boundaries shared by all of these candidate tokenizations are stable.
            stable_boundaries = set(boundaries)
            for start in range(len(text) if chr(code_point) != _END else 0):
                if text[start:] in self._unfinished:
                    stable_boundaries.intersection_update(
                        self._boundaries(text[:start])
                    )
            stable_end = max(stable_boundaries)
            pieces = (
                text[a:b] for a, b in itertools.pairwise(boundaries) if b <= stable_end
            )
            emitted = sum(
                1 if piece in self._scores else len(piece.encode()) for piece in pieces
            )
            self._transitions[key] = self._state(text[stable_end:]) << 32 | emitted
        return self._transitions[key]

    def _merge(self, text: str) -> tuple[int, ...]:
        """Return a short text's BPE boundaries, merging by highest score (leftmost on ties)."""
        get_score = self._scores.get
        missing_score = -math.inf
        boundaries = list(range(len(text) + 1))
        pair_scores = [
            get_score(text[i : i + 2], missing_score) for i in range(len(text) - 1)
        ]
        while (best_score := max(pair_scores, default=missing_score)) > missing_score:
            i = pair_scores.index(best_score)
            del boundaries[i + 1], pair_scores[i]
            for j in range(max(i - 1, 0), min(i + 1, len(pair_scores))):
                pair_scores[j] = get_score(
                    text[boundaries[j] : boundaries[j + 2]], missing_score
                )
        return tuple(boundaries)

    def _state(self, pending_text: str) -> int:
        if pending_text not in self._numbers:
            self._numbers[pending_text] = len(self._pending)
            self._pending.append(pending_text)
        return self._numbers[pending_text]

    def _forget(self) -> None:
        self._pending, self._numbers = [""], {"": _START}
        self._transitions: dict[int, int] = {}
        # Direct-mapped cache of recent transitions, for vectorized lookups across all lanes.
        self._table = np.full((1 << _TABLE_BITS, 2), -1, np.int64)
