"""An adaptive context-mixing range coder for one block of symbols.

The block is split into lanes of consecutive symbols. Each lane has its own range coder, and all
lanes advance in lockstep, so a step takes a few vectorized operations. The lanes share an initially
empty model: order-0, order-1 and order-2 symbol counts, rebuilt as the block is processed, and
adaptive mixing weights for each order, selected by the amount of evidence in its context.

A lane's range is divided among the three orders by weight, and each part among the symbols by
count. A symbol therefore has up to three intervals, and the range narrows to their total length,
which represents its mixed probability. Decoding needs no search because every point in the range
maps to one earlier occurrence. The encoder computes ranges in a forward pass and emits the code in
a backward pass, which avoids carry propagation. All values are exact integers, so the output is
identical across platforms.
"""

from __future__ import annotations

import numpy as np

from edgeloom.llm.batches import HASH_MULTIPLIER_32, lengths_to_offsets, find_run_starts

MAX_SYMBOLS = 1 << 21
MAX_ALPHABET = 1 << 20

_STEPS = 256
# Lanes start throughout the block, so the first steps give a representative sample. Once that
# sample is large enough, the counts are frozen and only the weights keep adapting.
_RECOUNT_STEPS = frozenset({1, 4, 12, 32, 96})
_MAX_COUNTED = 1 << 18
_STEPS_PER_WEIGHT_UPDATE = 8
_STRIP_ROWS = 32
_EVIDENCE_LEVELS = 6
_CONTEXT_BITS = 17
_MAX_SLOT_BITS = 19
_WORD_BITS = 32
# The weights of all orders sum to less than 2**25, so a range never narrows to zero.
_MIN_RANGE = 1 << 30
_BASE_WEIGHT = 1 << 19
_WEIGHT_LIMITS = (1 << 12, 15 << 20)
_FIELD_BITS = 21
_FIELD_MASK = (1 << _FIELD_BITS) - 1
# Rows of a *layout* array: the cumulative lengths of the first two of a symbol's three intervals,
# then the gap before each of the three within the full range.
_ENDS, _GAPS = slice(0, 2), slice(2, 5)


def encode(symbols: np.ndarray, alphabet_size: int) -> bytes:
    """Encode 1 to ``MAX_SYMBOLS`` symbols, each less than ``alphabet_size``."""
    if alphabet_size > MAX_ALPHABET:
        raise ValueError(f"A block holds at most {MAX_ALPHABET} different symbols")
    n_steps, n_lanes = _get_grid_shape(len(symbols))
    model = _MixtureModel(n_steps, n_lanes, alphabet_size)
    padded = np.pad(
        symbols.astype(np.uint32, copy=False), (0, -len(symbols) % n_lanes), "edge"
    )
    grid = _transpose_blocked(padded.reshape(n_lanes, n_steps))
    width = np.full(n_lanes, 1 << _WORD_BITS)
    units = np.empty((n_steps, n_lanes), np.int64)
    layouts = np.empty((n_steps, 5, n_lanes), np.int32)
    renorm_history = []
    for row, unit, layout in zip(grid, units, layouts):
        np.floor_divide(width, model.predict(), out=unit)
        width = unit * model.observe(row, layout)
        renorm_lanes = (width < _MIN_RANGE).nonzero()
        width[renorm_lanes] <<= _WORD_BITS
        renorm_history.append(renorm_lanes)
    value = np.zeros(n_lanes, np.int64)
    words = []
    for unit, layout, renorm_lanes in zip(
        units[::-1], layouts[::-1], renorm_history[::-1]
    ):
        words.append(value[renorm_lanes])
        value[renorm_lanes] = words[-1] >> _WORD_BITS
        value += unit * _compute_skipped_length(layout, value >= unit * layout[_ENDS])
    return np.concatenate([value, *reversed(words)]).astype("<u4").tobytes()


def decode(encoded: bytes, n_symbols: int, alphabet_size: int) -> np.ndarray:
    n_steps, n_lanes = _get_grid_shape(n_symbols)
    model = _MixtureModel(n_steps, n_lanes, alphabet_size)
    words = np.frombuffer(encoded, "<u4").astype(np.int64)
    width = np.full(n_lanes, 1 << _WORD_BITS)
    layout = np.empty((5, n_lanes), np.int32)
    value, words = words[:n_lanes], words[n_lanes:]
    for _ in range(n_steps):
        unit = width // model.predict()
        row, order_masks = model.symbols_at((value // unit).astype(np.int32))
        width = unit * model.observe(row, layout)
        value -= unit * _compute_skipped_length(layout, order_masks)
        [renorm_lanes] = (width < _MIN_RANGE).nonzero()
        width[renorm_lanes] <<= _WORD_BITS
        value[renorm_lanes] = (
            value[renorm_lanes] << _WORD_BITS | words[: len(renorm_lanes)]
        )
        words = words[len(renorm_lanes) :]
    return _transpose_blocked(model.history[2:]).ravel()[:n_symbols]


def _get_grid_shape(n_symbols: int) -> tuple[int, int]:
    n_lanes = -(-n_symbols // _STEPS)
    return -(-n_symbols // n_lanes), n_lanes


def _transpose_blocked(grid: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in tiles that fit in the CPU cache."""
    result = np.empty(grid.shape[::-1], grid.dtype)
    for row, column in np.ndindex(
        -(-len(grid) // _STRIP_ROWS), -(-grid.shape[1] // _STEPS)
    ):
        rows = slice(row * _STRIP_ROWS, (row + 1) * _STRIP_ROWS)
        columns = slice(column * _STEPS, (column + 1) * _STEPS)
        result[columns, rows] = grid[rows, columns].T
    return result


def _compute_skipped_length(layout: np.ndarray, order_masks: np.ndarray) -> np.ndarray:
    """Return the total length of other symbols' intervals below each lane's point.

    ``order_masks`` marks the points at or past the start of the order-1 and order-2 subranges.
    """
    gaps = layout[_GAPS]
    higher_order_gaps = gaps[1:] * order_masks
    return gaps[0] + higher_order_gaps[0] + higher_order_gaps[1]


class _MixtureModel:
    """Adaptive context-mixing model. At each step, call ``predict`` and then ``observe``.

    Two-row arrays hold orders 1 and 2, whose contexts hash to separate halves of one table. Their
    occurrences are stored after those of order 0, sorted by context and symbol.
    """

    def __init__(self, n_steps: int, n_lanes: int, alphabet_size: int):
        self.history = np.zeros((n_steps + 2, n_lanes), np.uint32)
        self._step = 0
        self._alphabet = np.arange(alphabet_size, dtype=np.uint32)
        self._symbol_bits = alphabet_size.bit_length()
        self._context_bits = min(
            _CONTEXT_BITS, 31 - self._symbol_bits, 2 * self._symbol_bits + 1
        )
        # One weight per order and evidence level (log2 bucket of a context's occurrences per symbol).
        initial_weights = np.clip(
            _BASE_WEIGHT // 4 << np.arange(_EVIDENCE_LEVELS), *_WEIGHT_LIMITS
        )
        self._weights = np.tile(initial_weights, 2).astype(np.float64)
        self._begins = np.empty((2, n_lanes), np.int32)
        self._recount()

    def predict(self) -> np.ndarray:
        """Divide each lane's range among the orders and return the total weight."""
        if (
            self._step in _RECOUNT_STEPS
            and self.history[: self._step].size <= _MAX_COUNTED
        ):
            self._recount()
        self._context = self._contexts(*self.history[self._step : self._step + 2])
        context_count, self._first, self._evidence = _unpack(
            self._by_context.take(self._context)
        )
        self._scales = (
            self._weights.take(self._evidence) / (context_count + 1)
        ).astype(np.int32) + 1
        self._claims = self._scales * context_count
        np.add(self._begins[0], self._claims[0], out=self._begins[1])
        self._total = self._begins[1] + self._claims[1]
        return self._total

    def symbols_at(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each lane's point, and masks for orders 1 and 2.

        Each mask marks the points at or past the start of that order's subrange.
        """
        offsets = points - self._begins
        order_masks = offsets >= 0
        indices = points // self._base_scale
        for mask, order_indices in zip(
            order_masks, self._first + (offsets / self._scales).astype(np.int32)
        ):
            indices += mask * (order_indices - indices)
        return self._occurrences.take(indices), order_masks

    def observe(self, symbols: np.ndarray, layout: np.ndarray) -> np.ndarray:
        """Record each symbol, write its intervals to ``layout`` and return their total length."""
        self.history[self._step + 2] = symbols
        symbols = self.history[self._step + 2]
        base_low, base_size = self._base_intervals.take(symbols, axis=0).T.copy()
        hashes = (self._context << self._symbol_bits | symbols) * HASH_MULTIPLIER_32
        count, start, fingerprint = _unpack(
            self._by_pair.take(hashes >> self._slot_shift)
        )
        # An empty interval may start anywhere, since the gaps around it still sum correctly.
        lows = self._begins + (start - self._first) * self._scales
        sizes = (
            count * (fingerprint == hashes.view(np.int32) & _FIELD_MASK) * self._scales
        )
        layout[0], layout[1] = base_size, base_size + sizes[0]
        layout[2], layout[3] = base_low, lows[0] - base_low - base_size
        layout[4] = lows[1] - lows[0] - sizes[0]
        length = layout[1] + sizes[1]
        if self._step % _STEPS_PER_WEIGHT_UPDATE == _STEPS_PER_WEIGHT_UPDATE // 2:
            self._learn(sizes / length, self._claims / self._total)
        self._step += 1
        return length

    def _learn(self, posterior: np.ndarray, prior: np.ndarray) -> None:
        """Scale each mixing weight by the ratio of its posterior to its prior probability mass."""
        evidence = self._evidence.ravel().astype(np.intp)
        posterior_mass, prior_mass = (
            np.bincount(evidence, np.floor(1024 * probs.ravel()), len(self._weights))
            + 4096
            for probs in (posterior, prior)
        )
        self._weights = np.clip(
            self._weights * posterior_mass // prior_mass, *_WEIGHT_LIMITS
        )

    def _recount(self) -> None:
        prev2, prev1, symbols = (
            self.history[lag : lag + self._step].ravel() for lag in range(3)
        )
        # Order 0 uses add-one smoothing so that unseen symbols can still be encoded.
        counts = np.bincount(symbols, minlength=len(self._alphabet)) + 1
        n_base = len(symbols) + len(counts)
        self._base_scale = _BASE_WEIGHT // n_base + 1
        self._begins[0] = n_base * self._base_scale
        intervals = np.column_stack([lengths_to_offsets(counts)[:-1], counts]).astype(
            np.int32
        )
        self._base_intervals = intervals * self._base_scale

        pairs = np.sort(
            self._contexts(prev2, prev1) << self._symbol_bits | symbols
        ).ravel()
        pair_symbols = pairs & (1 << self._symbol_bits) - 1
        self._occurrences = np.concatenate(
            [np.repeat(self._alphabet, counts), pair_symbols]
        )
        starts = find_run_starts(pairs)
        pairs, starts = pairs[starts], starts + n_base
        contexts = pairs >> self._symbol_bits
        context_starts = find_run_starts(contexts)
        context_counts = np.diff(starts[context_starts], append=len(self._occurrences))
        evidence = np.frexp(
            context_counts / np.diff(context_starts, append=len(starts))
        )[1]
        contexts = contexts[context_starts].astype(np.intp)
        evidence = np.minimum(evidence, _EVIDENCE_LEVELS - 1)
        evidence = evidence + (contexts >> self._context_bits) * _EVIDENCE_LEVELS
        self._by_context = np.zeros(2 << self._context_bits, np.int64)
        self._by_context[contexts] = _pack(
            context_counts, starts[context_starts], evidence
        )

        # On a hash collision, the most frequent pair keeps the slot and the others count as unseen.
        hashes = pairs * HASH_MULTIPLIER_32
        slot_bits = min((32 * len(starts)).bit_length(), _MAX_SLOT_BITS)
        self._slot_shift = min(32 - slot_bits, _FIELD_BITS)
        self._by_pair = np.zeros(1 << 32 - self._slot_shift, np.int64)
        entries = _pack(
            np.diff(starts, append=len(self._occurrences)), starts, hashes & _FIELD_MASK
        )
        np.maximum.at(
            self._by_pair, (hashes >> self._slot_shift).astype(np.intp), entries
        )

    def _contexts(self, prev2: np.ndarray, prev1: np.ndarray) -> np.ndarray:
        contexts = np.array([prev1, prev2 << self._symbol_bits | prev1])
        contexts *= HASH_MULTIPLIER_32
        contexts >>= 32 - self._context_bits
        contexts[1] |= 1 << self._context_bits
        return contexts


def _pack(high: np.ndarray, middle: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack three bit fields into one integer so that a lookup needs a single memory access."""
    return high << 2 * _FIELD_BITS | middle << _FIELD_BITS | low


def _unpack(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    high = (entries >> 2 * _FIELD_BITS).astype(np.int32)
    middle = (entries >> _FIELD_BITS).astype(np.int32)
    return high, middle & _FIELD_MASK, entries.astype(np.int32) & _FIELD_MASK
