"""Byte-level BPE encoding (with character offsets) and decoding over Arrow batches.

The tokenizers library applies the merges. It maps every byte to a printable character; inverting
that mapping gives the bytes of each token, which are used to compute offsets and decode text.

No special tokens are added. If a text contains a special token defined in a ``.json`` file, it is
encoded as that token's id, matching the library. Rank files define no special tokens.
"""

from __future__ import annotations

import base64
import itertools
import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from edgeloom.llm.batches import (
    HASH_MULTIPLIER_64,
    WorkerResource,
    binary_array,
    get_value_bytes,
    list_array,
    map_texts,
    lengths_to_offsets,
    get_offsets,
    split_batches,
)

_MAX_REMEMBERED_BYTES = 96 << 20
_SLOT_BITS = 22
_WORDS_PER_CALL = 1024
_PLAIN_WORD_PATTERN = r"^ ?\pL+$"
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def encode_documents(
    docs: DataFrame, vocabulary: str, offsets: bool = True, round_trip: bool = False
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``. Null or empty text yields no tokens.

    ``vocabulary`` is the path to a ``.tiktoken`` rank file or a byte-level ``.json`` tokenizer.
    With ``offsets``, token ``i`` spans the characters ``text[starts[i]:ends[i]]``; a character
    whose bytes are split across tokens is included in each of their spans. ``round_trip`` decodes
    the ids in the same pass and adds the bytes as ``decoded``. The output has exactly one row per
    input row, including duplicates and rows with a null id. Extra columns are ignored.
    """
    tokenizer_resource = broadcast_tokenizer(docs.sparkSession, vocabulary)

    def encode(texts: pa.Array) -> list[pa.Array]:
        tokenizer = tokenizer_resource.get()
        ids, id_offsets = tokenizer.encode(texts)
        spans = tokenizer.character_spans(texts, ids, id_offsets) if offsets else ()
        arrays = [
            list_array(values.astype(np.int32), id_offsets) for values in (ids, *spans)
        ]
        return [*arrays, tokenizer.decode(arrays[0])] if round_trip else arrays

    output_schema = "ids array<int>"
    if offsets:
        output_schema += ", starts array<int>, ends array<int>"
    if round_trip:
        output_schema += ", decoded binary"
    return map_texts(docs, encode, output_schema)


def decode_documents(encoded_df: DataFrame, vocabulary: str) -> DataFrame:
    """Replace the ``ids`` column with ``decoded`` (raw bytes) and ``text`` (their UTF-8 string).

    Token bytes are concatenated before UTF-8 decoding, so characters split across tokens stay
    intact. A character truncated at the end of the list becomes U+FFFD in ``text``, as do null and
    unknown ids. A null list is treated as empty. Existing ``decoded`` and ``text`` columns are
    overwritten; other columns are preserved.
    """
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"ids": ids})])
        return pa.concat_arrays(
            [tokenizer.get().decode(batch["ids"]) for batch in batches]
        )

    decoded_df = encoded_df.withColumn(
        "decoded", decode(F.coalesce("ids", F.array()))
    ).drop("ids")
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def broadcast_tokenizer(
    spark: SparkSession, vocabulary: str
) -> WorkerResource[ByteBpe]:
    """Read a vocabulary file on the driver and make its tokenizer available to all workers."""
    tokenizer_json = read_tokenizer_json(vocabulary)
    return WorkerResource(spark, lambda: ByteBpe(tokenizer_json))


def read_tokenizer_json(vocabulary: str) -> str:
    """Read a ``.json`` or ``.tiktoken`` file and return its tokenizer definition as JSON."""
    path = Path(vocabulary)
    if path.suffix == ".tiktoken":
        return _build_tokenizer_from_ranks(path.read_bytes()).to_str()
    tokenizer_json = path.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = not pre_tokenizer.get("add_prefix_space") and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not is_standard
        or config["normalizer"]
    ):
        raise ValueError(f"{vocabulary} is not a lossless byte-level tokenizer")
    return tokenizer_json


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to one from U+0100 upwards."""
    fallback_codes = itertools.count(256)
    visible = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte if keep else next(fallback_codes)) for byte, keep in enumerate(visible)
    ]


def _build_tokenizer_from_ranks(lines: bytes) -> Tokenizer:
    """Build a BPE tokenizer from the contents of a tiktoken rank file.

    Any two tokens that concatenate to a third form a merge, ordered by the merged token's rank.
    """
    byte_to_char = bytes_to_unicode()
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in map(bytes.split, lines.strip().splitlines())
    }
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


class ByteBpe:
    """Per-worker byte-level BPE tokenizer with a word cache.

    Texts are first split into words at boundaries where the pre-tokenizer regex is guaranteed to
    split too. Most words repeat, so the tokenizers library is called only on cache misses.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        added = self._library.get_added_tokens_decoder()
        if any(
            token.lstrip or token.rstrip or token.single_word
            for token in added.values()
        ):
            raise ValueError("Added tokens must not depend on the text around them")
        self._characters = np.array(bytes_to_unicode(), "<U1")
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(self._characters)
        }
        vocabulary = self._library.get_vocab()
        # Reserve one entry past the last id as the fallback for unknown ids.
        tokens = [_REPLACEMENT_CHAR_BYTES] * (max(vocabulary.values()) + 2)
        for token, id_ in vocabulary.items():
            is_added = id_ in added
            tokens[id_] = (
                token.encode()
                if is_added
                else token.translate(char_to_byte).encode("latin-1")
            )
        self.size = len(tokens) - 1
        self._tokens = pa.array(tokens, pa.large_binary())
        self._lengths = np.diff(get_offsets(self._tokens))
        self._ends_word = _build_word_boundary_table([tokens[id_] for id_ in added])
        self._letters_are_plain = not any(
            t.content.strip().isalpha() for t in added.values()
        )
        self._memory = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat uint32 array of token ids and each text's offsets into it."""
        data = get_value_bytes(texts)
        text_offsets = get_offsets(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        packed_ids = self._encode_words(words.dictionary).take(words.indices)
        id_offsets = (
            get_offsets(packed_ids)[np.searchsorted(word_offsets, text_offsets)] // 4
        )
        return get_value_bytes(packed_ids).view("<u4"), id_offsets

    def encode_with_end(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but append ``end_id`` after each text."""
        ids, id_offsets = self.encode(texts)
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def character_spans(
        self, texts: pa.Array, ids: np.ndarray, id_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end character offsets of each token from ``encode``."""
        char_counts = lengths_to_offsets(get_value_bytes(texts) & 0xC0 != 0x80)
        byte_offsets = lengths_to_offsets(self._lengths[ids])
        text_starts = np.repeat(
            char_counts[get_offsets(texts)[:-1]], np.diff(id_offsets)
        )
        return (
            char_counts[byte_offsets[:-1] + 1] - 1 - text_starts,
            char_counts[byte_offsets[1:]] - text_starts,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        tokens = self._tokens.take(np.minimum(ids, self.size))
        text_offsets = get_offsets(tokens)[get_offsets(id_lists)]
        return binary_array(get_value_bytes(tokens), text_offsets).cast(pa.binary())

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets in ``data`` of text boundaries and guaranteed pre-tokenizer splits."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if len(data) > 3:
            [candidates] = ((data < 0x80) & ((data | 0x20) - ord("a") >= 26))[
                2:-1
            ].nonzero()
            windows = np.ndarray(len(data) - 3, "<u4", data, strides=1)
            is_boundary[candidates + 2] = self._ends_word.take(
                windows[candidates] & 0xFFFFFF
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for the distinct ``words``, first resetting the cache if full."""
        if self._memory.n_bytes > _MAX_REMEMBERED_BYTES:
            self._memory = _WordCache()
        return self._memory.recall(words, self._ask_library)

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Encode ``words`` with the tokenizers library.

        A letters-only word is a single regex match, so it goes straight to the BPE model. Other
        words go through the pre-tokenizer first.
        """
        strings = words.cast(pa.large_string())
        is_plain = pc.match_substring_regex(strings, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_plain = is_plain & self._letters_are_plain
        plain_words = words.filter(is_plain)
        other_words = strings.filter(~is_plain).to_pylist()
        chars = (
            self._characters.take(get_value_bytes(plain_words))
            .tobytes()
            .decode("utf-32-le")
        )
        tokenize = self._library.model.tokenize
        spans = itertools.pairwise(get_offsets(plain_words).tolist())
        id_list = [
            token.id for start, stop in spans for token in tokenize(chars[start:stop])
        ]
        for start in range(0, len(other_words), _WORDS_PER_CALL):
            chunk = other_words[start : start + _WORDS_PER_CALL]
            [encoding] = self._library.encode_batch_fast(
                [chunk], is_pretokenized=True, add_special_tokens=False
            )
            id_list += encoding.ids
        ids = np.array(id_list, "<u4")
        order = np.argsort(~is_plain, kind="stable")
        word_offsets = lengths_to_offsets(np.diff(get_offsets(words))[order])
        packed_ids = binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), word_offsets)
        )
        return packed_ids.take(np.argsort(order, kind="stable"))


class _WordCache:
    """Hash table mapping words to packed token ids, with vectorized batch lookups.

    On a collision, the slot points to the last word inserted. A hit requires an exact byte match.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = _GrowableBinaryArray()
        self._ids = _GrowableBinaryArray()

    @property
    def n_bytes(self) -> int:
        return self._words.values.nbytes + self._ids.values.nbytes

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's token ids, calling ``encode`` on misses and caching the results."""
        slots = _compute_fast_hashes(words) >> np.uint64(64 - _SLOT_BITS)
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._words.values.take(entries), words)
        miss_indices = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        entries[miss_indices] = len(self._words.values) + np.arange(len(miss_indices))
        self._slots[slots[miss_indices]] = entries[miss_indices]
        new_words = words.take(miss_indices)
        self._ids.extend(encode(new_words))
        self._words.extend(new_words)
        return self._ids.values.take(entries)


class _GrowableBinaryArray:
    """Append-only binary array with spare capacity. Entry 0 is an empty sentinel, never a word."""

    def __init__(self) -> None:
        self._data = np.zeros(1, np.uint8)
        self._offsets = np.zeros(2, np.int64)
        self.values = binary_array(self._data, self._offsets)

    def extend(self, values: pa.Array) -> None:
        count = len(self.values)
        used_bytes = self._offsets[count]
        self._data = _written(self._data, used_bytes, get_value_bytes(values))
        self._offsets = _written(self._offsets, count, used_bytes + get_offsets(values))
        self.values = binary_array(self._data, self._offsets[: count + len(values) + 1])


def _written(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``start`` and return the buffer, reallocating it if it is too small."""
    if start + len(values) > len(buffer):
        buffer, old_buffer = np.empty(2 * (start + len(values)), buffer.dtype), buffer
        buffer[:start] = old_buffer[:start]
    buffer[start : start + len(values)] = values
    return buffer


def _compute_fast_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word using its length and its first and last eight bytes."""
    offsets = get_offsets(words)
    windows = np.ndarray(
        offsets[-1] + 9, "<u8", np.pad(get_value_bytes(words), 8), strides=1
    )
    lengths = np.diff(offsets).astype(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    head = windows[offsets[:-1] + 8] << excess_bits
    tail = windows[offsets[1:]] >> excess_bits
    hashes = (head + lengths) * HASH_MULTIPLIER_64
    hashes = ((hashes ^ hashes >> 32) + tail) * HASH_MULTIPLIER_64
    return (hashes ^ hashes >> 32) * HASH_MULTIPLIER_64


def _build_word_boundary_table(added_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table flagging 3-byte windows with a word boundary after the second byte.

    The table is indexed by the window as a little-endian integer. A pre-tokenizer regex match
    never continues from a visible character into whitespace, or from a letter or digit into
    punctuation. Characters of up to two bytes are classified, which covers the scripts that
    separate words with spaces.
    """
    table = np.zeros((256, 256, 256), bool)
    whitespace = list(b" \t\r\n")
    punctuation = [byte for byte in range(0x21, 0x7F) if not chr(byte).isalnum()]
    for character in map(chr, range(0x21, 0x800)):
        *lead, last = character.encode()
        first = lead[0] if lead else slice(None)
        if character.isalnum():
            table[whitespace + punctuation, last, first] = True
        elif character.isprintable():
            table[whitespace, last, first] = True
    for token in added_tokens:
        for left, right in itertools.pairwise(token):
            table[right, left] = False
    return table.ravel()
