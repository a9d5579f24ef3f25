"""Language identification by kernel ridge regression with a string kernel.

The kernel of two texts is the number of distinct character n-grams they share, of all lengths up
to a limit, divided by the geometric mean of their own n-gram counts. The Nystrom method restricts
the regression to the kernel columns of a few landmark texts, with a one-vs-rest output per
language. Since the kernel is a dot product, the landmark coefficients reduce to one weight per
n-gram and language, and a batch is scored by multiplying its presence matrix by those weights.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.draws import DEFAULT_SEED, random_fraction
from edgeloom.llm.batches import (
    HASH_MULTIPLIER_32,
    CLEAN_TEXT_SQL,
    WorkerResource,
    distinct,
    list_array,
    map_values,
    get_offsets,
    offsets_to_segment_ids,
    split_batches,
)
from edgeloom.plans.snapshots import lookup, snapshot

UNDETERMINED = "und"

# N-grams are hashed to this many bits, which bounds the size of a text's spectrum and the model.
_GRAM_BITS = 20
_CELLS_PER_PRODUCT = 1 << 23
_CHARACTERS_PER_SORT = 1 << 22
_GRAM_MATRIX_TASKS = 8
_HAS_LETTER = r"\p{L}"
# Outputs sum to about 1 for texts like the training data, and far less for unknown languages.
_MIN_FULL_SCORE_SUPPORT = 0.25


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Linear model: ``weights[i, j]`` is the weight of n-gram ``grams[i]`` for ``languages[j]``."""

    languages: list[str]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 1000,
    n_landmarks: int = 256,
    max_ngram_length: int = 4,
    reg_param: float = 0.1,
) -> LanguageModel:
    """Fit a model on the ``docs`` that have a non-null ``lang`` and a letter in their ``text``.

    Up to ``examples_per_language`` distinct texts per language are sampled by hash. The first of
    them become the ``n_landmarks`` landmarks, split evenly with at least one per language. If there
    are no training examples, the model has no languages.
    """
    labelled_docs = docs.select("lang", F.expr(CLEAN_TEXT_SQL).alias("text"))
    labelled_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_HAS_LETTER)
    )
    sample = _sample_per_language(labelled_docs, examples_per_language).repartition(
        _GRAM_MATRIX_TASKS
    )
    examples = snapshot(
        map_values(
            sample,
            lambda texts: [compute_ngram_spectra(texts, max_ngram_length)],
            "grams array<int>",
        ),
        languages="collect_set(lang)",
    )
    languages = sorted(examples.measures["languages"])
    if not languages:
        return LanguageModel(
            [], max_ngram_length, np.zeros(0, np.int32), np.zeros((0, 0), np.float32)
        )

    landmark_rows = examples.frame.filter(
        F.col("place") <= max(1, n_landmarks // len(languages))
    )
    landmark_rows = landmark_rows.toArrow().sort_by(
        [("lang", "ascending"), ("place", "ascending")]
    )
    basis = landmark_rows["grams"].combine_chunks()
    landmarks = Landmarks(basis)
    gram_matrix, moments = _compute_normal_equations(examples.frame, basis, languages)
    coefficients = np.linalg.lstsq(
        gram_matrix + reg_param * landmarks.kernel(basis), moments, rcond=1e-10
    )[0]
    return LanguageModel(
        languages, max_ngram_length, landmarks.grams, landmarks.fold(coefficients)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per document, based only on its full text.

    The score is the top language's share of all positive outputs, and is also low for a text that
    resembles no known language. Ties go to the first language in sort order. A text that is null or
    has no letters gets ``und`` with score 0, as does every text if the model has no languages. Each
    input row produces one output row, including duplicates and rows with null ids, so empty input
    produces empty output. Extra columns are ignored.
    """
    predictions = docs.select(
        "doc_id", _build_prediction_column(docs, model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_unidentified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep the rows, with all columns, that score at least ``min_score`` for a known language.

    The default keeps texts with long quotations in other known languages. A model with no
    languages cannot score texts, so it only drops those without letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_HAS_LETTER))
    prediction = _build_prediction_column(docs, model)
    return docs.filter(prediction["score"] >= max(min_score, np.finfo(float).tiny))


def compute_ngram_spectra(texts: pa.Array, max_ngram_length: int) -> pa.Array:
    """Return the sorted, distinct n-gram hashes of each lowercased, space-padded text."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    key_type = np.min_scalar_type(len(texts) << _GRAM_BITS).type
    text_prefixes = np.arange(len(texts) + 1, dtype=key_type) << _GRAM_BITS
    prefix_by_char = np.repeat(text_prefixes[:-1], list(map(len, padded)))
    distinct_keys = np.zeros(0, key_type)
    for start in range(0, len(code_points), _CHARACTERS_PER_SORT):
        chunk = slice(start, start + _CHARACTERS_PER_SORT + max_ngram_length - 1)
        characters = code_points[chunk]
        prefixes = prefix_by_char[chunk]
        hashes = np.ones(len(characters) + 1, np.uint32)
        keys = [distinct_keys]
        for offset in range(min(max_ngram_length, len(characters))):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + characters[offset:]
            ) * HASH_MULTIPLIER_32
            within_text = prefixes[: len(hashes)] == prefixes[offset:]
            keys.append((prefixes[offset:] | hashes >> 32 - _GRAM_BITS)[within_text])
        distinct_keys = distinct(np.concatenate(keys))
    ngrams = (distinct_keys & (1 << _GRAM_BITS) - 1).astype(np.int32)
    return list_array(ngrams, np.searchsorted(distinct_keys, text_prefixes))


class Landmarks:
    """Spectra of the landmark texts, stored as a bit matrix over the union of their ``grams``."""

    def __init__(self, basis: pa.Array):
        ngrams = basis.flatten().to_numpy()
        offsets = get_offsets(basis)
        self.grams = distinct(ngrams)
        self._scales = (1 / np.sqrt(np.diff(offsets))).astype(np.float32)
        self._rows = np.searchsorted(self.grams, ngrams)
        self._landmark = offsets_to_segment_ids(offsets)
        self._bits = np.zeros((len(self.grams), -(-len(basis) // 8)), np.uint8)
        masks = (128 >> self._landmark % 8).astype(np.uint8)
        np.bitwise_or.at(self._bits, (self._rows, self._landmark // 8), masks)

    def kernel(self, spectra: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``spectra`` and the landmarks."""

        def unpack_rows(rows: slice) -> np.ndarray:
            return np.unpackbits(self._bits[rows], axis=1, count=len(self._scales))

        return (
            _multiply_presence_matrix(spectra, self.grams, unpack_rows) * self._scales
        )

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark ``coefficients`` to equivalent per-n-gram weights."""
        scaled = coefficients.T * self._scales
        columns = [np.bincount(self._rows, column[self._landmark]) for column in scaled]
        return np.column_stack(columns).astype(np.float32)


def _multiply_presence_matrix(
    spectra: pa.Array,
    ngrams: np.ndarray,
    get_matrix_rows: Callable[[slice], np.ndarray],
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per n-gram.

    ``get_matrix_rows`` returns a slice of that matrix, whose rows align with ``ngrams``. The
    presence matrix is built in chunks to bound memory use.
    """
    row_by_ngram = np.full(1 << _GRAM_BITS, -1, np.int32)
    row_by_ngram[ngrams] = np.arange(len(ngrams))
    offsets = get_offsets(spectra)
    text_indices = offsets_to_segment_ids(offsets)
    row_indices = row_by_ngram[spectra.flatten().to_numpy()]
    product = 0.0
    chunk_size = min(_CELLS_PER_PRODUCT // max(len(spectra), 256), len(ngrams))
    for start in range(0, len(ngrams), chunk_size):
        chunk = get_matrix_rows(slice(start, start + chunk_size)).astype(
            np.float32, copy=False
        )
        in_chunk = (row_indices >= start) & (row_indices < start + chunk_size)
        presence = np.zeros((len(spectra), len(chunk)), np.float32)
        presence.ravel()[
            text_indices[in_chunk] * len(chunk) + (row_indices[in_chunk] - start)
        ] = 1
        product += presence @ chunk
    return product / np.sqrt(np.diff(offsets))[:, None]


def _sample_per_language(labelled_docs: DataFrame, limit: int) -> DataFrame:
    """Sample the ``limit`` distinct texts with the lowest hashes per language, ranked by ``place``.

    An approximate distinct count per language gives a hash cutoff, so only about twice ``limit``
    texts per language are shuffled, however common the language is.
    """
    hashed_docs = labelled_docs.withColumn(
        "draw", F.expr(random_fraction(DEFAULT_SEED, "example", "text"))
    )
    cutoff = (2 * limit + 64) / F.approx_count_distinct("draw")
    return (
        hashed_docs.join(
            lookup(hashed_docs.groupBy("lang").agg(cutoff.alias("cut_off"))), "lang"
        )
        .filter("draw < cut_off")
        .groupBy("lang", "draw")
        .agg(F.min("text").alias("text"))
        .selectExpr(
            "lang",
            "row_number() OVER (PARTITION BY lang ORDER BY draw) AS place",
            "text",
        )
        .filter(F.col("place") <= limit)
    )


def _compute_normal_equations(
    examples: DataFrame, basis: pa.Array, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y for the example-landmark kernel K and one-hot language labels Y."""
    landmarks = WorkerResource(examples.sparkSession, lambda: Landmarks(basis))
    shape = (len(basis), len(basis) + len(languages))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in split_batches(batches):
            kernel = landmarks.get().kernel(batch["grams"])
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages))
            ]
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    repartitioned = examples.select("lang", "grams").repartition(_GRAM_MATRIX_TASKS)
    partial_sums = repartitioned.mapInArrow(accumulate, "total binary").collect()
    total = sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)
    return total[:, : len(basis)], total[:, len(basis) :]


def _build_prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined
    model_resource = WorkerResource(docs.sparkSession, lambda: model)

    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_predict(batch["text"], model_resource.get()) for batch in batches]
        )

    return F.arrow_udf(predict, "lang_pred string, score double")(
        F.expr(CLEAN_TEXT_SQL)
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    spectra = compute_ngram_spectra(texts, model.longest_gram)
    outputs = _multiply_presence_matrix(spectra, model.grams, model.weights.__getitem__)
    support = np.maximum(outputs, 1e-6)
    scores = support.max(axis=1) / np.maximum(
        support.sum(axis=1), _MIN_FULL_SCORE_SUPPORT
    )
    has_letter = pc.match_substring_regex(texts, _HAS_LETTER)
    predicted_languages = pa.array(model.languages).take(outputs.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [
            pc.if_else(has_letter, predicted_languages, UNDETERMINED),
            pc.if_else(has_letter, scores, 0.0),
        ],
        ["lang_pred", "score"],
    )
