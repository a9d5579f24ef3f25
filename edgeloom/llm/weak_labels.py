"""Weakly supervised document quality classifier that needs no manually labelled data.

Heuristic labelling functions vote on each document or abstain. Expectation-maximisation (EM) uses
their agreement to estimate each function's class-conditional vote probabilities (Dawid and Skene,
1979), and from those the probability that each document is good. These soft labels train a linear
scorer on hashed features, which generalises to texts where the functions abstain or disagree.
"""

from __future__ import annotations

import dataclasses
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.batches import (
    CLEAN_TEXT_SQL,
    get_value_bytes,
    list_array,
    map_texts,
    map_values,
    get_offsets,
    offsets_to_segment_ids,
    find_run_starts,
)
from edgeloom.llm.measures import METRIC_EXPRS, compute_text_metrics
from edgeloom.llm.words import Words, hash_strings

BAD, ABSTAIN, GOOD = range(3)

_N_FEATURES = 1 << 14
_REPEAT_RANGE = 64
_EM_TOLERANCE = 1e-7
_MAX_EM_STEPS = 500
_TRAINING_STEPS = 400
_MINIBATCH_SIZE = 128
_LEARNING_RATE = 8.0
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-5


class Labeller(NamedTuple):
    """Labelling function defined by two SQL predicates over ``measures.METRIC_EXPRS``.

    Abstains if neither predicate holds.
    """

    name: str
    good: str
    bad: str


LABELLERS = (
    Labeller(
        "stop_words",
        "n_stop_words > 0.15 * n_words",
        "n_stop_words + 1 < 0.06 * n_words",
    ),
    Labeller("symbols", "n_symbols < 0.01 * n_words", "n_symbols > 0.1 * n_words"),
    Labeller(
        "letters",
        "n_non_letters < 0.08 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    Labeller(
        "capitals", "n_capitals < 0.08 * word_chars", "n_capitals > 0.4 * word_chars"
    ),
    Labeller("echoes", "n_echoes < 0.05 * n_words", "n_echoes > 0.2 * n_words"),
    Labeller(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.35 * n_lines"
    ),
    Labeller(
        "vocabulary",
        "n_distinct_words > pow(n_words, 0.85)",
        "n_distinct_words < pow(n_words, 0.75)",
    ),
    Labeller(
        "word_length",
        "word_chars > 4 * n_words AND word_chars < 6.5 * n_words",
        "word_chars < 3 * n_words OR word_chars > 7.5 * n_words",
    ),
    Labeller(
        "sentences",
        "n_words > 4 * n_sentences AND n_words < 40 * n_sentences",
        "n_words < 2 * n_sentences OR n_words > 100 * (n_sentences + 1)",
    ),
)


@dataclasses.dataclass(frozen=True)
class LabelModel:
    """Prior probability of a good text, and vote likelihoods ``chances[labeller, vote, is_good]``."""

    prior: float
    chances: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labeller, excluding abstentions."""
        joint = self.chances * [1 - self.prior, self.prior]
        return (joint[:, BAD, 0] + joint[:, GOOD, 1]) / joint[:, [BAD, GOOD]].sum(
            axis=(1, 2)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        log_ratios = np.log(self.chances[..., 1] / self.chances[..., 0])
        log_odds = log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        return _sigmoid(log_odds + np.log(self.prior / (1 - self.prior)))


@dataclasses.dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame, labellers: Sequence[Labeller] = LABELLERS, max_examples: int = 5000
) -> QualityModel:
    """Fit the label model on the votes for all ``docs``, and the scorer on a sample of them.

    The driver collects only the vote pattern counts and the hashed features of at most
    ``max_examples`` documents, sampled by hash. Texts without words are excluded from training.
    If there are no training examples, every text that has words scores 0.5.
    """
    pattern_counts = sorted(
        _compute_votes(docs, labellers).groupBy("votes").count().collect()
    )
    patterns = np.array([votes for votes, _ in pattern_counts], np.int64).reshape(
        -1, len(labellers)
    )
    counts = np.array([count for _, count in pattern_counts], np.int64)
    label_model = fit_label_model(patterns, counts)

    hash_bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(int(counts.sum()), 1)))
    examples = map_values(
        _compute_votes(docs.filter(hash_bucket < max_examples), labellers),
        _extract_features,
        "slots array<smallint>, values array<float>",
    )
    sample = (
        examples.orderBy(F.xxhash64("slots", "values")).limit(max_examples).toArrow()
    )
    votes = pc.list_flatten(sample["votes"]).to_numpy().reshape(-1, len(labellers))
    return QualityModel(label_model, _fit_scorer(sample, label_model.posterior(votes)))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1] and ``kept`` (``score >= threshold``) per document.

    Null texts and texts without words score 0. Long texts are not truncated. Each input row
    produces exactly one output row, including duplicates and rows with null ids, so empty input
    gives empty output. Extra columns are ignored.
    """
    weights = model.weights

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        indices, values = _extract_features(texts)
        return [
            _predict(indices, values, weights) * (np.diff(get_offsets(indices)) > 0)
        ]

    return map_texts(docs, score_batch, "score double").withColumn(
        "kept", F.col("score") >= threshold
    )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model to vote patterns and their counts using EM.

    Each labeller detects only some kinds of defect, so the initial probability that a text is good
    decays with every bad vote. Pseudocounts that favour correct votes keep the two classes
    separated when the corpus contains only one.
    """
    one_hot_votes = np.eye(3)[patterns]
    pseudocounts = np.array([[2.0, 0.5], [1.0, 1.0], [0.5, 2.0]])
    p_good = 0.3 ** (patterns == BAD).sum(axis=1)
    for _ in range(_MAX_EM_STEPS):
        class_counts = np.column_stack([1 - p_good, p_good]) * counts[:, None]
        vote_counts = (
            np.einsum("plv,pc->lvc", one_hot_votes, class_counts) + pseudocounts
        )
        prior = (class_counts[:, 1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(prior, vote_counts / vote_counts.sum(axis=1, keepdims=True))
        p_good, prev_p_good = model.posterior(patterns), p_good
        if np.allclose(p_good, prev_p_good, rtol=0, atol=_EM_TOLERANCE):
            break
    return model


def _compute_votes(docs: DataFrame, labellers: Sequence[Labeller]) -> DataFrame:
    """Return the labellers' ``votes`` for each ``text`` that has words."""
    conditions = " ".join(labeller.good + " " + labeller.bad for labeller in labellers)
    metrics = compute_text_metrics(name for name in METRIC_EXPRS if name in conditions)
    votes = (
        F.when(F.expr(labeller.bad), BAD)
        .when(F.expr(labeller.good), GOOD)
        .otherwise(ABSTAIN)
        for labeller in labellers
    )
    return (
        docs.filter(F.col("text").rlike(r"\S"))
        .select(metrics.alias("counts"), F.expr(CLEAN_TEXT_SQL).alias("text"))
        .select("counts.*", "text")
        .select(F.array(*votes).alias("votes"), "text")
    )


def _extract_features(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return a sparse hashed feature vector per text, as lists of indices and values.

    Each word contributes three features: its hash, its shape and its recency bucket. Values are
    square roots of relative frequencies, so vectors have unit L2 norm regardless of text length.
    """
    words = Words.of(texts)
    hash_buckets = (hash_strings(words.vocabulary) % np.uint64(_N_FEATURES)).astype(
        np.int64
    )
    indices = [
        hash_buckets[words.codes],
        _encode_word_shapes(words.vocabulary)[words.codes],
        512 + _compute_recency_buckets(words),
    ]
    flat_indices = np.sort(
        np.ravel(offsets_to_segment_ids(words.bounds) * _N_FEATURES + indices).astype(
            np.uint32
        )
    )
    starts = find_run_starts(flat_indices)
    text_ids, feature_ids = np.divmod(flat_indices[starts], _N_FEATURES)
    frequencies = np.diff(starts, append=len(flat_indices)) / (
        len(indices) * np.diff(words.bounds)[text_ids]
    )
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    values = np.sqrt(frequencies, dtype=np.float32)
    return list_array(feature_ids.astype(np.int16), offsets), list_array(
        values, offsets
    )


def _compute_recency_buckets(words: Words) -> np.ndarray:
    """Return the log2 bucket of each word's capped distance to its previous occurrence."""
    positions = np.arange(len(words.codes))
    order = np.sort(words.codes.astype(np.int64) << 32 | positions) & 0xFFFFFFFF
    # Shift positions so that gaps between different words, or across texts, exceed the cap.
    shifted = (
        (words.codes.astype(np.int64) << 33)
        + positions
        + offsets_to_segment_ids(words.bounds) * _REPEAT_RANGE
    )
    distances = np.empty_like(positions)
    distances[order] = np.minimum(
        np.diff(shifted[order], prepend=-_REPEAT_RANGE), _REPEAT_RANGE
    )
    return np.frexp(distances)[1]


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode the classes of each word's first, middle and last character as an integer below 512."""
    classes = np.zeros(256, np.int64)
    for class_id, chars in enumerate(
        (string.ascii_uppercase, string.digits, string.punctuation, ".,;:", "!?"),
        start=1,
    ):
        classes[list(chars.encode())] = class_id
    data = get_value_bytes(words)
    offsets = get_offsets(words)
    first, last = offsets[:-1], offsets[1:] - 1
    return (
        classes[data[first]] << 6
        | classes[data[(first + last) // 2]] << 3
        | classes[data[last]]
    )


def _predict(indices: pa.Array, values: pa.Array, weights: np.ndarray) -> np.ndarray:
    terms = weights[indices.flatten().to_numpy()] * values.flatten().to_numpy()
    return _sigmoid(
        np.bincount(offsets_to_segment_ids(get_offsets(indices)), terms, len(indices))
    )


def _fit_scorer(sample: pa.Table, targets: np.ndarray) -> np.ndarray:
    """Fit logistic regression on soft labels using minibatch gradient descent with momentum."""
    weights, velocity = np.zeros((2, _N_FEATURES))
    all_indices, all_values = (
        sample[name].combine_chunks() for name in ("slots", "values")
    )
    rng = np.random.default_rng(0)
    for step in range(_TRAINING_STEPS if len(sample) else 0):
        batch_rows = rng.integers(len(sample), size=_MINIBATCH_SIZE)
        indices = all_indices.take(batch_rows)
        values = all_values.take(batch_rows)
        errors = (_predict(indices, values, weights) - targets[batch_rows]) / len(
            batch_rows
        )
        terms = (
            errors[offsets_to_segment_ids(get_offsets(indices))]
            * values.flatten().to_numpy()
        )
        gradient = np.bincount(indices.flatten().to_numpy(), terms, _N_FEATURES)
        velocity = _MOMENTUM * velocity + gradient + _WEIGHT_DECAY * weights
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * velocity
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
