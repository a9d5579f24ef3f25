"""Heuristic quality rules: a table of thresholds compiled into a single projection.

The rules use only Spark's built-in functions, so they need no shuffle or Python workers.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.measures import compute_text_metrics


class Threshold(NamedTuple):
    """Inclusive bounds on a metric in ``measures.METRIC_EXPRS``, or on its ratio to metric ``per``.

    The rule is skipped for texts with fewer than ``from_words`` words, and a ratio of 0/0 passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def fails(self, metrics: Column) -> Column:
        def compare_to_bound(bound: float) -> Column:
            exact_bound = Fraction(bound).limit_denominator()
            divisor = metrics[self.per] if self.per else 1
            return (
                metrics[self.count] * exact_bound.denominator
                - divisor * exact_bound.numerator
            )

        too_low = F.lit(False) if self.low is None else compare_to_bound(self.low) < 0
        too_high = (
            F.lit(False) if self.high is None else compare_to_bound(self.high) > 0
        )
        return (metrics["n_words"] >= self.from_words) & (too_low | too_high)


# Always applied: very short or highly repetitive texts are unusable regardless of other rules.
BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", low=20),
    Threshold("repeated_passages", "n_repeat_words", per="n_words", high=0.3),
)

PROSE_THRESHOLDS = (
    Threshold("word_length", "word_chars", per="n_words", low=3, high=12),
    Threshold("symbols", "n_symbols", per="n_words", high=0.1),
    Threshold("non_letters", "n_non_letters", per="word_chars", high=0.5),
    Threshold("capitals", "n_capitals", per="word_chars", high=0.4),
    Threshold("stop_words", "n_stop_words", per="n_words", low=0.02, from_words=50),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Threshold("short_lines", "n_words", per="n_lines", low=3),
)

_REQUIRED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def apply_quality_rules(
    docs: DataFrame, thresholds: Sequence[Threshold] = PROSE_THRESHOLDS
) -> DataFrame:
    """Evaluate the quality rules for each document.

    Returns ``doc_id``, five basic metrics, ``base_failed``, ``kept`` and ``failed_rules``.

    A document is kept if it passes ``BASE_THRESHOLDS`` and ``thresholds``. A null or empty text has
    no words and fails as too short; there is no maximum length. Each input row produces one output
    row, including duplicates and rows with null ids, so empty input produces empty output. Extra
    columns are ignored.
    """
    return docs.select(
        "doc_id", _build_report_column(thresholds).alias("report")
    ).select("doc_id", "report.*")


def filter_by_quality_rules(
    docs: DataFrame, thresholds: Sequence[Threshold] = PROSE_THRESHOLDS
) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks as ``kept``, with all columns."""
    return docs.filter(_build_report_column(thresholds)["kept"])


def _build_report_column(thresholds: Sequence[Threshold]) -> Column:
    rules = (*BASE_THRESHOLDS, *thresholds)
    metric_names = (name for rule in rules for name in (rule.count, rule.per) if name)

    def get_failed_rules(metrics: Column, rule_set: Sequence[Threshold]) -> Column:
        return F.array_compact(
            F.array(*(F.when(rule.fails(metrics), rule.name) for rule in rule_set))
        )

    def build_report(metrics: Column) -> Column:
        failed_rules = get_failed_rules(metrics, rules)
        return F.struct(
            *(metrics[name].alias(name) for name in _REQUIRED_METRICS),
            (F.size(get_failed_rules(metrics, BASE_THRESHOLDS)) > 0).alias(
                "base_failed"
            ),
            (F.size(failed_rules) == 0).alias("kept"),
            failed_rules.alias("failed_rules"),
        )

    return F.transform(
        F.array(compute_text_metrics([*_REQUIRED_METRICS, *metric_names])), build_report
    )[0]
