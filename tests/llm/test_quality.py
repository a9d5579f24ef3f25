import collections
import random
import re

import numpy as np
import pytest

from edgeloom.llm.quality_rules import (
    Threshold,
    apply_quality_rules,
    filter_by_quality_rules,
)
from edgeloom.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    SYLLABLES,
    sort_rows,
    create_documents_df,
    junk,
    to_document_rows,
    prose,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_base_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = collections.Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def assert_base_counts(spark, rows):
    report_df = apply_quality_rules(create_documents_df(spark, rows)).drop(
        "kept", "failed_rules"
    )
    assert sort_rows(report_df) == sort_rows(
        (id_, *expected_base_counts(text)) for id_, text, _ in rows
    )


def test_rules_handle_edge_case_rows(spark, rows):
    assert_base_counts(spark, rows)


def test_overlapping_repeats_are_counted_once(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "a\t\r\n", "<b> "]
    texts = (
        "".join(rng.choices(fragments, [9, 3, 3, 1, 1], k=n % 70)) for n in range(400)
    )
    assert_base_counts(spark, to_document_rows(texts))


def test_keeps_prose_and_reports_failed_rules_for_low_quality_text(spark):
    clean_texts = [prose(n, n, lang) for n in (20, 200, 20_000) for lang in SYLLABLES]
    docs = create_documents_df(
        spark, to_document_rows([*map(junk, range(4)), prose(1, 19), *clean_texts])
    )
    failed_rules = [
        row.failed_rules
        for row in apply_quality_rules(docs).orderBy("doc_id").collect()
    ]
    expected_rules = [
        "symbols",
        "capitals",
        "symbols",
        "repeated_passages",
        "too_short",
    ]
    assert all(
        rule in names for rule, names in zip(expected_rules, failed_rules)
    ) and not any(failed_rules[5:])
    assert sort_rows(filter_by_quality_rules(docs)) == sort_rows(
        docs.filter("doc_id >= 5")
    )


def test_threshold_bounds_are_inclusive(spark):
    docs = create_documents_df(
        spark, to_document_rows(prose(1, 100) + "#" * n for n in (28, 29, 57, 58))
    )
    thresholds = [Threshold("own", "n_symbols", per="n_words", low=0.29, high=0.57)]
    assert sort_rows(filter_by_quality_rules(docs, thresholds).select("doc_id")) == [
        (1,),
        (2,),
    ]


def test_rules_plan_has_no_python_udf_or_shuffle(spark, capsys):
    docs = spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    for result_df in (apply_quality_rules(docs), filter_by_quality_rules(docs)):
        result_df.explain()
        plan = capsys.readouterr().out
        assert (
            not re.search("Python|Arrow|Exchange", plan)
            and plan.count("sequence(0") == 1
        )


def test_label_model_recovers_latent_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    is_good = rng.random(50_000) < 0.7
    votes = np.where(
        (rng.random((50_000, 5)) < accuracies) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.mean(axis=1) >= ABSTAIN
    assert (model_preds == is_good).mean() > (majority_preds == is_good).mean() + 0.03


def test_quality_model_classifies_held_out_texts(spark):
    def make_corpus(seeds):
        clean_texts = [prose(n, 60 + n, lang) for n in seeds for lang in SYLLABLES]
        return create_documents_df(
            spark, to_document_rows([*map(junk, seeds), *clean_texts])
        )

    model = fit_quality_model(make_corpus(range(80)), max_examples=250)
    predictions = (
        score_quality(make_corpus(range(100, 140)), model).orderBy("doc_id").collect()
    )
    assert [row.kept for row in predictions] == [False] * 40 + [True] * 120


def test_quality_model_keeps_all_documents_in_clean_corpus(spark):
    docs = create_documents_df(
        spark,
        to_document_rows(prose(n, 99, lang) for n in range(40) for lang in SYLLABLES),
    )
    assert score_quality(docs, fit_quality_model(docs)).filter("NOT kept").isEmpty()


def test_score_quality_handles_edge_case_rows(spark, rows):
    docs = create_documents_df(spark, rows)
    scored_df = score_quality(docs, fit_quality_model(docs))
    assert sort_rows(
        scored_df.filter("score BETWEEN 0 AND 1").select("doc_id")
    ) == sort_rows(r[:1] for r in rows)
    blank_doc_ids = [row[:1] for row in rows if not WORD.search(row[1] or "")]
    assert sort_rows(
        scored_df.filter("score = 0 AND NOT kept").select("doc_id")
    ) == sort_rows(blank_doc_ids)
