import numpy as np
import pyarrow as pa
import pytest

from edgeloom.llm import language_id
from edgeloom.llm.language_id import (
    Landmarks,
    drop_unidentified_languages,
    fit_language_model,
    identify_languages,
    compute_ngram_spectra,
)
from tests.llm.corpus import (
    SYLLABLES,
    sort_rows,
    create_documents_df,
    to_document_rows,
    prose,
)


def make_labelled_rows(seeds, n_words):
    pairs = [(seed, lang) for seed in seeds for lang in SYLLABLES]
    return [
        (n, prose(seed, n_words, lang), lang) for n, (seed, lang) in enumerate(pairs)
    ]


def has_letter(text):
    return any(map(str.isalpha, text or ""))


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_documents_df(spark, make_labelled_rows(range(60), 60)),
        40,
        n_landmarks=30,
    )


def test_kernel_matches_ngram_cosine_similarity_with_small_batches(monkeypatch):
    monkeypatch.setattr(language_id, "_CHARACTERS_PER_SORT", 7)
    monkeypatch.setattr(language_id, "_CELLS_PER_PRODUCT", 256 * 5)
    texts = ["", "a", "Banana", "bandana é", prose(1, 8)]
    padded = [f" {text.lower()} " for text in texts]
    ngram_sets = [
        {t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)} for t in padded
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[2:]]
        for a in ngram_sets
    ]
    spectra = compute_ngram_spectra(pa.array(texts), 3)
    assert Landmarks(spectra[2:]).kernel(spectra) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("n_words", [6, 3000])
def test_identifies_language_of_held_out_texts(spark, model, n_words):
    rows = make_labelled_rows(range(100, 130), n_words)
    mislabelled_df = create_documents_df(
        spark, [(id_, text, "xx") for id_, text, _ in rows]
    )
    predictions_df = identify_languages(mislabelled_df, model).select(
        "doc_id", "lang_pred"
    )
    assert sort_rows(predictions_df) == sort_rows((id_, lang) for id_, _, lang in rows)
    assert drop_unidentified_languages(mislabelled_df, model).count() == len(rows)


def test_prediction_uses_full_text(spark, model):
    docs = create_documents_df(
        spark, to_document_rows(["the " * 5000 + prose(1, 200, "de")])
    )
    assert identify_languages(docs, model).first().lang_pred == "de"


def test_evenly_mixed_languages_score_low(spark, model):
    docs = create_documents_df(
        spark, to_document_rows([" ".join(prose(1, 200, lang) for lang in SYLLABLES)])
    )
    assert drop_unidentified_languages(docs, model, min_score=0.5).isEmpty()


def test_unknown_script_scores_low(spark, model):
    docs = create_documents_df(
        spark, to_document_rows(["это выдуманный текст, совсем не похожий на примеры"])
    )
    assert drop_unidentified_languages(docs, model).isEmpty()


def test_model_is_invariant_to_partitioning_and_duplicates(spark, model):
    docs = create_documents_df(
        spark, make_labelled_rows(range(60), 60) * 2
    ).repartition(5)
    refitted_model = fit_language_model(docs, 40, n_landmarks=30)
    assert refitted_model.weights == pytest.approx(model.weights, abs=1e-6)


def test_identify_languages_handles_edge_case_rows(spark, rows):
    docs = create_documents_df(spark, rows)
    predictions_df = identify_languages(docs, fit_language_model(docs))
    identified_df = predictions_df.filter(
        "lang_pred IN ('de', 'en', 'fr') AND score > 0 AND score <= 1"
    )
    unidentified_df = predictions_df.filter("lang_pred = 'und' AND score = 0")
    assert sort_rows(identified_df.select("doc_id")) == sort_rows(
        row[:1] for row in rows if has_letter(row[1])
    )
    assert sort_rows(unidentified_df.select("doc_id")) == sort_rows(
        row[:1] for row in rows if not has_letter(row[1])
    )


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = create_documents_df(spark, to_document_rows(["words", "123", None]))
    model = fit_language_model(docs)
    assert sort_rows(identify_languages(docs, model)) == [
        (n, "und", 0.0) for n in range(3)
    ]
    assert sort_rows(drop_unidentified_languages(docs, model)) == sort_rows(
        docs.filter("doc_id = 0")
    )
