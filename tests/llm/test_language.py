"""Test language identification on held-out documents and proportions in multilingual ones."""

from __future__ import annotations

from zlib import crc32

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_ordered_column,
    generate_text,
    with_conflicting_columns,
)
from touchline.llm import jobs
from touchline.llm.language import fit_language_model, identify_languages
from touchline.operators.frames import create_small_dataframe

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ba do ki lu me no",
    "bb": "sch ung ei ver keit",
    "cc": "é oi eux ça qu",
}


def generate_language_text(language: str, num_words: int, seed: int = 0) -> str:
    return generate_text(num_words, seed, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(lang, 300, seed), lang)
        for lang in SYLLABLES
        for seed in range(10, 20)
    ]
    rows += [(None, "aa"), ("123", "digits"), (generate_language_text("bb", 50), None)]
    return fit_language_model(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, "text string, lang string")
        )
    )


def identify(model, text: str) -> dict:
    return model.identify_all(pa.array([text]))[0].as_py()


def test_accuracy_on_held_out_sample_documents(spark, sample, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    predictions = jobs.language_predictions(spark, sample).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


@pytest.mark.parametrize(
    "words", [{"aa": 400}, {"bb": 300, "aa": 40}, dict.fromkeys(SYLLABLES, 200)]
)
def test_detects_languages_and_their_proportions(model, words):
    segments = {
        lang: generate_language_text(lang, count) for lang, count in words.items()
    }
    text = " ".join(segments.values())
    prediction = identify(model, text)
    shares = {entry["lang"]: entry["share"] for entry in prediction["lang_shares"]}
    expected = {
        lang: len(segment.encode()) / len(text.encode())
        for lang, segment in segments.items()
    }
    assert shares == pytest.approx(expected, abs=0.03)
    assert prediction["lang_pred"] == max(expected, key=expected.get)
    assert prediction["lang_score"] == pytest.approx(max(shares.values()))


def test_ignores_single_foreign_word(model):
    text = f"{generate_language_text('aa', 200)} verkeit {generate_language_text('aa', 200, seed=1)}"
    assert identify(model, text)["lang_shares"] == [{"lang": "aa", "share": 1.0}]


def test_unknown_script_scores_low(model):
    assert identify(model, "Это совсем другой язык")["lang_score"] < 0.05


def test_edge_case_predictions_are_independent_of_batching(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "lang_pred", "lang_score"
    ).coalesce(1)
    predictions_df = identify_languages(docs, model)
    unbatched = [identify(model, text or "") for text in EDGE_CASE_TEXTS]
    assert model.languages == sorted(SYLLABLES)
    assert collect_ordered_column(predictions_df, "lang_score") == pytest.approx(
        [row["lang_score"] for row in unbatched]
    )
    is_undetermined = [
        lang == "und" for lang in collect_ordered_column(predictions_df, "lang_pred")
    ]
    assert is_undetermined == [
        not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    ]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = create_small_dataframe(spark, [], "text string, lang string")
    model = fit_language_model(empty_df)
    assert identify(model, "words") == {
        "lang_pred": "und",
        "lang_score": 0,
        "lang_shares": [],
    }
    assert identify_languages(empty_df, model).collect() == []


def test_rejects_too_many_language_labels(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            make_documents_df(spark, "abc"), language_column="doc_id", max_languages=2
        )
