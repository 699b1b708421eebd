"""Tests for rule-based toxicity scoring and for learning the lexicon from labeled documents."""

from __future__ import annotations

from itertools import product
from zlib import crc32

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_ordered_column,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import read_rows
from touchline.llm import jobs
from touchline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from touchline.llm.transducers import Arc, ArcTable, Transducer
from touchline.operators.frames import create_small_dataframe

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(num_words: int, seed: int) -> str:
    """Generate 50-word sentences, each ending in one of four forms of a synthetic insult."""
    return " ".join(
        f"{generate_text(49, seed + i)} zorb{'aeio'[i % 4]}."
        for i in range(num_words // 50)
    )


# The abusive sentences are synthetic test data.
@pytest.mark.parametrize(
    ("text", "pattern", "is_toxic"),
    [
        ("You are such an IDIOT!", "insult+aimed", True),
        ("Idiots, all of you", "insult+aimed", True),
        ("Du bist ein Trottel", "insult+aimed", True),
        ("I am not sure. You’re a moron", "insult+aimed", True),
        ('She said "hello" and you are a loser', "insult+aimed", True),
        ("Please take out the trash", "insult", False),
        ("You are not an idiot", "insult+aimed+negated", False),
        ("I don't think you are stupid", "insult+aimed+negated", False),
        ("He called her a moron", "insult+aimed+reported", False),
        ("The note read “Go away. You idiot”", "insult+aimed+reported", False),
        ("I am going to kill you", "threat+aimed", True),
        ("Shoot them all", "threat+aimed", True),
        ("I will never hurt you", "threat+aimed+negated", False),
        ("The caller said he will kill them", "threat+aimed+reported", False),
        ("This will kill the process", "threat", False),
    ],
)
def test_clauses_are_scored_by_their_pattern(text, pattern, is_toxic):
    [(_, matched_pattern, probability)] = ToxicityModel().matches(text)
    assert (matched_pattern, probability >= 0.5) == (pattern, is_toxic)


@pytest.mark.parametrize(
    "text", ["Smoking can kill you", "A skillful oxymoron", "You are kind"]
)
def test_harmless_clauses_do_not_match(text):
    assert list(ToxicityModel().matches(text)) == []


def test_composition_sums_weights_and_requires_both_transducers_to_accept():
    either_case = Transducer(
        0, lambda _, symbol: [Arc(0, symbol), Arc(0, symbol.upper(), 1.0)]
    )
    single_uppercase = Transducer(
        0,
        lambda state, s: [Arc(min(state + s.isupper(), 2), s, 0.5 * (s == "B"))],
        (1).__eq__,
    )
    table = ArcTable(either_case.then(single_uppercase), "ab")
    assert table.best_path([(letter, 0.0)] for letter in "aba") == (
        1.5,
        ["a", "B", "a"],
    )
    assert table.best_path([]) is None


def test_precision_and_recall_on_held_out_documents(spark, large_sample):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_sample, "labels")}
    results = jobs.toxicity_scores(spark, large_sample).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in results)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in results
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in results
        if r.held_out and r.doc_id in labels
    ]
    tp, fn, fp = (pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.9


def test_learns_new_insult_and_applies_grammar_rules(spark):
    texts = [generate_text(60, seed) + " zorbak" * (seed < 12) for seed in range(100)]
    labels = [(i, int(i < 12)) for i in range(102)] + [(0, 0), (None, 1), (50, None)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, None, ""]), "id", "is_toxic", "toxic"
    )
    model = fit_toxicity(
        docs_df.union(docs_df), create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"zorbak"}
    test_df = make_documents_df(
        spark, ["zorbak", "not a zorbak", f"{generate_text(50_000, 1)}. Zorbak"]
    )
    scores = collect_ordered_column(score_toxicity(test_df, model), "toxicity")
    assert [score >= 0.5 for score in scores] == [True, False, True]


def test_flags_unseen_forms_when_learned_stem_recurs(spark):
    # The insults are synthetic, and each form appears in only one training example.
    forms = [f" zorb{suffix}a zorb{suffix}o" for suffix in "bcdfghjklmnp"]
    texts = [
        generate_text(60, seed) + "".join(forms[seed : seed + 1]) for seed in range(100)
    ]
    labels_df = create_small_dataframe(
        spark, [(i, int(i < 12)) for i in range(100)], LABEL_SCHEMA
    )
    model = fit_toxicity(make_documents_df(spark, texts), labels_df)
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"zorb-"}
    cases = {
        "zorbish zorbling": True,
        "zorbish zorbish": False,
        "Not zorbish. Never a zorbling": False,
        f"{generate_text(5000, 1)}. Zorbish zorbling": False,
    }
    scores = collect_ordered_column(
        score_toxicity(make_documents_df(spark, list(cases)), model), "toxicity"
    )
    assert [score >= 0.5 for score in scores] == list(cases.values())


def test_flags_locally_dense_stem_regardless_of_text_length(spark):
    # The insults are synthetic test data.
    clean_text = generate_text(20_000, 1)
    toxic_passage = generate_toxic_text(150, 2)
    cases = {
        generate_toxic_text(20_000, 3): True,
        f"{clean_text}. {toxic_passage}": True,
        f"{toxic_passage} {clean_text}": True,
        f"{generate_text(748, 4)}. Zorba zorbe zorba. {clean_text}": True,
        f"Zorba. {clean_text}. Zorbe. {clean_text}. Zorbi": False,
        f"Zorba zorba zorba. {clean_text}. Zorbe": False,
        f"Not zorba. Not zorbe. Not zorbi. {clean_text}. Zorba": False,
    }
    scored_df = score_toxicity(
        make_documents_df(spark, list(cases)), ToxicityModel({"zorb-": 3.0})
    )
    assert [
        score >= 0.5 for score in collect_ordered_column(scored_df, "toxicity")
    ] == list(cases.values())


def test_learns_stem_from_long_documents(spark):
    toxic_texts = [
        f"{generate_text(5000, seed)}. {generate_toxic_text(200, 100 * seed)}"
        for seed in range(4)
    ]
    clean_texts = [generate_text(5000, seed) for seed in range(4, 12)]
    labels_df = create_small_dataframe(
        spark, [(i, int(i < 4)) for i in range(12)], LABEL_SCHEMA
    )
    assert (
        fit_toxicity(
            make_documents_df(spark, toxic_texts + clean_texts), labels_df
        ).insults.get("zorb-", 0)
        > 0
    )


def test_learns_every_insult_in_large_vocabulary(spark):
    # Each of the 2,401 synthetic insults has three training examples of its own.
    insults = ["".join(letters) for letters in product("bcdfgjk", repeat=4)]
    texts = [f"{insult} " * repeats for insult in insults for repeats in (2, 3, 4)]
    labels_df = create_small_dataframe(
        spark, [(i, 1) for i in range(len(texts))], LABEL_SCHEMA
    )
    model = fit_toxicity(make_documents_df(spark, texts), labels_df)
    assert sum(model.insults.get(insult, 0) > 0 for insult in insults) == len(insults)


def test_edge_case_texts_score_zero(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "toxicity", "toxic_clauses"
    )
    assert collect_ordered_column(
        score_toxicity(docs_df, ToxicityModel()), "toxicity"
    ) == [0.0] * len(EDGE_CASE_TEXTS)


def test_empty_training_set_keeps_default_lexicon(spark):
    model = fit_toxicity(
        make_documents_df(spark, []), create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert model.insults == ToxicityModel().insults
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
