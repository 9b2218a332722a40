"""Tests for language identification and toxicity classification on held-out documents."""

import zlib

import numpy as np
import pytest

from centrate.llm import jobs
from centrate.llm.language_id import (
    LanguageProfiles,
    identify_languages,
    filter_by_language_score,
    fit_language_profiles,
)
from centrate.llm.toxicity import (
    minimize_clipped_risk,
    compute_risks,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus,
    edited,
    prose,
    read_table_records,
    with_conflicting_columns,
)
from tests.support.compare import collect_records, collect_tuples

# Synthetic languages, each with its own alphabet.
ALPHABETS = {"front": "abcdef", "back": "defuvw", "greek": "αβγδεζ"}


@pytest.fixture(scope="module")
def profiles(spark) -> LanguageProfiles:
    rows = [
        (0, prose(k, 300, alphabet), lang)
        for k in range(5)
        for lang, alphabet in ALPHABETS.items()
    ]
    return fit_language_profiles(
        create_corpus(
            spark,
            [*rows, (1, None, "mute"), (2, "12 !", "digits"), (3, "unlabelled", None)],
        )
    )


def test_identifies_language_of_edge_case_short_and_long_texts(spark, profiles):
    lang_by_text = {
        None: "und",
        "": "und",
        "12 34 !! ²😀": "und",
        prose(10, 5, ALPHABETS["front"]).upper(): "front",
        prose(11, 5, ALPHABETS["greek"]): "greek",
        prose(12, 500, ALPHABETS["front"])
        + prose(12, 80_000, ALPHABETS["back"]): "back",
    }
    docs = with_conflicting_columns(
        create_corpus(spark, [(None, text, "misleading") for text in lang_by_text] * 2),
        "Score",
    )
    result = collect_records(identify_languages(docs, profiles))
    assert profiles.languages == tuple(sorted(ALPHABETS)) and len(result) == 2 * len(
        lang_by_text
    )
    for row in result:
        assert row["lang_pred"] == lang_by_text[row["text"]]
        assert (
            row["score"] == 0 if row["lang_pred"] == "und" else 0.1 < row["score"] <= 1
        )
        assert all(row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES)


def test_language_id_uses_character_order_and_breaks_ties_by_first_language(spark):
    fitted_profiles = fit_language_profiles(
        create_corpus(
            spark, [(1, "abcd", "up"), (2, "dcba", "down"), (3, "abcd", "up too")]
        )
    )
    languages, scores = fitted_profiles.identify(["abcd", "dcba"])
    assert languages.tolist() == ["up", "down"] and scores.tolist() == [1, 1]


def test_language_score_is_independent_of_batch(profiles):
    texts = [prose(k, 50) for k in range(100)]
    assert profiles.identify(texts)[1][7] == profiles.identify(texts[7:8])[1][0]


def test_filters_out_unknown_languages(spark, profiles):
    rows = [
        (1, prose(1, 30, "abcdef")),
        (2, prose(2, 30, "αβγδεζ")),
        (3, prose(3, 30, "абвгде")),
        (4, None),
    ]
    predictions_df = identify_languages(create_corpus(spark, rows), profiles)
    assert set(collect_by_doc_id(filter_by_language_score(predictions_df))) == {1, 2}
    assert set(
        collect_by_doc_id(filter_by_language_score(predictions_df, languages=["greek"]))
    ) == {2}


def test_language_id_handles_empty_input_and_training_set(spark, profiles):
    assert identify_languages(create_corpus(spark, []), profiles).count() == 0
    predictions_df = identify_languages(
        create_corpus(spark, [(1, "text")]),
        fit_language_profiles(create_corpus(spark, [])),
    )
    assert collect_tuples(predictions_df.select("lang_pred", "score")) == [("und", 0)]


def test_language_report_accuracy_on_held_out_documents(spark, medium_dir):
    result = collect_by_doc_id(jobs.language_report(spark, medium_dir))
    docs = read_table_records(medium_dir)
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert len(result) == len(docs)
    assert {doc_id for doc_id, row in result.items() if row["held_out"]} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean([result[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out])
        > 0.95
    )


def test_detects_toxicity_when_most_positives_are_unlabelled(spark):
    # A synthetic insult appears in 20% of the texts, and only a third of those are labelled positive.
    rows = [(k, prose(k, 40) + " grumbleworth" * (k % 5 == 0)) for k in range(600)] + [
        (None, None)
    ]
    unlabelled_df = with_conflicting_columns(create_corpus(spark, rows), "confirmed")
    model = train_toxicity_model(
        unlabelled_df.where("doc_id % 15 = 0"), unlabelled_df, prior=0.2
    )
    toxic_texts = [
        "GRUMBLEWORTH!",
        f"{prose(1000, 30)} grumbleworthy",
        f"{prose(1001, 60_000)} grumbleworth",
    ]
    docs = create_corpus(
        spark,
        [
            (None, text)
            for text in [*EDGE_CASE_TEXTS, prose(1002, 300), *toxic_texts] * 2
        ],
    )
    scored = collect_records(
        score_toxicity(with_conflicting_columns(docs, "Score"), model)
    )
    assert len(scored) == 22 and all(
        row[name] == "mine" for row in scored for name in CONFLICTING_COLUMN_NAMES
    )
    assert all(
        (
            0.8 < row["score"] <= 1
            if row["text"] in toxic_texts
            else 0 <= row["score"] < 0.1
        )
        for row in scored
    )


def test_number_of_predictive_terms_is_not_capped(spark):
    # Each of 1,000 synthetic insults appears in eight toxic texts.
    rng = np.random.default_rng(0)
    insults = ["".join(rng.choice(list("αβγδεζηθικλμνξ"), 9)) for _ in range(1000)]
    toxic_texts = [
        " ".join(words)
        for _ in range(8)
        for words in rng.permutation(insults).reshape(-1, 10)
    ]
    unlabelled_df = create_corpus(
        spark, enumerate([*toxic_texts, *(prose(k, 10) for k in range(7200))])
    )
    model = train_toxicity_model(
        unlabelled_df.where("doc_id < 800"), unlabelled_df, prior=0.1
    )
    assert len(model.terms) > 3 * len(insults)
    insult_pairs_df = create_corpus(
        spark, enumerate(map(" ".join, zip(insults[::2], insults[1::2])))
    )
    assert all(
        row["score"] > 0.5
        for row in collect_records(score_toxicity(insult_pairs_df, model))
    )


@pytest.mark.parametrize("n_edits", [0, 10], ids=["exact", "edited"])
def test_heavily_duplicated_toxic_text_does_not_bias_model(spark, n_edits):
    # The insults are synthetic.
    insults = ["grumbleworth", "snarkfoddle", "blatherskib"]
    page = prose(2000, 1000)
    rows = [
        (k, prose(k, 40) + f" {insults[k % 3]}" * (k % 10 == 0)) for k in range(1800)
    ]
    rows += [
        (2000 + 10 * k, f"{edited(page, k, n_edits)} {insults[0]}") for k in range(200)
    ]
    unlabelled_df = create_corpus(spark, rows)
    model = train_toxicity_model(
        unlabelled_df.where("doc_id % 20 = 0"), unlabelled_df, prior=0.19
    )
    texts = [page[:2000], *(f"{prose(3000, 40)} {insult}" for insult in insults)]
    scored = collect_by_doc_id(
        score_toxicity(create_corpus(spark, enumerate(texts)), model)
    )
    assert [scored[k]["score"] > 0.5 for k in range(4)] == [False, True, True, True]
    assert len(model.terms) == 4 * len(insults)


def test_toxicity_score_is_constant_without_predictive_terms(spark):
    docs = create_corpus(spark, [(1, "one"), (2, "two"), (3, None)])
    model = train_toxicity_model(docs.where("doc_id = 1"), docs, prior=0.3)
    ((score,),) = collect_tuples(score_toxicity(docs, model).select("score").distinct())
    assert len(model.terms) == 0 and 0 < score < 0.5


def test_negative_class_risk_is_clipped_at_zero():
    """Each labelled positive has a unique feature, which would drive an unclipped risk far below zero."""
    features = np.column_stack([np.eye(21, 20), np.ones(21)])
    unlabelled_counts = np.append(np.ones(20), 980)
    toxic_counts = np.append(np.full(20, 15.0), 0)
    weights = minimize_clipped_risk(
        lambda w: compute_risks(features, unlabelled_counts, toxic_counts, w),
        np.zeros(21),
        decay=0.1,
    )
    positive_risk, negative_risk = compute_risks(
        features, unlabelled_counts, toxic_counts, weights
    )[:2, 0]
    assert abs(negative_risk) < 2 and positive_risk < 150


def test_toxicity_score_equals_prior_without_training_data(spark):
    model = train_toxicity_model(
        create_corpus(spark, []), create_corpus(spark, []), prior=0.1
    )
    assert collect_tuples(
        score_toxicity(create_corpus(spark, [(1, "text")]), model).select("score")
    ) == [(0.1,)]
    assert score_toxicity(create_corpus(spark, []), model).count() == 0


def test_toxicity_report_precision_and_recall_on_held_out_documents(spark, medium_dir):
    result = collect_by_doc_id(jobs.toxicity_report(spark, medium_dir))
    assert len(result) == len(read_table_records(medium_dir))
    for doc_id, row in result.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    labels = [
        label
        for label in read_table_records(medium_dir, "labels")
        if result[label["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(label["toxic"], result[label["doc_id"]]["predicted"]) for label in labels]
    ).T
    assert y_true[y_pred == 1].mean() >= 0.8 and y_pred[y_true == 1].mean() >= 0.4
