"""Tests for training and scoring against hand-computed values, a textbook example and a brute-force model."""

import math

import pytest

from gramsieve import ModelConfig, TermSpec, train
from gramsieve.model import inspection
from gramsieve.model.calibration import fit_alpha, fit_temperature
from gramsieve.operators.corpus import labelled_corpus, unlabelled_corpus
from gramsieve.operators.metrics import accuracy, with_expected_labels
from gramsieve.operators.ranking import best_two, with_posteriors
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    make_files_df,
    frame,
    make_labels_df,
    collect_rows,
)

TRAINING_TEXTS = {"a1": "00 00 FF", "a2": "00 8B", "a3": "", "b1": "FF FF E8", "c1": ""}
LABELS = {"a1": "1", "a2": "1", "a3": "1", "b1": "2", "c1": "3"}
TEST_TEXTS = {"t1": "00 8B", "t2": "FF E8", "t3": "CC", "t4": "", "t5": "FF"}
EXPECTED_PREDICTIONS = {"t1": "1", "t2": "2", "t3": "2", "t4": "1", "t5": "2"}
TOLERANCE = 1e-6


def trained(spark, texts, labels, config=ModelConfig()):
    return train(make_files_df(spark, texts), make_labels_df(spark, labels), config)


def test_model_matches_hand_computed_values(spark, any_size):
    model = trained(spark, TRAINING_TEXTS, LABELS)
    assert model.training_size == 8
    expected_terms = [
        ("1", "00", 3, 2.079442, 6.238325, -3.602993),
        ("1", "8B", 1, 2.079442, 2.079442, -4.457635),
        ("1", "FF", 1, 1.386294, 1.386294, -4.712641),
        ("2", "E8", 1, 2.079442, 2.079442, -4.439205),
        ("2", "FF", 2, 1.386294, 2.772589, -4.236192),
    ]
    assert_rows_equal(model.terms, expected_terms, TOLERANCE)
    expected_classes = [
        ("1", 9.704061, -5.582383, 0.6),
        ("2", 4.852030, -5.563953, 0.2),
        ("3", 0.0, None, 0.2),
    ]
    assert_rows_equal(
        model.classes.select("label", "total_weight", "unseen", "prior"),
        expected_classes,
        TOLERANCE,
    )
    expected_top_two = [
        ("t1", "1", -7.460628, "2", -10.927907),
        ("t2", "2", -8.475397, "1", -9.695025),
        ("t3", "1", -4.982383, "2", -5.363953),
        ("t5", "2", -4.036192, "1", -4.112641),
    ]
    assert_rows_equal(
        best_two(model.scores(make_files_df(spark, TEST_TEXTS))),
        expected_top_two,
        TOLERANCE,
    )
    assert_rows_equal(
        inspection.look_up_vocabulary(
            model, make_files_df(spark, {"t": "E8 E8"})
        ).select("label", "seen", "log_likelihood"),
        [("1", False, -5.582383), ("2", True, -4.439205)],
        TOLERANCE,
    )


@pytest.mark.parametrize(
    "config, result",
    [
        (ModelConfig(), (3, 4, 0.75)),
        (ModelConfig(prior_mode="log"), (2, 4, 0.5)),
        (ModelConfig(TermSpec(2)), (2, 2, 1.0)),
        (ModelConfig(TermSpec(3)), (0, 0, None)),
    ],
)
def test_accuracy_counts_only_documents_with_terms(spark, config, result):
    predictions_df = trained(spark, TRAINING_TEXTS, LABELS, config).predict(
        make_files_df(spark, TEST_TEXTS)
    )
    assert collect_rows(
        accuracy(
            with_expected_labels(
                predictions_df, make_labels_df(spark, EXPECTED_PREDICTIONS)
            )
        )
    ) == [result]


@pytest.mark.parametrize(
    "profile, china, japan",
    [
        ("multinomial", -8.107690, -8.906681),
        ("tfidf", -11.879425, -10.504971),
        ("compat", -20.512450, -22.169927),
    ],
)
def test_textbook_example(spark, profile, china, japan):
    # Manning, Raghavan and Schuetze, Introduction to Information Retrieval, example 13.1.
    texts = [
        "Chinese Beijing Chinese",
        "Chinese Chinese Shanghai",
        "Chinese Macao",
        "Tokyo Japan Chinese",
    ]
    model = trained(
        spark,
        dict(zip("1234", texts)),
        dict(zip("1234", "cccj")),
        ModelConfig.profile(profile),
    )
    scores_df = model.scores(
        make_files_df(spark, {"5": "Chinese Chinese Chinese Tokyo Japan"})
    )
    assert_rows_equal(
        scores_df.select("label", "score"), [("c", china), ("j", japan)], TOLERANCE
    )


@pytest.mark.parametrize(
    "config",
    [
        ModelConfig(TermSpec(2), alpha=0.3),
        ModelConfig(TermSpec(8)),
        ModelConfig.profile("tfidf", terms=TermSpec(2), alpha=2),
        ModelConfig.profile("multinomial", terms=TermSpec(2), min_docs=3),
    ],
)
def test_scores_match_brute_force(spark, any_size, config):
    texts, labels = brute_force.generate_random_corpus(seed=7)
    unlabelled_df = unlabelled_corpus(
        make_files_df(spark, texts), make_labels_df(spark, labels)
    )
    expected = brute_force.scores(
        brute_force.group_terms_by_document(texts, config.terms.n), labels, config
    )
    assert expected
    scores_df = (
        trained(spark, texts, labels, config)
        .scores(unlabelled_df)
        .select("doc_id", "label", "score")
    )
    assert_rows_equal(scores_df, [(*key, score) for key, score in expected.items()])


def test_scores_match_brute_force_with_thousands_of_classes(spark):
    labels = {f"d{i}": f"class{i}" for i in range(2_500)}
    texts = {doc_id: f"common {label} {label}" for doc_id, label in labels.items()} | {
        "t": "class7 common novel"
    }
    expected = brute_force.scores(
        brute_force.group_terms_by_document(texts), labels, ModelConfig()
    )
    scores_df = trained(spark, texts, labels).scores(
        make_files_df(spark, {"t": texts["t"]})
    )
    assert_rows_equal(
        scores_df.select("doc_id", "label", "score"),
        [(*key, score) for key, score in expected.items()],
    )


def test_ties_resolve_to_lexicographically_smallest_label(spark, any_size):
    model = trained(spark, {"a": "x y y z", "b": "z y x y"}, {"a": "2", "b": "10"})
    assert (
        model.predict(make_files_df(spark, {"t": "x y q"})).first().prediction == "10"
    )


def test_zero_log_likelihood_is_not_treated_as_unseen(spark):
    model = trained(
        spark, {"a": "unseen unseen"}, {"a": "1"}, ModelConfig(vocab_size=1)
    )
    assert_rows_equal(
        model.predict(make_files_df(spark, {"t": "unseen"})), [("t", "1", 1.0)]
    )


@pytest.mark.parametrize("labels", [{"a": "1"}, {"a": None}])
@pytest.mark.parametrize("profile", ["compat", "tfidf"])
def test_model_with_empty_vocabulary_returns_no_predictions(spark, labels, profile):
    model = trained(spark, {"a": " "}, labels, ModelConfig.profile(profile))
    test_df = make_files_df(spark, TEST_TEXTS)
    expected_labels_df = make_labels_df(spark, EXPECTED_PREDICTIONS)
    assert model.training_size == 0
    assert model.terms.collect() == model.predict(test_df).collect() == []
    assert collect_rows(
        fit_alpha(model, labelled_corpus(test_df, expected_labels_df))
    ) == [(None, None, 0)]
    assert collect_rows(fit_temperature(model.scores(test_df), expected_labels_df)) == [
        (0, None, None, None)
    ]


def test_single_class_model_has_no_distinctive_terms_or_explanations(spark):
    model = trained(spark, TRAINING_TEXTS, {"a1": "1"})
    assert inspection.find_distinctive_terms(model, k=3).collect() == []
    assert (
        inspection.explain(model, make_files_df(spark, TEST_TEXTS), k=3).collect() == []
    )


def test_posteriors_do_not_underflow_for_very_low_scores(spark):
    scores_df = frame(
        spark,
        "doc_id string, label string, score double",
        [("d", "1", -1e6), ("d", "2", -1e6 - 1)],
    )
    posterior = 1 / (1 + math.exp(-1))
    assert_rows_equal(
        with_posteriors(scores_df).select("label", "posterior"),
        [("1", posterior), ("2", 1 - posterior)],
    )


@pytest.mark.parametrize(
    "setting, value",
    [
        ("alpha", 0),
        ("alpha", -1),
        ("alpha", math.nan),
        ("idf_mode", "corpus"),
        ("prior_mode", "flat"),
        ("vocab_size", 0),
        ("vocab_size", "all"),
        ("min_docs", 0),
    ],
)
def test_model_config_rejects_invalid_settings(setting, value):
    with pytest.raises(ValueError, match=setting):
        ModelConfig(**{setting: value})
