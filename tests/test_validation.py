"""Check single-pass cross-validation and leave-one-out against training each model separately."""

from collections import Counter

import pytest

from gramsieve import ModelConfig, TermSpec
from gramsieve.model.validation import assign_folds, cross_validate, leave_one_out
from gramsieve.operators.corpus import labelled_corpus
from tests import brute_force
from tests.helpers import assert_rows_equal, make_files_df, make_labels_df, collect_rows

TEXTS, LABELS = brute_force.generate_random_corpus(seed=11, n_files=90)


def test_folds_are_stratified_by_class(spark):
    fold_sizes = Counter(
        collect_rows(
            assign_folds(make_labels_df(spark, LABELS), 3).select("label", "fold")
        )
    )
    for label, total in Counter(filter(None, LABELS.values())).items():
        assert [fold_sizes[label, fold] for fold in range(3)] == [
            len(range(fold, total, 3)) for fold in range(3)
        ]
    with pytest.raises(ValueError, match="n_folds"):
        assign_folds(make_labels_df(spark, LABELS), 1)


def test_cross_validation_matches_training_per_fold_and_config(spark, any_size):
    configs = [
        ModelConfig(),
        ModelConfig(TermSpec(2), alpha=0.1),
        ModelConfig.profile("tfidf", alpha=3),
    ]
    folds_df = assign_folds(make_labels_df(spark, LABELS), 3)
    fold_by_doc = dict(collect_rows(folds_df.select("doc_id", "fold")))
    expected = []
    for config_index, config in enumerate(configs):
        documents = brute_force.group_terms_by_document(TEXTS, config.terms.n)
        for fold in range(3):
            train_labels = {
                doc_id: LABELS[doc_id]
                for doc_id in fold_by_doc
                if fold_by_doc[doc_id] != fold
            }
            predictions = brute_force.predictions(
                brute_force.scores(
                    documents, train_labels, config, fold_by_doc.keys() - train_labels
                )
            )
            expected.append(
                (
                    config_index,
                    fold,
                    sum(
                        LABELS[doc_id] == predictions[doc_id][0]
                        for doc_id in predictions
                    ),
                    len(predictions),
                )
            )
    results_df = cross_validate(
        labelled_corpus(make_files_df(spark, TEXTS), folds_df), folds_df, 3, configs
    )
    assert_rows_equal(results_df.drop("accuracy"), expected)


def test_leave_one_out_matches_retraining_without_each_document(spark, any_size):
    documents = brute_force.group_terms_by_document(TEXTS)
    config = ModelConfig(alpha=0.5, idf_mode="none", prior_mode="log")
    expected = []
    for doc_id in filter(LABELS.get, LABELS):
        predictions = brute_force.predictions(
            brute_force.scores(documents, LABELS | {doc_id: None}, config, [doc_id])
        )
        expected += [
            (doc_id, LABELS[doc_id], *label_and_score)
            for label_and_score in predictions.values()
        ]
    assert_rows_equal(
        leave_one_out(
            make_files_df(spark, TEXTS),
            make_labels_df(spark, LABELS),
            TermSpec(),
            alpha=0.5,
        ),
        expected,
    )
