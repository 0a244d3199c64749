"""Tests that models too large to broadcast give the same results without shuffling common terms."""

import random

import pytest

from gramsieve import ModelConfig, train
from gramsieve.model.combined import predict_from_views
from gramsieve.model.validation import assign_folds, cross_validate
from gramsieve.operators.corpus import labelled_corpus
from gramsieve.plans.sizing import BROADCAST_SETTING
from tests.helpers import (
    assert_rows_equal,
    make_files_df,
    get_final_plan,
    make_labels_df,
    collect_rows,
    capture_stage_metrics,
)

N_DOCUMENTS, N_COMMON = 300, 50
N_PAIRS = N_DOCUMENTS * N_COMMON

# Synthetic data: each document has most of the 60 common terms, one rare term and one unique term.
TEXTS = {
    f"d{i}": " ".join(
        [
            *map(str, random.Random(i).sample(range(60), N_COMMON)),
            f"rare{i // 3}",
            f"own{i}",
        ]
    )
    for i in range(N_DOCUMENTS)
}
LABELS = {f"d{i}": str(i // 3 % 2) for i in range(N_DOCUMENTS) if i % 3}


def assert_same_with_small_shuffles(spark, configure, broadcast_limit, job):
    expected, actual = collect_rows(job()), []
    configure({BROADCAST_SETTING: str(broadcast_limit)})
    stages = capture_stage_metrics(spark, lambda: actual.extend(collect_rows(job())))
    assert_rows_equal(actual, expected)
    assert 0 < max(stage.shuffled for stage in stages) < N_PAIRS / 4


def run_cross_validation(spark, configs):
    folds_df = assign_folds(make_labels_df(spark, LABELS), 3)
    return cross_validate(
        labelled_corpus(make_files_df(spark, TEXTS), folds_df), folds_df, 3, configs
    )


def test_folds_run_sequentially_when_configs_exceed_broadcast_limit(spark, configure):
    configs = [
        ModelConfig.profile(name, alpha=alpha)
        for name in ("compat", "tfidf")
        for alpha in (1.0, 0.1)
    ]
    assert_same_with_small_shuffles(
        spark, configure, 9_000, lambda: run_cross_validation(spark, configs)
    )


@pytest.mark.parametrize("min_docs", [None, 2])
def test_common_rare_and_unseen_terms_are_each_counted_once(spark, configure, min_docs):
    files_df = make_files_df(spark, TEXTS)
    model = train(
        files_df, make_labels_df(spark, LABELS), ModelConfig(min_docs=min_docs)
    )
    assert_same_with_small_shuffles(
        spark, configure, 6_000, lambda: model.scores(files_df)
    )


def test_cross_validation_shuffles_only_rare_terms(spark, configure):
    assert_same_with_small_shuffles(
        spark, configure, 30_000, lambda: run_cross_validation(spark, [ModelConfig()])
    )


def test_views_are_scored_without_sorting_or_shuffling_common_terms(spark, configure):
    views = dict.fromkeys(("bytes", "asm"), make_files_df(spark, TEXTS))
    labels_df = make_labels_df(spark, LABELS)
    assert_same_with_small_shuffles(
        spark, configure, 12_000, lambda: predict_from_views(views, labels_df)
    )
    assert "sort_array" not in get_final_plan(predict_from_views(views, labels_df))
