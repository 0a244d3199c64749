"""Tests for co-training a classifier on the content and page views."""

import numpy as np
import pytest

from gramsieve.llm.common.linear import prior_log_odds
from gramsieve.llm.filtering.co_training import CoTrainingConfig, co_train
from gramsieve.llm.filtering.views import describe
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_corrupted_text,
    labels,
    prose,
    make_document_rows,
)

METADATA_COLUMNS = ["source", "lang"]


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    rows = make_document_rows(
        [make_corrupted_text(i) if i % 4 == 0 else prose(i) for i in range(400)]
    )
    views = describe(
        documents(spark, rows + EDGE_CASE_ROWS, clashing=True), METADATA_COLUMNS
    )
    labels_df = labels(
        spark, [(i, int(i % 4 > 0)) for i in range(250)] + [(9100, 1), (9001, None)]
    )
    classifier = co_train(
        views,
        labels_df,
        CoTrainingConfig(max_labelled=200, n_exchanges=2, per_exchange=20),
    )
    assert all(20 < count <= 40 for count in classifier.n_pseudo_labels.values())

    scores = classifier.score(views).collect()
    assert_rows_equal(
        [(row.doc_id,) for row in scores], [row[:1] for row in rows + EDGE_CASE_ROWS]
    )
    assert all(0 <= value <= 1 for row in scores for value in row[1:])
    for row in (row for row in scores if row.doc_id in range(250, 400)):
        assert (
            row.predicted
            == round(row.content_score)
            == round(row.page_score)
            == (row.doc_id % 4 > 0)
        )


def test_content_view_learns_unlabelled_spam_type_from_page_view_pseudo_labels(spark):
    def make_spam_text(seed, letters):
        return prose(seed).translate(str.maketrans("aeiou", letters))

    rows = [(i, prose(i), "en", "news", 1) for i in range(300)]
    rows += [
        (i, make_spam_text(i, "xxxxx" if i < 450 else "qqqqq"), "xx", "farm", 1)
        for i in range(300, 600)
    ]
    views = describe(documents(spark, rows), METADATA_COLUMNS)
    labels_df = labels(spark, [(i, int(i < 300)) for i in range(150, 450)])

    def score_unlabelled_spam(n_exchanges):
        scores = co_train(
            views, labels_df, CoTrainingConfig(n_exchanges=n_exchanges)
        ).score(views)
        return scores.filter("doc_id >= 450").agg({"content_score": "avg"}).first()[0]

    assert score_unlabelled_spam(0) > 0.3 and score_unlabelled_spam(1) < 0.1


@pytest.mark.parametrize(
    "text_hash, n_examples", [("0L", 1), ("id", 50)], ids=["copies", "different texts"]
)
def test_long_texts_do_not_evict_labelled_documents_from_sample(
    spark, text_hash, n_examples
):
    short_views = describe(
        documents(spark, make_document_rows([prose(i) for i in range(20)])),
        METADATA_COLUMNS,
    )
    long_views = spark.range(20, 70).selectExpr(
        "id AS doc_id",
        f"{text_hash} AS text_hash",
        "named_struct('columns', sequence(1, 90000), 'counts', array_repeat(1, 90000)) AS content",
        "named_struct('columns', array(1), 'counts', array(1)) AS page",
    )
    labels_df = labels(spark, [(i, int(i < 20)) for i in range(70)])
    classifier = co_train(
        short_views.unionByName(long_views), labels_df, CoTrainingConfig(n_exchanges=0)
    )
    assert classifier.prior == pytest.approx(
        prior_log_odds(np.repeat([1.0, 0.0], [20, n_examples]))
    )


@pytest.mark.parametrize(
    "known, predicted",
    [([], 1), ([(0, 0), (1, 0), (2, 0)], 0)],
    ids=["none", "one class"],
)
def test_too_few_labels(spark, known, predicted):
    views = describe(
        documents(spark, make_document_rows([prose(0), prose(1), prose(2), None])), []
    )
    classifier = co_train(views, labels(spark, known), CoTrainingConfig(n_exchanges=1))
    scores = classifier.score(views).collect()
    assert {row.predicted for row in scores} == {predicted} and (
        known or {row.score for row in scores} == {0.5}
    )
    assert (
        classifier.score(describe(documents(spark, []), METADATA_COLUMNS)).collect()
        == []
    )
