"""Test the learned operators with production settings on held-out rows of the test tables."""

import zlib

import pandas as pd
import pytest

from gramsieve.llm import queries
from gramsieve.plans.sizing import materialize_with_stats
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpora import NO_BROADCAST_SETTINGS, LOW_BROADCAST_LIMIT_SETTINGS
from tests.llm.test_neighbours import brute_force_knn


@pytest.fixture
def held_out(spark, data_root):
    """Return a function that runs a query and joins its result to the held-out labels."""
    all_labels = pd.read_parquet(data_root / "sf0.01" / "labels.parquet")
    held_out_labels = all_labels[
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in all_labels.doc_id]
    ]
    return (
        lambda query: query(spark, str(data_root / "sf0.01"))
        .toPandas()
        .merge(held_out_labels)
    )


def test_quality_filter_accuracy(held_out):
    results = held_out(queries.quality_verdicts).query("not base_failed")
    assert (results.kept == results.quality).mean() > 0.95


def test_quality_classifier_accuracy(held_out):
    results = held_out(queries.quality_scores)
    assert (
        results.held_out.all() and (results.predicted == results.quality).mean() > 0.95
    )


def test_toxicity_classifier_accuracy(held_out):
    results = held_out(queries.toxicity_scores)
    assert results.held_out.all() and (results.predicted == results.toxic).mean() > 0.95


def test_language_model_scores_are_lower_for_high_quality_documents(held_out):
    median_by_quality = (
        held_out(queries.language_model_scores).groupby("quality").score.median()
    )
    assert median_by_quality[1] < median_by_quality[0]


def test_language_model_scores_match_when_target_is_too_large_to_broadcast(
    spark, data_root, configure
):
    data_dir = str(data_root / "sf0.001")
    expected = collect_rows(queries.language_model_scores(spark, data_dir))
    for settings in (LOW_BROADCAST_LIMIT_SETTINGS, NO_BROADCAST_SETTINGS):
        configure(settings)
        assert not materialize_with_stats(
            queries.training_labels(spark, data_dir, "quality").where("label = 1")
        ).is_small
        assert_rows_equal(queries.language_model_scores(spark, data_dir), expected)


def test_nearest_neighbours_recall(spark, data_root):
    embeddings = pd.read_parquet(data_root / "sf0.1" / "embeddings.parquet")
    expected = list(
        brute_force_knn(
            dict(zip(embeddings.vec_id, embeddings.embedding)),
            embeddings.vec_id[embeddings.vec_id % 100 == 0],
            10,
        )
    )
    actual = collect_rows(
        queries.nearest_neighbours(spark, str(data_root / "sf0.1")).select(
            "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(
        set(actual) & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
