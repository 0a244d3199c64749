"""Tests that the online learning stream aggregates by document only for multi-file documents."""

from gramsieve import ModelConfig
from gramsieve.model.validation import score_leave_one_out
from gramsieve.operators.ranking import select_best_class
from gramsieve.operators.terms import term_frequencies
from gramsieve.sources.store import VersionedStore
from gramsieve.streaming.prediction import LEARNER_PREDICTIONS, online_learning_stream
from gramsieve.streaming.training import DOCUMENT_COUNTS, build_current_model
from tests.helpers import (
    assert_rows_equal,
    make_files_df,
    frame,
    make_labels_df,
    capture_stage_metrics,
)

N_FILES, N_TERMS = 100, 60


def test_terms_of_single_file_documents_are_not_shuffled_by_document(spark, tmp_path):
    def make_batch(prefix):
        paths = [f"{prefix}{i}" for i in range(N_FILES)] + [
            f"{prefix}/in_both",
            f"x/{prefix}_twice",
            f"y/{prefix}_twice",
        ]
        return {
            path: " ".join(str(term + i % 7) for term in range(N_TERMS))
            for i, path in enumerate(paths)
        }

    def publish_batch(texts):
        job = online_learning_stream(
            make_files_df(spark, texts), label_lines_df, ModelConfig(), str(tmp_path)
        )
        job.publish(job.stream)

    labels = {
        "a0": "1",
        "a1": "2",
        "b2": "1",
        "b3": "2",
        "in_both": "1",
        "b_twice": "2",
    }
    label_lines_df = frame(
        spark, "line_no bigint, line string", enumerate(map(", ".join, labels.items()))
    )
    publish_batch(make_batch("a"))
    stages = capture_stage_metrics(spark, lambda: publish_batch(make_batch("b")))
    assert 0 < max(stage.shuffled for stage in stages) < N_FILES * N_TERMS / 4

    snapshot = VersionedStore(spark, str(tmp_path)).current()
    counts_df = term_frequencies(
        make_files_df(spark, make_batch("a") | make_batch("b"))
    )
    assert_rows_equal(snapshot.read(DOCUMENT_COUNTS), counts_df)
    to_score_df = counts_df.filter("doc_id NOT LIKE 'a%'").join(
        make_labels_df(spark, labels).toDF("doc_id", "own"), "doc_id", "left"
    )
    expected_df = select_best_class(
        score_leave_one_out(build_current_model(snapshot, ModelConfig()), to_score_df)
    )
    assert_rows_equal(
        snapshot.read(LEARNER_PREDICTIONS)
        .filter("version = 2")
        .select(expected_df.columns),
        expected_df,
    )
