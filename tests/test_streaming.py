"""Tests for streaming jobs with out-of-order data, duplicate rows, failures and restarts."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from gramsieve import ModelConfig, TermSpec, train
from gramsieve.operators.corpus import add_file_keys
from gramsieve.sources.corpus_store import OBJECTS
from gramsieve.sources.store import VersionedStore
from gramsieve.sources.tables import TableReader
from gramsieve.streaming import prediction, training, verdicts
from gramsieve.streaming.fetch import fetch_stream
from tests import brute_force
from tests.awkward_data import at
from tests.helpers import (
    add_table_file,
    assert_rows_equal,
    make_files_df,
    make_labels_df,
    make_lines_df,
)

TEXTS, LABELS = brute_force.generate_random_corpus(seed=5)
DOCUMENTS = brute_force.group_terms_by_document(TEXTS)


def make_file_rows(texts):
    return [
        (*path.rsplit("/", 1)[::-1], at(1, 1 + len(path) % 3, 23), text)
        for path, text in texts.items()
    ]


def make_overlapping_batches(rows):
    """Duplicate and shuffle the rows, then split them into three overlapping batches."""
    rows = random.Random(1).sample(rows * 2, 2 * len(rows))
    return [rows[start::3] for start in range(3)]


@pytest.fixture
def inbox(spark, tmp_path):
    for name in ("byte_files", "label_csv_lines", "bucket_objects"):
        (tmp_path / "inbox" / f"{name}.parquet").mkdir(parents=True)
    return TableReader(spark, str(tmp_path / "inbox"))


@pytest.fixture
def dumps(inbox):
    return add_file_keys(inbox.stream("byte_files", files_per_batch=1))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "store")


def append_and_run(job, inbox, **tables):
    """Append a file to each given table, then restart the job to process the available data."""
    for name, rows in tables.items():
        add_table_file(inbox.folder, name, rows)
    return job.run_available()


def ingest_all_byte_files(job, inbox):
    first_batch, second_batch, third_batch = make_overlapping_batches(
        make_file_rows(TEXTS)
    )
    append_and_run(job, inbox, byte_files=first_batch)
    add_table_file(inbox.folder, "byte_files", second_batch)
    return append_and_run(replace(job, max_folders=1), inbox, byte_files=third_batch)


def test_streaming_training_matches_batch_training(spark, inbox, dumps, output):
    config = ModelConfig(TermSpec(2))
    labels_df = make_labels_df(spark, LABELS)
    snapshot = ingest_all_byte_files(
        training.training_stream(dumps, labels_df, config.terms, output), inbox
    )
    files_df = make_files_df(spark, TEXTS)
    assert_rows_equal(
        training.build_current_model(snapshot, config).scores(files_df),
        train(files_df, labels_df, config).scores(files_df),
    )


def test_running_stream_ingests_new_files_and_store_rejects_mismatched_settings(
    spark, inbox, dumps, output
):
    labels_df = make_labels_df(spark, {"a": "1"})
    query = training.training_stream(dumps, labels_df, TermSpec(1), output).start(
        interval="1 second"
    )
    try:
        add_table_file(inbox.folder, "byte_files", make_file_rows({"x/a": "00 00"}))
        query.processAllAvailable()
    finally:
        query.stop()
    with pytest.raises(
        ValueError, match="built with 1-grams of AllTokens, not 2-grams"
    ):
        training.training_stream(dumps, labels_df, TermSpec(2), output).publish(
            make_files_df(spark, {"y/a": "00 00"})
        )
    assert_rows_equal(
        VersionedStore(spark, output).current().read(training.CLASS_COUNTS),
        [("1", "00", 2)],
    )


def test_batch_is_applied_exactly_once_after_mid_batch_failure(
    spark, inbox, dumps, output
):
    job = training.late_label_stream(
        dumps, inbox.stream("label_csv_lines"), TermSpec(), output
    )

    def fail_before_commit(txn, batch_df):
        job.apply_batch(txn, batch_df)
        raise RuntimeError("stopped for the test")

    rows_by_table = {
        "byte_files": make_file_rows({"x/a": "00 00"}),
        "label_csv_lines": [(1, "a, 1")],
    }
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        append_and_run(
            replace(job, apply_batch=fail_before_commit), inbox, **rows_by_table
        )
    assert VersionedStore(spark, output).current().number == 0
    assert_rows_equal(job.run_available().read(training.CLASS_COUNTS), [("1", "00", 2)])

    # A failure just after the store commit makes Spark replay the same batch.
    job.publish(
        training.union_files_and_verdicts(
            add_file_keys(inbox.read("byte_files")), inbox.read("label_csv_lines")
        )
    )
    assert VersionedStore(spark, output).current().number == 1


@pytest.mark.parametrize("any_size", ["small model", "large model"], indirect=True)
def test_counts_reflect_late_and_corrected_labels(any_size, inbox, dumps, output):
    rng = random.Random(2)
    label_events = [(rng.choice(list(DOCUMENTS)), rng.choice("123")) for _ in range(40)]
    lines = [
        (line_no, f"{doc_id}, {label}")
        for line_no, (doc_id, label) in enumerate(label_events)
    ]
    job = training.late_label_stream(
        dumps, inbox.stream("label_csv_lines"), TermSpec(), output
    )
    for file_rows, verdict_lines in zip(
        make_overlapping_batches(make_file_rows(TEXTS)), make_overlapping_batches(lines)
    ):
        snapshot = append_and_run(
            job, inbox, byte_files=file_rows, label_csv_lines=verdict_lines
        )
    expected = brute_force.class_counts(DOCUMENTS, dict(label_events))
    assert_rows_equal(
        snapshot.read(training.CLASS_COUNTS),
        [(*key, count) for key, count in expected.items()],
    )
    assert_rows_equal(
        snapshot.read(verdicts.CLASS_SIZES),
        Counter(dict(label_events).values()).items(),
    )


def test_stale_verdict_arriving_after_its_correction_is_ignored(inbox, output):
    job = verdicts.verdict_stream(inbox.stream("label_csv_lines"), output)
    append_and_run(
        job, inbox, label_csv_lines=[(5, "a, 1"), (2, "b, 2"), (3, "broken")]
    )
    snapshot = append_and_run(
        job,
        inbox,
        label_csv_lines=[(1, "a, 3"), (4, "b, 1"), (3, "broken"), (5, "a, 1")],
    )
    assert_rows_equal(
        snapshot.read(verdicts.VERDICTS).select("doc_id", "label", "line_no"),
        [("a", "1", 5), ("b", "1", 4)],
    )
    assert_rows_equal(snapshot.read(verdicts.CLASS_SIZES), [("1", 2)])
    assert_rows_equal(snapshot.read(verdicts.MALFORMED_LINES), [(3, "broken")])


def test_predictions_are_updated_as_document_files_arrive(spark, inbox, dumps, output):
    labels_df = make_labels_df(spark, LABELS)
    job = prediction.prediction_stream(
        dumps, train(make_files_df(spark, TEXTS), labels_df), labels_df, output
    )
    expected = brute_force.predictions(
        brute_force.scores(DOCUMENTS, LABELS, ModelConfig())
    )
    predictions_df = (
        ingest_all_byte_files(job, inbox).read(prediction.PREDICTIONS).drop("version")
    )
    assert_rows_equal(
        predictions_df,
        [(doc_id, *label_and_score) for doc_id, label_and_score in expected.items()],
    )


def test_late_files_are_aggregated_by_event_date(spark, inbox, dumps, output):
    labels_df = make_labels_df(spark, LABELS)
    expected_labels = {"d0": "8"}
    model = train(make_files_df(spark, TEXTS), labels_df)
    job = prediction.daily_accuracy_stream(
        dumps, model, labels_df, make_labels_df(spark, expected_labels), output
    )

    matches, totals = Counter(), Counter()
    for name, _, modified_at, text in make_file_rows(TEXTS):
        doc_id = brute_force.stem(name)
        file_scores = brute_force.scores(
            DOCUMENTS | {"file": brute_force.extract_terms(text)},
            LABELS,
            ModelConfig(),
            ["file"],
        )
        if file_scores and LABELS.get(doc_id) is None:
            totals[modified_at.date()] += 1
            matches[modified_at.date()] += brute_force.predictions(file_scores)["file"][
                0
            ] == expected_labels.get(doc_id)
    daily_accuracy_df = ingest_all_byte_files(job, inbox).read(
        prediction.DAILY_ACCURACY
    )
    assert_rows_equal(
        daily_accuracy_df, [(day, matches[day], totals[day]) for day in totals]
    )

    renamed_labels_df = make_labels_df(
        spark, {doc_id: label and f"new {label}" for doc_id, label in LABELS.items()}
    )
    other_job = prediction.daily_accuracy_stream(
        dumps,
        train(make_files_df(spark, TEXTS), renamed_labels_df),
        labels_df,
        labels_df,
        output,
    )
    with pytest.raises(ValueError, match="was built with model"):
        other_job.publish(make_files_df(spark, {}))


def test_each_prediction_records_its_model_version(spark, inbox, dumps, output):
    config = ModelConfig()
    job = prediction.online_learning_stream(
        dumps, inbox.stream("label_csv_lines"), config, output
    )
    texts = {"x/a": "00 00 8B", "x/a2": "00 8B", "x/early": "FF E8 FF"}
    assert (
        append_and_run(job, inbox, byte_files=make_file_rows(texts))
        .read(prediction.LEARNER_PREDICTIONS)
        .isEmpty()
    )
    append_and_run(job, inbox, label_csv_lines=[(1, "a, 1"), (2, "a2, 1")])
    append_and_run(
        job,
        inbox,
        byte_files=make_file_rows({"x/b": "FF FF E8"}),
        label_csv_lines=[(3, "b, 2")],
    )
    predictions_df = append_and_run(
        job, inbox, byte_files=make_file_rows({"x/late": "FF E8 FF"})
    ).read(prediction.LEARNER_PREDICTIONS)

    # b is the only document in class 2, and its own label must not leak into its prediction.
    assert_rows_equal(
        predictions_df.select("doc_id", "prediction", "verdict", "model_version"),
        [
            ("a", "1", "1", 2),
            ("a2", "1", "1", 2),
            ("early", "1", None, 2),
            ("b", "1", "2", 3),
            ("late", "2", None, 3),
        ],
    )
    rebuilt_model = training.build_current_model(
        VersionedStore(spark, output).at(2), config
    )
    early_prediction_df = predictions_df.filter("doc_id = 'early'").select(
        "doc_id", "prediction", "score"
    )
    assert_rows_equal(
        early_prediction_df,
        rebuilt_model.predict(make_files_df(spark, texts).filter("doc_id = 'early'")),
    )


def test_older_object_version_does_not_overwrite_newer(spark, inbox, output):
    job = fetch_stream(
        inbox.stream("bucket_objects"), make_lines_df(spark, fetch=["a", "b"]), output
    )
    append_and_run(
        job,
        inbox,
        bucket_objects=[("asm/a.asm", at(3), b"new"), ("bytes/b.bytes", at(1), b"old")],
    )
    late_rows = [
        ("asm/a.asm", at(1), b"old"),
        ("asm/a.asm", at(4), None),
        ("bytes/b.bytes", at(2), b""),
        ("x", at(1), b"x"),
    ]
    stored_df = append_and_run(job, inbox, bucket_objects=late_rows).read(OBJECTS)
    assert_rows_equal(
        stored_df.drop("object_key"),
        [("a.asm", at(3), b"new"), ("b.bytes", at(2), b"")],
    )
