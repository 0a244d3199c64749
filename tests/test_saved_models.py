"""Tests for saving, loading and updating models, and for the ``pyspark.ml`` wrappers."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from gramsieve import (
    ByteTokens,
    InputError,
    KeepList,
    Matching,
    ModelConfig,
    PythonPredicate,
    TermSpec,
    load_model,
    save_model,
    train,
)
from gramsieve.model.estimator import DocumentClassifier
from gramsieve.model.incremental import initialize_model, update_model
from gramsieve.model.persistence import CLASSES, TERMS
from tests import brute_force
from tests.helpers import assert_rows_equal, make_files_df, frame, make_labels_df

TEXTS, LABELS = brute_force.generate_random_corpus(seed=3)


@pytest.fixture
def files(spark):
    return make_files_df(spark, TEXTS)


@pytest.fixture
def labels(spark):
    return make_labels_df(spark, LABELS)


@pytest.mark.parametrize(
    "config",
    [
        ModelConfig(TermSpec(2, ByteTokens(), buckets=16), alpha=0.25, vocab_size=16),
        ModelConfig.profile("tfidf", terms=TermSpec(2, Matching(r"\w+")), min_docs=2),
    ],
)
def test_loaded_model_scores_match_trained_model(
    spark, files, labels, tmp_path, config
):
    model = train(files, labels, config)
    save_model(model, str(tmp_path))
    loaded_model = load_model(spark.newSession(), str(tmp_path))
    assert loaded_model.config == config and loaded_model.describe() == model.describe()
    assert_rows_equal(
        loaded_model.scores(make_files_df(loaded_model.terms.sparkSession, TEXTS)),
        model.scores(files),
    )


def test_keep_list_is_saved_with_model(spark, files, labels, tmp_path):
    model = train(
        files,
        labels,
        ModelConfig(
            TermSpec(2, KeepList(frame(spark, "token string", [("00",), ("FF",)])))
        ),
    )
    save_model(model, str(tmp_path))
    assert_rows_equal(
        load_model(spark, str(tmp_path)).predict(files), model.predict(files)
    )


def test_python_predicate_must_be_passed_on_load(spark, files, labels, tmp_path):
    config = ModelConfig(TermSpec(1, PythonPredicate(str.isupper)))
    save_model(train(files, labels, config), str(tmp_path))
    with pytest.raises(ValueError, match="token_filter"):
        load_model(spark, str(tmp_path))
    assert (
        load_model(spark, str(tmp_path), PythonPredicate(str.isupper)).config == config
    )


def test_load_and_update_raise_when_model_is_missing(spark, files, labels, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        update_model(str(tmp_path), files, labels)


@pytest.mark.parametrize("any_size", ["small model", "many classes"], indirect=True)
def test_incremental_updates_match_full_retraining_and_are_idempotent(
    spark, any_size, files, labels, tmp_path
):
    path, items = str(tmp_path), list(TEXTS.items())
    initialize_model(
        path, make_files_df(spark, dict(items[:20])), labels, ModelConfig(TermSpec(2))
    )
    update_model(path, make_files_df(spark, dict(items[15:])), labels)

    # Relabel all of one class as a new class, unlabel another, and give the skewed document (d0) its first label.
    corrections = {
        doc_id: {"9": "new", "10": None}[label]
        for doc_id, label in LABELS.items()
        if label in ("9", "10")
    }
    corrections["d0"] = "8"
    updated = update_model(path, files, make_labels_df(spark, corrections))
    retrained = train(
        files, make_labels_df(spark, LABELS | corrections), ModelConfig(TermSpec(2))
    )
    assert_rows_equal(updated.read(TERMS), retrained.terms)
    assert_rows_equal(updated.read(CLASSES), retrained.classes)
    assert (
        update_model(path, files, make_labels_df(spark, corrections)).number
        == updated.number
        == 3
    )


def test_label_correction_with_missing_files_raises_and_leaves_model_unchanged(
    spark, tmp_path
):
    path = str(tmp_path)
    initialize_model(
        path,
        make_files_df(spark, {"x/a": "00", "y/a": "FF"}),
        make_labels_df(spark, {"a": "1"}),
    )
    with pytest.raises(InputError, match="y/a was not given"):
        update_model(
            path, make_files_df(spark, {"x/a": "00"}), make_labels_df(spark, {"a": "2"})
        )
    assert_rows_equal(
        load_model(spark, path).terms.select("label", "term"),
        [("1", "00"), ("1", "FF")],
    )


def test_first_label_requires_previously_ingested_files(spark, tmp_path):
    path = str(tmp_path)
    files_df = make_files_df(spark, {"x/a": "00", "x/b": "FF"})
    initialize_model(path, files_df, make_labels_df(spark, {"a": "1"}))
    with pytest.raises(InputError, match="x/b was not given"):
        update_model(path, make_files_df(spark, {}), make_labels_df(spark, {"b": "2"}))
    updated = update_model(path, files_df, make_labels_df(spark, {"b": "2"}))
    assert_rows_equal(
        updated.read(TERMS).select("label", "term"), [("1", "00"), ("2", "FF")]
    )


def test_estimator_fits_transforms_and_persists_as_pipeline_stage(spark, tmp_path):
    schema = "id bigint, body string, family int"
    train_df = frame(
        spark, schema, [(1, "00 8B ?? 00", 7), (2, "FF E8 FF", 8), (3, "00 00", None)]
    )
    test_df = frame(
        spark,
        schema,
        [(4, "FF ?? E8", None), (4, "", None), (5, "8B 00", None), (6, "00", None)],
    )
    stage = DocumentClassifier(
        idCol="id", textCol="body", labelCol="family", n=2, tokenPattern="[0-9A-F]{2}"
    )
    Pipeline(stages=[stage]).fit(train_df).save(str(tmp_path / "stages"))

    loaded_model = PipelineModel.load(str(tmp_path / "stages"))
    assert loaded_model.transform(test_df).dtypes == [
        *test_df.dtypes,
        ("prediction", "int"),
    ]
    assert_rows_equal(
        loaded_model.transform(test_df).select("id", "prediction"),
        [(4, 8), (4, 8), (5, 7), (6, None)],
    )
