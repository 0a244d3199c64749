"""Queries that run the manifest-driven jobs on the tables of a data directory."""

from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.jobs import selection, workflows
from gramsieve.jobs.classify import classify, classify_unlabelled, publish
from gramsieve.jobs.fetch import FILE_TYPES, fetch, refresh_store
from gramsieve.model.classifier import train
from gramsieve.model.config import ModelConfig
from gramsieve.model.persistence import save_model
from gramsieve.operators.terms import TermSpec
from gramsieve.plans.staging import scratch_path
from gramsieve.queries.inputs import (
    DUMP_EXTENSION,
    DUMP_FOLDER,
    Inputs,
    byte_ngram_spec,
)
from gramsieve.sources.file_sources import TableFileSource

LAST_FETCHED_AT = datetime(2025, 5, 1, tzinfo=timezone.utc)


def classify_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the train manifest's dumps, then save and return predictions for the test manifest's dumps."""
    inputs = Inputs(spark, data_dir)
    training = inputs.manifest("train", DUMP_FOLDER)
    test = inputs.manifest("test", DUMP_FOLDER, with_labels=False)
    output_path = scratch_path(spark, "predictions")
    return classify(
        TableFileSource(inputs.dumps), training, test, output_path, DUMP_EXTENSION
    ).predictions


def classify_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bigram model on the listings and return its accuracy on a separate holdout folder."""
    inputs = Inputs(spark, data_dir)
    training = inputs.manifest("asm_train", "data/asm")
    test = inputs.manifest("asm_test", "holdout/asm")
    config = ModelConfig(TermSpec(2), alpha=0.5)
    output_path = scratch_path(spark, "predictions")
    return classify(
        TableFileSource(inputs.listings), training, test, output_path, ".asm", config
    ).accuracy


def classify_with_csv_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a byte bigram model on dumps with an analyst verdict, then save and return predictions for the rest."""
    inputs = Inputs(spark, data_dir)
    output_path = scratch_path(spark, "predictions")
    return classify_unlabelled(
        inputs.dumps,
        inputs.read("label_csv_lines"),
        output_path,
        ModelConfig(byte_ngram_spec(2)),
    ).predictions


def select_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test manifest with the best of 24 cross-validated configs, adding its parameters to each row."""
    inputs = Inputs(spark, data_dir)
    result = selection.select_and_classify(
        TableFileSource(inputs.dumps),
        inputs.manifest("train", DUMP_FOLDER),
        inputs.manifest("test", DUMP_FOLDER, with_labels=False),
        output=scratch_path(spark, "predictions"),
        model_path=scratch_path(spark, "model"),
        extension=DUMP_EXTENSION,
    )
    metadata = asdict(result.chosen) | {
        "cv_accuracy": result.cv_accuracy[result.chosen]
    }
    return result.classification.predictions.withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    )


def fetch_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the fetch manifest's dumps and listings into a new store and return each file's fetch status."""
    inputs = Inputs(spark, data_dir)
    manifest_df = inputs.manifest_lines("fetch")
    objects_df = inputs.read("bucket_objects")
    return fetch(manifest_df, objects_df, FILE_TYPES, scratch_path(spark, "corpus"))


def fetch_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name in the fetch manifest with its dump's fetch status and a saved model's prediction."""
    inputs = Inputs(spark, data_dir)
    store_path, model_path, output_path = (
        scratch_path(spark, name) for name in ("corpus", "model", "predictions")
    )
    save_model(train(inputs.dumps, inputs.labels), model_path)
    manifest_df = inputs.manifest_lines("fetch")
    objects_df = inputs.read("bucket_objects")
    return workflows.fetch_and_classify(
        manifest_df, objects_df, store_path, model_path, output_path
    )


def republish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on labels corrected by analyst verdicts, republish in place, and return old and new predictions."""
    inputs = Inputs(spark, data_dir)
    output_path = scratch_path(spark, "predictions")
    publish(
        train(inputs.dumps, inputs.labels), inputs.unlabelled(inputs.dumps), output_path
    )
    return workflows.retrain_and_republish(
        inputs.dumps, inputs.labels, inputs.read("label_csv_lines"), output_path
    )


def refresh_corpus_store(
    spark: SparkSession, data_dir: str, fetched_at: datetime = LAST_FETCHED_AT
) -> DataFrame:
    """Seed a store with the dumps uploaded before ``fetched_at``, then refresh it from the full bucket."""
    inputs = Inputs(spark, data_dir)
    manifest_df = inputs.manifest_lines("fetch")
    objects_df = inputs.read("bucket_objects")
    store_path = scratch_path(spark, "corpus")
    refresh_store(
        manifest_df,
        objects_df.filter(F.col("modified_at") < fetched_at),
        ["bytes"],
        store_path,
    )
    return refresh_store(manifest_df, objects_df, ["bytes"], store_path)
