"""Queries that run a streaming job over all available input in a data directory and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from gramsieve.model.classifier import train
from gramsieve.model.config import ModelConfig
from gramsieve.model.persistence import load_model, save_model
from gramsieve.operators.corpus import add_file_keys
from gramsieve.operators.labels import class_priors
from gramsieve.operators.metrics import with_accuracy
from gramsieve.plans.staging import scratch_path
from gramsieve.queries.inputs import Inputs, byte_ngram_spec
from gramsieve.sources.corpus_store import build_inventory
from gramsieve.streaming import prediction, training, verdicts
from gramsieve.streaming.fetch import fetch_stream


def stream_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch manifest's objects from the bucket into a corpus store and return its inventory."""
    inputs = Inputs(spark, data_dir)
    job = fetch_stream(
        inputs.stream("bucket_objects"),
        inputs.manifest_lines("fetch"),
        scratch_path(spark, "corpus"),
    )
    return build_inventory(job.run_available())


def stream_class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class priors after applying all streamed verdicts and corrections."""
    job = verdicts.verdict_stream(
        Inputs(spark, data_dir).stream("label_csv_lines"),
        scratch_path(spark, "verdicts"),
    )
    return class_priors(job.run_available().read(verdicts.CLASS_SIZES)).drop(
        "log_prior"
    )


def stream_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally train an opcode bigram model on streamed listings and return its term statistics."""
    inputs = Inputs(spark, data_dir)
    config = ModelConfig(inputs.opcode_grams(2))
    listings_df = add_file_keys(inputs.stream("asm_files"))
    job = training.training_stream(
        listings_df, inputs.labels, config.terms, scratch_path(spark, "counts")
    )
    return training.build_current_model(job.run_available(), config).terms.select(
        "label", "term", "tf", "log_likelihood"
    )


def stream_train_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class byte counts from dumps and verdicts that arrive on separate streams."""
    inputs = Inputs(spark, data_dir)
    dumps_df = _read_dump_stream(inputs)
    label_lines_df = inputs.stream("label_csv_lines")
    job = training.late_label_stream(
        dumps_df, label_lines_df, byte_ngram_spec(1), scratch_path(spark, "counts")
    )
    return job.run_available().read(training.CLASS_COUNTS)


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled dump with a saved model, using all of its files received so far."""
    inputs = Inputs(spark, data_dir)
    model_path = scratch_path(spark, "model")
    save_model(train(inputs.dumps, inputs.labels), model_path)
    model = load_model(spark, model_path)
    output_path = scratch_path(spark, "predictions")
    job = prediction.prediction_stream(
        _read_dump_stream(inputs), model, inputs.labels, output_path
    )
    return job.run_available().read(prediction.PREDICTIONS).drop("version")


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default model's accuracy on each day's files."""
    inputs = Inputs(spark, data_dir)
    model = train(inputs.dumps, inputs.labels)
    job = prediction.daily_accuracy_stream(
        _read_dump_stream(inputs),
        model,
        inputs.labels,
        inputs.expected_labels,
        scratch_path(spark, "days"),
    )
    return with_accuracy(job.run_available().read(prediction.DAILY_ACCURACY))


def stream_predict_while_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump's latest prediction and model version from a byte model trained online on the verdicts."""
    inputs = Inputs(spark, data_dir)
    config = ModelConfig(byte_ngram_spec(1))
    job = prediction.online_learning_stream(
        _read_dump_stream(inputs),
        inputs.stream("label_csv_lines"),
        config,
        scratch_path(spark, "learner"),
    )
    return job.run_available().read(prediction.LEARNER_PREDICTIONS).drop("version")


def _read_dump_stream(inputs: Inputs) -> DataFrame:
    return add_file_keys(inputs.stream("byte_files"))
