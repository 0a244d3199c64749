"""Scoring and prediction queries for unlabelled documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.functions.filters import ByteTokens
from gramsieve.jobs.classify import publish
from gramsieve.model.classifier import fit, train
from gramsieve.model.combined import predict_from_views
from gramsieve.model.config import ModelConfig
from gramsieve.model.estimator import DocumentClassifier
from gramsieve.model.inspection import explain
from gramsieve.model.persistence import load_model, save_model
from gramsieve.operators import ranking
from gramsieve.operators.line_terms import line_term_frequencies
from gramsieve.operators.metrics import with_expected_labels
from gramsieve.operators.terms import TermSpec
from gramsieve.plans.staging import scratch_path
from gramsieve.queries.inputs import Inputs, byte_ngram_spec
from gramsieve.sources.predictions import (
    read_prediction_object,
    write_prediction_object,
)

NEGLIGIBLE_POSTERIOR = 1e-12
# With this many buckets, add-one smoothing would dominate the observed counts of small classes.
COMPACT_BUCKETS, COMPACT_ALPHA = 50_000, 0.2
HOLDOUT_EVERY = 5


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each unlabelled dump against every class using the default model."""
    inputs = Inputs(spark, data_dir)
    return (
        train(inputs.dumps, inputs.labels)
        .scores(inputs.unlabelled(inputs.dumps))
        .select("doc_id", "label", "score")
    )


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three classes for each unlabelled dump, with their posterior probabilities."""
    top_df = ranking.select_top_classes(
        ranking.with_posteriors(class_scores(spark, data_dir)), k=3
    )
    posterior = F.when(F.col("posterior") < NEGLIGIBLE_POSTERIOR, 0.0).otherwise(
        F.col("posterior")
    )
    return top_df.select(
        "doc_id", "rank_no", "label", "score", posterior.alias("posterior")
    )


def uncertain_predictions(
    spark: SparkSession, data_dir: str, max_margin: float = 2.0
) -> DataFrame:
    """Return dumps for analyst review whose top two class scores differ by less than ``max_margin``."""
    return ranking.best_two(class_scores(spark, data_dir)).filter(
        ranking.prediction_margin() < max_margin
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tokens per dump that contribute most to the predicted class's margin over the runner-up."""
    inputs = Inputs(spark, data_dir)
    return explain(
        train(inputs.dumps, inputs.labels), inputs.unlabelled(inputs.dumps), k=5
    )


def predict_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish JSON predictions for the unlabelled dumps using a saved and reloaded model."""
    inputs = Inputs(spark, data_dir)
    model_path = scratch_path(spark, "model")
    save_model(train(inputs.dumps, inputs.labels), model_path)
    model = load_model(spark, model_path)
    return publish(
        model, inputs.unlabelled(inputs.dumps), scratch_path(spark, "predictions")
    ).predictions


def export_prediction_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions for the unlabelled dumps as JSON objects in parallel, then read them back."""
    output_path = scratch_path(spark, "predictions")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_prediction_object(
        ranking.select_best_class(class_scores(spark, data_dir)),
        output_path,
        num_partitions,
    )
    return read_prediction_object(spark, output_path)


def predict_with_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unlabelled dump file with its document's prediction, if any, using the ``pyspark.ml`` API."""
    inputs = Inputs(spark, data_dir)
    model = DocumentClassifier(profile="multinomial").fit(inputs.labelled(inputs.dumps))
    return model.transform(inputs.unlabelled(inputs.dumps)).select(
        "folder", "file_name", "doc_id", "prediction"
    )


def predict_byte_4grams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dumps using all byte 4-grams. The model size grows with the corpus."""
    inputs = Inputs(spark, data_dir)
    return _predict_unlabelled(inputs, inputs.dumps, ModelConfig(byte_ngram_spec(4)))


def predict_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dumps using standard multinomial Naive Bayes on byte bigrams."""
    inputs = Inputs(spark, data_dir)
    return _predict_unlabelled(
        inputs,
        inputs.dumps,
        ModelConfig.profile("multinomial", terms=byte_ngram_spec(2)),
    )


def predict_opcode_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify listings using opcode trigrams."""
    inputs = Inputs(spark, data_dir)
    return _predict_unlabelled(
        inputs, inputs.listings, ModelConfig(inputs.opcode_grams(3))
    )


def predict_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify listings using standard TF-IDF weights."""
    inputs = Inputs(spark, data_dir)
    return _predict_unlabelled(inputs, inputs.listings, ModelConfig.profile("tfidf"))


def predict_pruned_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify listings using only tokens that appear in at least five training documents."""
    inputs = Inputs(spark, data_dir)
    return _predict_unlabelled(
        inputs, inputs.listings, ModelConfig(vocab_size="observed", min_docs=5)
    )


def predict_bytes_and_asm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each program using both its dump and its listing, or whichever is available."""
    inputs = Inputs(spark, data_dir)
    return predict_from_views(
        {"bytes": inputs.dumps, "asm": inputs.listings}, inputs.labels
    )


def predict_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dumps stored as one row per line, using the same byte bigrams as for whole files."""
    inputs = Inputs(spark, data_dir)
    model = train(inputs.dumps, inputs.labels, ModelConfig(byte_ngram_spec(2)))
    frequencies_df = line_term_frequencies(
        inputs.read("dump_lines"), model.config.terms
    )
    return ranking.select_best_class(
        model.score_terms(frequencies_df, ["file_name"]), ["file_name"]
    )


def predict_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each holdout document using a model trained on the remaining documents."""
    docs_df = Inputs(spark, data_dir).prose.withColumnRenamed("lang", "label")
    is_holdout = F.col("doc_id") % HOLDOUT_EVERY == 0
    train_df = docs_df.filter(~is_holdout & F.col("label").isNotNull())
    return fit(train_df, train_df.select("doc_id", "label")).predict(
        docs_df.filter(is_holdout)
    )


def compact_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fixed-size model, then return its dump predictions with the expected labels.

    Byte trigrams are hashed into ``COMPACT_BUCKETS`` buckets, which caps the number of rows per class.
    """
    inputs = Inputs(spark, data_dir)
    term_spec = TermSpec(3, ByteTokens(), buckets=COMPACT_BUCKETS)
    config = ModelConfig.profile(
        "multinomial", terms=term_spec, alpha=COMPACT_ALPHA, vocab_size=COMPACT_BUCKETS
    )
    model = train(inputs.dumps, inputs.labels, config)
    save_model(model, scratch_path(spark, "model"))
    return with_expected_labels(
        model.predict(inputs.unlabelled(inputs.dumps)).drop("score"),
        inputs.expected_labels,
    )


def _predict_unlabelled(
    inputs: Inputs, files: DataFrame, config: ModelConfig
) -> DataFrame:
    return train(files, inputs.labels, config).predict(inputs.unlabelled(files))
