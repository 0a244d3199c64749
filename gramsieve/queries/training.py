"""Queries that train, save, update and inspect models."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.model import incremental, inspection, semi_supervised
from gramsieve.model.classifier import train
from gramsieve.model.config import ModelConfig
from gramsieve.model.persistence import TERMS, save_model
from gramsieve.operators.labels import parse_verdicts
from gramsieve.plans.staging import scratch_path
from gramsieve.queries.inputs import Inputs, byte_ngram_spec

LAST_TRAINED_AT = datetime(2025, 6, 1, tzinfo=timezone.utc)


def train_model(
    spark: SparkSession, data_dir: str, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Train a model on the labelled dumps, save it and read back its term table."""
    inputs = Inputs(spark, data_dir)
    saved_version = save_model(
        train(inputs.dumps, inputs.labels, config), scratch_path(spark, "model")
    )
    return saved_version.read(TERMS).select(
        "label", "term", "tf", "idf", "weight", "log_likelihood"
    )


def update_model(
    spark: SparkSession, data_dir: str, trained_at: datetime = LAST_TRAINED_AT
) -> DataFrame:
    """Save a byte bigram model of the dumps modified before ``trained_at``, then update it with the newer dumps."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "model")
    is_old = F.col("modified_at") < trained_at
    before = incremental.initialize_model(
        path,
        inputs.dumps.filter(is_old),
        inputs.labels,
        ModelConfig(byte_ngram_spec(2)),
    )
    after = incremental.update_model(path, inputs.dumps.filter(~is_old), inputs.labels)
    return incremental.compare_counts(before, after).withColumnRenamed("tf_after", "tf")


def retrain_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply analyst label corrections to a saved byte bigram model and return the term counts that changed."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "model")
    before = incremental.initialize_model(
        path, inputs.dumps, inputs.labels, ModelConfig(byte_ngram_spec(2))
    )
    after = incremental.update_model(
        path, inputs.dumps, parse_verdicts(inputs.read("label_csv_lines"))
    )
    counts_df = incremental.compare_counts(before, after).drop("log_likelihood")
    return counts_df.filter(F.col("tf_before") != F.col("tf_after"))


def unseen_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the listings and return each class's weight, unseen-term log-likelihood and seen probability mass."""
    inputs = Inputs(spark, data_dir)
    return inspection.summarize_classes(train(inputs.listings, inputs.labels))


def lookup_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-class log-likelihood of every token in the unlabelled listings, including unseen tokens."""
    inputs = Inputs(spark, data_dir)
    return inspection.look_up_vocabulary(
        train(inputs.listings, inputs.labels), inputs.unlabelled(inputs.listings)
    )


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most discriminative byte bigrams for each malware family."""
    inputs = Inputs(spark, data_dir)
    return inspection.find_distinctive_terms(
        train(inputs.dumps, inputs.labels, ModelConfig(byte_ngram_spec(2))), k=20
    )


def self_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-label dumps over up to five self-training iterations, requiring a score margin of at least 20."""
    inputs = Inputs(spark, data_dir)
    config = ModelConfig(byte_ngram_spec(1))
    pseudo_labels_df = semi_supervised.self_train(
        inputs.dumps, inputs.labels, config, min_lead=20, max_passes=5
    )
    return pseudo_labels_df.withColumnRenamed("pass_no", "round_no")


def semi_supervised_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabelled dumps after five expectation-maximisation iterations over byte unigrams."""
    inputs = Inputs(spark, data_dir)
    return semi_supervised.expectation_maximisation(
        inputs.dumps, inputs.labels, byte_ngram_spec(1), n_passes=5
    )
