"""Accuracy, validation and calibration queries for models trained on the dumps."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.model import calibration, validation
from gramsieve.model.classifier import train
from gramsieve.model.config import PROFILES, ModelConfig
from gramsieve.operators import metrics
from gramsieve.operators.corpus import labelled_corpus
from gramsieve.operators.labels import drop_null_labels
from gramsieve.operators.ranking import select_best_class
from gramsieve.plans.staging import materialize
from gramsieve.queries.inputs import Inputs, byte_ngram_spec
from gramsieve.queries.prediction import class_scores

_ACCURACY_COLUMNS = ("matches", "total", "accuracy")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default model's accuracy on the unlabelled dumps against their expected labels."""
    return metrics.accuracy(_holdout_outcomes(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default model's confusion matrix of expected and predicted families."""
    return metrics.confusion_matrix(_holdout_outcomes(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default model's precision, recall and F1 for each family."""
    return metrics.per_class_metrics(_holdout_outcomes(spark, data_dir))


def compare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout accuracy of the default model and its two textbook variants."""
    results = _compare_configs(
        Inputs(spark, data_dir), [ModelConfig.profile(name) for name in PROFILES]
    )
    return results.select(
        _lookup_by_config(list(PROFILES)).alias("profile"), *_ACCURACY_COLUMNS
    )


def tune_order_and_alpha(
    spark: SparkSession,
    data_dir: str,
    orders: Sequence[int] = (1, 2, 3),
    alphas: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
) -> DataFrame:
    """Compute the holdout accuracy of byte n-gram models over a grid of orders and smoothing values."""
    configs = [
        ModelConfig(byte_ngram_spec(n), alpha) for n, alpha in product(orders, alphas)
    ]
    return _compare_configs(Inputs(spark, data_dir), configs).select(
        _lookup_by_config([config.terms.n for config in configs]).alias("n"),
        _lookup_by_config([config.alpha for config in configs]).alias("alpha"),
        *_ACCURACY_COLUMNS,
    )


def cross_validate(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Compute the default model's accuracy on each stratified fold of the training set."""
    inputs = Inputs(spark, data_dir)
    folds = validation.assign_folds(inputs.labels, n_folds)
    labelled = labelled_corpus(inputs.dumps, folds)
    return validation.cross_validate(labelled, folds, n_folds, [ModelConfig()]).drop(
        "config_no"
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default model's holdout accuracy when trained on 10%, 25%, 50% and 100% of the labels."""
    inputs = Inputs(spark, data_dir)
    return validation.learning_curve(
        inputs.dumps, inputs.labels, inputs.expected_labels, percents=(10, 25, 50, 100)
    )


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy on each month's labelled dumps using a model trained on the earlier months."""
    inputs = Inputs(spark, data_dir)
    return validation.backtest(inputs.dumps, inputs.labels)


def leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each training dump with a byte model trained on all the others. A mismatch flags a suspect label."""
    inputs = Inputs(spark, data_dir)
    return validation.leave_one_out(inputs.dumps, inputs.labels, byte_ngram_spec(1))


def fit_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the smoothing value that maximises the likelihood of holdout byte bigrams under their true families."""
    inputs = Inputs(spark, data_dir)
    holdout_labels = materialize(
        inputs.expected_labels.join(
            drop_null_labels(inputs.labels), "doc_id", "left_anti"
        )
    )
    model = train(inputs.dumps, inputs.labels, ModelConfig(byte_ngram_spec(2)))
    return calibration.fit_alpha(model, labelled_corpus(inputs.dumps, holdout_labels))


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the temperature that best calibrates the default model's overconfident scores as probabilities."""
    return calibration.fit_temperature(
        class_scores(spark, data_dir), Inputs(spark, data_dir).expected_labels
    )


def _holdout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_expected_labels(
        select_best_class(class_scores(spark, data_dir)),
        Inputs(spark, data_dir).expected_labels,
    )


def _compare_configs(inputs: Inputs, configs: Sequence[ModelConfig]) -> DataFrame:
    return validation.compare_on_holdout(
        inputs.dumps, inputs.labels, inputs.expected_labels, configs
    )


def _lookup_by_config(values: list) -> Column:
    return F.lit(values)[F.col("config_no")]
