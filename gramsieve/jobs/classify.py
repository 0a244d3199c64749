"""Main classification job: train on the training manifest, classify the test manifest, and evaluate."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gramsieve.jobs.run_inputs import Manifest, read_manifest, resolve_inputs
from gramsieve.model.classifier import Model, fit, train
from gramsieve.model.config import ModelConfig
from gramsieve.operators.corpus import unlabelled_corpus
from gramsieve.operators.labels import parse_verdicts
from gramsieve.operators.metrics import accuracy, with_expected_labels
from gramsieve.operators.terms import TermSpec
from gramsieve.plans.staging import materialize
from gramsieve.reporting import Reporter
from gramsieve.sources.file_sources import FileSource, create_file_source
from gramsieve.sources.files import qualify_path
from gramsieve.sources.predictions import read_predictions, write_predictions


@dataclass(frozen=True)
class ClassificationResult:
    """Outputs of a run. ``predictions`` are read back from ``folder``; ``accuracy`` requires expected labels."""

    model: Model
    folder: str
    predictions: DataFrame
    accuracy: DataFrame | None = None


def classify_files(
    spark: SparkSession,
    *,
    train_folder: str,
    train_manifest: str,
    train_labels: str,
    test_manifest: str,
    output: str,
    test_folder: str | None = None,
    expected_labels: str | None = None,
    extension: str = "",
    n: int = 1,
    alpha: float = 1.0,
    reporter: Reporter | None = None,
) -> ClassificationResult:
    """Run :func:`classify` on individual files with the default model. ``test_folder`` defaults to ``train_folder``."""
    config = ModelConfig(TermSpec(n), alpha)
    training = read_manifest(
        spark, qualify_path(spark, train_folder), train_manifest, train_labels
    )
    test = read_manifest(
        spark,
        qualify_path(spark, test_folder or train_folder),
        test_manifest,
        expected_labels,
    )
    source = create_file_source(spark, [training.folder, test.folder])
    return classify(source, training, test, output, extension, config, reporter)


def classify(
    source: FileSource,
    training: Manifest,
    test: Manifest,
    output: str,
    extension: str = "",
    config: ModelConfig = ModelConfig(),
    reporter: Reporter | None = None,
) -> ClassificationResult:
    """Train, predict, write the predictions as JSON to ``output`` and, if ``test`` has labels, evaluate.

    Each name resolves to ``folder/name + extension``. A document listed more than once takes the label
    of its last line. Missing files, unreadable files and unlabelled training files are skipped; they
    are reported before training, along with blank lines.
    """
    inputs = resolve_inputs(source, training, test, extension, reporter or Reporter())
    model = fit(source.read(inputs.training_files), inputs.training_labels, config)
    return publish(
        model, source.read(inputs.test_files), output, inputs.expected_labels
    )


def classify_unlabelled(
    files: DataFrame,
    label_lines: DataFrame,
    output: str,
    config: ModelConfig,
    reporter: Reporter | None = None,
) -> ClassificationResult:
    """Train on the documents labelled in a ``name, label`` file and classify the rest."""
    labels = materialize(
        parse_verdicts(label_lines, reporter or Reporter()).drop("line_no")
    )
    return publish(
        train(files, labels, config), unlabelled_corpus(files, labels), output
    )


def publish(
    model: Model,
    corpus: DataFrame,
    output: str,
    expected_labels: DataFrame | None = None,
) -> ClassificationResult:
    """Classify a corpus and overwrite the predictions at ``output``."""
    write_predictions(model.predict(corpus).select("doc_id", "prediction"), output)
    predictions = read_predictions(corpus.sparkSession, output)
    if expected_labels is None:
        return ClassificationResult(model, output, predictions)
    return ClassificationResult(
        model,
        output,
        predictions,
        accuracy(with_expected_labels(predictions, expected_labels)),
    )
