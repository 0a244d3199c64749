"""End-to-end jobs from input files to published predictions, without a training or test manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.jobs.fetch import fetch
from gramsieve.model.classifier import train
from gramsieve.model.config import ModelConfig
from gramsieve.model.persistence import load_model
from gramsieve.operators.corpus import unlabelled_corpus
from gramsieve.operators.labels import drop_null_labels, parse_verdicts
from gramsieve.plans.copies import adaptive_semi_join
from gramsieve.plans.sizing import materialize_with_stats
from gramsieve.plans.staging import materialize
from gramsieve.reporting import Reporter
from gramsieve.sources.corpus_files import read_corpus
from gramsieve.sources.corpus_store import read_stored_files
from gramsieve.sources.predictions import read_predictions, write_predictions


def classify_sources(
    spark: SparkSession,
    train_source: str,
    test_source: str,
    labels: DataFrame,
    output: str,
    config: ModelConfig = ModelConfig(),
    reporter: Reporter | None = None,
) -> DataFrame:
    """Train on the labelled files of ``train_source`` and write ``doc_id, prediction, score`` for ``test_source``.

    A source is a comma-separated list of files, directories and glob patterns. Directories are not read
    recursively. Unmatched patterns, unreadable files and unlabelled training files are reported before training.
    """
    reporter = reporter or Reporter()
    train_df, test_df = (
        read_corpus(spark, source, recursive=False, reporter=reporter)
        for source in (train_source, test_source)
    )
    unlabelled_df = train_df.select("path", "doc_id").join(
        drop_null_labels(labels), "doc_id", "left_anti"
    )
    reporter.report("unlabelled_files", unlabelled_df)
    write_predictions(train(train_df, labels, config).predict(test_df), output)
    return read_predictions(spark, output)


def fetch_and_classify(
    manifest: DataFrame,
    source: DataFrame | str,
    store: str,
    model_path: str,
    output: str,
    file_type: str = "bytes",
    reporter: Reporter | None = None,
) -> DataFrame:
    """Fetch the programs listed in a manifest into ``store``, classify the stored files and write the predictions.

    Each name is one document. Returns ``name, status, prediction, score`` for every name. ``prediction`` and
    ``score`` are null if the status is not ``copied`` or the document has no terms.
    """
    spark = manifest.sparkSession
    model = load_model(spark, model_path)
    status_df = fetch(manifest, source, [file_type], store, reporter).select(
        "name", "status"
    )

    prefix, suffix = f"{file_type}/", f".{file_type}"
    copied_df = status_df.filter("status = 'copied'").select(
        F.concat(F.lit(prefix), "name", F.lit(suffix)).alias("path")
    )
    name_col = F.substring(
        "path", len(prefix) + 1, F.length("path") - len(prefix + suffix)
    )
    corpus_df = adaptive_semi_join(
        read_stored_files(spark, store), materialize_with_stats(copied_df), ["path"]
    ).withColumn("doc_id", name_col)
    write_predictions(model.predict(corpus_df), output)
    return status_df.join(
        read_predictions(spark, output).withColumnRenamed("doc_id", "name"),
        "name",
        "left",
    )


def retrain_and_republish(
    files: DataFrame,
    labels: DataFrame,
    verdict_lines: DataFrame,
    output: str,
    config: ModelConfig = ModelConfig(),
    reporter: Reporter | None = None,
) -> DataFrame:
    """Upsert ``name, label`` verdicts into the labels, retrain and overwrite the predictions at ``output``.

    Returns ``doc_id, old_prediction, new_prediction`` for every document in the old or the new predictions.
    """
    spark = files.sparkSession
    previous_df = materialize(
        read_predictions(spark, output).select(
            "doc_id", F.col("prediction").alias("old_prediction")
        )
    )
    verdicts_df = parse_verdicts(verdict_lines, reporter or Reporter()).drop("line_no")
    updated_labels_df = materialize(
        verdicts_df.unionByName(labels.join(verdicts_df, "doc_id", "left_anti"))
    )
    predictions_df = train(files, updated_labels_df, config).predict(
        unlabelled_corpus(files, updated_labels_df)
    )
    write_predictions(predictions_df.select("doc_id", "prediction"), output)
    return previous_df.join(
        read_predictions(spark, output).withColumnRenamed(
            "prediction", "new_prediction"
        ),
        "doc_id",
        "full",
    )
