"""Classify files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.functions.dates import utc_day
from gramsieve.model.classifier import Model
from gramsieve.model.config import ModelConfig
from gramsieve.model.validation import score_leave_one_out
from gramsieve.operators.corpus import unlabelled_corpus
from gramsieve.operators.metrics import count_matches, with_expected_labels
from gramsieve.operators.ranking import select_best_class
from gramsieve.plans.sizing import skew_safe_join, materialize_with_stats
from gramsieve.plans.staging import materialize
from gramsieve.sources.store import Transaction, Table, latest_by, summed_by
from gramsieve.streaming.runner import SEEN_PATHS, StreamJob, count_new_files
from gramsieve.streaming.training import (
    DOCUMENT_COUNTS,
    FILE_COLUMNS,
    LEARNING_TABLES,
    build_current_model,
    union_files_and_verdicts,
    apply_training_batch,
    explode_counts,
)
from gramsieve.streaming.verdicts import VERDICTS

EVIDENCE = Table(
    "evidence",
    "doc_id string, label string, evidence double",
    summed_by("doc_id", "label"),
    key="doc_id",
)
PREDICTIONS = Table(
    "predictions",
    "doc_id string, prediction string, score double, version int",
    latest_by("doc_id", "version"),
)
DAILY_ACCURACY = Table(
    "days", "file_day date, matches bigint, total bigint", summed_by("file_day")
)
LEARNER_PREDICTIONS = Table(
    "learner_predictions",
    "doc_id string, prediction string, score double, verdict string, model_version int, version int",
    latest_by("doc_id", "version"),
)
PENDING_DOCUMENTS = Table("waiting", "doc_id string")


def prediction_stream(
    files: DataFrame, model: Model, labels: DataFrame, output: str
) -> StreamJob:
    """Upsert ``PREDICTIONS`` for the documents that have no label in ``labels``.

    Evidence is additive across files, so a new file updates its document's prediction without
    re-reading earlier files. A store must therefore always be used with the same model.
    """

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        counts = count_new_files(
            txn, unlabelled_corpus(batch, labels), model.config.terms, ["doc_id"]
        )
        new_evidence = txn.append(
            EVIDENCE, model.score_terms(counts).select("doc_id", "label", "evidence")
        )
        total_evidence = txn.look_up(EVIDENCE, new_evidence).join(
            model.candidates("prior"), "label"
        )
        predictions = select_best_class(
            total_evidence.withColumn("score", F.col("prior") + F.col("evidence"))
        )
        txn.append(PREDICTIONS, predictions.withColumn("version", F.lit(txn.number)))

    tables = [SEEN_PATHS, EVIDENCE, PREDICTIONS]
    return StreamJob(
        files.select(*FILE_COLUMNS), output, apply_batch, tables, model.describe()
    )


def daily_accuracy_stream(
    files: DataFrame,
    model: Model,
    labels: DataFrame,
    expected_labels: DataFrame,
    output: str,
) -> StreamJob:
    """Classify each unlabelled file independently and aggregate the results by UTC day in ``DAILY_ACCURACY``."""

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        keys = ["doc_id", "file_day"]
        counts = count_new_files(
            txn, unlabelled_corpus(batch, labels), model.config.terms, keys
        )
        predictions = select_best_class(
            model.score_terms(counts, ["path", *keys]), ["path", *keys]
        )
        txn.append(
            DAILY_ACCURACY,
            count_matches(
                with_expected_labels(predictions, expected_labels), ["file_day"]
            ),
        )

    files_with_day = files.select(
        "path", "doc_id", "text", utc_day("modified_at").alias("file_day")
    )
    return StreamJob(
        files_with_day,
        output,
        apply_batch,
        [SEEN_PATHS, DAILY_ACCURACY],
        model.describe(),
    )


def online_learning_stream(
    files: DataFrame, verdict_lines: DataFrame, config: ModelConfig, output: str
) -> StreamJob:
    """Train on each batch, then upsert ``LEARNER_PREDICTIONS`` for the documents with new files in it.

    ``model_version`` is the store version whose counts produced the prediction, so ``build_current_model``
    can reproduce that model. ``verdict`` is the document's label at prediction time, if any. Labelled
    documents are scored leave-one-out, so the prediction is an independent check on the label.
    Documents that arrive before a model exists stay pending until the first one is trained.
    Unlike the counts, the predictions depend on arrival order.
    """

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        batch_counts = apply_training_batch(txn, batch, config.terms)
        docs_to_score = batch_counts.touched
        fragmented_docs = batch_counts.scattered
        if txn.folders(PENDING_DOCUMENTS.name):
            pending_docs = txn.read(PENDING_DOCUMENTS)
            docs_to_score = materialize_with_stats(
                docs_to_score.frame.union(pending_docs).distinct()
            )
            fragmented_docs = fragmented_docs.union(pending_docs)
        model = build_current_model(txn, config)
        if not model.training_size:
            txn.replace(PENDING_DOCUMENTS, docs_to_score.frame)
            return
        verdicts = materialize_with_stats(
            txn.look_up(VERDICTS, docs_to_score).select(
                "doc_id", F.col("label").alias("own")
            )
        )
        # Most documents are a single chunk in this batch. Only the rest are read from the store and aggregated.
        lookup_keys = materialize_with_stats(fragmented_docs.distinct())
        single_chunks = skew_safe_join(
            batch_counts.stretches, lookup_keys, "doc_id", "left_anti"
        )
        stored_counts = materialize(
            txn.look_up(DOCUMENT_COUNTS, lookup_keys).join(
                verdicts.side(), "doc_id", "left"
            )
        )
        frequencies = explode_counts(
            single_chunks.join(verdicts.side(), "doc_id", "left")
        ).unionByName(stored_counts)
        best_classes = select_best_class(
            score_leave_one_out(model, frequencies), ["doc_id", "own"]
        )
        version_cols = {
            "model_version": F.lit(txn.properties["model_version"]),
            "version": F.lit(txn.number),
        }
        predictions = best_classes.select(
            "doc_id", "prediction", "score", F.col("own").alias("verdict")
        )
        txn.append(LEARNER_PREDICTIONS, predictions.withColumns(version_cols))
        txn.drop(PENDING_DOCUMENTS.name)

    tables = [*LEARNING_TABLES, LEARNER_PREDICTIONS]
    return StreamJob(
        union_files_and_verdicts(files, verdict_lines),
        output,
        apply_batch,
        tables,
        config.terms.describe(),
    )
