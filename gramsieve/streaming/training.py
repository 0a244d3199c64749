"""Incrementally update a model's counts from a stream of files and, optionally, their labels."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.model.classifier import Model
from gramsieve.model.config import ModelConfig
from gramsieve.model.counts import aggregate_counts
from gramsieve.operators.corpus import deduplicate_files, labelled_corpus
from gramsieve.operators.labels import class_sizes, to_label_deltas
from gramsieve.operators.terms import TermSpec
from gramsieve.plans.sizing import Pinned, skew_safe_join, materialize_with_stats
from gramsieve.plans.staging import materialize
from gramsieve.sources.store import Transaction, Table, Version, summed_by
from gramsieve.streaming.runner import (
    SEEN_PATHS,
    StreamJob,
    count_new_files,
    count_new_file_chunks,
)
from gramsieve.streaming.verdicts import (
    CLASS_SIZES,
    VERDICT_TABLES,
    VERDICTS,
    apply_verdicts,
)

CLASS_COUNTS = Table(
    "class_counts",
    "label string, term string, tf bigint",
    summed_by("label", "term", drop_zero="tf"),
)
DOCUMENT_COUNTS = Table(
    "document_counts",
    "doc_id string, term string, tf bigint",
    summed_by("doc_id", "term"),
    key="doc_id",
)
LEARNING_TABLES = (*VERDICT_TABLES, SEEN_PATHS, CLASS_COUNTS, DOCUMENT_COUNTS)

FILE_COLUMNS = ("path", "doc_id", "text")


@dataclass(frozen=True)
class BatchCounts:
    """The counts that a batch added to ``DOCUMENT_COUNTS``.

    Attributes:
        stretches: ``doc_id, counts``, with one array of ``term, tf`` per chunk of a new file.
        touched: the ``doc_id`` of each document with new term counts.
        scattered: the subset of ``touched`` with multiple chunks or previously stored counts. For every other
            document, its single chunk holds the complete counts.
    """

    stretches: DataFrame
    touched: Pinned
    scattered: DataFrame


def training_stream(
    files: DataFrame, labels: DataFrame, spec: TermSpec, output: str
) -> StreamJob:
    """Add each new file's term counts to ``CLASS_COUNTS``, using a static label map."""

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        if not txn.folders(CLASS_SIZES.name):
            txn.replace(CLASS_SIZES, class_sizes(labels))
        counts = count_new_files(txn, labelled_corpus(batch, labels), spec, ["label"])
        txn.append(CLASS_COUNTS, CLASS_COUNTS.merge(counts.drop("path")))

    return StreamJob(
        files.select(*FILE_COLUMNS),
        output,
        apply_batch,
        [SEEN_PATHS, CLASS_COUNTS],
        spec.describe(),
    )


def late_label_stream(
    files: DataFrame, verdict_lines: DataFrame, spec: TermSpec, output: str
) -> StreamJob:
    """Maintain ``CLASS_COUNTS`` from files, verdicts and label corrections that may arrive in any order."""
    events = union_files_and_verdicts(files, verdict_lines)
    return StreamJob(
        events,
        output,
        partial(apply_training_batch, spec=spec),
        LEARNING_TABLES,
        spec.describe(),
    )


def build_current_model(version: Version, config: ModelConfig) -> Model:
    """Build a model from the counts in a store version."""
    if config.counts_documents:
        raise ValueError("A stream does not count documents per term")
    sizes = version.changes(CLASS_SIZES).withColumnRenamed("n_docs", "n_entries")
    return Model(config, aggregate_counts(version.changes(CLASS_COUNTS), sizes))


def union_files_and_verdicts(files: DataFrame, verdict_lines: DataFrame) -> DataFrame:
    """Union the two streams so that their micro-batches are committed in the same version."""
    return files.select(*FILE_COLUMNS).unionByName(
        verdict_lines.select("line_no", "line"), allowMissingColumns=True
    )


def apply_training_batch(
    txn: Transaction, batch: DataFrame, spec: TermSpec
) -> BatchCounts:
    """Apply a micro-batch from :func:`union_files_and_verdicts`.

    Per-document counts are stored, so a verdict can move them between classes without re-reading the text. New counts
    are joined and sorted as one array per chunk, and aggregated by document only for documents with multiple chunks.
    """
    files = deduplicate_files(batch.dropna(subset="path").select(*FILE_COLUMNS))
    chunks = count_new_file_chunks(txn, files, spec, ["doc_id"]).drop("path")
    label_changes = apply_verdicts(
        txn, materialize(batch.dropna(subset="line_no").select("line_no", "line"))
    )
    relabelled_counts = to_label_deltas(
        txn.changes_of(DOCUMENT_COUNTS, label_changes).join(
            label_changes.side(), "doc_id"
        )
    )
    relabel_deltas = relabelled_counts.select(
        "label", "term", (F.col("tf") * F.col("sign")).alias("tf")
    )

    chunks_per_doc = materialize_with_stats(chunks.groupBy("doc_id").count())
    updated_docs = chunks_per_doc.part(chunks_per_doc.frame.select("doc_id"))
    multi_chunk_docs = materialize_with_stats(
        chunks_per_doc.frame.filter("count > 1").select("doc_id")
    )
    fragmented_docs = multi_chunk_docs.frame.union(
        txn.stored_keys(DOCUMENT_COUNTS, updated_docs)
    )
    single_chunks = skew_safe_join(
        chunks, multi_chunk_docs, "doc_id", "left_anti"
    ).sortWithinPartitions("doc_id")
    merged_counts = DOCUMENT_COUNTS.merge(
        explode_counts(skew_safe_join(chunks, multi_chunk_docs, "doc_id", "left_semi"))
    )
    txn.append(
        DOCUMENT_COUNTS,
        explode_counts(single_chunks).union(
            merged_counts.sortWithinPartitions("doc_id")
        ),
        in_order=True,
    )

    labels = materialize_with_stats(
        txn.look_up(VERDICTS, updated_docs).select("doc_id", "label")
    )
    new_counts = explode_counts(chunks.join(labels.side(), "doc_id")).select(
        "label", "term", "tf"
    )
    class_deltas = txn.append(
        CLASS_COUNTS, CLASS_COUNTS.merge(new_counts.union(relabel_deltas))
    )
    if class_deltas.n_rows or label_changes.n_rows:
        txn.properties["model_version"] = txn.number
    return BatchCounts(chunks, updated_docs, fragmented_docs)


def explode_counts(chunks: DataFrame) -> DataFrame:
    """Explode the ``counts`` array into one row per ``term, tf``."""
    return chunks.select("*", F.inline("counts")).drop("counts")
