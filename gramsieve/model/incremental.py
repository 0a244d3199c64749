"""Incremental updates to a saved model as its corpus and labels change, without full retraining.

Alongside the model, the store holds the label map and a ledger that records the label each file is
counted under (null if the file is still unlabelled). An update tokenizes only the files whose ledger
entry is missing or stale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.functions.filters import TokenFilter
from gramsieve.model.classifier import Model
from gramsieve.model.config import ModelConfig
from gramsieve.model.counts import count_label_entries, aggregate_counts
from gramsieve.model.persistence import TERMS, read_config, write_model
from gramsieve.operators.corpus import join_path_metadata, fetch_text_by_path
from gramsieve.operators.labels import to_label_deltas
from gramsieve.operators.terms import extract_occurrences
from gramsieve.plans.sizing import Pinned
from gramsieve.reporting import InputError
from gramsieve.sources.label_store import merge_labels, read_stored_labels
from gramsieve.sources.store import (
    Transaction,
    VersionedStore,
    Table,
    Version,
    latest_by,
)

LEDGER = Table(
    "ledger",
    "path string, doc_id string, label string, old_label string, offered boolean, version int",
    latest_by("path", "version"),
)


def initialize_model(
    path: str, files: DataFrame, labels: DataFrame, config: ModelConfig = ModelConfig()
) -> Version:
    """Train and save a model that can be updated incrementally with :func:`update_model`."""
    if config.counts_documents:
        raise ValueError(
            "A model that counts documents per term cannot be updated file by file"
        )
    store = VersionedStore(files.sparkSession, path)
    with store.commit() as txn:
        txn.clear()
        txn.properties["updatable"] = True
        label_entries = merge_labels(txn, labels)
        label_map = label_entries.part(label_entries.frame.select("doc_id", "label"))
        _apply_label_changes(
            txn, files, _record_label_changes(txn, files, label_map), label_map, config
        )
    return store.current()


def update_model(
    path: str,
    files: DataFrame,
    labels: DataFrame,
    token_filter: TokenFilter | None = None,
) -> Version:
    """Add new files and apply new or corrected labels. The result is equivalent to a full retrain.

    Args:
        path: the location where :func:`initialize_model` saved the model.
        files: the new files, plus all files of any document whose label changes. Other files are
            skipped, so updates are idempotent.
        labels: entries to upsert into the stored label map. A null label removes the existing one.
        token_filter: the model's token filter, required if it was defined in code.
    """
    store = VersionedStore(files.sparkSession, path)
    with store.commit() as txn:
        if not txn.properties.get("updatable"):
            raise FileNotFoundError(f"No updatable model has been started at {path}")
        label_changes = merge_labels(txn, labels)
        label_map = read_stored_labels(txn)
        file_changes = _record_label_changes(txn, files, label_map)
        if missing_file := file_changes.frame.filter(F.col("offered").isNull()).first():
            raise InputError(
                f"The label of {missing_file.doc_id} changes, but its file {missing_file.path} was not given"
            )
        if label_changes.n_rows or file_changes.n_rows:
            _apply_label_changes(
                txn, files, file_changes, label_map, read_config(txn, token_filter)
            )
    return store.current()


def compare_counts(before: Version, after: Version) -> DataFrame:
    """Return ``label, term, tf_before, tf_after, log_likelihood`` for each label-term pair in either version."""
    before_df = before.read(TERMS).select(
        "label", "term", F.col("tf").alias("tf_before")
    )
    after_df = after.read(TERMS).select(
        "label", "term", F.col("tf").alias("tf_after"), "log_likelihood"
    )
    return before_df.join(after_df, ["label", "term"], "full").fillna(
        {"tf_before": 0, "tf_after": 0}
    )


def _record_label_changes(
    txn: Transaction, files: DataFrame, label_map: Pinned
) -> Pinned:
    ledger_df = txn.read(LEDGER).selectExpr(
        "path", "doc_id", "label AS old_label", "true AS entered"
    )
    incoming_df = files.select("path", "doc_id", F.lit(True).alias("offered"))
    file_changes_df = (
        join_path_metadata(incoming_df, ledger_df)
        .join(label_map.side(), "doc_id", "left")
        .filter(
            F.col("entered").isNull() | ~F.col("label").eqNullSafe(F.col("old_label"))
        )
        .select(
            "path",
            "doc_id",
            "label",
            "old_label",
            "offered",
            F.lit(txn.number).alias("version"),
        )
    )
    return txn.append(LEDGER, file_changes_df)


def _apply_label_changes(
    txn: Transaction,
    files: DataFrame,
    file_changes: Pinned,
    label_map: Pinned,
    config: ModelConfig,
) -> None:
    deltas_df = extract_occurrences(
        to_label_deltas(fetch_text_by_path(files, file_changes)), config.terms
    )
    counts_df = (
        txn.read(TERMS)
        .select("label", "term", "tf")
        .union(deltas_df.select("label", "term", "sign"))
    )
    write_model(
        txn,
        Model(
            config, aggregate_counts(counts_df, count_label_entries(label_map.frame))
        ),
    )
