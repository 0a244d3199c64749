"""A versioned label table, updated by upserts that write only the changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.operators.labels import find_label_changes
from gramsieve.plans.sizing import Pinned, materialize_with_stats
from gramsieve.sources.store import (
    Transaction,
    VersionedStore,
    Table,
    Version,
    latest_by,
)

LABELS = Table(
    "labels",
    "doc_id string, label string, old_label string, outcome string, version int",
    latest_by("doc_id", "version"),
)


def upsert_labels(path: str, updates_df: DataFrame) -> DataFrame:
    """Upsert labels into the store at ``path``, creating it if needed. Rows are never deleted.

    Returns all stored labels as ``doc_id, label, old_label, outcome``, where ``outcome`` is the result of this
    upsert: ``inserted``, ``updated`` or ``unchanged``.
    """
    store = VersionedStore(updates_df.sparkSession, path)
    with store.commit() as txn:
        merge_labels(txn, updates_df)
    is_changed = F.col("version") == txn.number
    merged_df = store.current().read(LABELS)
    return merged_df.select(
        "doc_id",
        "label",
        F.when(is_changed, F.col("old_label"))
        .otherwise(F.col("label"))
        .alias("old_label"),
        F.when(is_changed, F.col("outcome")).otherwise("unchanged").alias("outcome"),
    )


def merge_labels(txn: Transaction, updates_df: DataFrame) -> Pinned:
    """Upsert labels within an open transaction and return the changed rows."""
    return txn.append(
        LABELS,
        find_label_changes(txn.read(LABELS), updates_df).withColumn(
            "version", F.lit(txn.number)
        ),
    )


def read_stored_labels(version: Version) -> Pinned:
    """Return the materialized ``doc_id, label`` rows of a store version."""
    return materialize_with_stats(version.read(LABELS).select("doc_id", "label"))
