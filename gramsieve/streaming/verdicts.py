"""Incrementally update a label map and its class sizes from a stream of ``name, label`` lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.operators.labels import (
    find_malformed_verdicts,
    parse_verdicts,
    to_label_deltas,
)
from gramsieve.plans.sizing import Pinned, materialize_with_stats
from gramsieve.sources.store import Transaction, Table, latest_by, summed_by
from gramsieve.streaming.runner import StreamJob

VERDICTS = Table(
    "verdicts",
    "doc_id string, label string, line_no bigint, old_label string",
    latest_by("doc_id", "line_no"),
    key="doc_id",
)
CLASS_SIZES = Table(
    "class_sizes", "label string, n_docs bigint", summed_by("label", drop_zero="n_docs")
)
MALFORMED_LINES = Table(
    "malformed_lines", "line_no bigint, line string", lambda lines: lines.distinct()
)
VERDICT_TABLES = (VERDICTS, CLASS_SIZES, MALFORMED_LINES)


def verdict_stream(lines: DataFrame, output: str) -> StreamJob:
    """Maintain ``VERDICTS`` and ``CLASS_SIZES``, quarantining invalid lines in ``MALFORMED_LINES``."""
    return StreamJob(lines, output, apply_verdicts, VERDICT_TABLES)


def apply_verdicts(txn: Transaction, lines: DataFrame) -> Pinned:
    """Apply a batch of lines; return ``doc_id, label, old_label`` of the documents that change class.

    The highest ``line_no`` of a document holds, so a line that comes after its correction has no effect.
    """
    txn.append(MALFORMED_LINES, find_malformed_verdicts(lines).distinct())
    incoming = materialize_with_stats(parse_verdicts(lines))
    existing = txn.look_up(VERDICTS, incoming).select(
        "doc_id",
        F.col("label").alias("old_label"),
        F.col("line_no").alias("old_line_no"),
    )
    updates = incoming.frame.join(existing, "doc_id", "left").filter(
        F.col("old_line_no").isNull() | (F.col("line_no") > F.col("old_line_no"))
    )
    upserted = txn.append(VERDICTS, updates.drop("old_line_no"))
    label_changes = upserted.frame.filter(
        ~F.col("label").eqNullSafe(F.col("old_label"))
    ).drop("line_no")
    txn.append(
        CLASS_SIZES,
        CLASS_SIZES.merge(
            to_label_deltas(label_changes).select(
                "label", F.col("sign").alias("n_docs")
            )
        ),
    )
    return upserted.part(label_changes)
