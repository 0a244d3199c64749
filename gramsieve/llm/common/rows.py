"""Helpers for joining decisions computed on narrow projections back to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.plans.sieve import split_by_bloom_filter
from gramsieve.plans.sizing import Pinned
from gramsieve.plans.staging import stage_table


def row_hash(*columns: str) -> Column:
    """Hash ``columns`` into a key that, with ``doc_id``, distinguishes rows even if ids are null or duplicated."""
    return F.xxhash64(*columns, *[F.col(name).isNull() for name in columns]).alias(
        "row_hash"
    )


def join_annotations(docs: DataFrame, annotations: Pinned) -> DataFrame:
    """Left join annotations on ``doc_id`` so that the result is cheap to read repeatedly.

    If the annotations are too large to broadcast, a Bloom filter selects the documents that may match, and these
    are joined once and staged. All other documents bypass the shuffle.
    """
    if annotations.is_small:
        return docs.join(annotations.side(), "doc_id", "left")
    candidates_df, unmatched_df = split_by_bloom_filter(docs, annotations, "doc_id")
    annotated_df = stage_table(
        candidates_df.join(annotations.side(), "doc_id", "left"), "noted"
    )
    return annotated_df.unionByName(unmatched_df, allowMissingColumns=True)


def join_decisions(
    docs: DataFrame, content_hash: Column, decisions: DataFrame
) -> DataFrame:
    """Join each decision to all matching rows of ``docs``, which are nested in the struct column ``row``.

    Decisions are unique by ``doc_id`` and ``row_hash``. ``content_hash`` computes the latter from ``docs``.
    """
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("own_id"),
        content_hash.alias("own_hash"),
    )
    join_condition = F.col("own_id").eqNullSafe(F.col("doc_id")) & (
        F.col("own_hash") == F.col("row_hash")
    )
    return keyed_df.join(decisions, join_condition).drop("own_id", "own_hash")
