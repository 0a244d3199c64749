"""Rank ``<keys>, label, score`` rows into predictions, by highest score with ties broken by smallest label.

Every group has one row per class, regardless of document size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def descending_sort_key(column: str, decimals: int) -> Column:
    """Return an ascending sort key that puts the largest values first.

    Values are rounded to ignore floating-point noise caused by the order of a distributed sum.
    """
    return 0.0 - F.rint(F.col(column) * 10.0**decimals)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with ``rank_no``. Spark limits each group before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def select_best_class(
    scores: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the highest-scoring label per key as ``prediction``, with its ``score``."""
    best = F.min(
        F.struct(descending_sort_key("score", SCORE_DECIMALS), "label", "score")
    )
    return scores.groupBy(*keys).agg(
        best["label"].alias("prediction"), best["score"].alias("score")
    )


def select_top_classes(
    scores: DataFrame, k: int, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``k`` highest-scoring rows per key, with ``rank_no``."""
    return top_k_per_group(
        scores, keys, [descending_sort_key("score", SCORE_DECIMALS), "label"], k
    )


def best_two(scores: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return ``prediction, score, runner_up, runner_up_score`` for each key with at least two classes."""

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("rank_no") == rank, F.col(column)))

    return (
        select_top_classes(scores, 2, keys)
        .groupBy(*keys)
        .agg(
            value_at_rank(1, "label").alias("prediction"),
            value_at_rank(1, "score").alias("score"),
            value_at_rank(2, "label").alias("runner_up"),
            value_at_rank(2, "score").alias("runner_up_score"),
        )
        .filter(F.col("runner_up").isNotNull())
    )


def prediction_margin() -> Column:
    """Return the score difference between the prediction and the runner-up in the output of :func:`best_two`."""
    return F.col("score") - F.col("runner_up_score")


def with_posteriors(scores: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``posterior``, the softmax of each key's scores. The maximum is subtracted first to avoid underflow."""
    window = Window.partitionBy(*keys)
    return (
        scores.withColumn("odds", F.exp(F.col("score") - F.max("score").over(window)))
        .withColumn("posterior", F.col("odds") / F.sum("odds").over(window))
        .drop("odds")
    )
