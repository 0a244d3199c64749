"""Tune the smoothing parameter and the softmax temperature on held-out documents."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gramsieve.model.classifier import Model
from gramsieve.operators.metrics import with_expected_labels
from gramsieve.operators.terms import term_frequencies
from gramsieve.operators.weighting import smoothed
from gramsieve.plans.sizing import create_literal_df, with_join_hint
from gramsieve.plans.staging import materialize

_GRID_POINTS = 33
_REFINEMENTS = 5


def fit_alpha(
    model: Model, held_out: DataFrame, low: float = 0.001, high: float = 1000.0
) -> DataFrame:
    """Find the ``alpha`` that maximises the likelihood of the labelled ``held_out`` terms under their true classes.

    Returns one row ``alpha, mean_log_likelihood, n_occurrences``; the first two are null if there are no occurrences.
    Terms of equal weight in a class have the same likelihood, so the search only reads a histogram of weights.
    """
    weights = with_join_hint(
        model.terms.select("label", "term", "weight"), model.counts.cell_bytes
    )
    histogram = materialize(
        term_frequencies(held_out, model.config.terms, ["label"])
        .join(weights, ["label", "term"], "left")
        .groupBy("label", F.coalesce("weight", F.lit(0.0)).alias("weight"))
        .agg(F.sum("tf").alias("tf"))
        .join(model.candidates("total_weight"), "label")
    )
    n_occurrences = histogram.agg(F.sum("tf")).first()[0] or 0
    result = {
        "alpha": None,
        "mean_log_likelihood": None,
        "n_occurrences": n_occurrences,
    }
    if n_occurrences:
        likelihood = smoothed(
            F.col("weight"), F.col("total_weight"), F.col("point"), model.vocab_size
        )
        loss = -F.sum(F.col("tf") * F.log(likelihood)) / n_occurrences
        losses = _grid_search(
            histogram, lambda df: df.groupBy("point").agg(loss), low, high
        )
        best = min(losses, key=losses.get)
        result |= {"alpha": best, "mean_log_likelihood": -losses[best]}
    schema = "alpha double, mean_log_likelihood double, n_occurrences bigint"
    return create_literal_df(held_out.sparkSession, [result], schema)


def fit_temperature(
    scores: DataFrame, expected_labels: DataFrame, high: float = 10_000.0
) -> DataFrame:
    """Find the softmax temperature between 1 and ``high`` that minimises log loss.

    Returns one row ``n_docs, temperature, loss_before, loss_after``; all but ``n_docs`` are null if there are no
    documents. Probabilities are the softmax of score / temperature. The loss is the mean negative log-probability
    of the expected label, over the documents that have a score for that label.
    """
    doc_window = Window.partitionBy("doc_id")
    expected_label_gap = F.max(
        F.when(F.col("label") == F.col("expected"), F.col("gap"))
    ).over(doc_window)
    gaps = materialize(
        with_expected_labels(scores, expected_labels)
        .withColumn("gap", F.max("score").over(doc_window) - F.col("score"))
        .select("doc_id", "gap", expected_label_gap.alias("own_gap"))
        .dropna(subset="own_gap")
    )

    def compute_mean_losses(df: DataFrame) -> DataFrame:
        loss = F.log(F.sum(F.exp(-F.col("gap") / F.col("point")))) + F.max(
            "own_gap"
        ) / F.col("point")
        return (
            df.groupBy("doc_id", "point")
            .agg(loss.alias("loss"))
            .groupBy("point")
            .agg(F.avg("loss"))
        )

    n_docs = gaps.select("doc_id").distinct().count()
    result = {
        "n_docs": n_docs,
        "temperature": None,
        "loss_before": None,
        "loss_after": None,
    }
    if n_docs:
        losses = _grid_search(gaps, compute_mean_losses, 1.0, high)
        best = min(losses, key=losses.get)
        result |= {
            "temperature": best,
            "loss_before": losses[1.0],
            "loss_after": losses[best],
        }
    schema = "n_docs bigint, temperature double, loss_before double, loss_after double"
    return create_literal_df(scores.sparkSession, [result], schema)


def _grid_search(
    df: DataFrame, loss_fn: Callable[[DataFrame], DataFrame], low: float, high: float
) -> dict[float, float]:
    """Run a coarse-to-fine grid search and return the loss at every evaluated point, sorted by point.

    Each Spark job evaluates a full log-spaced grid, and the next grid spans the best point's neighbours.
    ``loss_fn`` receives ``df`` replicated once per ``point`` and returns (point, loss) rows.
    """
    losses = {}
    for _ in range(_REFINEMENTS):
        grid = sorted(set(np.geomspace(low, high, _GRID_POINTS).tolist()))
        losses.update(
            map(
                tuple, loss_fn(df.withColumn("point", F.explode(F.lit(grid)))).collect()
            )
        )
        best_idx = grid.index(min(grid, key=losses.get))
        low = grid[max(best_idx - 1, 0)]
        high = grid[min(best_idx + 1, len(grid) - 1)]
    return dict(sorted(losses.items()))
