"""Classification metrics. An *outcome* is a row with ``prediction`` and ``expected`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_expected_labels(
    predictions: DataFrame, expected_labels: DataFrame
) -> DataFrame:
    """Add ``expected`` to the predictions. It is null for documents missing from the label map."""
    return predictions.join(
        expected_labels.select("doc_id", F.col("label").alias("expected")),
        "doc_id",
        "left",
    )


def count_matches(outcomes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``matches`` and ``total`` per key. A null ``expected`` counts as a mismatch."""
    return outcomes.groupBy(*keys).agg(
        F.count_if(F.col("prediction") == F.col("expected")).alias("matches"),
        F.count("*").alias("total"),
    )


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add ``accuracy``, which is null when there were no predictions."""
    return counts.withColumn("accuracy", F.try_divide("matches", "total"))


def accuracy(outcomes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``matches, total, accuracy``, either overall or for each key that has outcomes."""
    return with_accuracy(count_matches(outcomes, keys))


def accuracy_over_grid(grid: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute :func:`accuracy` for every row of ``grid``, including rows with no outcomes."""
    counts = grid.join(count_matches(outcomes, grid.columns), grid.columns, "left")
    return with_accuracy(counts.fillna({"matches": 0, "total": 0}))


def confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Count ``n_docs`` per expected label and prediction, ignoring outcomes with a null ``expected``."""
    return (
        outcomes.dropna(subset="expected")
        .groupBy("expected", "prediction")
        .agg(F.count("*").alias("n_docs"))
    )


def per_class_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 for each expected or predicted label."""
    is_expected = F.col("label") == F.col("expected")
    is_predicted = F.col("label") == F.col("prediction")
    count_conditions = {
        "n_expected": is_expected,
        "n_predicted": is_predicted,
        "matches": is_expected & is_predicted,
    }
    return (
        confusion_matrix(outcomes)
        .withColumn(
            "label", F.explode(F.array_distinct(F.array("expected", "prediction")))
        )
        .groupBy("label")
        .agg(
            *[
                F.sum(F.when(condition, F.col("n_docs")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumns(
            {
                "label_precision": F.try_divide("matches", "n_predicted"),
                "label_recall": F.try_divide("matches", "n_expected"),
                "f1": 2
                * F.col("matches")
                / (F.col("n_expected") + F.col("n_predicted")),
            }
        )
    )
