"""Assign row numbers within a group without moving the whole group into one partition.

Rows are split into sorted runs. A row's position is its index within its run plus the sizes of the
preceding runs, so window functions are applied only to the table of run sizes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gramsieve.plans.sizing import materialize_summary
from gramsieve.plans.staging import materialize


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add a 1-based ``position`` and ``group_size``. Sorts by ``order_col``, which must be unique within a group."""
    sorted_df = df.repartitionByRange(*group_cols, order_col).sortWithinPartitions(
        *group_cols, order_col
    )
    return add_presorted_row_numbers(
        sorted_df.withColumn("run", F.spark_partition_id()), group_cols
    )


def add_presorted_row_numbers(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``position`` and ``group_size`` to rows that are already sorted.

    The ``run`` column orders the runs within a group and is dropped from the result. The rows of each
    run must be contiguous within a single partition, as they are in a file split.
    """
    # Checkpoint the non-deterministic row IDs so that a retried task sees the same IDs that were counted.
    indexed = materialize(df.withColumn("row_id", F.monotonically_increasing_id()))
    runs = indexed.groupBy(*group_cols, "run").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("size")
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("size").over(group_window.orderBy("run")) - F.col("size")
    offsets = runs.select(
        *group_cols,
        "run",
        (preceding_rows + 1 - F.col("first_id")).alias("shift"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    return (
        indexed.join(materialize_summary(offsets).side(), [*group_cols, "run"])
        .withColumn("position", F.col("row_id") + F.col("shift"))
        .drop("run", "row_id", "shift")
    )
