"""Measure a table's size before choosing a join strategy.

Catalyst's size estimates are unreliable after an ``explode``, and adaptive query execution splits a skewed
join key only when both sides come directly from a shuffle. Materializing the lookup side solves both problems:
its actual size is known, and any aggregation that produced it runs outside the join stage.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from gramsieve.plans.staging import materialize

BROADCAST_SETTING = "spark.gramsieve.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_LOCAL_ROWS = 2_000
MAX_PUSHED_KEYS = 200

ROW_OVERHEAD_BYTES = 64
FIELD_BYTES = 8


@dataclass(frozen=True)
class Pinned:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return fits_broadcast(self.frame.sparkSession, self.n_bytes)

    def side(self) -> DataFrame:
        """Return the table with a size-based hint for use as the lookup side of a join."""
        return with_join_hint(self.frame, self.n_bytes)

    def unique_side(self) -> DataFrame:
        """Like :meth:`side`, for a table with unique join keys, which a shuffle distributes evenly.

        If only the per-partition size fits the broadcast limit, a shuffle hash join avoids sorting the other side.
        """
        spark = self.frame.sparkSession
        partition_bytes = self.n_bytes / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            self.frame.hint("shuffle_hash")
            if not self.is_small and fits_broadcast(spark, partition_bytes)
            else self.side()
        )

    def part(self, subset: DataFrame) -> "Pinned":
        """Wrap a subset of the table's rows or columns, reusing its statistics as upper bounds."""
        return Pinned(subset, self.n_rows, self.n_bytes)


def materialize_with_stats(
    df: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize
) -> Pinned:
    """Materialize ``df`` with the ``keep`` function, collecting its row count and size in the same pass."""
    observation = Observation()
    materialized = keep(
        df.observe(
            observation,
            F.count("*").alias("n_rows"),
            F.sum(_estimate_row_bytes(df)).alias("n_bytes"),
        )
    )
    stats = observation.get
    return Pinned(materialized, stats["n_rows"], stats["n_bytes"] or 0)


def materialize_summary(df: DataFrame) -> Pinned:
    """Like :func:`materialize_with_stats`, for a table that is usually tiny, such as one row per class.

    Tables of up to ``MAX_LOCAL_ROWS`` rows are inlined in later plans as a local relation; larger ones are checkpointed.
    """
    head = df.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if head.num_rows > MAX_LOCAL_ROWS:
        return materialize_with_stats(df)
    local_df = df.sparkSession.createDataFrame(head, df.schema)
    return Pinned(
        local_df, head.num_rows, head.nbytes + ROW_OVERHEAD_BYTES * head.num_rows
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """The bytes that ``spark.gramsieve.maxBroadcastBytes`` allows."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(spark: SparkSession, n_bytes: float) -> bool:
    """Return whether a table of this size is within the broadcast limit."""
    return n_bytes <= get_broadcast_limit(spark)


def is_auto_broadcastable(table: DataFrame) -> bool:
    """Return whether a stored table is within Spark's auto-broadcast threshold, so joins need no broadcast hint."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def with_join_hint(df: DataFrame, n_bytes: float) -> DataFrame:
    """Hint a broadcast join if the size allows, otherwise a sort-merge join, in which Spark can split skewed keys."""
    return df.hint("broadcast" if fits_broadcast(df.sparkSession, n_bytes) else "merge")


def skew_safe_join(
    df: DataFrame, lookup: Pinned, key: str, how: str = "inner"
) -> DataFrame:
    """Join so that skew handling still applies when the result is later grouped by the join key.

    By default, Spark does not split a skewed key if a downstream operator relies on the join's partitioning.
    Null-safe equality partitions by different expressions, which removes that dependency.
    """
    lookup_df = lookup.side().withColumnRenamed(key, "lookup_key")
    return df.join(lookup_df, F.col(key).eqNullSafe(F.col("lookup_key")), how).drop(
        "lookup_key"
    )


def filter_by_keys(df: DataFrame, wanted: Pinned, key: str) -> DataFrame:
    """Semi-join on ``key``. Small key sets are pushed down as a filter instead, so Parquet scans can skip most pages."""
    if wanted.n_rows > MAX_PUSHED_KEYS:
        return skew_safe_join(df, wanted, key, "left_semi")
    return df.filter(
        F.col(key).isin([row[key] for row in wanted.frame.select(key).collect()])
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few splits so that it uses every core. Large scans are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > 2 * cores else df.repartition(cores, key)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a local relation from a small, possibly empty, list of parameter rows."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)), schema)


def _estimate_row_bytes(df: DataFrame) -> Column:
    return F.expr(
        " + ".join([f"{ROW_OVERHEAD_BYTES}L", *_field_size_expressions(df.schema)])
    )


def _field_size_expressions(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        name = f"{prefix}`{field.name}`"
        yield str(FIELD_BYTES)
        if isinstance(field.dataType, StructType):
            yield from _field_size_expressions(field.dataType, f"{name}.")
        elif isinstance(field.dataType, (StringType, BinaryType, ArrayType, MapType)):
            yield f"coalesce(octet_length(string({name})), 0)"
