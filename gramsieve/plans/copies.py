"""Deduplicate and filter tables with a large payload, such as text, without shuffling the retained rows.

The rows to drop are determined from the key columns alone. Only the affected keys are then joined to the table.
"""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.plans.sizing import Pinned, materialize_with_stats, materialize_summary

# Cached because training and prediction usually deduplicate the same DataFrame.
_duplicate_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], Pinned]] = (
    WeakKeyDictionary()
)


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key.

    Rows read directly from Parquet have a stable file position, so a filter can keep one row per key without
    shuffling the payload. For other sources, only rows with duplicate keys are shuffled. If there are too many
    duplicate keys to broadcast, all rows are shuffled.
    """
    keys, row_id = list(keys), _physical_row_id(df)
    cache = _duplicate_keys_cache.setdefault(df, {})
    if tuple(keys) not in cache:
        counts = df.groupBy(keys).agg(
            F.count("*").alias("n_rows"), F.min(F.lit(row_id)).alias("kept_place")
        )
        cache[tuple(keys)] = materialize_summary(
            counts.filter("n_rows > 1").select(*keys, F.col("kept_place").cast("long"))
        )
    duplicate_keys = cache[tuple(keys)]

    if not duplicate_keys.n_rows:
        return df
    if not duplicate_keys.is_small:
        deduplicated = deduplicate_by_shuffle(df, keys)
    elif row_id is not None:
        deduplicated = df.join(duplicate_keys.side(), keys, "left").filter(
            F.coalesce(F.col("kept_place") == row_id, F.lit(True))
        )
    else:
        merged = deduplicate_by_shuffle(
            df.join(duplicate_keys.side(), keys, "left_semi"), keys
        )
        deduplicated = df.join(duplicate_keys.side(), keys, "left_anti").unionByName(
            merged
        )
    return deduplicated.select(df.columns)


def deduplicate_by_shuffle(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with any non-null value per column. Duplicates merge map-side before the shuffle."""
    aggregations = [
        F.first(name, ignorenulls=True).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregations)


def adaptive_semi_join(
    df: DataFrame, included_keys: Pinned, keys: Sequence[str]
) -> DataFrame:
    """Semi-join without shuffling the payload if either the included or the excluded keys can be broadcast."""
    if included_keys.is_small:
        return df.join(included_keys.side(), list(keys), "left_semi")
    excluded_keys = materialize_with_stats(
        df.select(*keys).distinct().join(included_keys.side(), list(keys), "left_anti")
    )
    return (
        df.join(excluded_keys.side(), list(keys), "left_anti")
        if excluded_keys.n_rows
        else df
    )


def _physical_row_id(df: DataFrame) -> Column | None:
    """Return a row ID that is stable across scans, or ``None`` if rows do not map one-to-one to Parquet rows."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().toString().lower() != "parquet"
    ):
        return None
    return F.xxhash64("_metadata.file_path").bitwiseXOR(F.col("_metadata.row_index"))
