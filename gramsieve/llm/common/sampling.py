"""Bounded samples for model fitting. Sampling is hash-based, so results do not depend on partitioning."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.plans.sizing import materialize_with_stats


def hash_uniform(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys to a deterministic pseudo-random number between 0 and 1."""
    return F.xxhash64(F.lit(seed), *keys) / 2.0**64 + 0.5


def oversampling_fraction(wanted: int, available: int) -> float:
    """Return the fraction of ``available`` rows to sample to get ``wanted`` or slightly more with high probability."""
    return (wanted + 6 * math.sqrt(wanted) + 20) / max(available, 1)


def sample_rows(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to ``max_rows`` rows by a unique ``key``. A pre-filter passes only slightly more rows to the sort."""
    sample_key = hash_uniform(key, seed=seed)
    return (
        df.filter(sample_key <= oversampling_fraction(max_rows, df.count()))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def sample_documents(docs: DataFrame, max_docs: int) -> DataFrame:
    """Return the rows of up to ``max_docs`` documents, sampled by ``doc_id`` alone."""
    sampled_ids_df = sample_rows(
        docs.select("doc_id").dropna().distinct(), "doc_id", max_docs
    )
    return docs.join(materialize_with_stats(sampled_ids_df).side(), "doc_id")


def sample_labelled(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    """The rows of up to ``max_docs`` documents that ``labels`` (``doc_id, label``) marks 0 or 1, with the label.

    A document that is marked both ways counts as unlabelled.
    """
    label = F.col("label").cast("int")
    valid_labels_df = (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    return docs.drop("label").join(
        materialize_with_stats(sample_rows(valid_labels_df, "doc_id", max_docs)).side(),
        "doc_id",
    )


def deduplicate_by_doc_id(df: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, so that duplicate ids cannot inflate a sample."""
    non_key_struct = F.struct(*[name for name in df.columns if name != "doc_id"])
    return (
        df.groupBy("doc_id")
        .agg(F.min(non_key_struct).alias("others"))
        .select("doc_id", "others.*")
    )
