"""Approximate statistics from mergeable sketches, for sizing a model without the cost of exact counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.functions.filters import AllTokens, TokenFilter
from gramsieve.operators.corpus import count_document_files
from gramsieve.operators.document_counts import distinct_terms
from gramsieve.operators.terms import (
    TermSpec,
    extract_occurrences,
    explode_terms_by_order,
)
from gramsieve.operators.weighting import count_documents

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_VOCABULARY_PRECISION = 14
# A theta sketch keeps the 2^11 smallest hashes regardless of merge order, for a standard error of 2.2%.
_DOCUMENT_PRECISION = 11
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch that tracks m terms overcounts by at most this factor times (occurrences / m).
_FREQUENT_ITEMS_ERROR = 2.625
_MERGE_BUCKETS = 64


def estimate_vocabulary_sizes(
    labelled: DataFrame, orders: Sequence[int], token_filter: TokenFilter = AllTokens()
) -> DataFrame:
    """Return the exact ``n_occurrences`` and the estimated distinct count ``approx_terms`` per label and order ``n``."""
    approx_distinct = F.hll_sketch_estimate(
        F.hll_sketch_agg("term", _VOCABULARY_PRECISION)
    )
    return (
        explode_terms_by_order(token_filter.tokenize(labelled), orders)
        .groupBy("label", "n")
        .agg(F.count("*").alias("n_occurrences"), approx_distinct.alias("approx_terms"))
    )


def find_frequent_terms(
    labelled: DataFrame, spec: TermSpec, min_share: float
) -> DataFrame:
    """Return ``label, term, approx_tf, n_occurrences`` for terms with at least ``min_share`` of a label's occurrences.

    There are no false negatives. ``approx_tf`` never underestimates, and overestimates by at most half of
    that share, so no term below ``min_share / 2`` is reported.
    """
    max_items_tracked = math.ceil(2 * _FREQUENT_ITEMS_ERROR / min_share)
    # Merge the sketches in two stages so that a single task is not the bottleneck for the largest class.
    partial_sketches = (
        extract_occurrences(
            labelled.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS), spec
        )
        .groupBy("label", "lane")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    merged = partial_sketches.groupBy("label").agg(
        F.sum("size").alias("n_occurrences"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    candidates = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return merged.select(
        "label", F.inline(candidates).alias("term", "approx_tf"), "n_occurrences"
    ).filter(F.col("approx_tf") / F.col("n_occurrences") >= min_share)


def approximate_idf(corpus: DataFrame, spec: TermSpec) -> DataFrame:
    """Return ``term, approx_df, approx_idf`` for every term, without shuffling (document, term) pairs.

    Single-file documents are counted exactly. Only multi-file documents use a sketch, however many there are.
    """
    files = count_document_files(corpus)
    single_file_docs = files.filter(F.col("n_files") == 1)
    multi_file_docs = files.filter(F.col("n_files") > 1)
    approx_n_docs = F.theta_sketch_estimate(
        F.theta_sketch_agg(F.xxhash64("doc_id"), _DOCUMENT_PRECISION)
    )
    approx_counts = (
        distinct_terms(multi_file_docs, spec, ["doc_id"])
        .groupBy("term")
        .agg(approx_n_docs.alias("n_docs"))
    )
    exact_counts = distinct_terms(single_file_docs, spec, []).withColumn(
        "n_docs", F.lit(1)
    )
    n_documents = count_documents(corpus)
    return (
        approx_counts.union(exact_counts)
        .groupBy("term")
        .agg(F.sum("n_docs").alias("n_docs"))
        .select(
            "term",
            F.least(F.greatest("n_docs", F.lit(1)), n_documents).alias("approx_df"),
        )
        .withColumn("approx_idf", F.log(n_documents / F.col("approx_df")))
    )


def estimate_length_quantiles(
    labelled: DataFrame,
    percents: Sequence[int],
    token_filter: TokenFilter = AllTokens(),
) -> DataFrame:
    """Estimate percentiles of document length in tokens. Returns ``label, pct, n_docs, approx_length``."""
    quantiles = F.percentile_approx(
        "length", [pct / 100 for pct in percents], _QUANTILE_ACCURACY
    )
    return (
        token_filter.tokenize(labelled)
        .groupBy("label", "doc_id")
        .agg(F.sum(F.size("tokens")).alias("length"))
        .groupBy("label")
        .agg(F.count("*").alias("n_docs"), quantiles.alias("lengths"))
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percents)), "lengths")).alias(
                "pct", "approx_length"
            ),
        )
        .select("label", "pct", "n_docs", "approx_length")
    )
