"""Term weights and likelihoods for any count table with columns ``<key>, term, tf``."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.operators.document_counts import (
    document_frequencies,
    document_term_frequencies,
)
from gramsieve.operators.terms import TermSpec
from gramsieve.plans.sizing import materialize_with_stats
from gramsieve.plans.staging import materialize, stage_table
from gramsieve.reporting import Reporter


def compute_idf(frequencies: DataFrame, total: float | Column) -> DataFrame:
    """Return ``term, df, idf``, where ``df`` is the number of keys with the term and ``idf`` is ln(total / df)."""
    return _with_idf(frequencies.groupBy("term").agg(F.count("*").alias("df")), total)


def document_idf(
    corpus: DataFrame, spec: TermSpec = TermSpec(), n_documents: float | None = None
) -> DataFrame:
    """Compute standard IDF. ``n_documents`` defaults to the corpus document count, including empty documents."""
    document_counts = document_frequencies(corpus, spec).withColumnRenamed(
        "n_docs", "df"
    )
    return _with_idf(
        document_counts, count_documents(corpus) if n_documents is None else n_documents
    )


def count_documents(corpus: DataFrame) -> Column:
    """Return the document count as a scalar subquery that does not read the text column."""
    return corpus.agg(F.count_distinct("doc_id")).scalar()


def apply_term_weights(
    frequencies: DataFrame, weights: DataFrame, reporter: Reporter | None = None
) -> DataFrame:
    """Add a ``weighted`` column: ``tf`` multiplied by the term's ``weight``.

    The value is null for terms without a weight. These terms are reported if a ``reporter`` is given.
    """
    joined = frequencies.join(
        materialize_with_stats(weights.select("term", "weight")).side(), "term", "left"
    )
    weighted = joined.select(
        *frequencies.columns, (F.col("tf") * F.col("weight")).alias("weighted")
    )
    if reporter is not None:
        weighted = materialize(weighted)
        reporter.report(
            "unweighted_terms",
            weighted.filter(F.col("weighted").isNull()).select("term").distinct(),
        )
    return weighted


def tfidf(corpus: DataFrame, spec: TermSpec = TermSpec()) -> DataFrame:
    """Compute sparse TF-IDF vectors as ``doc_id, term, tf, tfidf`` rows, without smoothing or normalisation."""
    frequencies = stage_table(document_term_frequencies(corpus, spec), "frequencies")
    weights = compute_idf(frequencies, count_documents(corpus)).withColumnRenamed(
        "idf", "weight"
    )
    return apply_term_weights(frequencies, weights).withColumnRenamed(
        "weighted", "tfidf"
    )


def validate_alpha(alpha: float, logs: bool = True) -> None:
    """Require a finite, non-negative ``alpha``. With ``logs`` it must be positive to avoid log(0) for unseen terms."""
    if not math.isfinite(alpha) or alpha < 0 or (logs and alpha == 0):
        raise ValueError(
            f"alpha must be {'above' if logs else 'at least'} 0, not {alpha!r}"
        )


def smoothed(
    weight: Column | float,
    total: Column,
    alpha: float | Column,
    vocab_size: float | Column,
) -> Column:
    """Apply additive smoothing: (weight + alpha) / (total + alpha * vocab_size)."""
    return (F.lit(weight) + alpha) / (total + F.lit(vocab_size) * alpha)


def with_totals(counts: DataFrame, key: str, value_col: str = "tf") -> DataFrame:
    """Add ``total``, the sum of ``value_col`` per key. Uses a join to avoid a window over a skewed key."""
    counts = stage_table(counts, "counts")
    return counts.join(
        materialize_with_stats(
            counts.groupBy(key).agg(F.sum(value_col).alias("total"))
        ).unique_side(),
        key,
    )


def with_likelihoods(
    counts: DataFrame,
    alpha: float,
    vocab_size: float,
    logs: bool = True,
    value_col: str = "tf",
    name: str = "likelihood",
) -> DataFrame:
    """Add each term's likelihood given its key, and ``unseen``, the likelihood of a term not observed for that key.

    ``counts`` is the output of :func:`with_totals`. ``alpha`` can be 0 only if ``logs`` is false.
    """
    validate_alpha(alpha, logs)
    likelihoods = {
        name: smoothed(
            F.col(value_col), F.col("total"), float(alpha), float(vocab_size)
        ),
        "unseen": smoothed(0.0, F.col("total"), float(alpha), float(vocab_size)),
    }
    return counts.withColumns(
        {
            column: F.log(ratio) if logs else ratio
            for column, ratio in likelihoods.items()
        }
    )


def _with_idf(terms: DataFrame, total: float | Column) -> DataFrame:
    return terms.withColumn("idf", F.log(F.lit(total) / F.col("df")))
