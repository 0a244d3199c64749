"""Feature selection by mutual information, and vocabulary coverage of new documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.operators.document_counts import (
    document_frequencies,
    partial_frequencies,
)
from gramsieve.operators.ranking import descending_sort_key
from gramsieve.operators.terms import TermSpec, extract_occurrences
from gramsieve.plans.sizing import materialize_with_stats, materialize_summary

_INFORMATION_DECIMALS = 9


def select_informative_terms(labelled: DataFrame, spec: TermSpec, k: int) -> DataFrame:
    """Return ``term, df, information`` for the ``k`` terms with the highest mutual information with the label.

    ``information`` is in nats: the entropy of the term's presence minus its conditional entropy given
    the class. Classes without the term contribute zero, so the counts stay sparse.
    """
    class_sizes = materialize_summary(
        labelled.groupBy("label").agg(F.count_distinct("doc_id").alias("class_size"))
    )
    n_documents = class_sizes.frame.agg(F.sum("class_size")).scalar()
    mutual_information = (
        _split_entropy(F.col("df"), n_documents) - F.col("within")
    ) / n_documents
    return (
        document_frequencies(labelled, spec, ["label"])
        .join(class_sizes.side(), "label")
        .groupBy("term")
        .agg(
            F.sum("n_docs").alias("df"),
            F.sum(_split_entropy(F.col("n_docs"), F.col("class_size"))).alias("within"),
        )
        .select("term", "df", mutual_information.alias("information"))
        .orderBy(descending_sort_key("information", _INFORMATION_DECIMALS), "term")
        .limit(k)
    )


def compute_unseen_term_rates(
    training: DataFrame, corpus: DataFrame, spec: TermSpec
) -> DataFrame:
    """Compute the out-of-vocabulary rate, relative to ``training``, of each document in ``corpus`` that has terms."""
    vocabulary = materialize_with_stats(
        extract_occurrences(training, spec)
        .select("term")
        .distinct()
        .withColumn("seen", F.lit(True))
    )
    return (
        partial_frequencies(corpus, spec)
        .join(vocabulary.side(), "term", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("tf").alias("n_occurrences"),
            F.sum(F.when(F.col("seen"), 0).otherwise(F.col("tf"))).alias("n_unseen"),
        )
        .withColumn("unseen_rate", F.col("n_unseen") / F.col("n_occurrences"))
    )


def _split_entropy(n_present: Column, n_total: Column) -> Column:
    """Return the binary entropy of ``n_present / n_total``, multiplied by ``n_total``."""
    n_absent = n_total - n_present
    return n_present * F.log(n_total / n_present) + F.when(
        n_absent > 0, -n_absent * F.log1p(-n_present / n_total)
    ).otherwise(0.0)
