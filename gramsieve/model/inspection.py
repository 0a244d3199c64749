"""Utilities for inspecting a trained model and explaining its predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gramsieve.model.classifier import Model
from gramsieve.operators.document_counts import document_term_frequencies
from gramsieve.operators.ranking import best_two, descending_sort_key, top_k_per_group
from gramsieve.operators.terms import extract_occurrences
from gramsieve.plans.sizing import (
    create_literal_df,
    skew_safe_join,
    with_join_hint,
    materialize_with_stats,
)
from gramsieve.plans.staging import materialize

_TERM_DECIMALS = 6


def summarize_classes(model: Model) -> DataFrame:
    """Return ``label, n_terms, total_weight, unseen, seen_mass`` for each class that has terms.

    ``seen_mass`` is the total probability mass of the terms seen in the class. A value above 1 means
    the class has more terms than the vocabulary size assumes.
    """
    seen_mass = (F.col("total_weight") / model.config.alpha + F.col("n_terms")) * F.exp(
        "unseen"
    )
    return model.classes.filter(F.col("n_terms") > 0).select(
        "label", "n_terms", "total_weight", "unseen", seen_mass.alias("seen_mass")
    )


def look_up(model: Model, pairs_df: DataFrame) -> DataFrame:
    """Add ``seen`` and ``log_likelihood`` columns to rows with a candidate ``label`` and a ``term``."""
    terms_df = model.terms.select(
        "label", "term", F.col("log_likelihood").alias("known")
    )
    lookup_df = with_join_hint(terms_df, model.counts.cell_bytes)
    return (
        pairs_df.join(model.candidates("unseen"), "label")
        .join(lookup_df, ["label", "term"], "left")
        .withColumns(
            {
                "seen": F.col("known").isNotNull(),
                "log_likelihood": F.coalesce("known", "unseen"),
            }
        )
        .drop("known", "unseen")
    )


def look_up_vocabulary(model: Model, corpus: DataFrame) -> DataFrame:
    """Return ``label, term, seen, log_likelihood`` for each distinct corpus term in each candidate class."""
    terms_df = extract_occurrences(corpus, model.config.terms).select("term").distinct()
    return look_up(model, model.counts.layout.with_each_label(terms_df))


def explain(model: Model, corpus: DataFrame, k: int) -> DataFrame:
    """Return each document's top ``k`` terms by ``contribution`` in favour of ``prediction`` over ``runner_up``."""
    frequencies_df = materialize(document_term_frequencies(corpus, model.config.terms))
    doc_terms_df = skew_safe_join(
        frequencies_df,
        materialize_with_stats(best_two(model.score_terms(frequencies_df))),
        "doc_id",
    )
    for label_column in ("prediction", "runner_up"):
        likelihoods_df = look_up(
            model, doc_terms_df.withColumn("label", F.col(label_column))
        )
        doc_terms_df = likelihoods_df.withColumnRenamed(
            "log_likelihood", f"in_{label_column}"
        ).drop("label", "seen")
    contribution = F.col("tf") * (F.col("in_prediction") - F.col("in_runner_up"))
    contributions_df = doc_terms_df.select(
        "doc_id", "term", "prediction", "runner_up", contribution.alias("contribution")
    )
    sort_keys = [descending_sort_key("contribution", _TERM_DECIMALS), "term"]
    return top_k_per_group(contributions_df, ["doc_id"], sort_keys, k).drop("rank_no")


def find_distinctive_terms(model: Model, k: int) -> DataFrame:
    """Return ``label, rank_no, term, lift`` for the ``k`` most distinctive terms of each class.

    Lift is the term's log-likelihood minus its highest log-likelihood, seen or unseen, in any other class.
    """
    terms_df = model.terms.select("label", "term", "log_likelihood")
    top_unseen_classes = (
        model.classes.dropna(subset="unseen").orderBy(F.desc("unseen")).take(2)
    )
    if len(top_unseen_classes) < 2:
        return create_literal_df(
            terms_df.sparkSession,
            [],
            "label string, rank_no int, term string, lift double",
        )
    first, second = top_unseen_classes
    # A seen log-likelihood is never below its class's unseen value, so it is safe to take the maximum
    # unseen value over all other classes, including those that contain the term.
    max_other_unseen = F.when(F.col("label") == first.label, second.unseen).otherwise(
        first.unseen
    )

    term_window = Window.partitionBy("term").orderBy(F.desc("log_likelihood"))
    max_other_seen = F.when(
        F.row_number().over(term_window) == 1,
        F.lead("log_likelihood").over(term_window),
    ).otherwise(F.first("log_likelihood").over(term_window))
    lifts_df = terms_df.withColumn(
        "lift", F.col("log_likelihood") - F.greatest(max_other_seen, max_other_unseen)
    )
    return top_k_per_group(
        lifts_df, ["label"], [descending_sort_key("lift", _TERM_DECIMALS), "term"], k
    ).select("label", "rank_no", "term", "lift")
