"""Semi-supervised training on labelled and unlabelled documents.

The text is tokenized once. Each pass works on checkpointed counts, so query plans do not grow between passes.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.model.classifier import Model, fit, train
from gramsieve.model.config import ModelConfig
from gramsieve.model.counts import aggregate_counts
from gramsieve.operators.corpus import labelled_corpus, unlabelled_corpus
from gramsieve.operators.document_counts import document_term_frequencies
from gramsieve.operators.ranking import (
    select_best_class,
    best_two,
    prediction_margin,
    with_posteriors,
)
from gramsieve.operators.terms import TermSpec
from gramsieve.plans.sizing import Pinned, materialize_with_stats
from gramsieve.plans.staging import materialize


def self_train(
    files: DataFrame,
    labels: DataFrame,
    config: ModelConfig,
    min_lead: float,
    max_passes: int,
) -> DataFrame:
    """``doc_id, label, pass_no`` of the documents that join the label map through confident predictions.

    A pass adopts, for good, each document whose best class is at least ``min_lead`` ahead, and the
    next pass trains on those too. It ends after ``max_passes``, or when a pass adopts none.
    """
    if max_passes < 1 or config.counts_documents:
        raise ValueError(
            "Self-training needs at least one pass and a model that does not count documents per term"
        )
    model = train(files, labels, config)
    unlabelled_df = materialize(
        document_term_frequencies(unlabelled_corpus(files, labels), config.terms)
    )
    pseudo_label_dfs = []
    for pass_no in range(1, max_passes + 1):
        confident_df = best_two(model.score_terms(unlabelled_df)).filter(
            prediction_margin() >= min_lead
        )
        pseudo_labels = materialize_with_stats(
            confident_df.select(
                "doc_id", F.col("prediction").alias("label"), F.lit(1).alias("share")
            )
        )
        pseudo_label_dfs.append(
            pseudo_labels.frame.select(
                "doc_id", "label", F.lit(pass_no).alias("pass_no")
            )
        )
        if pseudo_labels.n_rows == 0 or pass_no == max_passes:
            break
        model = _add_weighted_documents(model, unlabelled_df, pseudo_labels)
        unlabelled_df = materialize(
            unlabelled_df.join(pseudo_labels.side(), "doc_id", "left_anti")
        )
    return reduce(DataFrame.union, pseudo_label_dfs)


def expectation_maximisation(
    files: DataFrame,
    labels: DataFrame,
    spec: TermSpec,
    n_passes: int,
    alpha: float = 1.0,
) -> DataFrame:
    """Train with EM and return ``doc_id, prediction, score`` for the unlabelled documents.

    Each pass soft-assigns every unlabelled document to the classes by its posteriors and refits the model
    (Nigam, McCallum, Thrun and Mitchell, 2000). The model uses raw counts, log priors and the byte
    vocabulary. Documents without terms are excluded from the priors.
    """
    labelled_df = labelled_corpus(files, labels)
    tokenized_df = spec.token_filter.tokenize(labelled_df)
    nonempty_docs_df = (
        tokenized_df.filter(F.size("tokens") >= spec.n)
        .select("doc_id", "label")
        .distinct()
    )
    supervised_model = fit(
        labelled_df,
        nonempty_docs_df,
        ModelConfig(spec, alpha, idf_mode="none", prior_mode="log"),
    )
    unlabelled_df = materialize(
        document_term_frequencies(unlabelled_corpus(files, labels), spec)
    )
    model = supervised_model
    for _ in range(n_passes):
        posteriors_df = with_posteriors(model.score_terms(unlabelled_df))
        weights_df = posteriors_df.select(
            "doc_id", "label", F.col("posterior").alias("share")
        )
        model = _add_weighted_documents(
            supervised_model,
            unlabelled_df,
            materialize_with_stats(weights_df.filter(F.col("share") > 0)),
        )
    return select_best_class(model.score_terms(unlabelled_df))


def _add_weighted_documents(
    model: Model, frequencies_df: DataFrame, weights: Pinned
) -> Model:
    """The model after adding each document to classes in the shares ``doc_id, label, share``."""
    weighted_counts_df = frequencies_df.join(weights.side(), "doc_id").select(
        "label", "term", F.col("tf") * F.col("share")
    )
    counts_df = (
        model.counts.layout.cells()
        .select("label", "term", "tf")
        .union(weighted_counts_df)
    )
    sizes_df = model.counts.classes.frame.select("label", "n_entries").union(
        weights.frame.select("label", "share")
    )
    return Model(model.config, aggregate_counts(counts_df, sizes_df))
