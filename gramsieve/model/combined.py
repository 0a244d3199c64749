"""Combine multiple views of the same documents, such as hex dumps and listings, into a single prediction."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.model.classifier import Model
from gramsieve.model.config import ModelConfig
from gramsieve.model.counts import build_partial_counts, aggregate_counts
from gramsieve.operators.corpus import join_document_metadata
from gramsieve.operators.ranking import select_best_class
from gramsieve.plans.sizing import with_join_hint


def predict_from_views(
    views: Mapping[str, DataFrame],
    labels: DataFrame,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Return ``doc_id, prediction, score`` for each unlabelled document with terms in any view.

    A separate model is trained for each view. A document's evidence is summed across its views, the
    prior is added once, and only classes with terms in every view are candidates.
    """
    corpus = reduce(
        DataFrame.union,
        [
            join_document_metadata(files, labels).select(
                "path", "doc_id", "text", "label", F.lit(name).alias("view")
            )
            for name, files in views.items()
        ],
    )
    has_label = F.col("label").isNotNull()
    labels_per_view = labels.withColumn("view", F.explode(F.lit(list(views))))
    labelled_df = corpus.filter(has_label)
    partial_counts, sizes = build_partial_counts(
        labelled_df, labels_per_view, config.terms, config.counts_documents, ["view"]
    )
    model = Model(
        config, aggregate_counts(partial_counts, sizes, ["view"], config.min_docs)
    )

    views_per_class = (
        model.classes.filter(F.col("n_terms") > 0).groupBy("label").count()
    )
    common_classes = views_per_class.filter(F.col("count") == len(views))
    scores = (
        model.scores(corpus.filter(~has_label), ["view", "doc_id"])
        .join(
            with_join_hint(common_classes, model.counts.classes.n_bytes),
            "label",
            "left_semi",
        )
        .groupBy("doc_id", "label")
        .agg((F.max("prior") + F.sum("evidence")).alias("score"))
    )
    return select_best_class(scores)
