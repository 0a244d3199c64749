"""Train a quality classifier by co-training (Blum and Mitchell, 1998) on the two feature views in :mod:`views`.

Each view has its own classifier. In each round, both score the whole corpus, and each pseudo-labels a sample of its
high-confidence documents as training data for the other. The final score combines the two calibrated scores as
independent evidence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gramsieve.llm.common.linear import (
    LinearModel,
    SparseRows,
    fit_logistic,
    prior_log_odds,
    sigmoid,
)
from gramsieve.llm.common.sampling import (
    oversampling_fraction,
    hash_uniform,
    deduplicate_by_doc_id,
    sample_labelled,
)
from gramsieve.llm.common.tasks import ship_package
from gramsieve.llm.filtering.views import VIEW_DIMENSIONS, bags_to_features
from gramsieve.plans.sizing import create_literal_df

_CALIBRATION_MODULUS = 4
_L2_PENALTIES = {"content": 0.1, "page": 0.05}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Attributes:
        max_labelled: maximum number of labelled documents to use. A quarter are held out for calibration.
        n_exchanges: maximum number of co-training rounds.
        per_exchange: maximum number of pseudo-labels per view and round, allocated according to the class prior.
        confidence: minimum calibrated probability required to assign a pseudo-label.
    """

    max_labelled: int = 6_000
    n_exchanges: int = 3
    per_exchange: int = 500
    confidence: float = 0.9


@dataclass(frozen=True)
class QualityClassifier:
    """Holds a calibrated model per view, the prior log-odds, and each view's count of training pseudo-labels."""

    models: dict[str, LinearModel]
    prior: float
    n_pseudo_labels: dict[str, int]

    def score(self, views_df: DataFrame) -> DataFrame:
        """Return ``doc_id, content_score, page_score, score, predicted`` for every row; scores are P(label = 1)."""
        probs = self._chances(views_df)
        return views_df.select(
            "doc_id",
            *[probs[view].alias(f"{view}_score") for view in VIEW_DIMENSIONS],
            probs["both"].alias("score"),
            (probs["both"] >= 0.5).cast("int").alias("predicted"),
        )

    def confident(self, views_df: DataFrame, confidence: float) -> DataFrame:
        """Return pseudo-label candidates, with added ``student`` and ``label`` columns.

        A row qualifies when one view is confident and the other is not confident of the opposite label.
        """
        candidates = []
        for teacher, student in zip(VIEW_DIMENSIONS, reversed(VIEW_DIMENSIONS)):
            teacher_prob = F.col(f"chances.{teacher}")
            student_prob = F.col(f"chances.{student}")
            is_positive = (teacher_prob >= confidence) & (1 - student_prob < confidence)
            is_negative = (1 - teacher_prob >= confidence) & (student_prob < confidence)
            candidates.append(
                F.struct(
                    F.lit(student).alias("student"),
                    F.when(is_positive, 1.0).when(is_negative, 0.0).alias("label"),
                )
            )
        scored_df = views_df.withColumn("chances", self._chances(views_df))
        return scored_df.select(
            *views_df.columns, F.inline(F.array(*candidates))
        ).dropna(subset="label")

    def _chances(self, views_df: DataFrame) -> Column:
        ship_package(views_df.sparkSession)

        @F.arrow_udf("content double, page double, both double")
        def predict_probabilities(content: pa.Array, page: pa.Array) -> pa.Array:
            bags = {"content": content, "page": page}
            log_odds = [
                self.models[view].log_odds(bags_to_features(bags[view], view))
                for view in VIEW_DIMENSIONS
            ]
            # Both views' log-odds include the prior, so subtract it once to avoid double counting.
            log_odds.append(sum(log_odds) - self.prior)
            return pa.StructArray.from_arrays(
                [sigmoid(values) for values in log_odds], [*VIEW_DIMENSIONS, "both"]
            )

        return predict_probabilities(*VIEW_DIMENSIONS)


def co_train(
    views_df: DataFrame,
    labels_df: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityClassifier:
    """Learn from the rows of :func:`describe`, some of which ``labels`` (``doc_id, label``) marks good (1) or bad (0).

    A null or empty text has only its page view. A text is handed over at most once, however many copies it has.
    Labelled copies of a text are one example, unless their labels or pages differ.
    Without labels every score is one half, and with labels of one class every document gets that class.
    """
    sampled_df = sample_labelled(views_df, labels_df, config.max_labelled).select(
        "doc_id", "text_hash", "label", *VIEW_DIMENSIONS
    )
    labelled = _collect_sorted(
        deduplicate_by_doc_id(sampled_df)
        .drop("doc_id")
        .dropDuplicates(["text_hash", "label", "page"])
    )
    is_calibration = labelled["text_hash"].to_numpy() % _CALIBRATION_MODULUS == 0
    calibration = labelled.filter(is_calibration)
    seed_examples = labelled.filter(~is_calibration)
    prior = prior_log_odds(labelled["label"].to_numpy())
    examples = {view: seed_examples.select(["label", view]) for view in VIEW_DIMENSIONS}

    def fit() -> QualityClassifier:
        models = {
            view: _fit_view(view, examples[view], calibration)
            for view in VIEW_DIMENSIONS
        }
        return QualityClassifier(
            models,
            prior,
            {
                view: len(examples[view]) - len(seed_examples)
                for view in VIEW_DIMENSIONS
            },
        )

    classifier = fit()
    used_hashes = labelled.select(["text_hash"])
    for _ in range(config.n_exchanges if len(labelled) else 0):
        unused_df = views_df.join(
            F.broadcast(views_df.sparkSession.createDataFrame(used_hashes)),
            "text_hash",
            "left_anti",
        )
        pseudo_labels = _sample_pseudo_labels(
            classifier, unused_df.drop("doc_id"), config
        )
        if not len(pseudo_labels):
            break
        for view in VIEW_DIMENSIONS:
            new_examples = pseudo_labels.filter(
                pc.equal(pseudo_labels["student"], view)
            ).select(["label", view])
            examples[view] = pa.concat_tables(
                [examples[view], new_examples.cast(examples[view].schema)]
            )
        classifier = fit()
        used_hashes = pa.concat_tables(
            [used_hashes, pseudo_labels.select(["text_hash"]).cast(used_hashes.schema)]
        )
    return classifier


def _fit_view(view: str, examples: pa.Table, calibration: pa.Table) -> LinearModel:
    """Fit a logistic regression and apply Platt scaling if the calibration set contains both classes."""
    model = fit_logistic(
        bags_to_features(examples[view], view),
        examples["label"].to_numpy(),
        _L2_PENALTIES[view],
    )
    is_positive = calibration["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return model
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    log_odds = model.log_odds(bags_to_features(calibration[view], view))
    platt = fit_logistic(SparseRows.of_dense(log_odds[:, None]), targets, penalty=0.01)
    return LinearModel(
        model.weights * platt.weights[0], model.bias * platt.weights[0] + platt.bias
    )


def _sample_pseudo_labels(
    classifier: QualityClassifier, views_df: DataFrame, config: CoTrainingConfig
) -> pa.Table:
    """Sample confident documents uniformly per student view and label, so the easiest examples do not dominate."""
    candidate_counts_df = (
        classifier.confident(views_df, config.confidence)
        .groupBy("student", "label")
        .count()
    )
    positive_rate = sigmoid(classifier.prior)
    strata = []
    for student, label, n_docs in candidate_counts_df.collect():
        quota = max(
            1,
            int(config.per_exchange * (positive_rate if label else 1 - positive_rate)),
        )
        strata.append(
            {
                "student": student,
                "label": label,
                "quota": quota,
                "share": oversampling_fraction(quota, n_docs),
            }
        )
    quotas_df = create_literal_df(
        views_df.sparkSession,
        strata,
        "student string, label double, quota int, share double",
    )
    sample_key = hash_uniform(
        "text_hash", seed=sum(classifier.n_pseudo_labels.values())
    )
    prefiltered_df = views_df.filter(
        sample_key <= max((stratum["share"] for stratum in strata), default=-1)
    )
    sampled_df = (
        classifier.confident(prefiltered_df, config.confidence)
        .join(F.broadcast(quotas_df), ["student", "label"])
        .filter(sample_key <= F.col("share"))
        .groupBy("student", "text_hash")
        .agg(F.min(F.struct("label", "quota", "page", "content")).alias("example"))
        .select("student", "text_hash", "example.*")
        .withColumn(
            "turn",
            F.row_number().over(
                Window.partitionBy("student", "label").orderBy(sample_key)
            ),
        )
    )
    return _collect_sorted(sampled_df.filter(F.col("turn") <= F.col("quota")))


def _collect_sorted(sample_df: DataFrame) -> pa.Table:
    """Collect a bounded sample to the driver in a deterministic, content-based order."""
    return (
        sample_df.repartition(1)
        .sortWithinPartitions("text_hash", "label", "page")
        .toArrow()
    )
