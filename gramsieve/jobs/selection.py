"""Select hyperparameters by cross-validation, then run the classification job with the best candidate."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import functions as F

from gramsieve.functions.filters import NAMED_FILTERS
from gramsieve.jobs.classify import ClassificationResult, publish
from gramsieve.jobs.run_inputs import Manifest, resolve_inputs
from gramsieve.model.classifier import fit
from gramsieve.model.config import PROFILES, ModelConfig
from gramsieve.model.persistence import save_model
from gramsieve.model.validation import assign_folds, cross_validate
from gramsieve.operators.terms import TermSpec
from gramsieve.plans.sizing import materialize_with_stats
from gramsieve.plans.staging import stage_table
from gramsieve.reporting import Reporter
from gramsieve.sources.file_sources import FileSource

logger = logging.getLogger(__name__)

ORDERS = (1, 2)
TOKEN_FILTERS = ("bytes", "all")
ALPHAS = (1.0, 0.1)
N_FOLDS = 3


@dataclass(frozen=True)
class Candidate:
    """One hyperparameter combination in the grid search, stored as primitive values."""

    n: int
    token_filter: str
    profile: str
    alpha: float

    def config(self) -> ModelConfig:
        """Build the model config for this candidate."""
        terms = TermSpec(self.n, NAMED_FILTERS[self.token_filter])
        return ModelConfig.profile(self.profile, terms=terms, alpha=self.alpha)


@dataclass(frozen=True)
class SelectionResult:
    """The best candidate, each candidate's cross-validation accuracy, and the final classification result."""

    chosen: Candidate
    cv_accuracy: dict[Candidate, float]
    classification: ClassificationResult


def build_candidate_grid(
    orders: Sequence[int] = ORDERS,
    token_filters: Sequence[str] = TOKEN_FILTERS,
    profiles: Sequence[str] = tuple(PROFILES),
    alphas: Sequence[float] = ALPHAS,
) -> list[Candidate]:
    """Return all hyperparameter combinations. With the defaults, smaller models come first."""
    return [
        Candidate(*params)
        for params in product(orders, token_filters, profiles, alphas)
    ]


def select_and_classify(
    source: FileSource,
    training: Manifest,
    test: Manifest,
    *,
    output: str,
    model_path: str,
    extension: str = "",
    candidates: Sequence[Candidate] | None = None,
    n_folds: int = N_FOLDS,
    reporter: Reporter | None = None,
) -> SelectionResult:
    """Select the best candidate, refit it on the full training manifest, save the model and classify ``test``.

    A document with no terms under a candidate counts as misclassified, so all candidates are scored on
    the same documents. Ties go to the earlier candidate. Test labels are not used for selection.
    """
    candidates = candidates or build_candidate_grid()
    configs = [candidate.config() for candidate in candidates]
    inputs = resolve_inputs(source, training, test, extension, reporter or Reporter())
    folds = materialize_with_stats(assign_folds(inputs.training_labels, n_folds))
    training_files = materialize_with_stats(
        inputs.training_files.frame.join(folds.side(), ["doc_id", "label"])
    )
    labelled_docs = source.read(training_files)
    if not training_files.is_small:
        # Joining a large file list to its text requires a shuffle; stage the result so each pass does not repeat it.
        labelled_docs = stage_table(labelled_docs, "training")

    candidate_totals = (
        cross_validate(labelled_docs, folds.frame, n_folds, configs)
        .groupBy("config_no")
        .agg(F.sum("matches"))
    )
    correct_counts = dict(map(tuple, candidate_totals.collect()))
    cv_accuracy = {
        candidate: correct_counts[i] / max(folds.n_rows, 1)
        for i, candidate in enumerate(candidates)
    }
    best_candidate = max(cv_accuracy, key=cv_accuracy.get)
    logger.info(
        "Chose %s with a cross-validated accuracy of %.4f",
        best_candidate,
        cv_accuracy[best_candidate],
    )

    model = fit(labelled_docs, folds.frame, best_candidate.config())
    save_model(model, model_path)
    classification = publish(
        model, source.read(inputs.test_files), output, inputs.expected_labels
    )
    return SelectionResult(best_candidate, cv_accuracy, classification)
