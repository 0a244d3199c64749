"""Generative label model for weak supervision, fitted by expectation-maximisation (EM) on mostly unlabelled data.

Each voter's probability of voting depends on the document's latent label. Voters that use the same signals are also
correlated given the label, so assuming independence would double-count evidence. Each voter may therefore depend on
one parent voter, and the dependency forest is learned with the Chow-Liu algorithm (Chow and Liu, 1968).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.common.linear import sigmoid
from gramsieve.llm.common.tasks import Batches, map_batches
from gramsieve.plans.sizing import materialize_with_stats

MAX_LOCAL_BALLOTS = 50_000

_MAX_STEPS = 25
# Only link voters whose within-class correlation exceeds the threshold; otherwise the dependencies could explain
# the votes instead of the latent label. The lower threshold applies in a second EM stage, once labels are stable.
_MIN_CORRELATIONS = (0.6, 0.25)
# Prior probability that a voter votes on a document of its own class and of the opposite class, respectively.
_PRIOR_RATES = (0.3, 0.01)
_PRIOR_DOCUMENTS = 1.0

Posterior = Callable[[np.ndarray], np.ndarray]


def ballots_to_vote_matrix(ballots: np.ndarray, n_voters: int) -> np.ndarray:
    """Unpack ballot bitmasks into a binary matrix with one row per ballot and one column per voter."""
    return ballots[:, None] >> np.arange(n_voters) & 1


@dataclass(frozen=True)
class LabelModel:
    """Pairwise joint distributions of the voters and their dependency forest.

    ``joint[label, i, j, a, b]`` is the joint probability of the label, voter ``i`` in state ``a`` and voter ``j`` in
    state ``b``. A root voter is stored as its own parent.
    """

    says_toxic: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """Probability that each voter is correct when it votes."""
        vote_probs = np.diagonal(self.joint[..., 1, 1], axis1=1, axis2=2)
        return np.where(self.says_toxic, vote_probs[1], vote_probs[0]) / vote_probs.sum(
            axis=0
        )

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise vote correlation matrix for each label."""
        normalizers = np.sqrt(
            self.joint.sum(axis=3).prod(axis=3) * self.joint.sum(axis=4).prod(axis=3)
        )
        return np.linalg.det(self.joint) / normalizers

    def posterior(self, ballots: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each ballot."""
        voter_ids = np.arange(len(self.parents))
        votes = ballots_to_vote_matrix(ballots, len(self.parents))
        edge_joint = self.joint[:, voter_ids, self.parents]
        class_priors = edge_joint[:, 0].sum(axis=(1, 2))
        parent_marginals = np.where(
            self.parents == voter_ids,
            class_priors[:, None, None],
            edge_joint.sum(axis=2)[:, voter_ids, votes[:, self.parents]],
        )
        harmless_loglik, toxic_loglik = np.log(
            edge_joint[:, voter_ids, votes, votes[:, self.parents]] / parent_marginals
        ).sum(axis=2)
        return sigmoid(
            toxic_loglik - harmless_loglik + np.log(class_priors[1] / class_priors[0])
        )


def fit_label_model(
    ballots: DataFrame,
    says_toxic: np.ndarray,
    known_ballots: np.ndarray,
    known_labels: np.ndarray,
    max_local: int = MAX_LOCAL_BALLOTS,
) -> LabelModel:
    """Fit the model to the ``ballot`` column with EM, initialised from a weighted vote count.

    Labelled ballots, if any, are upweighted to match the total weight of the corpus. This keeps the latent label
    from drifting to some unrelated property of the documents. Ballots are first grouped and counted. With at most
    ``max_local`` distinct ballots the E-step runs on the driver; otherwise it runs as one Spark job per iteration.
    Both paths give the same result.
    """
    ballot_counts = materialize_with_stats(ballots.groupBy("ballot").count())
    n_voters = len(says_toxic)
    if ballot_counts.n_rows <= max_local:
        e_step = partial(
            _compute_moments_local,
            ballot_counts.frame.toArrow().sort_by("ballot"),
            n_voters,
        )
    else:
        e_step = partial(_compute_moments_distributed, ballot_counts.frame, n_voters)

    labelled_moments = _compute_moments(
        known_ballots, known_labels, np.ones(len(known_labels)), n_voters
    )
    moments = e_step(partial(_initial_posterior, says_toxic=says_toxic))
    n_documents = moments[:, 0, 0].sum()
    labelled_moments *= max(1.0, n_documents / max(1, len(known_labels)))
    for min_correlation in _MIN_CORRELATIONS:
        for _ in range(_MAX_STEPS):
            model = _fit_from_moments(
                moments + labelled_moments, says_toxic, min_correlation
            )
            moments, prev_moments = e_step(model.posterior), moments
            if np.abs(moments - prev_moments).max() <= 1e-4 * n_documents:
                break
    return model


def _initial_posterior(ballots: np.ndarray, says_toxic: np.ndarray) -> np.ndarray:
    """Estimate posteriors from a weighted vote count: one toxic vote gives 0 and three give 0.75."""
    margins = ballots_to_vote_matrix(ballots, len(says_toxic)) @ np.where(
        says_toxic, 1.0, -0.5
    )
    return np.clip((margins - 1.5) / 2, 0, 1)


def _compute_moments(
    ballots: np.ndarray, toxic_probs: np.ndarray, counts: np.ndarray, n_voters: int
) -> np.ndarray:
    """Return expected vote co-occurrence counts per label. Index 0 is a constant voter that always votes."""
    votes = np.column_stack(
        [np.ones(len(ballots)), ballots_to_vote_matrix(ballots, n_voters)]
    )
    return np.array(
        [
            votes.T * (counts * class_probs) @ votes
            for class_probs in (1 - toxic_probs, toxic_probs)
        ]
    )


def _compute_moments_local(
    tallies: pa.Table | pa.RecordBatch, n_voters: int, posterior: Posterior
) -> np.ndarray:
    ballots = tallies["ballot"].to_numpy()
    return _compute_moments(
        ballots, posterior(ballots), tallies["count"].to_numpy(), n_voters
    )


def _compute_moments_distributed(
    tallies: DataFrame, n_voters: int, posterior: Posterior
) -> np.ndarray:
    def compute_partial_moments(batches: Batches) -> Batches:
        for batch in batches:
            values = _compute_moments_local(batch, n_voters, posterior).ravel()
            yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    sums = (
        map_batches(tallies, compute_partial_moments, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return (
        sums.toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
        .reshape(2, n_voters + 1, n_voters + 1)
    )


def _fit_from_moments(
    moments: np.ndarray, says_toxic: np.ndarray, min_correlation: float
) -> LabelModel:
    moments = moments + _prior_moments(says_toxic)
    total = moments[:, :1, :1]
    count_i = moments[:, 1:, :1]
    count_j = moments[:, :1, 1:]
    count_ij = moments[:, 1:, 1:]
    contingency = np.array(
        [
            [total - count_i - count_j + count_ij, count_j - count_ij],
            [count_i - count_ij, count_ij],
        ]
    )
    joint = np.maximum(np.moveaxis(contingency, (0, 1), (3, 4)) / total.sum(), 1e-30)
    class_priors = (total / total.sum())[..., None, None]
    independent_joint = (
        joint.sum(axis=3, keepdims=True)
        * joint.sum(axis=4, keepdims=True)
        / class_priors
    )
    mutual_info = (joint * np.log(joint / independent_joint)).sum(axis=(0, 3, 4))
    covariances = (np.linalg.det(joint) / class_priors[..., 0, 0]).sum(axis=0)
    is_correlated = covariances > min_correlation * np.sqrt(
        np.outer(*[covariances.diagonal()] * 2)
    )
    return LabelModel(
        says_toxic, joint, _maximum_spanning_forest(mutual_info * is_correlated)
    )


def _prior_moments(says_toxic: np.ndarray) -> np.ndarray:
    rates = [
        np.append(1, np.where(says_toxic == label, *_PRIOR_RATES))
        for label in (False, True)
    ]
    return _PRIOR_DOCUMENTS * np.array(
        [np.outer(rate, rate) + np.diag(rate - rate**2) for rate in rates]
    )


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest of the positive-weight edges (Prim's algorithm)."""
    parents = np.arange(len(weights))
    best_weights = np.zeros(len(weights))
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_weights, -1))
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, weights[node, improved]
    return parents
