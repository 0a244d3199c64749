"""Learned space partitioning (Dong, Indyk, Razenshteyn and Wagner, 2020), fitted on a bounded sample.

The sample's k-NN graph is split into balanced partitions with few cut edges. A small neural network is then trained
to predict which partitions contain a given point's neighbours.
"""

import math
from dataclasses import dataclass

import numpy as np

from gramsieve.llm.common.words import count_pairs

MAX_IMBALANCE = 0.1

_REFINEMENT_PASSES = 24
_HIDDEN_UNITS = 128
_EPOCHS = 12
_MIN_STEPS = 150
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.2


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each point to a partition, keeping partition sizes at most ``MAX_IMBALANCE`` above the mean.

    ``graph`` lists each point's neighbours. Recursive bisection produces equal-sized initial partitions. Points then
    move to the partition containing most of their neighbours, highest gain first, while it has spare capacity.
    """
    assignments = np.zeros(len(points), np.int64)
    for part, members in enumerate(_bisect(points, np.arange(len(points)), n_parts)):
        assignments[members] = part
    capacity = math.ceil((1 + MAX_IMBALANCE) * len(points) / n_parts)
    sources = np.repeat(np.arange(len(points)), graph.shape[1])
    edge_src = np.append(sources, graph)
    edge_dst = np.append(graph, sources)
    for _ in range(_REFINEMENT_PASSES):
        point, part, n_edges = count_pairs(edge_src, assignments[edge_dst], n_parts)
        gains = (
            n_edges
            - np.bincount(point, n_edges * (part == assignments[point]), len(points))[
                point
            ]
        )
        # Only a random half of the points may move per pass; otherwise neighbours would keep swapping partitions.
        candidates = np.flatnonzero(
            (gains > 0) & (rng.random(len(points)) < 0.5)[point]
        )
        candidates = candidates[
            np.lexsort((rng.random(len(candidates)), -gains[candidates]))
        ]
        candidates = candidates[np.unique(point[candidates], return_index=True)[1]]
        candidates = candidates[np.lexsort((-gains[candidates], part[candidates]))]
        gain_rank = np.arange(len(candidates)) - np.searchsorted(
            part[candidates], part[candidates]
        )
        moves = candidates[
            gain_rank
            < (capacity - np.bincount(assignments, minlength=n_parts))[part[candidates]]
        ]
        assignments[point[moves]] = part[moves]
    return assignments


def _bisect(points: np.ndarray, members: np.ndarray, n_parts: int) -> list[np.ndarray]:
    if n_parts == 1:
        return [members]
    centred = points[members] - points[members].mean(axis=0)
    projection = centred @ centred[0]
    for _ in range(8):
        projection = centred @ (
            projection / max(np.abs(projection).max(), 1e-30) @ centred
        )
    halves = np.split(
        members[np.argsort(projection, kind="stable")],
        [len(members) * (n_parts // 2) // n_parts],
    )
    return _bisect(points, halves[0], n_parts // 2) + _bisect(
        points, halves[1], n_parts - n_parts // 2
    )


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer. ``parameters`` holds the hidden weights and biases, then the output ones."""

    centre: np.ndarray
    scale: float
    parameters: tuple[np.ndarray, ...] = ()

    @property
    def n_parts(self) -> int:
        """The number of output partitions."""
        return len(self.parameters[-1])

    def standardise(self, points: np.ndarray) -> np.ndarray:
        """Centre and scale points for the network. Clipping prevents outliers from overflowing float32."""
        return np.clip((points - self.centre) / self.scale, -50, 50).astype(np.float32)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return a logit for each point and partition."""
        return _forward(self.parameters, self.standardise(points))[1]


def fit_router(
    points: np.ndarray, graph: np.ndarray, n_parts: int, seed: int
) -> Router:
    """Partition the graph and train with Adam, using the partitions of each point and its neighbours as soft labels."""
    rng = np.random.default_rng(seed)
    centre = np.median(points, axis=0)
    untrained = Router(
        centre,
        float(np.quantile(np.sqrt(np.square(points - centre).mean(axis=1)), 0.75))
        or 1.0,
    )
    inputs = untrained.standardise(points)
    assignments = balanced_partition(inputs, graph, n_parts, rng)
    target_parts = np.column_stack([assignments, assignments[graph]])

    shapes = [
        (points.shape[1], _HIDDEN_UNITS),
        (_HIDDEN_UNITS,),
        (_HIDDEN_UNITS, n_parts),
        (n_parts,),
    ]
    parameters = tuple(
        rng.normal(0, 0.3 / math.sqrt(shape[0]), shape).astype(np.float32)
        for shape in shapes
    )
    means, variances = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    n_steps = max(_MIN_STEPS, _EPOCHS * len(points) // _BATCH_ROWS)
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(points), size=_BATCH_ROWS)
        learning_rate = _LEARNING_RATE * (1 - step / n_steps)
        gradients = _gradients(
            parameters, inputs[batch_indices], target_parts[batch_indices]
        )
        for param, gradient, mean, variance in zip(
            parameters, gradients, means, variances
        ):
            mean += 0.1 * (gradient - mean)
            variance += 0.01 * (gradient**2 - variance)
            direction = (
                mean / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
            )
            param -= learning_rate * (direction + _WEIGHT_DECAY * param)
    return Router(centre, untrained.scale, parameters)


def _forward(
    parameters: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    parameters: tuple[np.ndarray, ...], inputs: np.ndarray, target_parts: np.ndarray
) -> list[np.ndarray]:
    """Return gradients of the summed softmax cross-entropy against the partition distribution in ``target_parts``."""
    hidden, logits = _forward(parameters, inputs)
    logit_grad = np.exp(logits - logits.max(axis=1, keepdims=True))
    logit_grad /= logit_grad.sum(axis=1, keepdims=True)
    np.subtract.at(
        logit_grad,
        (np.arange(len(inputs))[:, None], target_parts),
        np.float32(1 / target_parts.shape[1]),
    )
    hidden_grad = logit_grad @ parameters[2].T * (hidden > 0)
    return [
        inputs.T @ hidden_grad,
        hidden_grad.sum(axis=0),
        hidden.T @ logit_grad,
        logit_grad.sum(axis=0),
    ]
