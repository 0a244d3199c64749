"""The cube method (Deville and Tillé, 2004) for balanced sampling of one block of units on two totals.

``probs`` holds the units' inclusion probabilities, and ``balancing_vars`` holds each unit's word and document
counts, largest unit first. The *flight phase* is a random walk of the probabilities in the null space of the
balancing variables, so both expected totals are preserved. Each step goes forward or backward at random, with odds
that preserve every unit's inclusion probability, and has the maximum feasible length, which fixes at least one unit
at 0 or 1.
"""

import numpy as np

_EPSILON = 1e-9


def find_undecided_units(probs: np.ndarray) -> np.ndarray:
    """Return the indices of units whose inclusion probability is strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray,
    balancing_vars: np.ndarray,
    max_undecided: int,
    rng: np.random.Generator,
) -> None:
    """Decide all but ``max_undecided`` (2 or more) units in place, by vectorised steps on triples of similar size."""
    while (n_excess := len(units := find_undecided_units(probs)) - max_undecided) > 0:
        triples = rng.permutation(units[len(units) % 3 :].reshape(-1, 3))[:n_excess]
        word_counts = balancing_vars[triples, 0]
        doc_counts = balancing_vars[triples, 1]
        directions = np.cross(word_counts, doc_counts)
        # For equal-sized documents the two constraints coincide, so any two units can exchange probability mass.
        is_degenerate = ~directions.any(axis=1)
        directions[is_degenerate] = doc_counts[is_degenerate][:, [1, 0, 2]] * [1, -1, 0]
        probs[triples] = _take_random_step(probs[triples], directions, rng)


def run_landing_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> None:
    """Decide the last few units in place, largest first to keep the final rounding error small.

    Flight steps continue while the other undecided units can compensate for including or excluding the largest.
    Otherwise that unit is rounded. With two units left, the document count constraint is dropped so that a step
    is still possible.
    """
    while len(units := find_undecided_units(probs)):
        word_counts = balancing_vars[units, 0]
        if (
            len(units) > 1
            and word_counts[0] <= probs[units] @ word_counts <= word_counts[1:].sum()
        ):
            direction = _null_space_direction(
                balancing_vars[units] if len(units) > 2 else balancing_vars[units, :1]
            )
            probs[units] = _take_random_step(probs[units], direction, rng)
        else:
            probs[units] = _round_first_unit(probs[units], word_counts)


def _null_space_direction(balancing_vars: np.ndarray) -> np.ndarray:
    """Return the null-space direction that changes the first movable unit most and the others least."""
    scaled = balancing_vars / np.maximum(balancing_vars.max(axis=0), 1)
    projection = np.eye(len(scaled)) - scaled @ np.linalg.pinv(scaled, rtol=1e-12)
    return projection[np.argmax(projection.diagonal() > _EPSILON)]


def _round_first_unit(probs: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Round the first unit to whichever of 0 or 1 best preserves the word total, and rescale the rest to match."""
    total = probs @ word_counts
    rest_total = word_counts[1:].sum()
    rest_expected = probs[1:] @ word_counts[1:]
    first_prob = (
        float(word_counts[0] - total < total - rest_total)
        if word_counts[0]
        else probs[0].round()
    )
    rest_target = np.clip(total - first_prob * word_counts[0], 0, rest_total)
    if rest_target < rest_expected:
        return _round_near_integers(
            np.append(first_prob, probs[1:] * rest_target / rest_expected)
        )
    increase_ratio = (
        (rest_target - rest_expected) / (rest_total - rest_expected)
        if rest_total
        else 0
    )
    return _round_near_integers(
        np.append(first_prob, probs[1:] + increase_ratio * (1 - probs[1:]))
    )


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    forward_slack = np.where(directions > 0, 1 - probs, probs)
    backward_slack = np.where(directions > 0, probs, 1 - probs)
    with np.errstate(divide="ignore"):
        forward_step, backward_step = (
            (slack / np.abs(directions)).min(axis=-1, keepdims=True)
            for slack in (forward_slack, backward_slack)
        )
    is_forward = (
        rng.random(forward_step.shape) * (forward_step + backward_step) < backward_step
    )
    return _round_near_integers(
        probs + np.where(is_forward, forward_step, -backward_step) * directions
    )


def _round_near_integers(probs: np.ndarray) -> np.ndarray:
    return np.where(np.abs(probs - probs.round()) < _EPSILON, probs.round(), probs)
