"""The cube method of balanced sampling (Deville and Tillé, 2004), applied to one block of units."""

from itertools import product

import numpy as np

_TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, preserving ``probs @ balancing_vars`` and each one's expected value.

    At most one probability per balancing variable remains fractional. Units are resolved in order, with later units
    compensating for earlier ones, so put the units with the highest rounding cost first.
    """
    probs = probs.copy()
    balancing_vars = balancing_vars / np.abs(balancing_vars).max(axis=0, initial=1)
    units = np.flatnonzero((probs > 0) & (probs < 1))
    while (
        direction := _null_space_direction(probs[units], balancing_vars[units])
    ) is not None:
        current = probs[units]
        magnitude = np.maximum(np.abs(direction), np.finfo(float).tiny)
        forward_slack = np.where(direction > 0, 1 - current, current)
        forward_step = (forward_slack / magnitude).min()
        backward_step = ((1 - forward_slack) / magnitude).min()
        updated = current + direction * (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        is_fractional = (updated > _TOLERANCE) & (updated < 1 - _TOLERANCE)
        probs[units] = np.where(is_fractional, updated, updated > 0.5)
        units = units[is_fractional]
    return probs


def run_landing_phase(probs: np.ndarray, balancing_vars: np.ndarray) -> np.ndarray:
    """Round the few probabilities left by the flight phase, minimising the balancing errors lexicographically.

    Ties go to the rounding that excludes the earliest units.
    """
    units = np.flatnonzero((probs > 0) & (probs < 1))

    def compute_errors(rounded: tuple[int, ...]) -> list[float]:
        return (
            np.abs((rounded - probs[units]) @ balancing_vars[units]).round(6).tolist()
        )

    selection = probs.copy()
    selection[units] = min(product((0, 1), repeat=len(units)), key=compute_errors)
    return selection


def _null_space_direction(
    probs: np.ndarray, balancing_vars: np.ndarray
) -> np.ndarray | None:
    """Project the basis vector of the first movable unit onto the null space of the balancing constraints.

    The projection gives the most weight to units whose probabilities are furthest from 0 and 1.
    """
    weights = np.sqrt(probs * (1 - probs))
    weighted = balancing_vars * weights[:, None]
    for unit in range(min(len(probs), balancing_vars.shape[1] + 1)):
        basis_vector = np.zeros(len(probs))
        basis_vector[unit] = 1
        residual = (
            basis_vector
            - weighted @ np.linalg.lstsq(weighted, basis_vector, rcond=_TOLERANCE)[0]
        )
        if residual[unit] > _TOLERANCE:
            return residual * weights
    return None
