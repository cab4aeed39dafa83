"""Run the chained imputation sweeps for one series, using its moments per missingness pattern."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Bayesian ridge regression (MacKay 1992, Tipping 2001): shape and rate of the Gamma priors on both
# precisions, and the stopping criteria for the evidence updates.
GAMMA_PRIOR = 1e-6
MAX_EVIDENCE_UPDATES = 300
COEFFICIENT_TOLERANCE = 1e-3

_EPSILON = float(np.finfo(np.float64).eps)


class PatternMoments(NamedTuple):
    """The missing-feature mask, row count and observed-feature moments of each missingness pattern."""

    missing: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


class SweepResult(NamedTuple):
    """Each pattern's affine map after a sweep, and its change from the previous sweep."""

    number: int
    maps: np.ndarray
    changes: np.ndarray
    is_final: bool


def iter_stopping_candidates(
    moments: PatternMoments, allowed_change: float, max_sweeps: int
) -> Iterator[SweepResult]:
    """Yield the sweeps at which the series may have converged, ending with one at which it is guaranteed to stop.

    The moments bound the largest change of any row. The lower bound is the change at a pattern's mean, and the
    upper bound adds the square root of the pattern's sum of squared deviations.
    """
    observed_counts = moments.counts @ ~moments.missing
    observed_features = np.flatnonzero(observed_counts)
    n_features = len(observed_counts)

    maps = np.zeros((len(moments.counts), n_features, n_features + 1))
    maps[:, np.arange(n_features), np.arange(n_features)] = ~moments.missing
    maps[:, :, n_features] = (
        moments.missing
        * (moments.counts @ moments.means)
        / np.maximum(observed_counts, 1)
    )
    nan_if_unobserved = np.where(observed_counts == 0, np.nan, 0.0)[:, None]
    imputation_order = observed_features[
        np.argsort(-observed_counts[observed_features], kind="stable")
    ]
    targets = [
        target
        for target in imputation_order
        if len(observed_features) > 1 and moments.missing[:, target].any()
    ]

    for sweep_number in range(1, max_sweeps + 1):
        previous_maps = maps.copy()
        for target in targets:
            _update_imputation_maps(
                maps, moments, target, observed_features[observed_features != target]
            )
        changes = maps - previous_maps
        change_means, change_covariances = _transform_moments(changes, moments)
        change_at_mean = np.abs(change_means).sum(axis=1) * (moments.counts > 0)
        deviation_bound = np.sqrt(
            moments.counts[:, None]
            * np.abs(np.diagonal(change_covariances, axis1=1, axis2=2))
        ).sum(axis=1)
        is_final = (
            sweep_number == max_sweeps
            or (change_at_mean + deviation_bound).max() < allowed_change
        )
        if is_final or change_at_mean.max() < allowed_change:
            yield SweepResult(sweep_number, maps + nan_if_unobserved, changes, is_final)
        if is_final:
            return


def _transform_moments(
    maps: np.ndarray, moments: PatternMoments
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's means and covariances after applying its affine map."""
    linear, offset = maps[:, :, :-1], maps[:, :, -1]
    means = np.einsum("pij,pj->pi", linear, moments.means) + offset
    return means, linear @ moments.covariances @ linear.transpose(0, 2, 1)


def _update_imputation_maps(
    maps: np.ndarray, moments: PatternMoments, target: int, predictors: np.ndarray
) -> None:
    """Regress observed `target` values on the current predictors, and update `maps` in place where it is missing."""
    is_missing = moments.missing[:, target]
    counts = np.where(is_missing, 0, moments.counts)
    means, covariances = _transform_moments(maps, moments)
    overall_mean = counts @ means / counts.sum()
    centred_means = means - overall_mean
    scatter = (
        np.tensordot(counts, covariances, axes=1)
        + (centred_means.T * counts) @ centred_means
    )

    weights = fit_bayesian_ridge(
        scatter[np.ix_(predictors, predictors)],
        scatter[predictors, target],
        scatter[target, target],
        counts.sum(),
    )
    maps[is_missing, target] = weights @ maps[is_missing][:, predictors]
    maps[is_missing, target, -1] += (
        overall_mean[target] - weights @ overall_mean[predictors]
    )


def fit_bayesian_ridge(
    xx: np.ndarray, xy: np.ndarray, yy: float, n_rows: int
) -> np.ndarray:
    """Fit ridge coefficients from centred cross-products, choosing the penalty that maximises the evidence."""
    eigenvalues, eigenvectors = np.linalg.eigh(xx)
    is_nonzero = eigenvalues > _EPSILON * max(eigenvalues.max(), 0.0)
    eigenvalues = eigenvalues[is_nonzero]
    eigenvectors = eigenvectors[:, is_nonzero]
    projected_xy = eigenvectors.T @ xy

    noise_precision = 1 / (yy / n_rows + _EPSILON)
    weight_precision = 1.0
    previous_weights = None
    for _ in range(MAX_EVIDENCE_UPDATES):
        regularised_eigenvalues = eigenvalues + weight_precision / noise_precision
        rotated_weights = projected_xy / regularised_eigenvalues
        sse = max(
            yy - rotated_weights @ (2 * projected_xy - eigenvalues * rotated_weights),
            0.0,
        )
        effective_dof = (eigenvalues / regularised_eigenvalues).sum()
        weight_precision = (effective_dof + 2 * GAMMA_PRIOR) / (
            rotated_weights @ rotated_weights + 2 * GAMMA_PRIOR
        )
        noise_precision = (n_rows - effective_dof + 2 * GAMMA_PRIOR) / (
            sse + 2 * GAMMA_PRIOR
        )
        if (
            previous_weights is not None
            and np.abs(eigenvectors @ (rotated_weights - previous_weights)).sum()
            < COEFFICIENT_TOLERANCE
        ):
            break
        previous_weights = rotated_weights
    return eigenvectors @ (
        projected_xy / (eigenvalues + weight_precision / noise_precision)
    )
