"""Kalman smoothing as an associative scan (Särkkä and García-Fernández, 2021).

A segment's information about the hidden state is summarised by a few small matrices, and adjacent summaries combine
into one of the same form. Segments can therefore be summarised independently, given their prefix and suffix by a scan
over the summaries, and then smoothed independently, with exactly the result of a single pass over the whole series.

Arrays may have leading batch axes, which are vectorised over. Time is the last axis, and NaN marks a missing value.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Stretch(NamedTuple):
    """Summary of a segment of a series, used as the element of the associative scan.

    Given the state x just before the segment, its final state is Gaussian with mean ``carry @ x + mean`` and
    covariance `covariance`. Its observations have the log-likelihood ``x @ evidence - x @ precision @ x / 2``, so
    `evidence` is the information vector. All vectors are column vectors.
    """

    carry: np.ndarray
    covariance: np.ndarray
    precision: np.ndarray
    mean: np.ndarray
    evidence: np.ndarray

    def then(self, other: "Stretch") -> "Stretch":
        """Combine this segment with the one immediately after it."""
        correction = np.linalg.inv(
            np.eye(self.carry.shape[-1]) + self.covariance @ other.precision
        )
        forward = other.carry @ correction
        backward = (correction @ self.carry).mT
        return Stretch(
            forward @ self.carry,
            forward @ self.covariance @ other.carry.mT + other.covariance,
            backward @ other.precision @ self.carry + self.precision,
            forward @ (self.mean + self.covariance @ other.evidence) + other.mean,
            backward @ (other.evidence - other.precision @ self.mean) + self.evidence,
        )

    def packed(self) -> np.ndarray:
        """Concatenate all fields column-wise into one matrix."""
        return np.concatenate(self, axis=-1)

    @classmethod
    def unpacked(cls, matrix: np.ndarray) -> "Stretch":
        """Rebuild a summary from the output of `packed`."""
        state_dim = matrix.shape[-2]
        return cls(
            *np.split(
                matrix,
                [state_dim, 2 * state_dim, 3 * state_dim, 3 * state_dim + 1],
                axis=-1,
            )
        )


def prefix_suffix_scan(
    segments: Sequence[Stretch], prefix: Stretch, suffix: Stretch
) -> list[tuple[Stretch, Stretch]]:
    """Return the exclusive prefix and suffix summaries for each of the consecutive `segments`."""
    prefixes = accumulate(segments[:-1], Stretch.then, initial=prefix)
    suffixes = accumulate(
        segments[:0:-1], lambda acc, segment: segment.then(acc), initial=suffix
    )
    return list(zip(prefixes, reversed(list(suffixes))))


class StateSpaceModel(NamedTuple):
    """A stationary linear Gaussian state-space model.

    `transition` is the state transition matrix, `reading` the observation matrix, `stationary` the stationary state
    covariance, and `noise` the observation noise variance.
    """

    transition: np.ndarray
    reading: np.ndarray
    stationary: np.ndarray
    noise: np.ndarray

    def beginning(self) -> Stretch:
        """Return the stationary prior, equivalent to an infinite history with no observations."""
        return self._unobserved(np.zeros_like(self.transition))

    def gap(self, n_steps: int) -> Stretch:
        """Summarise `n_steps` steps with no observations, in O(log n_steps) time."""
        return self._unobserved(np.linalg.matrix_power(self.transition, n_steps))

    def _unobserved(self, propagator: np.ndarray) -> Stretch:
        zeros = np.zeros_like(self.stationary)
        process_cov = self.stationary - propagator @ self.stationary @ propagator.T
        return Stretch(
            zeros + propagator, process_cov, zeros, zeros[..., :1], zeros[..., :1]
        )

    def summarise(self, values: np.ndarray) -> Stretch:
        """Summarise a segment of observations as a `Stretch`."""
        transition = self.transition
        process_cov = self.gap(1).covariance
        obs_matrix = self.reading
        propagator, cov, precision, mean, info_vector = self.gap(0)
        for is_observed, value in _iter_observations(values):
            propagator = transition @ propagator
            mean = transition @ mean
            cov = transition @ cov @ transition.T + process_cov
            cross_cov = cov @ obs_matrix.T
            sensitivity = obs_matrix @ propagator
            innovation = value - obs_matrix @ mean
            weight = is_observed / (obs_matrix @ cross_cov + self.noise)
            gain = cross_cov * weight
            info_weight = sensitivity.mT * weight
            precision = precision + info_weight * sensitivity
            info_vector = info_vector + info_weight * innovation
            propagator = propagator - gain * sensitivity
            mean = mean + gain * innovation
            cov = cov - gain * cross_cov.mT
        return Stretch(propagator, cov, precision, mean, info_vector)

    def fill(
        self, values: np.ndarray, prefix: Stretch, suffix: Stretch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and variance of each missing observation, conditional on all observed values.

        The output at observed positions is meaningless. Runs a forward Kalman filter, then the backward
        Bryson-Frazier recursion, which needs no matrix inversion.
        """
        transition = self.transition
        process_cov = self.gap(1).covariance
        obs_matrix = self.reading
        mean = prefix.mean
        cov = prefix.covariance
        filtered = []
        for is_observed, value in _iter_observations(values):
            mean = transition @ mean
            cov = transition @ cov @ transition.T + process_cov
            cross_cov = cov @ obs_matrix.T
            predicted = obs_matrix @ mean
            variance = obs_matrix @ cross_cov + self.noise
            weight = is_observed / variance
            innovation = value - predicted
            filtered.append((predicted, variance, cross_cov, weight, innovation))
            mean = mean + cross_cov * weight * innovation
            cov = cov - cross_cov * weight * cross_cov.mT

        identity = np.eye(len(transition))
        correction = np.linalg.inv(identity + suffix.precision @ cov)
        adjoint = correction @ (suffix.evidence - suffix.precision @ mean)
        adjoint_cov = correction @ suffix.precision
        smoothed = []
        for predicted, variance, cross_cov, weight, innovation in reversed(filtered):
            smoothed.append(
                [
                    predicted + cross_cov.mT @ adjoint,
                    variance - cross_cov.mT @ adjoint_cov @ cross_cov,
                ]
            )
            sensitivity = obs_matrix @ transition
            error_transition = transition - cross_cov * weight * sensitivity
            adjoint = (
                error_transition.mT @ adjoint + sensitivity.T * weight * innovation
            )
            adjoint_cov = (
                error_transition.mT @ adjoint_cov @ error_transition
                + sensitivity.T * weight * sensitivity
            )
        means, variances = np.moveaxis(np.array(smoothed[::-1])[..., 0, 0], 0, -1)
        return means, variances


def _iter_observations(values: np.ndarray) -> zip:
    """Iterate over time steps, yielding each series' observed flag and value as 1x1 matrices."""
    by_step = np.moveaxis(values, -1, 0)[..., None, None]
    return zip(~np.isnan(by_step), np.nan_to_num(by_step))
