"""Structural time series model for building measurements, fitted from sufficient statistics computed per chunk.

A value is the sum of daily seasonality, three mean-reverting components that decay over hours, days and a year, and
sensor noise. Values are arrays of shape (day, feature, bucket of day), with NaN for missing values.
"""

from dataclasses import dataclass

import numpy as np

from sensorgrid.functions.time import BUCKET_MINUTES, MINUTES_PER_DAY
from sensorgrid.operators.kalman import StateSpaceModel

BUCKETS_PER_DAY = MINUTES_PER_DAY // BUCKET_MINUTES
N_STATES = 4

# Decay rate of each component per bucket. The day-scale component is smooth, so its slope is also a state.
_HOURS = 6 / BUCKETS_PER_DAY
_DAYS = 2 / BUCKETS_PER_DAY
_SEASONS = 1 / (365 * BUCKETS_PER_DAY)
_HARMONICS = np.arange(1, 4)
_N_TERMS = 1 + 4 * len(_HARMONICS)
# Ridge penalty on the daily seasonality, equivalent to this many extra days without seasonality.
_SEASONAL_SHRINKAGE_DAYS = 1.0
# The hour-scale variance is estimated from residuals against the midpoint of the values this many buckets either side.
_NEIGHBOUR_LAGS = np.array([1, 2, 3, 4, 6])
# Spike threshold as a multiple of the day's largest median-filtered step, and the minimum observations per day to apply it.
_SPIKE_STEPS, _SPIKE_COMPANY = 2, 12
# Minimum fraction of a series' variance assigned to the slow components, and to each other component.
_LEAST_SLOW, _LEAST_SHARE = 0.05, 1e-7


def mask_spikes(values: np.ndarray) -> np.ndarray:
    """Replace isolated spikes with NaN so that they do not distort nearby imputed values."""
    daily_values = values.reshape(-1, BUCKETS_PER_DAY).copy()
    day_idx, bucket_idx = np.nonzero(
        ~np.isnan(daily_values)
        & ((~np.isnan(daily_values)).sum(axis=1, keepdims=True) >= _SPIKE_COMPANY)
    )
    observed = daily_values[day_idx, bucket_idx]
    centre_idx = np.clip(
        np.arange(len(day_idx)),
        day_idx.searchsorted(day_idx) + 1,
        day_idx.searchsorted(day_idx, "right") - 2,
    )
    medians = np.median(
        [observed[centre_idx - 1], observed[centre_idx], observed[centre_idx + 1]],
        axis=0,
    )
    largest_step = np.zeros(len(daily_values))
    np.maximum.at(
        largest_step,
        day_idx[1:],
        np.abs(np.diff(medians)) * (day_idx[1:] == day_idx[:-1]),
    )
    is_spike = np.abs(observed - medians) > _SPIKE_STEPS * largest_step[day_idx]
    daily_values[day_idx[is_spike], bucket_idx[is_spike]] = np.nan
    return daily_values.reshape(values.shape)


def compute_sufficient_stats(values: np.ndarray, epoch_days: np.ndarray) -> np.ndarray:
    """Return one row per feature: its minimum, maximum and additive statistics. `epoch_days` are days since 1970."""
    extremes = [ufunc.reduce(values, axis=(0, 2)) for ufunc in (np.fmin, np.fmax)]
    values = mask_spikes(values)
    residuals = [
        values[..., k:-k] - (values[..., : -2 * k] + values[..., 2 * k :]) / 2
        for k in _NEIGHBOUR_LAGS
    ]
    residual_sums = [
        np.nansum(stat, axis=(0, 2))
        for residual in residuals
        for stat in (~np.isnan(residual), residual**2)
    ]

    terms = np.broadcast_to(
        _fourier_terms(epoch_days)[:, None], (*values.shape, _N_TERMS)
    )
    augmented_design = np.where(
        np.isnan(values[..., None]),
        0,
        np.concatenate([terms, values[..., None]], axis=-1),
    )
    grams = augmented_design.mT @ augmented_design
    centred_grams = grams - grams[..., :1] * grams[..., :1, :] / np.maximum(
        grams[..., :1, :1], 1
    )
    gram_sums = (
        gram.sum(axis=0).reshape(values.shape[1], -1) for gram in (grams, centred_grams)
    )
    return np.column_stack([*extremes, *residual_sums, *gram_sums])


@dataclass(frozen=True)
class SeriesModel:
    """Fitted parameters, one row per feature: range, scale, noise and component variances, and seasonal coefficients."""

    parameters: np.ndarray

    @classmethod
    def fit(cls, chunk_stats: np.ndarray) -> "SeriesModel":
        """Fit the model from the `compute_sufficient_stats` output of every chunk."""
        lows = np.fmin.reduce(chunk_stats[..., 0])
        highs = np.fmax.reduce(chunk_stats[..., 1])
        return cls(
            np.array(
                list(map(_fit_feature, lows, highs, chunk_stats[..., 2:].sum(axis=0)))
            )
        )

    def state_space(self) -> StateSpaceModel:
        """Build the state-space model of the `deviations`."""
        noise_var, fast_var, slow_var = self.parameters.T[3:6]
        transition = np.diag(np.exp([-_HOURS, 0, 0, -_SEASONS]))
        transition[1:3, 1:3] = np.exp(-_DAYS) * np.array(
            [[1 + _DAYS, _DAYS], [-_DAYS, 1 - _DAYS]]
        )
        stationary_cov = np.column_stack(
            [fast_var, slow_var / 2, slow_var / 2, slow_var / 2]
        )[..., None] * np.eye(N_STATES)
        return StateSpaceModel(
            transition,
            np.array([[1.0, 1.0, 0.0, 1.0]]),
            stationary_cov,
            noise_var[:, None, None],
        )

    def deviations(self, values: np.ndarray, epoch_days: np.ndarray) -> np.ndarray:
        """Return the residuals after removing daily seasonality, normalised by each feature's scale."""
        scale = self.parameters[:, 2:3]
        return (mask_spikes(values) - self._cycle(epoch_days)) / np.where(
            scale > 0, scale, 1
        )

    def restored(
        self, deviations: np.ndarray, variances: np.ndarray, epoch_days: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Convert estimates and variances back to the original units, clipping estimates to the observed range."""
        low, high, scale, noise_var = self.parameters.T[:4, :, None]
        return np.clip(
            self._cycle(epoch_days) + scale * deviations, low, high
        ), scale**2 * np.maximum(variances, noise_var)

    def _cycle(self, epoch_days: np.ndarray) -> np.ndarray:
        return self.parameters[:, 6:] @ _fourier_terms(epoch_days).mT


def _fourier_terms(epoch_days: np.ndarray) -> np.ndarray:
    """Return an intercept, daily harmonics and workday-only harmonics per day and bucket. Harmonics are 0 at midnight."""
    angles = (
        2 * np.pi * np.outer(np.arange(BUCKETS_PER_DAY) / BUCKETS_PER_DAY, _HARMONICS)
    )
    harmonics = np.tile(
        np.hstack([np.sin(angles), 1 - np.cos(angles)]), (len(epoch_days), 1, 1)
    )
    is_workday = np.is_busday(epoch_days.astype("datetime64[D]"))[:, None, None]
    return np.concatenate(
        [np.ones_like(harmonics[..., :1]), harmonics, harmonics * is_workday], axis=-1
    )


def _fit_feature(low: float, high: float, sums: np.ndarray) -> list[float]:
    """Fit one feature's parameters. The scale is NaN if the feature has no values, and zero if it is constant."""
    if not low < high:
        return [low, high, high - low, 1.0, 1.0, 1.0, *np.zeros(_N_TERMS)]
    counts, squared_errors = sums[: 2 * len(_NEIGHBOUR_LAGS)].reshape(-1, 2).T
    gram, centred_gram = sums[2 * len(_NEIGHBOUR_LAGS) :].reshape(2, _N_TERMS + 1, -1)

    # Fit seasonality on data centred per day, so a partly observed cold day is not mistaken for a time-of-day effect.
    penalty = _SEASONAL_SHRINKAGE_DAYS * BUCKETS_PER_DAY / 2 * np.eye(_N_TERMS - 1)
    harmonic_coefs = np.linalg.solve(
        centred_gram[1:-1, 1:-1] + penalty, centred_gram[1:-1, -1]
    )
    moments = gram / gram[0, 0]
    seasonal_coefs = np.append(
        moments[0, -1] - moments[0, 1:-1] @ harmonic_coefs, harmonic_coefs
    )
    residual_var = (
        np.append(-seasonal_coefs, 1) @ moments @ np.append(-seasonal_coefs, 1)
    )
    if residual_var <= 1e-12 * moments[-1, -1]:
        residual_var = (high - low) ** 2 / gram[0, 0]

    has_samples = counts > 0
    noise_var, fast_var = _fit_short_term_variances(
        _NEIGHBOUR_LAGS[has_samples],
        squared_errors[has_samples] / counts[has_samples] / residual_var,
    )
    return [
        low,
        high,
        residual_var**0.5,
        noise_var,
        fast_var,
        max(1 - noise_var - fast_var, _LEAST_SLOW),
        *seasonal_coefs,
    ]


def _fit_short_term_variances(lags: np.ndarray, mse: np.ndarray) -> np.ndarray:
    """Fit non-negative noise and hour-scale variances to the mean squared error at each lag by weighted least squares."""
    if not len(lags):
        return np.array([_LEAST_SHARE, 0.5])
    autocorr = np.exp(-_HOURS * lags)
    design = np.column_stack(
        [np.full(len(lags), 1.5), 1.5 - 2 * autocorr + autocorr**2 / 2]
    )
    weights = 1 / (mse + _LEAST_SHARE)
    weighted_design = design * weights[:, None]
    weighted_target = mse * weights
    fits = (
        np.linalg.lstsq(weighted_design * mask, weighted_target)[0].clip(_LEAST_SHARE)
        for mask in ([0, 1], [1, 1], [1, 0])
    )
    return min(
        fits,
        key=lambda fit: np.sum((weighted_design @ fit - weighted_target) ** 2).round(6),
    )
