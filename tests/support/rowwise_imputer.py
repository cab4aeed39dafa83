"""Reference implementation of chained imputation that processes each full series in memory."""

import numpy as np
import pandas as pd


def bayesian_ridge(
    features: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a Bayesian ridge regression via SVD of the centred features and return the coefficients and intercept."""
    x = features - features.mean(axis=0)
    y = target - target.mean()
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    noise_precision, weight_precision = 1 / (y.var() + np.finfo(float).eps), 1.0

    def solve() -> np.ndarray:
        return vt.T @ (s / (s**2 + weight_precision / noise_precision) * (u.T @ y))

    previous = None
    for _ in range(300):
        coefficients = solve()
        effective_dof = np.sum(
            noise_precision * s**2 / (weight_precision + noise_precision * s**2)
        )
        weight_precision = (effective_dof + 2e-6) / (np.sum(coefficients**2) + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            np.sum((y - x @ coefficients) ** 2) + 2e-6
        )
        if previous is not None and np.abs(coefficients - previous).sum() < 1e-3:
            break
        previous = coefficients
    coefficients = solve()
    return coefficients, target.mean() - features.mean(axis=0) @ coefficients


def impute_series(values: np.ndarray, max_iter: int = 10) -> tuple[np.ndarray, int]:
    """Return the imputed matrix and the number of iterations run."""
    result = values.copy()
    has_data = ~np.isnan(values).all(axis=0)
    observed = values[:, has_data]
    missing_mask = np.isnan(observed)
    current = np.where(missing_mask, np.nanmean(observed, axis=0), observed)
    n_iter = 0
    while observed.shape[1] > 1 and n_iter < max_iter:
        n_iter += 1
        previous = current.copy()
        for column in np.argsort(missing_mask.sum(axis=0), kind="stable"):
            predictors = np.delete(current, column, axis=1)
            missing = missing_mask[:, column]
            coefficients, intercept = bayesian_ridge(
                predictors[~missing], current[~missing, column]
            )
            current[missing, column] = predictors[missing] @ coefficients + intercept
        if np.abs(current - previous).sum(axis=1).max() < 1e-3 * np.nanmax(
            np.abs(observed)
        ):
            break
    result[:, has_data] = current
    return result, n_iter


def impute_per_series(df: pd.DataFrame, key: str, features: list[str]) -> pd.DataFrame:
    """Return a copy of `df` with each series imputed independently."""
    imputed = df.reset_index(drop=True)
    for row_indices in imputed.groupby(key).indices.values():
        imputed.loc[row_indices, features] = impute_series(
            imputed.loc[row_indices, features].to_numpy(float)
        )[0]
    return imputed
