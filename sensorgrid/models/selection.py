"""Select each room's forecasting model with expanding-window backtests."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, percentile, when

from sensorgrid.functions.time import MINUTES_PER_HOUR, bucket_index
from sensorgrid.models import co2, temperature
from sensorgrid.models.holdout import Holdout
from sensorgrid.models.ridge import (
    Design,
    add_grams,
    as_matrix,
    gram_matrices,
    solve_ridge,
)
from sensorgrid.models.short_term import Target
from sensorgrid.operators.align import union_by_name
from sensorgrid.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    repartition_across_cores,
)
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.sources.stored_table import StoredTable

TARGETS = (co2.TARGET, temperature.TARGET)
RIDGE_PENALTIES = (1e-3, 3e-2, 1.0)

# With a dozen candidates, one may win by chance, so it must reduce the default's error by this fraction in every fold.
MIN_GAIN = 0.05

# Training data for a room's model: its own samples plus a weighted share of the pooled ones ("blended", the default),
# or the samples of all rooms weighted equally ("pooled").
_SCOPES = ("blended", "pooled")
_VALIDATION_FOLD = -1
_GRAM_KEYS = ["horizon", "fold", "target_fold"]
_SCORES_SCHEMA = """room string, model_name string, scope string, penalty double, n_backtest bigint, backtest_mse double,
    n_valid bigint, valid_mse double, is_eligible boolean, is_best boolean,
    fits array<struct<horizon: int, n_samples: bigint, weights: array<double>>>"""


class CandidateModel(NamedTuple):
    """A ridge regression on a design's first `n_inputs` inputs, or the persistence baseline if `penalty` is None."""

    name: str
    scope: str | None
    penalty: float | None
    n_inputs: int

    def fit(
        self, room_gram: np.ndarray, pooled_gram: np.ndarray, design: Design
    ) -> np.ndarray:
        """Fit weights from the flattened room and pooled Gram matrices. Returns zeros if there are no samples."""
        if self.penalty is None or not pooled_gram[0]:
            return np.zeros(len(design.terms))
        gram = (
            pooled_gram
            if self.scope == "pooled"
            else room_gram + pooled_gram * (design.borrowed_samples / pooled_gram[0])
        )
        return solve_ridge(
            gram, self.penalty + design.scarce_samples / pooled_gram[0], self.n_inputs
        )


def get_model_table(spark: SparkSession, folder: str, target: Target) -> StoredTable:
    """Return the table under `folder` that stores the two-hour forecast model for `target`."""
    return StoredTable(spark, f"{folder}/{target.name}_model")


def select_forecast_models(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    holdout: Holdout = Holdout(),
    folds: int = 4,
    penalties: Sequence[float] = RIDGE_PENALTIES,
) -> DataFrame:
    """Compare forecasting models per room and target, and save the best.

    The training hours are split into consecutive `folds`, shared by all rooms. Each fold after the first is predicted,
    at all horizons, by a model fitted on the labels available before it. Candidates are 'persistence', and ridge
    regressions on 'all_sensors' or the target's 'own_history' at each penalty, either 'blended' (the room's samples
    plus a share of the pooled ones) or 'pooled' over all rooms. The first ridge candidate is the default model.
    ``is_eligible`` is true for the default and for any candidate that beats it by more than `MIN_GAIN` in every fold.
    The eligible candidate with the lowest ``backtest_mse`` is selected, with ties broken by candidate order.
    ``valid_mse`` reports each candidate's error on the validation periods, which do not affect the selection.

    All fits and scores come from a few Gram matrices per room, so extra candidates need no extra pass over the data.
    Writes the selected models, refitted on all training samples, as ``<target>_model`` under `output`, together with
    the best pooled model as a fallback for unseen rooms.
    """
    if folds < 2 or min(penalties) <= 0:
        raise ValueError("Backtests need at least two folds, and penalties above 0")
    data = SensorData.open(spark, tables)
    folder = resolve_output_folder(spark, output, "model-selection")

    def select_for_target(target: Target) -> DataFrame:
        design = target.design
        input_counts = {
            "all_sensors": len(design.inputs),
            "own_history": len(target.own_history.inputs),
        }
        candidates = [
            CandidateModel(name, scope, penalty, n_inputs)
            for name, n_inputs in input_counts.items()
            for scope in _SCOPES
            for penalty in dict.fromkeys([design.penalty, *penalties])
        ]
        samples = _with_folds(target.samples(data, holdout.periods), holdout, folds)
        grams = materialize(gram_matrices(samples, design, ["room", *_GRAM_KEYS]))
        # Safe to collect: one small matrix per horizon and pair of folds, regardless of the number of rooms.
        pooled_grams = materialize(add_grams(grams, _GRAM_KEYS))
        selector = _ModelSelector(
            design,
            [*candidates, CandidateModel("persistence", None, None, 0)],
            pooled_grams.toArrow().to_pandas(),
        )

        all_grams = repartition_across_cores(
            union_by_name([grams, pooled_grams]), ["room"]
        )
        scores = materialize(
            all_grams.groupBy("room").applyInPandas(
                lambda pdf: selector.judge(pdf), _SCORES_SCHEMA
            )
        )
        inputs = lit(["1", *design.inputs]).alias("inputs")
        best_models = scores.where("is_best").select(
            "room", "model_name", "scope", "penalty", inputs, inline("fits")
        )
        get_model_table(spark, folder, target).replace(best_models)
        target_scores = scores.select(
            "room", lit(target.name).alias("target_name"), *scores.columns[1:-1]
        )
        return target_scores.where(col("room").isNotNull())

    return union_by_name(
        run_concurrently(
            spark, (partial(select_for_target, target) for target in TARGETS)
        )
    )


def _with_folds(samples: DataFrame, holdout: Holdout, folds: int) -> DataFrame:
    """Add the ``fold`` in which each sample starts and the ``target_fold`` in which its label becomes available."""
    is_training = col("split") == holdout.training.name
    hours = (
        samples.where(is_training)
        .select(bucket_index("ts", MINUTES_PER_HOUR).alias("hour"))
        .distinct()
    )
    boundaries = hours.select(
        percentile("hour", [n / folds for n in range(1, folds)])
    ).first()[0] or [0]

    def assign_fold(time_col: str) -> Column:
        fold_index = sum(
            (bucket_index(time_col, MINUTES_PER_HOUR) > boundary).cast("int")
            for boundary in boundaries
        )
        return when(is_training, fold_index).otherwise(_VALIDATION_FOLD)

    return samples.withColumns(
        {"fold": assign_fold("ts"), "target_fold": assign_fold("target_ts")}
    )


@dataclass(frozen=True)
class _ModelSelector:
    """Selects among one target's candidate models, using per-room and pooled Gram matrices."""

    design: Design
    candidates: Sequence[CandidateModel]
    pooled: pd.DataFrame

    def judge(self, grams: pd.DataFrame) -> pd.DataFrame:
        """Score the candidates for one room, and refit the best."""
        splits_by_fold = defaultdict(list)
        for (horizon, fold), fold_grams in grams.groupby(["horizon", "fold"]):
            cutoff_fold = np.inf if fold == _VALIDATION_FOLD else fold
            room_gram, pooled_gram = (
                self._known(pdf, horizon, cutoff_fold) for pdf in (grams, self.pooled)
            )
            if pooled_gram[0] or fold == _VALIDATION_FOLD:
                splits_by_fold[fold].append(
                    (room_gram, pooled_gram, sum(fold_grams["gram"]))
                )
        n_valid, valid_sse = self._errors(splits_by_fold.pop(_VALIDATION_FOLD, []))
        counts, fold_sse = map(
            np.array, zip(*map(self._errors, splits_by_fold.values() or [[]]))
        )

        is_eligible = (fold_sse < (1 - MIN_GAIN) * fold_sse[:, :1]).all(axis=0)
        is_eligible[0] = True
        candidate_params = pd.DataFrame(
            [candidate[:3] for candidate in self.candidates],
            columns=["model_name", "scope", "penalty"],
        )
        scores = candidate_params.assign(
            room=grams["room"].iloc[0],
            n_backtest=counts.sum(),
            backtest_mse=fold_sse.sum(axis=0) / (counts.sum() or np.nan),
            n_valid=n_valid,
            valid_mse=valid_sse / (n_valid or np.nan),
            is_eligible=is_eligible,
        )
        best_index = np.where(is_eligible, fold_sse.sum(axis=0), np.inf).argmin()
        fits = []
        for horizon in sorted(set(self.pooled["horizon"])):
            room_gram, pooled_gram = (
                self._known(pdf, horizon, np.inf) for pdf in (grams, self.pooled)
            )
            weights = (
                self.candidates[best_index]
                .fit(room_gram, pooled_gram, self.design)
                .tolist()
            )
            fits.append(
                {
                    "horizon": horizon,
                    "n_samples": round(room_gram[0]),
                    "weights": weights,
                }
            )
        return scores.assign(
            is_best=scores.index == best_index,
            fits=[fits if i == best_index else None for i in scores.index],
        )

    def _known(
        self, grams: pd.DataFrame, horizon: int, cutoff_fold: float
    ) -> np.ndarray:
        """Sum the Gram matrices of the training samples whose label was available before `cutoff_fold`."""
        training_grams = grams["gram"][
            (grams["horizon"] == horizon)
            & grams["target_fold"].between(0, cutoff_fold - 1)
        ]
        return sum(training_grams, np.zeros((len(self.design.terms) + 1) ** 2))

    def _errors(self, splits: list[tuple[np.ndarray, ...]]) -> tuple[int, np.ndarray]:
        """Return the test sample count and each candidate's sum of squared errors over the train/test splits."""
        sse = np.zeros(len(self.candidates))
        for room_gram, pooled_gram, test_gram in splits:
            residual_weights = np.array(
                [
                    np.append(-candidate.fit(room_gram, pooled_gram, self.design), 1.0)
                    for candidate in self.candidates
                ]
            )
            sse += np.maximum(
                (residual_weights @ as_matrix(test_gram) * residual_weights).sum(
                    axis=1
                ),
                0.0,
            )
        return round(sum(test_gram[0] for *_, test_gram in splits)), sse
