"""Impute gaps in time series with a Kalman smoother, and report the variance of each estimate.

Each series is split into chunks of a few weeks, and a task processes only one chunk of it at a time. One shuffle feeds
three passes over the chunks: sufficient statistics for the model (see `series_model`), chunk summaries (see `kalman`),
and smoothing. Between passes, a series is one small row per chunk. Outages outside the requested spans add no work.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, size
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from sensorgrid.functions.time import bucket_index, bucket_index_to_timestamp
from sensorgrid.functions.values import to_finite_double, floor_div
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.intervals import explode_range
from sensorgrid.operators.kalman import Stretch, prefix_suffix_scan
from sensorgrid.operators.series import ROOM, compute_series_extents
from sensorgrid.operators.series_model import (
    BUCKETS_PER_DAY,
    N_STATES,
    SeriesModel,
    compute_sufficient_stats,
)


def impute_over_time(
    buckets: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ROOM,
    spans: DataFrame | None = None,
    counters: Sequence[str] = (),
    chunk_days: int = 28,
) -> DataFrame:
    """Return one row per 10-minute bucket in `spans`, with each feature, its ``<feature>_variance``, and ``n_filled``.

    Observed values are preserved, with variance 0. A missing value gets its conditional mean and variance given all
    observations of the series, including those outside the spans. That variance is positive unless all observations
    are equal. If a series has no observations of a feature, both the feature and its variance stay null.

    `spans` defaults to the extent of each series. A bucket's values may be spread over several input rows.
    `counters` are integer columns to pass through, defaulting to 0. `chunk_days` does not affect the result.
    """
    if chunk_days < 1 or not keys:
        raise ValueError("A series needs a key column, and a chunk at least one day")
    smoother = _KalmanSmoother(list(keys), list(features), list(counters), chunk_days)
    chunk_size = chunk_days * BUCKETS_PER_DAY
    chunk_keys = [*keys, "_chunk"]
    # A chunk's cost is independent of its row count, so set the partition count to stop AQE from coalescing by size.
    n_partitions = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value_cols = (to_finite_double(name).alias(name) for name in (*features, *counters))
    indexed = buckets.select(*keys, bucket_index("ts").alias("_slot"), *value_cols)
    observed = indexed.withColumn("_chunk", floor_div("_slot", chunk_size)).repartition(
        n_partitions, *chunk_keys
    )

    span_bounds = [bucket_index(name) for name in ("first_ts", "last_ts")]
    spans = (
        compute_series_extents(buckets, keys) if spans is None else spans
    ).withColumn("_span", F.array(*span_bounds))
    requested_chunks = explode_range(
        spans, "_chunk", *(floor_div(bound, chunk_size) for bound in span_bounds)
    ).select(*chunk_keys, "_span")

    stats_schema = StructType(
        [*observed.select(*chunk_keys).schema, StructField("_numbers", BinaryType())]
    )
    stats = _apply_per_group(
        observed, chunk_keys, smoother.measure, stats_schema.toNullable()
    )
    chunks = (
        union_by_name([stats, requested_chunks]).repartition(*keys).groupBy(*chunk_keys)
    )
    chunks = chunks.agg(
        collect_list("_span").alias("_spans"), F.max("_numbers").alias("_numbers")
    )
    chunk_schema = chunks.schema

    fitted = _apply_per_group(chunks, keys, smoother.fit, chunk_schema)
    summaries = _cogroup_with_buckets(
        fitted, observed, chunk_keys, smoother.summarise, chunk_schema
    )
    scanned = _apply_per_group(summaries, keys, smoother.scan, chunk_schema).where(
        size("_spans") > 0
    )

    double_fields = (
        StructField(name + suffix, DoubleType())
        for suffix in ("", "_variance")
        for name in features
    )
    int_fields = (StructField(name, IntegerType()) for name in ("n_filled", *counters))
    output_schema = StructType(
        [*indexed.select(*keys, "_slot").schema, *double_fields, *int_fields]
    ).toNullable()
    filled = _cogroup_with_buckets(
        scanned, observed, chunk_keys, smoother.fill, output_schema
    )
    return filled.select(
        *keys,
        bucket_index_to_timestamp("_slot").alias("ts"),
        *output_schema.names[len(keys) + 1 :],
    )


def _apply_per_group(
    df: DataFrame, keys: Sequence[str], func: Callable, schema: StructType
) -> DataFrame:
    """Apply `func` to each group, wrapped in a lambda because Spark's arity check would count a method's ``self``."""
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def _cogroup_with_buckets(
    chunks: DataFrame,
    buckets: DataFrame,
    keys: Sequence[str],
    func: Callable,
    schema: StructType,
) -> DataFrame:
    return (
        chunks.groupBy(*keys)
        .cogroup(buckets.groupBy(*keys))
        .applyInArrow(lambda left, right: func(left, right), schema)
    )


@dataclass(frozen=True)
class _KalmanSmoother:
    """Executor-side smoothing steps. They pass each chunk's state in ``_numbers``, a matrix with a row per feature."""

    keys: list[str]
    features: list[str]
    counters: list[str]
    chunk_days: int

    def measure(self, buckets: pa.Table) -> pa.Table:
        """Compute the sufficient statistics of one chunk."""
        chunk = buckets.select([*self.keys, "_chunk"])[:1]
        return _with_serialized_state(
            chunk,
            [
                compute_sufficient_stats(
                    self._grid(buckets, self.features), self._days(chunk)
                )
            ],
        )

    def fit(self, chunks: pa.Table) -> pa.Table:
        """Fit the model of one series and attach its parameters to every chunk."""
        empty_stats = compute_sufficient_stats(
            np.full((1, len(self.features), BUCKETS_PER_DAY), np.nan),
            np.zeros(1, np.int64),
        )
        model = SeriesModel.fit(np.array([empty_stats, *self._numbers(chunks)]))
        return _with_serialized_state(chunks, [model.parameters] * len(chunks))

    def summarise(self, chunk: pa.Table, buckets: pa.Table) -> pa.Table:
        """Summarise the chunk as a `Stretch` and prepend it to the model parameters."""
        (parameters,) = self._numbers(chunk)
        model = SeriesModel(parameters)
        deviations = model.deviations(
            self._grid(buckets, self.features), self._days(chunk)
        )
        return _with_serialized_state(
            chunk,
            [
                _joined(
                    [reduce(Stretch.then, _daily_stretches(model, deviations))], model
                )
            ],
        )

    def scan(self, chunks: pa.Table) -> pa.Table:
        """Replace each chunk's summary with its prefix and suffix, which summarise all earlier and all later data."""
        chunks = chunks.sort_by("_chunk")
        chunk_ids = chunks["_chunk"].to_numpy()
        timeline = []
        for n_skipped, state in zip(
            np.diff(chunk_ids, prepend=chunk_ids[0] - 1) - 1, self._numbers(chunks)
        ):
            (summary,), model = _unpack_state(state, 1)
            state_space = model.state_space()
            timeline += [
                state_space.gap(n_skipped * self.chunk_days * BUCKETS_PER_DAY),
                summary,
            ]
        prefix_suffix_pairs = prefix_suffix_scan(
            timeline, state_space.beginning(), state_space.gap(0)
        )[1::2]
        return _with_serialized_state(
            chunks, [_joined(pair, model) for pair in prefix_suffix_pairs]
        )

    def fill(self, chunk: pa.Table, buckets: pa.Table) -> pa.Table:
        """Impute a chunk's requested buckets, if any. A second, day-level scan lets its days be smoothed as a batch."""
        if not len(chunk):
            return pa.table({})
        prefix_and_suffix, model = _unpack_state(*self._numbers(chunk), 2)
        values = self._grid(buckets, self.features)
        days = self._days(chunk)
        deviations = model.deviations(values, days)
        daily_scans = zip(
            *prefix_suffix_scan(_daily_stretches(model, deviations), *prefix_and_suffix)
        )
        prefixes, suffixes = (
            Stretch.unpacked(np.array([day.packed() for day in stretches]))
            for stretches in daily_scans
        )
        estimates, variances = model.restored(
            *model.state_space().fill(deviations, prefixes, suffixes), days
        )

        slots = np.arange(len(days) * BUCKETS_PER_DAY) + days[0] * BUCKETS_PER_DAY
        is_gap = np.isnan(values)
        is_requested = np.any(
            [
                (first <= slots) & (slots <= last)
                for first, last in chunk["_spans"][0].as_py()
            ],
            axis=0,
        )
        n_filled = (is_gap & ~np.isnan(estimates)).sum(
            axis=1, keepdims=True, dtype=np.int32
        )
        counts = np.nan_to_num(self._grid(buckets, self.counters)).astype(np.int32)
        grids = [
            np.where(is_gap, estimates, values),
            np.where(is_gap, variances, 0),
            n_filled,
            counts,
        ]
        value_arrays = (
            column.ravel()[is_requested]
            for grid in grids
            for column in grid.swapaxes(0, 1)
        )
        key_table = chunk.select(self.keys).take(np.zeros(is_requested.sum(), np.int32))
        value_names = [
            *self.features,
            *(f"{name}_variance" for name in self.features),
            "n_filled",
            *self.counters,
        ]
        columns = [
            *key_table.columns,
            slots[is_requested],
            *(pa.array(array, from_pandas=True) for array in value_arrays),
        ]
        return pa.table(columns, [*self.keys, "_slot", *value_names])

    def _days(self, chunk: pa.Table) -> np.ndarray:
        return chunk["_chunk"][0].as_py() * self.chunk_days + np.arange(self.chunk_days)

    def _grid(self, buckets: pa.Table, columns: Sequence[str]) -> np.ndarray:
        """Return a chunk's values as a dense array indexed by day, column and bucket of the day."""
        grid = np.full((self.chunk_days, len(columns), BUCKETS_PER_DAY), np.nan)
        day, bucket = np.divmod(
            buckets["_slot"].to_numpy() % (self.chunk_days * BUCKETS_PER_DAY),
            BUCKETS_PER_DAY,
        )
        for col_index, name in enumerate(columns):
            is_valid = buckets[name].is_valid().to_numpy()
            grid[day[is_valid], col_index, bucket[is_valid]] = (
                buckets[name].drop_null().to_numpy()
            )
        return grid

    def _numbers(self, chunks: pa.Table) -> list[np.ndarray]:
        buffers = chunks["_numbers"].drop_null().to_pylist()
        return [
            np.frombuffer(buffer).reshape(len(self.features), -1) for buffer in buffers
        ]


def _daily_stretches(model: SeriesModel, deviations: np.ndarray) -> list[Stretch]:
    state_space = model.state_space()
    observed_days = np.flatnonzero(~np.isnan(deviations).all(axis=(1, 2)))
    packed = np.tile(
        state_space.gap(BUCKETS_PER_DAY).packed(), (len(deviations), 1, 1, 1)
    )
    if len(observed_days):
        packed[observed_days] = state_space.summarise(
            deviations[observed_days]
        ).packed()
    return list(map(Stretch.unpacked, packed))


def _with_serialized_state(chunks: pa.Table, states: Sequence[np.ndarray]) -> pa.Table:
    without_state = chunks.select(
        [name for name in chunks.column_names if name != "_numbers"]
    )
    return without_state.append_column(
        "_numbers", pa.array([state.tobytes() for state in states], pa.binary())
    )


def _joined(stretches: Sequence[Stretch], model: SeriesModel) -> np.ndarray:
    return np.hstack(
        [
            *(
                stretch.packed().reshape(len(model.parameters), -1)
                for stretch in stretches
            ),
            model.parameters,
        ]
    )


def _unpack_state(
    state: np.ndarray, n_stretches: int
) -> tuple[list[Stretch], SeriesModel]:
    """Split a state matrix into its stretches and model. This is the inverse of `_joined`."""
    *packed, parameters = np.hsplit(
        state, N_STATES * (3 * N_STATES + 2) * np.arange(1, n_stretches + 1)
    )
    return [
        Stretch.unpacked(block.reshape(len(state), N_STATES, -1)) for block in packed
    ], SeriesModel(parameters)
