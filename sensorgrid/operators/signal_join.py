"""Similarity join for signals that uses blocking to avoid an all-pairs comparison.

Signals have a ``signal_id``, a ``channel``, a bucket ``ts`` and a zero-centred ``value``. Each channel and day is
reduced to its strongest *landmarks*, and every combination of those is a blocking key, as in audio fingerprinting
(Wang, 2003). Each probe looks up its rarest keys, and the full correlation is computed only for the top-voted anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from sensorgrid.functions.time import BUCKET_MINUTES, MINUTES_PER_DAY, bucket_index
from sensorgrid.functions.values import floor_div
from sensorgrid.operators.lookup import Lookup, disable_broadcast
from sensorgrid.runtime import materialize

# Landmark time resolution in buckets. Bins are centred on the half hours at which lessons begin and end.
_LANDMARK_BUCKETS = 3

_BUCKETS_PER_DAY = MINUTES_PER_DAY // BUCKET_MINUTES
_PAIR_KEYS = ["probe", "anchor", "channel"]
_SIDES = ("probe", "anchor")
# Daily statistics over the buckets that a pair has in common. Squares and products are centred on the daily means.
_MOMENT_COLUMNS = [
    "n",
    "products",
    *(
        f"{side}_{stat}"
        for side in _SIDES
        for stat in ("mean", "squares", "low", "high")
    ),
]


@dataclass(frozen=True)
class BlockingConfig:
    """Limits for candidate generation.

    Each day has up to `landmarks` landmarks with a magnitude of at least `min_strength`. Each probe casts at most
    `votes` votes and keeps its top `shortlist` anchors.
    """

    landmarks: int = 5
    min_strength: float = 0.25
    votes: int = 20_000
    shortlist: int = 10


def correlate_candidate_pairs(
    probes: DataFrame, anchors: DataFrame, blocking: BlockingConfig = BlockingConfig()
) -> DataFrame:
    """Return the ``correlation`` and shared ``n_buckets`` per ``probe``, candidate ``anchor`` and ``channel``.

    Self-matches are excluded. The work per probe is bounded regardless of the number of anchors. Signals must have at
    most one value per channel and bucket, and are joined at day granularity.
    """
    pairs = Lookup.of(shortlist(probes, anchors, blocking))
    anchor_days = disable_broadcast(_collect_daily_arrays(anchors, "anchor"))
    pair_days = pairs.attach(_collect_daily_arrays(probes, "probe"), ["probe"]).join(
        anchor_days, ["anchor", "channel", "day"]
    )
    schema = pair_days.select(
        *_PAIR_KEYS, *(lit(None).cast("double").alias(name) for name in _MOMENT_COLUMNS)
    ).schema
    return _compute_correlations(pair_days.mapInArrow(_compute_daily_moments, schema))


def _collect_daily_arrays(signals: DataFrame, side: str) -> DataFrame:
    """Return one row per signal, channel and ``day``, with arrays of its values and their time-of-day slots."""
    keys = [side, "channel", "day"]
    points = signals.dropna(subset=["ts", "value"]).select(
        col("signal_id").alias(side),
        "channel",
        bucket_index("ts", MINUTES_PER_DAY).alias("day"),
        pmod(bucket_index("ts"), lit(_BUCKETS_PER_DAY)).cast("short").alias("slot"),
        "value",
    )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(keys, use_threads=False)
            yield from groups.aggregate(
                [("slot", "list"), ("value", "list")]
            ).to_batches()

    schema = points.selectExpr(
        *keys, "array(slot) AS slot_list", "array(value) AS value_list"
    ).schema.toNullable()
    return (
        points.mapInArrow(pre_aggregate, schema)
        .groupBy(*keys)
        .agg(collect_list(struct("slot_list", "value_list")).alias("parts"))
        .selectExpr(
            *keys,
            f"flatten(parts.slot_list) AS {side}_slots",
            f"flatten(parts.value_list) AS {side}_values",
        )
    )


def _compute_daily_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.zeros((len(_SIDES), len(batch), _BUCKETS_PER_DAY))
        is_present = np.zeros(values.shape, np.bool_)
        for side, side_values, side_mask in zip(_SIDES, values, is_present):
            slots = batch[f"{side}_slots"]
            row_offsets = np.repeat(
                np.arange(len(batch)) * _BUCKETS_PER_DAY,
                slots.value_lengths().to_numpy(),
            )
            flat_indices = row_offsets + slots.flatten().to_numpy()
            side_values.put(flat_indices, batch[f"{side}_values"].flatten().to_numpy())
            side_mask.put(flat_indices, True)
        is_shared = is_present.all(axis=0)
        n = is_shared.sum(axis=1, dtype=np.float64)
        mins = values.min(2, where=is_shared, initial=np.inf)
        maxes = values.max(2, where=is_shared, initial=-np.inf)
        means = values.sum(2, where=is_shared) / np.maximum(n, 1)
        centred = np.where(is_shared, values - means[..., None], 0.0)
        per_side = zip(means, np.einsum("sij,sij->si", centred, centred), mins, maxes)
        moments = [
            n,
            np.einsum("ij,ij->i", *centred),
            *(moment for side_moments in per_side for moment in side_moments),
        ]
        yield pa.record_batch(
            [*batch.select(_PAIR_KEYS).columns, *moments],
            [*_PAIR_KEYS, *_MOMENT_COLUMNS],
        ).filter(pa.array(n > 0))


def _compute_correlations(daily_moments: DataFrame) -> DataFrame:
    """Combine within-day and between-day variation into a Pearson correlation, null if either side is constant."""
    pair_window = Window.partitionBy(*_PAIR_KEYS)
    n = col("n")

    def mean_shift(side: str) -> Column:
        return col(f"{side}_mean") - F.sum(n * col(f"{side}_mean")).over(
            pair_window
        ) / F.sum(n).over(pair_window)

    def total_comoment(within_day_col: str, left: str, right: str) -> Column:
        return F.sum(
            col(within_day_col) + n * col(f"{left}_shift") * col(f"{right}_shift")
        )

    probe_norm, anchor_norm = (
        when(
            F.min(f"{side}_low") < F.max(f"{side}_high"),
            sqrt(total_comoment(f"{side}_squares", side, side)),
        )
        for side in _SIDES
    )
    correlation = try_divide(
        total_comoment("products", *_SIDES), probe_norm * anchor_norm
    )
    with_shifts = daily_moments.withColumns(
        {f"{side}_shift": mean_shift(side) for side in _SIDES}
    )
    return with_shifts.groupBy(*_PAIR_KEYS).agg(
        F.sum(n).cast("long").alias("n_buckets"), correlation.alias("correlation")
    )


def shortlist(
    probes: DataFrame, anchors: DataFrame, blocking: BlockingConfig = BlockingConfig()
) -> DataFrame:
    """Return candidate (``probe``, ``anchor``) pairs. Each key's vote is split evenly among the anchors that have it."""
    inverted_index = materialize(
        _generate_blocking_keys(anchors, blocking).withColumnRenamed(
            "signal_id", "anchor"
        )
    )
    block_sizes = inverted_index.groupBy("key").agg(count("*").alias("n_anchors"))
    rarest_first = (
        Window.partitionBy("probe")
        .orderBy("n_anchors", "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    by_votes = Window.partitionBy("probe").orderBy(desc("votes"), "anchor")
    return (
        _generate_blocking_keys(probes, blocking)
        .withColumnRenamed("signal_id", "probe")
        .join(disable_broadcast(block_sizes), "key")
        .withColumn("spent", F.sum("n_anchors").over(rarest_first))
        .filter(col("spent") <= blocking.votes)
        .join(disable_broadcast(inverted_index), "key")
        .filter("probe != anchor")
        .groupBy("probe", "anchor")
        .agg(F.sum(floor_div(lit(10**9), col("n_anchors"))).alias("votes"))
        .withColumn("rank", row_number().over(by_votes))
        .filter(col("rank") <= blocking.shortlist)
        .select("probe", "anchor")
    )


def _generate_blocking_keys(signals: DataFrame, blocking: BlockingConfig) -> DataFrame:
    """Return a ``key`` per ``signal_id`` and combination of a day's landmarks. A landmark encodes a time and a sign."""
    landmark = floor_div(bucket_index("ts") + 1, _LANDMARK_BUCKETS) * 2 + (
        col("value") > 0
    ).cast("int")
    by_strength = array_sort(
        collect_list(struct(-F.round(F.abs("value"), 6), landmark.alias("landmark")))
    )
    top_landmarks = array_sort(
        F.slice(array_distinct(by_strength["landmark"]), 1, blocking.landmarks)
    )
    return (
        signals.filter(F.abs("value") >= blocking.min_strength)
        .groupBy("signal_id", "channel", bucket_index("ts", MINUTES_PER_DAY))
        .agg(top_landmarks.alias("landmarks"))
        .withColumn(
            "chosen", expr("explode(sequence(1, shiftleft(1, size(landmarks)) - 1))")
        )
        .selectExpr(
            "signal_id",
            "xxhash64(channel, filter(landmarks, (mark, i) -> bit_get(chosen, i) = 1)) AS key",
        )
    )
