"""Raise an alert when a window has been open in an empty room for 15 minutes.

The job chains two streaming stages. The first maps each report to its room. The second keeps each room's recent
reports as state and sets an event-time timeout for when an open-window interval reaches the alert threshold, since the
room may send no further reports by then. Times are wall-clock microseconds.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    get,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    timestamp_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sensorgrid.functions.time import from_local_micros, minutes, to_local_micros
from sensorgrid.functions.values import finite_or_null, normalize_id
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.runs import merge_runs
from sensorgrid.plans.quality import OUTAGE_MINUTES
from sensorgrid.runtime import materialize
from sensorgrid.sources.catalog import COUNTERS, WINDOWS
from sensorgrid.sources.partitioned_table import BatchTable, ResultTable
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.streaming.live import StreamingJob, Pace, StreamStage

_MICROS_PER_SECOND = 10**6
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_MAX_HOLD_MICROS = OUTAGE_MINUTES * _MICROS_PER_MINUTE
_TIME_SLICE_KEY = ["room", "begin"]
_REPORT_COLUMNS = ["device", "at", "id", "is_contact", "is_on"]
_REPORTS_SCHEMA = "room string, begin long, device long, at long, id long, is_contact boolean, is_on boolean"
_INTERVALS_SCHEMA = "room string, begin long, edges array<long>"


def stream_window_left_open(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
    alert_minutes: int = 15,
    patience_hours: int = 6,
) -> DataFrame:
    """Maintain ``alerts``: the intervals of at least `alert_minutes` in which an empty room had a window open.

    Each device's value is forward-filled until its next one, for at most 30 minutes. A room is empty while at least
    one counter has a value and none exceeds 0. The current time is the maximum event time across both feeds, and an
    interval that reaches it is flagged ``is_ongoing``. Late rows can add, merge or retract intervals. State is kept
    per room and time slice until `patience_hours` after the slice ends; rows that arrive later trigger a recompute
    from the stored ``reports``.
    """
    if alert_minutes < 1 or patience_hours < 0:
        raise ValueError(
            "An alert takes at least a minute, and patience cannot be negative"
        )
    job = StreamingJob(spark, tables, output, pace, "live-open-windows")
    detector = _Watch(
        pace.partition_hours * _MICROS_PER_HOUR,
        alert_minutes * _MICROS_PER_MINUTE,
        patience_hours * _MICROS_PER_HOUR,
    )
    slice_start_seconds = col("begin") / _MICROS_PER_SECOND
    reports = job.batch_table("reports", slice_start_seconds)
    time_slices = job.result_table("stretches", slice_start_seconds)
    alerts = job.result_table("alerts", "spell_end")
    clock = job.clock()

    def write_room_reports(batch_df: DataFrame, batch_id: int) -> None:
        reports.add(_build_room_reports(job.data, batch_df, detector.length), batch_id)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        current_time = clock.after(batch_df.select(F.max("at")).first()[0])
        _upsert_time_slices(
            batch_df.dropna(subset="room").drop("at"),
            time_slices,
            reports,
            detector,
            batch_id,
        )
        _recompute_alerts(alerts, time_slices, clock.now, current_time, alert_minutes)
        clock.advance(current_time)

    job.run_stages(
        StreamStage(_read_feeds(job), write_room_reports),
        StreamStage(
            _build_watermarked_updates(job.follow(reports, _REPORTS_SCHEMA), detector),
            update_alerts,
        ),
    )
    return alerts.read()


def _read_feeds(job: StreamingJob) -> DataFrame:
    """Union the contact and counter feeds. ``is_on`` means window open or room occupied, and is null without a value."""
    contacts_df = job.feed(WINDOWS.name).withColumn(
        "is_on", when(col("raamopen").isin(0, 1), col("raamopen") == 1)
    )
    counters_df = job.feed(COUNTERS.name).withColumn(
        "is_on", finite_or_null("aantal_personen") > 0
    )
    common_cols = ("id", to_local_micros("tijdstip").alias("at"), "is_on")
    return union_by_name(
        feed_df.select(
            col(source.device).alias("device_id"),
            lit(source is WINDOWS).alias("is_contact"),
            *common_cols,
        )
        for source, feed_df in ((WINDOWS, contacts_df), (COUNTERS, counters_df))
    )


def _build_room_reports(
    data: SensorData, batch_df: DataFrame, slice_length: int
) -> DataFrame:
    """Deduplicate reports by device and timestamp, and assign them to each room and time slice they may apply to.

    Also adds a heartbeat with a null room and the batch's maximum event time.
    """
    valid_df = batch_df.dropna(subset="is_on")
    contacts_df = valid_df.where("is_contact")
    counters_df = valid_df.where("NOT is_contact")
    contacts_df = data.contact_links(contacts_df).attach(contacts_df, ["device_id"])
    counters_df = data.bridge_links(COUNTERS).attach(counters_df, ["device_id"])
    reports_df = (
        union_by_name(
            [
                contacts_df.withColumn("device_id", normalize_id("device_id")),
                counters_df,
            ]
        )
        .groupBy(
            "room",
            xxhash64("is_contact", "device_id").alias("device"),
            "is_contact",
            "at",
        )
        .agg(F.max("id").alias("id"), max_by("is_on", "id").alias("is_on"))
    )
    heartbeat_df = batch_df.select(F.max("at").alias("at")).dropna()
    slice_starts = (
        ts - pmod(ts, lit(slice_length))
        for ts in (col("at"), col("at") + _MAX_HOLD_MICROS - 1)
    )
    exploded_df = union_by_name([reports_df, heartbeat_df]).withColumn(
        "begin", explode(array_distinct(array(*slice_starts)))
    )
    return exploded_df.select(*_TIME_SLICE_KEY, *_REPORT_COLUMNS)


def _build_watermarked_updates(reports_df: DataFrame, detector: "_Watch") -> DataFrame:
    """Return the updated time slices and the heartbeats.

    Only heartbeats have a value in the watermark column, so no report is dropped as late.
    """
    is_heartbeat = col("room").isNull()
    updates_df = (
        reports_df.withColumn("tick", when(is_heartbeat, timestamp_micros("at")))
        .withWatermark("tick", "0 seconds")
        .where(col("tick").isNull())
        .groupBy(*_TIME_SLICE_KEY)
        .applyInPandasWithState(
            lambda key, pdf_iter, state: detector.update(key, pdf_iter, state),
            _INTERVALS_SCHEMA,
            "reports binary, announced binary",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return union_by_name([updates_df, reports_df.where(is_heartbeat).select("at")])


@dataclass(frozen=True)
class _Watch:
    """Detects open-window intervals per room and time slice of `length`. State expires `patience` after a slice ends."""

    length: int
    alert_after: int
    patience: int

    def update(
        self, key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Emit the boundaries (``edges``) of alert candidates when they change, or null if the state was evicted."""
        room, slice_start = key
        watermark = state.getCurrentWatermarkMs() * 1000
        expiry = slice_start + self.length + self.patience
        new_reports = [
            pdf[_REPORT_COLUMNS].astype(np.int64).to_numpy()
            for pdf in pdf_iter
            if len(pdf)
        ]
        if watermark >= expiry and not state.exists:
            yield pd.DataFrame(
                {"room": [room], "begin": [slice_start], "edges": [None]}
            )
            return
        buffered_reports, emitted_boundaries = state.get if state.exists else (b"", b"")
        reports = np.vstack(
            [
                np.frombuffer(buffered_reports, np.int64).reshape(
                    -1, len(_REPORT_COLUMNS)
                ),
                *new_reports,
            ]
        )
        starts, ends = self.spells(reports, slice_start).T

        # An interval at either end of the slice may be part of a longer one. Timeouts are coarser than event times,
        # so they are set slightly early.
        due_times = starts + self.alert_after - _MICROS_PER_SECOND
        meets_threshold = ends - starts >= self.alert_after
        should_emit = (
            meets_threshold & (due_times <= watermark)
            | (starts == slice_start)
            | (ends == slice_start + self.length)
        )
        boundaries = np.column_stack([starts, ends])[should_emit].ravel()
        if watermark >= expiry:
            state.remove()
        else:
            state.update((reports.tobytes(), boundaries.tobytes()))
            state.setTimeoutTimestamp(
                int(due_times[meets_threshold & ~should_emit].min(initial=expiry))
                // 1000
            )
        if boundaries.tobytes() != emitted_boundaries:
            yield pd.DataFrame(
                {"room": [room], "begin": [slice_start], "edges": [boundaries]}
            )

    def replay(self, slice_pdf: pd.DataFrame) -> pd.DataFrame:
        """Recompute the intervals of an expired time slice from all of its reports."""
        intervals = self.spells(
            slice_pdf[_REPORT_COLUMNS].astype(np.int64).to_numpy(),
            slice_pdf["begin"].iloc[0],
        )
        return slice_pdf[_TIME_SLICE_KEY][:1].assign(edges=[intervals.ravel()])

    def spells(self, reports: np.ndarray, slice_start: int) -> np.ndarray:
        """Return the start and end of each open-window interval in the time slice, assuming no more reports arrive."""
        device, valid_from, _, is_contact, is_on = reports[
            np.lexsort(reports.T[2::-1])
        ].T
        valid_to = valid_from + _MAX_HOLD_MICROS
        valid_to[:-1] = np.where(
            device[:-1] == device[1:],
            np.minimum(valid_to[:-1], valid_from[1:]),
            valid_to[:-1],
        )
        breakpoints = np.unique(
            np.clip([valid_from, valid_to], slice_start, slice_start + self.length)
        )

        def any_active(mask: np.ndarray) -> np.ndarray:
            n_started, n_ended = (
                np.sort(times[mask == 1]).searchsorted(breakpoints[:-1], "right")
                for times in (valid_from, valid_to)
            )
            return n_started > n_ended

        is_left_open = (
            any_active(is_contact * is_on)
            & any_active(1 - is_contact)
            & ~any_active((1 - is_contact) * is_on)
        )
        return breakpoints[np.diff(is_left_open, prepend=False, append=False)].reshape(
            -1, 2
        )


def _upsert_time_slices(
    updates_df: DataFrame,
    time_slices: ResultTable,
    reports: BatchTable,
    detector: _Watch,
    batch_id: int,
) -> None:
    """Upsert the emitted intervals by room and time slice, recomputing expired slices from the stored reports."""
    expired_df = updates_df.where(col("edges").isNull())
    stored_reports_df = reports.read_between(
        expired_df, reports.clock, reports.clock
    ).join(expired_df, _TIME_SLICE_KEY, "left_semi")
    replayed_df = stored_reports_df.groupBy(*_TIME_SLICE_KEY).applyInPandas(
        lambda slice_pdf: detector.replay(slice_pdf), _INTERVALS_SCHEMA
    )
    merged_df = updates_df.dropna(subset="edges").union(replayed_df)
    if time_slices.partitions:
        existing_df = time_slices.read_between(
            updates_df, time_slices.clock, time_slices.clock
        )
        merged_df = merged_df.union(
            existing_df.join(updates_df, _TIME_SLICE_KEY, "left_anti")
        )
    time_slices.overwrite(merged_df, batch_id)


def _recompute_alerts(
    alerts: ResultTable,
    time_slices: ResultTable,
    previous_time: int | None,
    current_time: int | None,
    alert_minutes: int,
) -> None:
    """Recompute the alerts that end at or after the earliest updated slice's start or the previous batch's event time."""
    if alerts.last_batch is None or previous_time is None:
        alerts.overwrite(
            _build_alerts(time_slices.read(), current_time, alert_minutes),
            time_slices.last_batch,
        )
        return
    since_seconds = min(
        [
            previous_time // _MICROS_PER_SECOND,
            *(
                partition * time_slices.hours * 3600
                for partition in time_slices.touched
            ),
        ]
    )
    is_affected = to_local_micros("spell_end") >= since_seconds * _MICROS_PER_SECOND
    existing_df = alerts.read(_from(alerts, since_seconds)).where(is_affected)
    # Any interval that starts before this lookback and reaches `since_seconds` is already stored as an alert.
    lookback_start = lit(
        since_seconds * _MICROS_PER_SECOND - alert_minutes * _MICROS_PER_MINUTE
    )
    earliest_start = existing_df.select(
        least(F.min(to_local_micros("spell_start")), lookback_start)
    ).first()[0]
    recomputed_df = _build_alerts(
        time_slices.read(_from(time_slices, earliest_start // _MICROS_PER_SECOND)),
        current_time,
        alert_minutes,
    ).where(is_affected)
    alerts.replace_rows(existing_df, recomputed_df, time_slices.last_batch)


def _from(table: ResultTable, start_seconds: int) -> list[int]:
    return [
        partition
        for partition in table.partitions
        if partition >= start_seconds // (table.hours * 3600)
    ]


def _build_alerts(
    time_slices_df: DataFrame, current_time: int | None, alert_minutes: int
) -> DataFrame:
    """Merge intervals across adjacent slices, clip them to `current_time`, and keep those of at least `alert_minutes`."""

    def get_boundary(offset: int) -> Column:
        return from_local_micros(get("edges", col("place") + offset))

    starts_df = time_slices_df.select(
        "room", "edges", posexplode("edges").alias("place", "edge")
    ).where("place % 2 = 0")
    intervals_df = merge_runs(
        starts_df.select(
            "room", get_boundary(0).alias("run_start"), get_boundary(1).alias("run_end")
        ),
        ["room"],
        0,
        {},
    )
    current_ts = from_local_micros(lit(current_time).cast("long"))
    alert_at = col("run_start") + minutes(alert_minutes)
    return intervals_df.where(
        (alert_at <= col("run_end")) & (alert_at <= current_ts)
    ).select(
        "room",
        col("run_start").alias("spell_start"),
        least("run_end", current_ts).alias("spell_end"),
        alert_at.alias("alert_at"),
        (col("run_end") >= current_ts).alias("is_ongoing"),
    )
