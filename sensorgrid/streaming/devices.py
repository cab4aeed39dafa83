"""Device-level streaming jobs: message deduplication, sessionization, silence detection and state changes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from sensorgrid.functions.time import (
    VALID_EPOCH_RANGE,
    MINUTES_PER_HOUR,
    bucket_index,
    minutes,
    timestamp_ntz_literal,
    to_local_seconds,
    whole_minutes_between,
    whole_seconds_between,
)
from sensorgrid.functions.values import finite_or_null, floor_div, normalize_id
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.lookup import Lookup
from sensorgrid.operators.ordered import with_previous_row
from sensorgrid.operators.resample import resample
from sensorgrid.operators.runs import merge_runs
from sensorgrid.plans.linking import DEVICE_KEYS, summarise_device_activity
from sensorgrid.plans.quality import OUTAGE_MINUTES
from sensorgrid.runtime import checkpoint, materialize
from sensorgrid.sources.catalog import CLIMATE, RADIATORS, SOURCES, WINDOWS
from sensorgrid.sources.partitioned_table import ResultTable
from sensorgrid.sources.sensor_data import Tables
from sensorgrid.streaming.live import StreamingJob, Pace

_MESSAGE_KEY = (
    "radiator_id",
    "msg_timestamp",
    "if(radiator_id IS NULL OR msg_timestamp IS NULL, id, NULL)",
)
# Messages sent after a device clock reset are hashed by radiator across this many seconds before the Unix epoch.
_RESET_CLOCK_SPREAD_SECONDS = 16 * 7 * 24 * 3600


def stream_dedupe_messages(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``messages``: deduplicated radiator messages, keeping the smallest id and counting ``n_copies``.

    Rows with the same radiator and device timestamp are duplicates, however far apart they arrive. A row with a
    null in either column is treated as a distinct message.
    """
    job = StreamingJob(spark, tables, output, pace, "live-radiator-messages")
    arrivals = job.batch_table("arrivals", _get_message_time())
    messages = job.result_table("messages", _get_message_time())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals.add(_deduplicate_messages(batch_df), batch_id)
        messages.recompute(arrivals, _deduplicate_messages)

    raw_messages_df = job.feed(RADIATORS.name).select(
        "id",
        "radiator_id",
        "msg_timestamp",
        "tijdstip",
        finite_or_null("delta_t").alias("delta_t"),
        lit(1).cast("long").alias("n_copies"),
    )
    job.run(raw_messages_df, process_batch)
    return messages.read()


def _get_message_time() -> Column:
    """Return a partitioning time that duplicates share, based on the device timestamp in seconds or milliseconds."""
    device_ts = col("msg_timestamp")
    radiator_id = col("radiator_id")
    return (
        when(radiator_id.isNull() | device_ts.isNull(), to_local_seconds("tijdstip"))
        .when(device_ts.between(*VALID_EPOCH_RANGE), device_ts)
        .when(
            floor_div(device_ts, 1000).between(*VALID_EPOCH_RANGE),
            floor_div(device_ts, 1000),
        )
        .otherwise(-1 - pmod(xxhash64(radiator_id), lit(_RESET_CLOCK_SPREAD_SECONDS)))
    )


def _deduplicate_messages(rows: DataFrame) -> DataFrame:
    deduplicated_df = rows.groupBy(*map(expr, _MESSAGE_KEY)).agg(
        F.min("id").alias("id"),
        min_by("tijdstip", "id").alias("tijdstip"),
        min_by("delta_t", "id").alias("delta_t"),
        F.sum("n_copies").alias("n_copies"),
    )
    return deduplicated_df.select(*rows.columns)


def stream_sensor_sessions(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``sessions``: the periods in which a climate sensor reported with no gap longer than 30 minutes.

    A late reading may extend a session or bridge two, so each batch's sessions are merged with the sensor's stored
    sessions that end late enough to overlap them or fall within the session gap.
    """
    job = StreamingJob(spark, tables, output, pace, "live-sensor-sessions")
    sessions = job.result_table("sessions", "session_end")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if sessions.has_applied(batch_id):
            return
        # A bucket is shorter than the outage threshold, so its readings always belong to the same session.
        session_aggs = {
            "session_start": F.min("ts"),
            "session_end": F.max("ts"),
            "n_readings": count("*"),
        }
        new_sessions_df = _merge_sessions(
            resample(batch_df, session_aggs, ["sensor_id"])
        )
        if not sessions.partitions:
            sessions.overwrite(new_sessions_df, batch_id)
            return
        new_sessions_df = materialize(new_sessions_df)
        lookback_df = new_sessions_df.groupBy("sensor_id").agg(
            (F.min("session_start") - minutes(OUTAGE_MINUTES)).alias("since")
        )
        candidates_df = sessions.read_between(
            lookback_df, to_local_seconds("since")
        ).join(lookback_df, "sensor_id")
        existing_df = candidates_df.filter(col("session_end") >= col("since")).drop(
            "since"
        )
        sessions.replace_rows(
            existing_df,
            _merge_sessions(new_sessions_df.unionByName(existing_df)),
            batch_id,
        )

    job.run(
        job.feed(CLIMATE.name).selectExpr("sensor_id", "tijdstip AS ts").dropna(),
        process_batch,
    )
    return sessions.read()


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    runs_df = sessions_df.withColumnsRenamed(
        {"session_start": "run_start", "session_end": "run_end"}
    )
    merged_df = merge_runs(
        runs_df, ["sensor_id"], OUTAGE_MINUTES, {"n_readings": F.sum("n_readings")}
    )
    return merged_df.withColumnsRenamed(
        {"run_start": "session_start", "run_end": "session_end"}
    )


def stream_silent_devices(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
    as_of: datetime | None = None,
) -> DataFrame:
    """Maintain ``devices``: the last report time of each device in the six feeds.

    The returned rows include the columns from `add_silence_status`. State is bounded at one row per device, so it is
    kept in Spark's built-in state store.
    """
    job = StreamingJob(spark, tables, output, pace, "live-devices")
    devices = job.table("devices")

    def upsert_devices(updates_df: DataFrame, batch_id: int) -> None:
        # Spark requires every batch of a stateful stream to be evaluated once, even a replayed one.
        devices_df = checkpoint(updates_df)
        if devices.has_applied(batch_id):
            return
        if devices.exists:
            devices_df = devices_df.unionByName(
                devices.read().join(devices_df, DEVICE_KEYS, "left_anti")
            )
        devices.replace(devices_df, progress=batch_id)

    feeds = job.data.with_tables(
        {source.name: job.feed(source.name) for source in SOURCES}
    )
    job.run(summarise_device_activity(feeds, SOURCES), upsert_devices)
    return add_silence_status(devices.read(), as_of)


def add_silence_status(
    devices_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Add each device's whole minutes of silence as of a wall-clock time, and flag silences over 30 minutes.

    Silence is evaluated at read time because no batch runs once all feeds have stopped; only an explicit `as_of` can
    detect that case. It defaults to the second-latest ``last_ts``, so that one device with a wrong clock cannot mark
    all others as silent.
    """
    latest_two_df = devices_df.orderBy(desc("last_ts")).limit(2)
    reference_ts = greatest(
        "last_ts",
        (
            latest_two_df.select(F.min("last_ts")).scalar()
            if as_of is None
            else timestamp_ntz_literal(as_of)
        ),
    )
    is_silent = reference_ts > col("last_ts") + minutes(OUTAGE_MINUTES)
    return devices_df.withColumns(
        {
            "silent_minutes": whole_minutes_between("last_ts", reference_ts),
            "is_silent": is_silent,
        }
    )


def stream_window_changes(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``events``: the 'opened' and 'closed' state changes of each window contact.

    A late report can create or move the next event, so reports are retained in ``readings``. Each batch rereads only
    the affected partitions to update ``turns``, which holds each hour's first report and every state transition.
    Events are derived from those transitions, starting from each contact's latest event, stored in ``contacts``.
    ``events`` also stores each contact's first report as 'first_seen', the baseline for timing its first change.
    """
    job = StreamingJob(spark, tables, output, pace, "live-window-events")
    readings = job.batch_table("readings")
    transitions = job.result_table("turns")
    events = job.result_table("events", "tijdstip")
    contacts = job.table("contacts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings.add(batch_df, batch_id)
        transitions.recompute(readings, _get_hourly_transitions)
        if contacts.has_applied(batch_id):
            return
        if contacts.exists:
            latest_events_df = _recompute_events(
                events, transitions, contacts.read(), batch_df
            )
        else:
            events.overwrite(_build_change_events(transitions.read()), batch_id)
            latest_events_df = _get_latest_events(events.read())
        contacts.replace(latest_events_df, progress=batch_id)

    reports_df = job.feed(WINDOWS.name).filter(
        col("raam_id").isNotNull() & col("raamopen").isin(0, 1)
    )
    normalized_df = reports_df.withColumn("raam_id", normalize_id("raam_id"))
    job.run(
        normalized_df.selectExpr(
            "id", "raam_id", "tijdstip AS ts", "raamopen = 1 AS is_open"
        ),
        process_batch,
    )
    return events.read().filter(col("event_name") != "first_seen").drop("is_open")


def _get_hourly_transitions(reports: DataFrame) -> DataFrame:
    is_same_hour = bucket_index("ts", MINUTES_PER_HOUR) == bucket_index(
        "previous.ts", MINUTES_PER_HOUR
    )
    is_repeat = coalesce(
        is_same_hour & (col("is_open") == col("previous.is_open")), lit(False)
    )
    return (
        with_previous_row(reports, ["ts", "is_open"], ["raam_id"])
        .filter(~is_repeat)
        .select(*reports.columns)
    )


def _recompute_events(
    events: ResultTable,
    transitions: ResultTable,
    latest_events_df: DataFrame,
    batch_df: DataFrame,
) -> DataFrame:
    """Recompute each contact's events from its earliest report in the batch, and return the latest event per contact."""
    changed_contacts = Lookup.of(
        batch_df.groupBy("raam_id").agg(F.min("ts").alias("since"))
    )
    is_affected = coalesce(col("tijdstip") >= col("since"), lit(False))
    existing_df = changed_contacts.attach(latest_events_df, ["raam_id"], "left")
    # Stored events are only needed for reports that precede their contact's latest event. Each event records the time
    # since the previous one, which bounds the lookback.
    late_contacts = Lookup.of(
        existing_df.filter(is_affected).select("raam_id", "since")
    )
    if not late_contacts.is_empty:
        affected_df = late_contacts.attach(
            events.read_between(late_contacts.rows, to_local_seconds("since")),
            ["raam_id"],
        ).filter(is_affected)
        history_df = events.read_between(
            affected_df,
            events.clock - coalesce("seconds_in_previous_state", lit(0)) - 1,
        )
        existing_df = materialize(
            existing_df.filter(~is_affected).unionByName(
                late_contacts.attach(history_df, ["raam_id"])
            )
        )
    last_unaffected_df = _get_latest_events(existing_df.filter(~is_affected))

    transitions_df = changed_contacts.attach(
        transitions.read_between(changed_contacts.rows, to_local_seconds("since")),
        ["raam_id"],
    )
    initial_state_df = (
        last_unaffected_df.filter(col("since").isNotNull())
        .withColumnRenamed("tijdstip", "ts")
        .select(*transitions_df.columns)
    )
    reports_df = materialize(
        union_by_name(
            [transitions_df.filter(col("ts") >= col("since")), initial_state_df]
        )
    )
    recomputed_df = materialize(
        changed_contacts.attach(_build_change_events(reports_df), ["raam_id"])
        .filter(is_affected)
        .select(*latest_events_df.columns)
    )
    events.replace_rows(
        existing_df.filter(is_affected).drop("since"),
        recomputed_df,
        transitions.last_batch,
    )
    return _get_latest_events(
        union_by_name([recomputed_df, last_unaffected_df.drop("since")])
    )


def _get_latest_events(events_df: DataFrame) -> DataFrame:
    latest = max_by(struct(*events_df.columns), struct("tijdstip", "id"))
    return events_df.groupBy("raam_id").agg(latest.alias("latest")).select("latest.*")


def _build_change_events(reports: DataFrame) -> DataFrame:
    lagged_df = with_previous_row(reports, ["is_open"], ["raam_id"])
    transitions_df = materialize(
        lagged_df.filter(~col("is_open").eqNullSafe(col("previous.is_open"))).drop(
            "previous"
        )
    )
    event_name = (
        when(col("previous").isNull(), "first_seen")
        .when(col("is_open"), "opened")
        .otherwise("closed")
    )
    return with_previous_row(transitions_df, ["ts"], ["raam_id"]).select(
        "id",
        "raam_id",
        col("ts").alias("tijdstip"),
        event_name.alias("event_name"),
        whole_seconds_between("previous.ts", "ts").alias("seconds_in_previous_state"),
        "is_open",
    )
