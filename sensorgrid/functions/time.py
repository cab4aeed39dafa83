"""Local (wall-clock) time and epoch arithmetic that is independent of the session time zone.

Sensor timestamps are TIMESTAMP_NTZ, so every date has 24 hours. Built-ins such as ``date_trunc`` and
``timestamp_diff`` convert through the session time zone and give wrong results around DST transitions.
The functions in this module avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    from_utc_timestamp,
    hour,
    lit,
    minute,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_seconds,
    when,
    window,
)

from sensorgrid.functions.values import ColumnOrName, as_column, floor_div

BUCKET_MINUTES = 10
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR
SITE_TIMEZONE = "Europe/Brussels"

# Years 2000 to 2099 (UTC) in epoch seconds. Other values mean the device clock was reset or reports milliseconds.
VALID_EPOCH_RANGE = (946_684_800, 4_102_444_799)

_SECONDS_BEFORE_1970 = (date(1970, 1, 1) - date.min).days * MINUTES_PER_DAY * 60


def timestamp_ntz_literal(value: date | str) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return lit(str(value)).cast("timestamp_ntz")


def seconds_interval(count: Column | int) -> Column:
    """Return an interval of `count` seconds."""
    return expr("INTERVAL '1' SECOND") * count


def minutes(count: Column | int) -> Column:
    """Return an interval of `count` minutes."""
    return expr("INTERVAL '1' MINUTE") * count


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference between two local timestamps, truncated to whole seconds."""
    return (as_column(end) - as_column(start)).cast("long")


def whole_minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference between two local timestamps, truncated to whole minutes."""
    return (whole_seconds_between(start, end) / 60).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference between two local timestamps in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def to_local_seconds(ts: ColumnOrName) -> Column:
    """Convert a local timestamp to whole seconds since 1970-01-01 local time.

    Measuring from year 1 keeps the difference non-negative, so the truncating cast acts as a floor for any date.
    """
    return (
        whole_seconds_between(timestamp_ntz_literal(date.min), ts)
        - _SECONDS_BEFORE_1970
    )


def from_local_seconds(seconds: ColumnOrName) -> Column:
    """Convert seconds since 1970-01-01 local time to a timestamp. Inverse of `to_local_seconds`."""
    return timestamp_ntz_literal("1970-01-01") + seconds_interval(as_column(seconds))


def to_local_micros(ts: ColumnOrName) -> Column:
    """Convert a local timestamp to microseconds since 1970-01-01 local time."""
    return (
        (as_column(ts) - timestamp_ntz_literal("1970-01-01")).cast("decimal(20, 6)")
        * 10**6
    ).cast("long")


def from_local_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since 1970-01-01 local time to a timestamp. Inverse of `to_local_micros`."""
    return timestamp_ntz_literal("1970-01-01") + (
        as_column(micros).cast("decimal(20)") / 10**6
    ).cast("interval second")


def validate_bucket_width(width_minutes: int) -> None:
    """Raise ValueError unless the width is a positive divisor of 24 hours, so buckets always align with midnight."""
    if width_minutes <= 0 or MINUTES_PER_DAY % width_minutes:
        raise ValueError(
            f"A bucket width must divide 24 hours; {width_minutes} minutes does not"
        )


def bucket_start(
    ts: ColumnOrName, width_minutes: int = BUCKET_MINUTES, offset: int = 0
) -> Column:
    """Return the start of the tumbling window of `width_minutes` that contains the timestamp.

    This is the cheapest way to bucket raw readings. Spark allows only one time window per projection and drops rows
    with null timestamps.
    """
    validate_bucket_width(width_minutes)
    return window(ts, f"{width_minutes} minutes", startTime=f"{offset} minutes").start


def bucket_index(ts: ColumnOrName, width_minutes: int = BUCKET_MINUTES) -> Column:
    """Return the index of the bucket that contains the timestamp, counting from 1970-01-01."""
    return floor_div(to_local_seconds(ts), width_minutes * 60)


def bucket_index_before(
    ts: ColumnOrName, width_minutes: int = BUCKET_MINUTES
) -> Column:
    """Return the index of the latest bucket that starts strictly before the timestamp."""
    return bucket_index(
        as_column(ts) - expr("INTERVAL '0.000001' SECOND"), width_minutes
    )


def bucket_index_at_or_after(
    ts: ColumnOrName, width_minutes: int = BUCKET_MINUTES
) -> Column:
    """Return the index of the earliest bucket that starts at or after the timestamp."""
    return bucket_index_before(ts, width_minutes) + 1


def bucket_index_to_timestamp(
    index: ColumnOrName, width_minutes: int = BUCKET_MINUTES
) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return from_local_seconds(as_column(index) * (width_minutes * 60))


def to_local_date(ts: ColumnOrName) -> Column:
    """Return the date of a local timestamp."""
    return as_column(ts).cast("date")


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the month that contains a local timestamp."""
    return trunc(to_local_date(ts), "month")


def minute_of_day(ts: ColumnOrName) -> Column:
    """Return the whole minutes since local midnight."""
    return hour(ts) * MINUTES_PER_HOUR + minute(ts)


def slot_of_day(ts: ColumnOrName, width_minutes: int = BUCKET_MINUTES) -> Column:
    """Return the zero-based index of the timestamp's bucket within its day."""
    return (minute_of_day(ts) / width_minutes).cast("int")


def epoch_to_local(epoch: ColumnOrName, zone: Column | str) -> Column:
    """Convert epoch seconds to a local timestamp in `zone`, given as a time zone name or a column."""
    # Unlike convert_timezone, this resolves a literal time zone once instead of once per row.
    return from_local_seconds(
        unix_seconds(from_utc_timestamp(timestamp_seconds(epoch), lit(zone)))
    )


def local_to_epoch(ts: ColumnOrName, zone: Column | str) -> Column:
    """Convert a local timestamp to epoch seconds. Times in a DST overlap or gap use the pre-transition offset."""
    return unix_seconds(
        to_utc_timestamp(timestamp_seconds(to_local_seconds(ts)), lit(zone))
    )


def ingestion_delay_seconds(
    ingested_at: ColumnOrName, sent_epoch: ColumnOrName, zone: str = SITE_TIMEZONE
) -> Column:
    """Return the seconds from device time to local ingestion time, or null if the device time is out of range."""
    epoch = as_column(sent_epoch)
    return seconds_between(
        epoch_to_local(when(epoch.between(*VALID_EPOCH_RANGE), epoch), zone),
        ingested_at,
    )
