"""Column expressions for cleaning and normalizing raw sensor values and ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exists,
    floor,
    lit,
    lower,
    substring_index,
    trim,
    when,
)

ColumnOrName = Column | str

# Maps the state strings sent by window contact sensors to an open flag.
WINDOW_STATES = {"open": 1, "dicht": 0}


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    value = as_column(column)
    # Spark sorts NaN above infinity, so one comparison excludes both.
    return when(F.abs(value) < float("inf"), value)


def to_finite_double(column: ColumnOrName) -> Column:
    """Cast a numeric or boolean column to double. True becomes 1, false 0, and non-finite values null."""
    return finite_or_null(as_column(column).cast("double"))


def clip(column: ColumnOrName, low: float, high: float) -> Column:
    """Clamp values to the range [low, high], preserving nulls."""
    value = as_column(column)
    return when(value < low, low).when(value > high, high).otherwise(value)


def isolate_codegen(value: Column) -> Column:
    """Exclude an expression from whole-stage codegen without changing its value.

    Use this for expressions with dozens of terms that run on many rows. Whole-stage codegen fuses a stage into one
    method, which the JVM will not JIT-compile once it exceeds 8,000 bytes. A projection that contains a higher-order
    function is not fused and is split into several short methods instead.
    """
    return when(exists(array(lit(True)), lambda x: x), value)


def floor_div(column: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and round towards negative infinity. Exact below 2**53."""
    return floor(as_column(column) / divisor)


def ceil_div(column: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and round towards positive infinity. Exact below 2**53."""
    return ceil(as_column(column) / divisor)


def first_non_null_name(**candidates: Column) -> Column:
    """Return the name of the first non-null candidate, or 'none'. Identifies the source of a coalesced value."""
    labels = (when(value.isNotNull(), label) for label, value in candidates.items())
    return coalesce(*labels, lit("none"))


def normalize_id(column: ColumnOrName) -> Column:
    """Lowercase an id or room name for case-insensitive comparison."""
    return lower(column)


def strip_device_suffix(column: ColumnOrName) -> Column:
    """Truncate a device id at its first underscore. The suffix only repeats the room, and bridges omit it."""
    return substring_index(column, "_", 1)


def window_state_flag(column: ColumnOrName) -> Column:
    """Map a window state string to its open flag, ignoring case and padding. Unknown states become null."""
    normalized = lower(trim(column))
    return coalesce(
        *(when(normalized == state, flag) for state, flag in WINDOW_STATES.items())
    )


def temperature_drop(supply_temp: ColumnOrName, return_temp: ColumnOrName) -> Column:
    """Return a radiator's supply temperature minus its return temperature, or null unless both are finite."""
    return to_finite_double(supply_temp) - to_finite_double(return_temp)
