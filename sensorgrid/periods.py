"""Named date ranges that split the history into training and validation sets."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from sensorgrid.functions.time import timestamp_ntz_literal


@dataclass(frozen=True)
class Period:
    """A range of whole wall-clock days from `first_day` to `last_day`, inclusive."""

    name: str
    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"Period {self.name!r} ends before it starts")

    @property
    def start(self) -> Column:
        """The inclusive lower bound: midnight at the start of `first_day`."""
        return timestamp_ntz_literal(self.first_day)

    @property
    def end(self) -> Column:
        """The exclusive upper bound: midnight after `last_day`."""
        return timestamp_ntz_literal(self.last_day + timedelta(days=1))

    def contains(self, column: str = "ts") -> Column:
        """Return whether a wall-clock timestamp column falls within the period."""
        return (col(column) >= self.start) & (col(column) < self.end)


# Train on one heating season and validate on two periods of the next. January 2024 is excluded
# because the installation was being changed.
TRAINING = Period("train", date(2022, 10, 1), date(2023, 3, 31))
VALIDATION = (
    Period("valid1", date(2023, 10, 1), date(2023, 12, 31)),
    Period("valid2", date(2024, 2, 1), date(2024, 3, 31)),
)
SEASONS = (TRAINING, *VALIDATION)


def validate_periods(periods: Sequence[Period]) -> None:
    """Raise ``ValueError`` if `periods` is empty, has duplicate names or contains overlapping periods."""
    if not periods:
        raise ValueError("At least one period is needed")
    if len({period.name for period in periods}) < len(periods):
        raise ValueError("Periods need distinct names")
    for earlier, later in pairwise(
        sorted(periods, key=lambda period: period.first_day)
    ):
        if later.first_day <= earlier.last_day:
            raise ValueError(f"Periods {earlier.name!r} and {later.name!r} overlap")


def is_in_periods(periods: Sequence[Period], column: str = "ts") -> Column:
    """Return whether a timestamp falls in any period, using plain range comparisons to allow predicate pushdown."""
    return reduce(operator.or_, (period.contains(column) for period in periods))


def period_name(periods: Sequence[Period], column: str = "ts") -> Column:
    """Return the name of the period that contains the timestamp, or null if there is none."""
    validate_periods(periods)
    return coalesce(*(when(period.contains(column), period.name) for period in periods))
