"""Half-open date ranges and tumbling windows over them."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, datediff, expr, floor, lit, pmod, when

WINDOW_ID = "window_id"
WINDOW_START = "win_start"

TODAY_VARIABLE = "LEDGERFOLD_TODAY"


def today() -> date:
    """Return the current date, or the ``LEDGERFOLD_TODAY`` override for reproducible runs."""
    override = os.environ.get(TODAY_VARIABLE)
    return date.fromisoformat(override) if override else date.today()


def to_epoch_day(day: date) -> int:
    """Return days since 1970-01-01, like ``unix_date``. Spark's date range exceeds Python's."""
    return (day - date(1970, 1, 1)).days


def date_sql(day: date) -> str:
    """Format ``day`` as a SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this preserves dates in the 1582 Gregorian gap."""
    return expr(date_sql(day))


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as a strict yyyy-MM-dd date in years 1 to 9999; null if invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def window_start(day: Column | str, origin: date, window_days: int) -> Column:
    """Return the window start date for ``day``. Windows extend both ways from ``origin``."""
    return date_sub(day, pmod(datediff(day, date_literal(origin)), lit(window_days)))


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @property
    def days(self) -> int:
        """The number of days in the range; 0 if it is reversed."""
        return max((self.end - self.start).days, 0)

    def holds(self, column: str) -> Column:
        """Check whether the date in ``column`` is in the range. Supports predicate pushdown."""
        day = col(column)
        return (day >= date_literal(self.start)) & (day < date_literal(self.end))


# The default range for jobs with no configured dates, and the wider range for a full refresh.
DEFAULT_DATES = DateRange(date(1970, 1, 1), date(2100, 1, 1))
FULL_REFRESH_DATES = DateRange(date(1900, 1, 1), date(2100, 1, 1))


@dataclass(frozen=True)
class WindowPlan:
    """Tumbling windows of ``days`` days that start within ``dates``, with zero-based IDs.

    The last window can extend past the end of ``dates`` unless ``cut_last`` is set. Windows before
    ``first`` are skipped, and a positive ``limit`` caps the number of remaining windows.
    """

    dates: DateRange
    days: int = 1
    limit: int = 0
    cut_last: bool = False
    first: int = 0

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"A window lasts at least one day, not {self.days}")

    @property
    def numbers(self) -> range:
        """The IDs of the windows in the plan."""
        window_ids = range(self.first, math.ceil(self.dates.days / self.days))
        return window_ids[: self.limit] if self.limit > 0 else window_ids

    @property
    def covered(self) -> DateRange:
        """The date range covered by all windows in the plan."""
        return DateRange(
            self._boundary(self.first), self._boundary(self.first + len(self.numbers))
        )

    def window(self, window_id: int) -> DateRange:
        """Return the date range of the given window."""
        return DateRange(self._boundary(window_id), self._boundary(window_id + 1))

    def number_of(self, day: Column | str) -> Column:
        """Return the ID of the window containing ``day``."""
        return floor(datediff(day, date_literal(self.dates.start)) / self.days).cast(
            "int"
        )

    def start_of(self, day: Column | str) -> Column:
        """Return the start date of the window containing ``day``."""
        return window_start(day, self.dates.start, self.days)

    def after(self, loaded_until: date) -> WindowPlan:
        """Return a plan that skips windows ending on or before ``loaded_until``."""
        days_loaded = DateRange(self.dates.start, loaded_until).days
        if self.cut_last and days_loaded >= self.dates.days:
            return replace(self, first=math.ceil(self.dates.days / self.days))
        return replace(self, first=days_loaded // self.days)

    def up_to(self, stop: int) -> WindowPlan:
        """Return a plan limited to window IDs below ``stop``, keeping at least one window."""
        return replace(self, limit=max(min(stop, self.numbers.stop) - self.first, 1))

    def _boundary(self, window_id: int) -> date:
        offset = window_id * self.days
        if self.cut_last:
            offset = min(offset, self.dates.days)
        return self.dates.start + timedelta(days=offset)
