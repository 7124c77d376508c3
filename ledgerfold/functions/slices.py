"""Slices: range partitions of a table that can be read independently."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from ledgerfold.functions.periods import DateRange, WindowPlan, date_literal

SLICE_ID = "slice_id"


@dataclass(frozen=True)
class DateSlices:
    """At most ``count`` equal-width slices of ``dates``.

    The bounds also act as a filter: rows with null or out-of-range dates are excluded.
    """

    column: str
    dates: DateRange
    count: int

    @property
    def plan(self) -> WindowPlan:
        """The slices as a window plan, with the last window truncated at the upper bound."""
        days = max(math.ceil(self.dates.days / self.count), 1)
        return WindowPlan(self.dates, days, cut_last=True)

    def keeps(self) -> Column:
        """Check whether a row belongs to any slice."""
        return self.dates.holds(self.column)

    def slice_id(self) -> Column:
        """Return the slice ID for a row within the bounds."""
        return self.plan.number_of(self.column)


@dataclass(frozen=True)
class NumericSlices:
    """``count`` equal-width slices between ``lower`` and ``upper``.

    The bounds only set the stride: out-of-range values go to the first or last slice, and nulls
    go to the first.
    """

    column: str
    lower: int
    upper: int
    count: int

    def keeps(self) -> Column:
        """Return an always-true predicate, since every row belongs to a slice."""
        return lit(True)

    def slice_id(self) -> Column:
        """Compute a row's slice ID using integer arithmetic that is exact for any bigint."""
        span = self.upper - self.lower
        if span <= 0:
            return lit(0)
        overflow_safe_type = "bigint" if span * self.count < 2**63 else "decimal(20,0)"
        lower = lit(self.lower).cast(overflow_safe_type)
        offset = least(greatest(self.column, lower), lit(self.upper)) - lower
        slice_index = call_function("div", offset * self.count, expr(str(span)))
        return least(slice_index, lit(self.count - 1)).cast("int")


@dataclass(frozen=True)
class CutSlices:
    """Slices with explicit cut points, such as those the slice planners produce for skewed data.

    Both ends are unbounded and nulls go to the first slice, so no rows are dropped.
    """

    column: str
    cuts: Sequence[int] | Sequence[date]

    def __post_init__(self) -> None:
        if not self.column:
            raise ValueError("Cut points need a column to cut")
        if not any(
            all(type(cut) is cut_type for cut in self.cuts) for cut_type in (int, date)
        ):
            raise ValueError(
                f"Cut points are all whole numbers or all days, not {self.cuts}"
            )

    def keeps(self) -> Column:
        """Return an always-true predicate, since every row belongs to a slice."""
        return lit(True)

    @property
    def bounds(self) -> list[tuple]:
        """Each slice's inclusive start and exclusive end, in order; None means unbounded."""
        return list(pairwise([None, *sorted(set(self.cuts)), None]))

    def holds(self, slice_id: int) -> Column:
        """Check whether a row belongs to the given slice. Supports predicate pushdown."""
        start, end = self.bounds[slice_id]
        at_or_after_start = lit(True) if start is None else self._is_from(start)
        before_end = (
            lit(True) if end is None else isnull(self.column) | ~self._is_from(end)
        )
        return at_or_after_start & before_end

    def slice_id(self) -> Column:
        """Compute a row's slice ID by binary search over the slice bounds."""
        starts = [start for start, _ in self.bounds]

        def build_search_expr(low: int, high: int) -> Column:
            if high - low == 1:
                return lit(low)
            mid = (low + high) // 2
            upper_branch = when(
                self._is_from(starts[mid]), build_search_expr(mid, high)
            )
            return upper_branch.otherwise(build_search_expr(low, mid))

        return build_search_expr(0, len(starts))

    def _is_from(self, cut: int | date) -> Column:
        return col(self.column) >= (date_literal(cut) if isinstance(cut, date) else cut)


Slices = DateSlices | NumericSlices | CutSlices


def choose_slices(
    column: str | None, lower: object, upper: object, num_slices: int | None
) -> Slices | None:
    """Build slices from settings; None if they are incomplete or request fewer than two slices.

    Two integer bounds produce numeric slices, and two ISO dates produce date slices. Any other
    bounds raise ValueError.
    """
    column, lower, upper = (
        "" if x is None else str(x).strip() for x in (column, lower, upper)
    )
    if "" in (column, lower, upper) or num_slices is None or num_slices < 2:
        return None
    if all(re.fullmatch(r"-?[0-9]+", bound) for bound in (lower, upper)):
        return NumericSlices(column, int(lower), int(upper), num_slices)
    try:
        date_range = DateRange(date.fromisoformat(lower), date.fromisoformat(upper))
    except ValueError as error:
        message = f"Slice bounds are two whole numbers or two days, not {lower!r} and {upper!r}"
        raise ValueError(message) from error
    return DateSlices(column, date_range, num_slices)
