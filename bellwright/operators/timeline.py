"""Skew-aware window functions, for data in which one key may account for most rows.

``Window.partitionBy("name")`` sends all records of a chattering alarm to one task. A `Timeline`
splits such hot keys into segments and evaluates the window within each. The carry-over from other
segments is computed from one pre-aggregated row per segment. Without hot keys, it falls back to a
regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bellwright.operators.hot_keys import (
    SEGMENT,
    SplitPoints,
    find_split_points,
    position_of,
)
from bellwright.workspace import stage


class SegmentedWindowFunction(NamedTuple):
    """A window function decomposed so that it can be evaluated per segment and then merged."""

    # Computes the segment-local result, given the window over the segment's rows.
    within: Callable[[WindowSpec], Column]
    # Aggregates a segment to one summary value, given the expression for a row's position.
    summary: Callable[[str], Column]
    # Computes a segment's carry-over, given the summaries and the window over the key's segments.
    across: Callable[[str, WindowSpec], Column]
    # Merges the segment-local result and the carry-over into the final result.
    combine: Callable[[str, str], Column]


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def last_before(expression: str, by: str | None = None) -> SegmentedWindowFunction:
    """Return the last non-null value among the preceding rows.

    If a single column is enough to order the rows with a non-null value, pass it as ``by``.
    Segment summaries then use hash aggregation instead of sort aggregation.
    """
    value = F.expr(expression)
    return SegmentedWindowFunction(
        within=lambda rows: F.last(value, ignorenulls=True).over(_before(rows)),
        summary=lambda position: F.expr(
            f"max_by({expression}, if(({expression}) IS NULL, NULL, {by or position}))"
        ),
        across=lambda summary, segments: F.last(summary, ignorenulls=True).over(
            _before(segments)
        ),
        combine=F.coalesce,
    )


def next_value(expression: str) -> SegmentedWindowFunction:
    """Return the next row's value, or null on a key's last row. Values must not be null."""
    value = F.expr(expression)
    return SegmentedWindowFunction(
        within=lambda rows: F.lead(value).over(rows),
        summary=lambda position: F.min_by(value, F.expr(position)),
        across=lambda summary, segments: F.lead(summary).over(segments),
        combine=F.coalesce,
    )


def running_max(expression: str, inclusive: bool = True) -> SegmentedWindowFunction:
    """Return the maximum over the preceding rows and, if ``inclusive``, the current row."""
    value = F.expr(expression)
    frame = _cumulative_frame if inclusive else _before
    return SegmentedWindowFunction(
        within=lambda rows: F.max(value).over(frame(rows)),
        summary=lambda position: F.max(value),
        across=lambda summary, segments: F.max(summary).over(_before(segments)),
        combine=F.greatest,
    )


def running_sum(expression: str) -> SegmentedWindowFunction:
    """Return the cumulative sum, including the current row. Values must not be null."""
    value = F.expr(expression)
    return SegmentedWindowFunction(
        within=lambda rows: F.sum(value).over(_cumulative_frame(rows)),
        summary=lambda position: F.sum(value),
        across=lambda summary, segments: F.sum(summary).over(_before(segments)),
        combine=lambda local_sum, carryover: F.expr(
            f"{local_sum} + coalesce({carryover}, 0)"
        ),
    )


def key_total(expression: str) -> SegmentedWindowFunction:
    """Return the sum over all rows of the key. Values must not be null."""
    value = F.expr(expression)
    return SegmentedWindowFunction(
        within=lambda rows: F.sum(value).over(_unbounded_frame(rows)),
        summary=lambda position: F.sum(value),
        across=lambda summary, segments: F.sum(summary).over(
            _unbounded_frame(segments)
        ),
        combine=lambda local_sum, carryover: F.coalesce(carryover, local_sum),
    )


@dataclass(frozen=True)
class Timeline:
    """A DataFrame with an ordering within each key. Key columns must not be null."""

    rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SplitPoints | None
    has_windows: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Build a timeline, splitting any hot keys. Detecting them scans the key columns."""
        split_points = find_split_points(rows, key, order)
        return cls(
            split_points.assign(rows) if split_points else rows,
            tuple(key),
            tuple(order),
            split_points,
        )

    def running(self, **columns: SegmentedWindowFunction) -> "Timeline":
        """Add one column per window function."""
        staged = self._settled()
        return staged._continued(
            staged.rows.withColumns(self._within(columns)), columns
        )

    def running_distinct(self, **columns: SegmentedWindowFunction) -> "Timeline":
        """Like `running`, but also deduplicate rows by key and position.

        Duplicates are dropped in the same pass, so the functions must be duplicate-insensitive,
        as `last_before` and `running_max` are.
        """
        position = F.expr(self._position)
        is_duplicate = F.lag(position).over(self._window).eqNullSafe(position)
        staged = self._settled()
        # Repartition and sort first to keep the functions' arguments out of the shuffle and sort.
        sorted_rows = staged.rows.repartition(*self._group).sortWithinPartitions(
            *self._group, *self.order
        )
        rows = sorted_rows.withColumns({**self._within(columns), "_copy": is_duplicate})
        return staged._continued(rows.where("NOT _copy").drop("_copy"), columns)

    def lookup(self, lookup_table: DataFrame) -> "Timeline":
        """Left-join a table with one row per key, without shuffling a hot key to a single task."""
        replicated = self.cuts.replicate(lookup_table) if self.cuts else lookup_table
        return replace(self, rows=self.rows.join(replicated, self._group, "left"))

    def where(self, condition: Column | str) -> "Timeline":
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> "Timeline":
        return replace(self, rows=self.rows.withColumns(columns))

    def select(self, *columns: Column | str) -> "Timeline":
        """Keep only ``columns`` and the partition and sort columns, so later steps stage less."""
        required_columns = [*self._group, *self.order]
        extra_columns = [
            col
            for col in columns
            if isinstance(col, Column) or col not in required_columns
        ]
        return replace(self, rows=self.rows.select(*required_columns, *extra_columns))

    def parts(self) -> list["Timeline"]:
        """Separate unsplit keys from hot keys. Windows over unsplit keys share a single shuffle."""
        if not self.cuts:
            return [self]
        staged = self._settled()
        unsplit_rows = staged.rows.where(f"{SEGMENT} = 0").drop(SEGMENT)
        return [
            replace(staged, rows=unsplit_rows, cuts=None),
            staged.where(f"{SEGMENT} > 0"),
        ]

    @property
    def _group(self) -> list[str]:
        return [*self.key, SEGMENT] if self.cuts else list(self.key)

    @property
    def _position(self) -> str:
        return position_of(self.order)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._group).orderBy(*self.order)

    def _settled(self) -> "Timeline":
        """Stage earlier window results, because a step over split keys reads its input twice."""
        return (
            replace(self, rows=stage(self.rows), has_windows=False)
            if self.has_windows
            else self
        )

    def _within(self, columns: dict[str, SegmentedWindowFunction]) -> dict[str, Column]:
        window = self._window
        return {name: function.within(window) for name, function in columns.items()}

    def _continued(
        self, rows: DataFrame, columns: dict[str, SegmentedWindowFunction]
    ) -> "Timeline":
        """Merge each segment's carry-over into its segment-local results."""
        if not self.cuts:
            return replace(self, rows=rows)
        position = self._position
        segments = Window.partitionBy(*self.key).orderBy(SEGMENT)
        carryover = (
            self.rows.where(f"{SEGMENT} > 0")
            .groupBy(*self._group)
            .agg(
                *(
                    function.summary(position).alias(name)
                    for name, function in columns.items()
                )
            )
            .withColumns(
                {
                    f"_{name}": function.across(name, segments)
                    for name, function in columns.items()
                }
            )
            .drop(*columns)
        )
        combined = rows.join(carryover, self._group, "left").withColumns(
            {
                name: function.combine(name, f"_{name}")
                for name, function in columns.items()
            }
        )
        rows = combined.drop(*(f"_{name}" for name in columns))
        return replace(self, rows=rows, has_windows=True)


def skew_lookup_join(
    rows: DataFrame, lookup_table: DataFrame, key: str, along: str
) -> DataFrame:
    """Left-join a table with one row per ``key``, splitting hot keys on the column ``along``."""
    return Timeline.of(rows, [key], [along]).lookup(lookup_table).rows.drop(SEGMENT)
