"""Skew-aware aggregations and joins.

Intended for tables with one row per bucket, anchor or window. These grow in proportion to the
corpus, so they are always shuffled, with hot keys split into segments on the ``along`` column.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bellwright.operators.hot_keys import SEGMENT, find_split_points
from bellwright.operators.timeline import SegmentedWindowFunction, Timeline


def key_aggregate(
    agg_func: Callable[[Column | str], Column], expression: str
) -> SegmentedWindowFunction:
    """Build a window function applying ``F.sum``, ``F.min`` or ``F.max`` to all rows of a key."""

    def with_unbounded_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    return SegmentedWindowFunction(
        within=lambda window: agg_func(F.expr(expression)).over(
            with_unbounded_frame(window)
        ),
        summary=lambda position: agg_func(F.expr(expression)),
        across=lambda summary, window: agg_func(summary).over(
            with_unbounded_frame(window)
        ),
        combine=lambda segment_value, key_value: F.coalesce(key_value, segment_value),
    )


def with_key_aggregates(
    df: DataFrame, key: str, along: str, **aggregates: SegmentedWindowFunction
) -> DataFrame:
    """Add `key_aggregate` columns to each row in a single shuffle."""
    return Timeline.of(df, [key], [along]).running(**aggregates).rows.drop(SEGMENT)


def skew_join(
    left: DataFrame, right: DataFrame, key: str, along: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, splitting hot keys in ``left`` and replicating their ``right`` rows."""
    if split_points := find_split_points(left, [key], [along]):
        replicated = split_points.replicate(right).hint("merge")
        return (
            split_points.assign(left)
            .join(replicated, [key, SEGMENT], how)
            .drop(SEGMENT)
        )
    return left.join(right.hint("merge"), key, how)
