"""Tests that Timeline matches built-in window functions regardless of how keys are segmented."""

import pytest
from pyspark.sql import functions as F

from bellwright.operators import hot_keys
from bellwright.operators.hot_keys import SEGMENT, SEGMENT_ROWS_SETTING
from bellwright.operators.percentiles import exact_percentiles
from bellwright.operators.timeline import (
    Timeline,
    key_total,
    last_before,
    next_value,
    running_max,
    running_sum,
    skew_lookup_join,
)
from bellwright.session import changed_settings
from tests.support import collect_multiset

CUMULATIVE_WINDOW = "OVER (PARTITION BY k ORDER BY major, minor)"
PRECEDING_WINDOW = (
    f"{CUMULATIVE_WINDOW[:-1]} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


@pytest.fixture
def rows(spark):
    """Two hot keys and many small ones. Most rows tie on ``major``; ``sparse`` is mostly null."""
    return spark.range(3000, numPartitions=4).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 = 0 THEN '' ELSE string(id % 101) END AS k",
        "CASE WHEN id < 300 THEN NULL WHEN id < 2500 THEN 1 ELSE id END AS major",
        "string(xxhash64(id)) AS minor",
        "hash(id) % 50 AS n",
        "if(hash(id) % 97 = 0, id, NULL) AS sparse",
    )


@pytest.mark.parametrize("segment_rows", [1, 40, 100_000])
def test_running_values_match_builtin_window_functions(spark, rows, segment_rows):
    with changed_settings(spark, {SEGMENT_ROWS_SETTING: str(segment_rows)}):
        timeline = Timeline.of(
            rows.union(rows.where("n > 30")), ["k"], ["major", "minor"]
        )
    assert (timeline.cuts is None) == (segment_rows == 100_000)
    actual = (
        timeline.running_distinct(previous=last_before("sparse"), peak=running_max("n"))
        .where("n < 10")
        .running(
            following=next_value("n"),
            earlier_peak=running_max("sparse", inclusive=False),
            subtotal=running_sum("n"),
            total=key_total("n"),
        )
    )
    expected_df = (
        rows.selectExpr(
            "*", f"last(sparse, true) {PRECEDING_WINDOW}", f"max(n) {CUMULATIVE_WINDOW}"
        )
        .where("n < 10")
        .selectExpr(
            "*",
            f"lead(n) {CUMULATIVE_WINDOW}",
            f"max(sparse) {PRECEDING_WINDOW}",
            f"sum(n) {CUMULATIVE_WINDOW}",
            "sum(n) OVER (PARTITION BY k)",
        )
    )
    assert collect_multiset(
        actual.rows.select(rows.columns + actual.rows.columns[-6:])
    ) == collect_multiset(expected_df)


def test_only_hot_keys_are_split_and_segments_are_balanced(spark):
    df = spark.range(1_200_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS k", "id * id AS at"
    )
    segment_sizes = (
        Timeline.of(df, ["k"], ["at"]).rows.groupBy("k", SEGMENT).count().collect()
    )
    assert {row.k for row in segment_sizes if row[SEGMENT]} == {-1}
    assert (
        max(row["count"] for row in segment_sizes) < 2.5 * hot_keys.DEFAULT_SEGMENT_ROWS
    )


@pytest.mark.parametrize("limit, value", [("MAX_CUTS", 20), ("MAX_CUT_BYTES", 400)])
def test_broadcast_split_points_respect_limits(
    rows, tiny_segments, monkeypatch, limit, value
):
    monkeypatch.setattr(hot_keys, limit, value)
    split_points = Timeline.of(rows, ["k"], ["minor"]).cuts
    assert 0 < split_points.table.select(F.sum(F.size("_cuts"))).first()[0] <= 20


def test_skew_lookup_join_matches_left_join(rows, tiny_segments):
    lookup_df = rows.where("k NOT IN ('', '7')").groupBy("k").count()
    assert collect_multiset(
        skew_lookup_join(rows, lookup_df, "k", "minor")
    ) == collect_multiset(rows.join(lookup_df, "k", "left"))


def test_exact_percentiles_match_percentile_disc(rows, tiny_segments):
    histogram_df = rows.groupBy("k", "n").count()
    expected_df = rows.groupBy("k").agg(
        *(
            F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY n)")
            for q in (0.25, 0.5, 1)
        )
    )
    assert collect_multiset(
        exact_percentiles(histogram_df, "k", "n", p25=25, p50=50, top=100)
    ) == collect_multiset(expected_df)
