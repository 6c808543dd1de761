"""Sliding-window event counts and burst sessionization per alarm."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bellwright.functions.times import MICROS_PER_SECOND, micros, period_number

# Length of the time blocks that partition a sliding count, in multiples of the window length.
_WINDOWS_PER_BLOCK = 8


def trailing_counts(events: DataFrame, window_seconds: int) -> DataFrame:
    """Count events per ``name`` at each ``ts`` (``events``) and in its trailing window (``load``).

    Both window bounds are inclusive. To mitigate skew, an alarm's events are partitioned into time
    blocks, and the preceding window is replicated into each block. The load is computed as the
    difference of two cumulative sums, because Spark recomputes a sliding frame for every row.
    """
    window_us = window_seconds * MICROS_PER_SECOND
    block_us = window_us * _WINDOWS_PER_BLOCK
    replicated_counts = (
        events.groupBy("name", "ts")
        .agg(F.expr("count(*) AS events"))
        .withColumn("at", micros("ts"))
        .selectExpr(
            "*",
            f"explode(sequence(at div {block_us}, (at + {window_us}) div {block_us})) AS block",
        )
    )
    block_window = Window.partitionBy("name", "block").orderBy("at")
    cumulative_count = F.sum("events").over(
        block_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.sum("events").over(
        block_window.rangeBetween(Window.unboundedPreceding, -window_us - 1)
    )
    return (
        replicated_counts.withColumn(
            "load", cumulative_count - F.coalesce(expired_count, F.lit(0))
        )
        .where(f"block = at div {block_us}")
        .select("name", "ts", "events", "load")
    )


def preaggregate_bursts(records: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate records with ``name, ts, live`` into partial bursts for `merge_bursts`.

    Records in the same period of ``gap_seconds`` always belong to the same burst, so each alarm
    produces at most one partial burst per period, regardless of its event rate.
    """
    return (
        records.groupBy("name", period_number("ts", gap_seconds).alias("period"))
        .agg(
            F.expr("min(ts) AS burst_start"),
            F.expr("max(ts) AS burst_end"),
            F.expr("count(*) AS records"),
            F.expr("count_if(NOT live) AS tombstones"),
        )
        .drop("period")
    )


def merge_bursts(
    existing_bursts: DataFrame, partial_bursts: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge partial bursts with each other and with existing ones; return new or changed bursts.

    An existing burst that is merged into an earlier one is returned as ``superseded``. Each alarm's
    window partition holds at most two rows per period, regardless of its record count.
    """
    # A union uses the settings of its left side; those of the partial bursts suit their row count.
    all_bursts = partial_bursts.selectExpr("*", "false AS known").unionByName(
        existing_bursts.selectExpr("*", "true AS known")
    )
    window_spec = "PARTITION BY name ORDER BY burst_start"
    previous_max_end = f"max(burst_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_within_gap = (
        f"burst_start <= {previous_max_end} + INTERVAL '{gap_seconds}' SECOND"
    )
    superseded_start = "if(known AND burst_start <> merged_start, burst_start, NULL)"
    return (
        all_bursts.selectExpr("*", f"if({is_within_gap}, NULL, burst_start) AS opens")
        .selectExpr("*", f"max(opens) OVER ({window_spec}) AS merged_start")
        .selectExpr(
            "*",
            f"stack(2, merged_start, false, {superseded_start}, true) AS (target, superseded)",
        )
        .where("target IS NOT NULL")
        .groupBy("name", F.expr("target AS burst_start"), "superseded")
        .agg(
            F.expr("max(burst_end) AS burst_end"),
            F.expr("sum(records) AS records"),
            F.expr("sum(tombstones) AS tombstones"),
            F.expr("every(known) AS unchanged"),
        )
        .where("superseded OR NOT unchanged")
        .drop("unchanged")
    )
