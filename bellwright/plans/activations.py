"""Alarm activation reports, for identifying and tuning nuisance alarms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bellwright.functions.slots import ACTIVE, DELETED
from bellwright.functions.times import MICROS_PER_SECOND, day_of, elapsed_micros
from bellwright.operators.alarm_log import union_logs, to_slot_records
from bellwright.operators.alarm_state import REGISTERED_ALARM_JOIN, evaluate_states
from bellwright.operators.rates import trailing_counts
from bellwright.operators.registrations import current_registrations
from bellwright.operators.spans import span_boundaries, onsets, spans, liveness_timeline
from bellwright.operators.timeline import last_before
from bellwright.sources.inputs import Inputs, read_logs, read_table
from bellwright.workspace import checkpoint


def activation_episodes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Pair each onset with the clear that ends it, and compute the episode's duration."""
    return spans(
        liveness_timeline(read_table(spark, inputs, "active_alarms"))
    ).selectExpr(
        "start_seq AS onset_seq", "name", "started", "ended", "duration_us", "updates"
    )


def onset_context(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Enrich each onset with its point-in-time registration and flag suppression by an override."""
    log = union_logs(read_logs(spark, inputs), registration=["priority", "location"])
    history = evaluate_states(to_slot_records(log), REGISTERED_ALARM_JOIN)
    is_onset = f"slot = {ACTIVE} AND coalesce(setting_before, {DELETED}) = {DELETED}"
    return history.rows.where(is_onset).selectExpr(
        "seq",
        "ts",
        "name",
        "registration_now.seq AS registration_seq",
        "registration_now.priority",
        "registration_now.location",
        "state",
        "state NOT IN ('Active', 'Latched') AS suppressed",
    )


def top_alarms_by_location(
    spark: SparkSession, inputs: Inputs, top: int = 10
) -> DataFrame:
    """Rank the top alarms per location by onset count, with their share of the location's total."""
    locations = current_registrations(
        read_table(spark, inputs, "registered_alarms"), "location"
    )
    onset_counts = checkpoint(
        onsets(read_table(spark, inputs, "active_alarms"))
        .groupBy("name")
        .agg(F.expr("count(*) AS onsets"))
        .join(locations, "name", "left")
    )
    # Spark applies the top-N limit within each task before it shuffles for this window.
    rank_window = Window.partitionBy("location").orderBy(F.desc("onsets"), "name")
    ranked = onset_counts.withColumn("position", F.row_number().over(rank_window))
    totals = onset_counts.groupBy(F.expr("location AS place")).agg(
        F.expr("sum(onsets) AS total")
    )
    return (
        ranked.where(F.col("position") <= top)
        .join(totals, F.expr("location <=> place"))
        .selectExpr("name", "location", "position", "onsets", "onsets / total AS share")
    )


def chattering_alarms(
    spark: SparkSession, inputs: Inputs, window_seconds: int = 60, min_onsets: int = 3
) -> DataFrame:
    """Find alarms with at least ``min_onsets`` onsets in a sliding window, and their peak count."""
    window_counts = trailing_counts(
        onsets(read_table(spark, inputs, "active_alarms")), window_seconds
    )
    by_load = window_counts.groupBy("name", "load").agg(
        F.expr("sum(events) AS events"), F.expr("min(ts) AS first_ts")
    )
    return (
        by_load.groupBy("name")
        .agg(
            F.expr("sum(events) AS onsets"),
            F.expr(f"sum(if(load >= {min_onsets}, events, 0)) AS chatter_onsets"),
            F.expr("max(load) AS peak"),
            F.expr("max_by(first_ts, load) AS peak_ts"),
        )
        .where("chatter_onsets > 0")
    )


def delay_tuning(
    spark: SparkSession, inputs: Inputs, delays: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Count the onsets per alarm that each candidate delay (in seconds) would have suppressed.

    An on-delay suppresses episodes shorter than the delay. An off-delay merges episodes separated
    by less than the delay.
    """
    boundaries = span_boundaries(
        liveness_timeline(read_table(spark, inputs, "active_alarms"))
    )
    # The gap before a clear is the episode's duration; before an onset, the time between episodes.
    gaps = boundaries.running(previous_ts=last_before("ts")).rows.select(
        "name", "live", elapsed_micros("previous_ts", "ts").alias("gap")
    )
    delay_metrics = ", ".join(
        f"""struct({delay} AS delay_s,
                   count_if(live) AS onsets,
                   count_if(NOT live AND gap < {delay * MICROS_PER_SECOND}) AS on_delay_spared,
                   count_if(live AND gap < {delay * MICROS_PER_SECOND}) AS off_delay_spared)"""
        for delay in delays
    )
    per_alarm = gaps.groupBy("name").agg(F.expr(f"array({delay_metrics}) AS outcomes"))
    return per_alarm.selectExpr("name", "inline(outcomes)")


def activation_anomalies(
    spark: SparkSession,
    inputs: Inputs,
    baseline_days: int = 7,
    min_onsets: int = 10,
    factor: float = 2.0,
) -> DataFrame:
    """Flag days when an alarm's onset count exceeds ``factor`` times its recent daily maximum.

    Days whose baseline window begins before the start of the log are excluded.
    """
    activation_log = read_table(spark, inputs, "active_alarms")
    daily_counts = (
        onsets(activation_log)
        .groupBy("name", day_of())
        .agg(F.expr("count(*) AS onsets"))
    )
    baseline_window = f"""PARTITION BY name ORDER BY unix_date(day)
                   RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING"""
    first_eligible_day = activation_log.selectExpr(
        f"CAST(min(ts) AS DATE) + {baseline_days}"
    ).scalar()
    return daily_counts.selectExpr(
        "*",
        f"coalesce(sum(onsets) OVER ({baseline_window}), 0) AS baseline_total",
        f"coalesce(max(onsets) OVER ({baseline_window}), 0) AS baseline_max",
    ).where(
        F.expr(f"onsets >= {min_onsets} AND onsets > {factor} * baseline_max")
        & (F.col("day") >= first_eligible_day)
    )
