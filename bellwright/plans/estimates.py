"""Approximate reports that accept a bounded error to shuffle only small, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.times import day_of
from bellwright.operators.alarm_log import union_logs
from bellwright.operators.registrations import current_registrations
from bellwright.operators.spans import spans, to_liveness_records, liveness_timeline
from bellwright.sources.inputs import Inputs, read_logs, read_table

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

# With this many counters, the frequent-items sketch's error is below 0.1% of the row count.
_TRACKED_NAMES = 4_000


def distinct_alarms_approx(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the number of distinct alarms raised per location, by day and by trailing week."""
    activations = to_liveness_records(read_table(spark, inputs, "active_alarms")).where(
        "live"
    )
    locations = current_registrations(
        read_table(spark, inputs, "registered_alarms"), "location"
    )
    # Hash the names because the sketch ignores empty strings.
    daily_sketches = (
        activations.groupBy("name")
        .agg(F.expr("collect_set(CAST(ts AS DATE)) AS days"))
        .join(locations, "name", "left")
        .selectExpr("location", "explode(days) AS day", "xxhash64(name) AS alarm")
        .groupBy("location", "day")
        .agg(F.hll_sketch_agg("alarm", _HLL_PRECISION).alias("sketch"))
    )
    week_window = "PARTITION BY location ORDER BY unix_date(day) RANGE 6 PRECEDING"
    return daily_sketches.selectExpr(
        "location",
        "day",
        "hll_sketch_estimate(sketch) AS day_alarms",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({week_window})) AS week_alarms",
    )


def episode_quantiles_approx(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the median and the 90th and 99th percentile of episode durations per category."""
    categories = current_registrations(
        read_table(spark, inputs, "registered_alarms"), "category"
    )
    episodes = spans(
        liveness_timeline(read_table(spark, inputs, "active_alarms")),
        details=categories,
    )
    quantiles = F.percentile_approx("duration_us", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        episodes.where("end_seq IS NOT NULL")
        .groupBy("category")
        .agg(F.expr("count(*) AS episodes"), quantiles.alias("q"))
        .selectExpr(
            "category", "episodes", "q[0] AS p50_us", "q[1] AS p90_us", "q[2] AS p99_us"
        )
    )


def heavy_alarms_approx(
    spark: SparkSession, inputs: Inputs, min_share: float = 0.0075
) -> DataFrame:
    """Find heavy hitters: alarms with about ``min_share`` or more of a day's rows in all logs."""
    records = union_logs(read_logs(spark, inputs)).where("name IS NOT NULL")
    # At most 1 / min_share names can reach the threshold; double that to allow for sketch error.
    top_k_expr = f"approx_top_k(name, {min(_TRACKED_NAMES, int(2 / min_share))}, {_TRACKED_NAMES})"
    return (
        records.groupBy(day_of())
        .agg(F.expr(f"{top_k_expr} AS heaviest"), F.expr("count(*) AS day_rows"))
        .selectExpr("day", "inline(heaviest) AS (name, rows_estimate)", "day_rows")
        .where(f"rows_estimate >= {min_share} * day_rows")
    )
