"""Reports on state durations, state transitions and alarms that require operator attention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bellwright.functions.criteria import flag_columns, requires_attention
from bellwright.functions.names import normalize_name
from bellwright.functions.slots import alarm_flags, alarm_state
from bellwright.functions.times import (
    MICROS_PER_SECOND,
    day_of,
    elapsed_micros,
    period_number,
)
from bellwright.model import STATES
from bellwright.operators.alarm_log import union_logs, to_slot_records
from bellwright.operators.alarm_state import (
    ALARM_JOIN,
    LIVE_OVERRIDE_COUNT,
    attention_transitions,
    current_states,
    evaluate_states,
    state_periods,
    transitions,
)
from bellwright.operators.changelog import compact
from bellwright.operators.registrations import current_registrations
from bellwright.operators.timeline import Timeline, running_max, running_sum
from bellwright.sources.inputs import Inputs, read_logs
from bellwright.sources.outputs import Output
from bellwright.workspace import stage


def state_intervals(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the ``intervals`` history table, with one row per period an alarm spent in a state."""
    periods = state_periods(
        evaluate_states(to_slot_records(union_logs(read_logs(spark, inputs))))
    )
    return Output(spark, output).replace("intervals", periods)


def time_in_state(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sum the time alarms spent in each state, per location and day.

    Open periods are closed at the latest timestamp in the logs.
    """
    logs = read_logs(spark, inputs)
    log = union_logs(logs)
    periods = state_periods(evaluate_states(to_slot_records(log))).withColumn(
        "valid_to", F.coalesce("valid_to", log.selectExpr("max(ts)").scalar())
    )
    # Split each period into three date ranges: first day, full days in between, and last day.
    # Aggregate the ranges across alarms before exploding them into one row per day.
    date_ranges_expr = """stack(3, first, first, first + 1, last - 1, greatest(last, first + 1), last)
                AS (from_day, to_day)"""
    micros_per_day = elapsed_micros(
        "greatest(valid_from, CAST(from_day AS TIMESTAMP_NTZ))",
        "least(valid_to, CAST(from_day + 1 AS TIMESTAMP_NTZ))",
    )
    alarm_durations = (
        periods.selectExpr("*", "date(valid_from) AS first", "date(valid_to) AS last")
        .selectExpr("*", date_ranges_expr)
        .where("from_day <= to_day")
        .groupBy("name", "state", "from_day", "to_day")
        .agg(F.sum(micros_per_day).alias("micros"))
        .where("micros > 0")
    )
    return (
        alarm_durations.join(
            current_registrations(logs["registered"], "location"), "name", "left"
        )
        .groupBy("location", "state", "from_day", "to_day")
        .agg(
            F.expr("sum(CAST(micros AS DOUBLE)) AS micros"),
            F.expr("count(*) AS alarms"),
        )
        .selectExpr("*", "explode(sequence(0, datediff(to_day, from_day))) AS nights")
        .groupBy(F.expr("from_day + nights AS day"), "location", "state")
        .agg(
            F.expr(f"sum(micros) / {MICROS_PER_SECOND} AS seconds"),
            F.expr("sum(alarms) AS alarms"),
        )
    )


def state_transition_matrix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count transitions per state pair, with each pair's share of its ``from_state`` total.

    A null state (the alarm is not present) is reported as ``Absent``.
    """
    history = evaluate_states(to_slot_records(union_logs(read_logs(spark, inputs))))
    grouped_transitions = transitions(history).groupBy(
        F.expr("coalesce(state_before, 'Absent') AS from_state"),
        F.expr("coalesce(state, 'Absent') AS to_state"),
    )
    return grouped_transitions.agg(
        F.expr("count(*) AS transitions"), F.expr("count(DISTINCT name) AS alarms")
    ).selectExpr(
        "*", "transitions / sum(transitions) OVER (PARTITION BY from_state) AS share"
    )


def daily_state_census(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count total and unregistered alarms per state at the end of each day.

    An alarm is evaluated only on days when it has records, contributing -1 to its previous state
    and +1 to its new state. The daily counts are the running sum of these deltas.
    """
    daily_summary = ALARM_JOIN.summarize(
        to_slot_records(union_logs(read_logs(spark, inputs))), day_of()
    )
    alarm_window = "PARTITION BY name ORDER BY day"
    daily_snapshots = daily_summary.selectExpr(
        "name",
        "day",
        *(
            f"max_by({cell}_now, {cell}_seq) OVER ({alarm_window}) AS {cell}_then"
            for cell in ALARM_JOIN.cells
        ),
    )
    state_struct = F.struct(
        alarm_state("then").alias("state"),
        F.expr(f"if({alarm_flags('then')['registered']}, 0, 1) AS unregistered"),
    )
    deltas = (
        daily_snapshots.select("name", "day", state_struct.alias("entered"))
        .selectExpr("day", "entered", f"lag(entered) OVER ({alarm_window}) AS vacated")
        .selectExpr("day", "stack(2, entered, 1, vacated, -1) AS (standing, sign)")
        .groupBy("day", F.expr("standing.state AS moved"))
        .agg(
            F.expr("sum(sign) AS alarms"),
            F.expr("sum(sign * standing.unregistered) AS orphans"),
        )
    )
    # Emit a row for every (day, state) pair so counts carry forward when a state has no delta.
    dense_deltas = (
        deltas.selectExpr("*", f"explode(array{STATES}) AS state")
        .groupBy("day", "state")
        .agg(
            F.expr("sum(if(moved = state, alarms, 0)) AS alarms"),
            F.expr("sum(if(moved = state, orphans, 0)) AS unregistered"),
        )
    )
    state_window = Window.partitionBy("state").orderBy("day")
    return dense_deltas.withColumns(
        {
            col_name: F.sum(col_name).over(state_window)
            for col_name in ("alarms", "unregistered")
        }
    ).where("alarms > 0")


def state_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count current states per location and category, with subtotals per location and site."""
    logs = read_logs(spark, inputs)
    registrations = current_registrations(logs["registered"], "location", "category")
    base_counts = (
        current_states(to_slot_records(union_logs(logs)))
        .join(registrations, "name", "left")
        .groupBy("location", "category", "state")
        .count()
    )
    grouping_sets = [
        ["location", "category", "state"],
        ["location", "state"],
        ["state"],
    ]
    level_expr = """CASE WHEN grouping(location) = 1 THEN 'site'
                    WHEN grouping(category) = 1 THEN 'location' ELSE 'category' END"""
    return (
        base_counts.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.expr(f"{level_expr} AS level"), F.expr("sum(count) AS alarms"))
        .selectExpr(
            "level",
            *grouping_sets[0],
            "alarms",
            "alarms / sum(alarms) OVER (PARTITION BY level, location, category) AS share",
        )
    )


def operator_alarm_list(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List alarms that require attention, with their corrective action and point of contact.

    ``position`` ranks alarms within each location: highest priority first, then oldest first.
    """
    logs = read_logs(spark, inputs)
    history = evaluate_states(to_slot_records(union_logs(logs))).running(
        since=running_max("ts")
    )
    state_changes = transitions(history).select("name", "seq", "slot", "state", "since")
    actionable_alarms = compact(state_changes, ["name"], "struct(seq, slot)").where(
        requires_attention("state")
    )

    detail_cols = ["location", "priority", "correctiveaction", "pointofcontactusername"]
    registrations = current_registrations(logs["registered"], *detail_cols)
    enriched_alarms = stage(actionable_alarms.join(registrations, "name", "left"))
    location_queues = Timeline.of(
        enriched_alarms.selectExpr(
            "*", "struct(location) AS queue", "priority IS NULL AS unrated"
        ),
        key=["queue"],
        order=["unrated", "priority", "since", "name"],
    )
    ranked_alarms = location_queues.running(position=running_sum("1")).rows
    return ranked_alarms.select("name", "state", "since", *detail_cols, "position")


def operator_load(
    spark: SparkSession, inputs: Inputs, slot_minutes: int = 10, manageable: int = 10
) -> DataFrame:
    """Count annunciations (transitions that require attention) per current location and day.

    Unlike an onset count, this excludes activations suppressed by overrides. ``peak`` is the highest
    count in any ``slot_minutes`` bucket. A bucket is overloaded if its count exceeds ``manageable``.
    """
    logs = read_logs(spark, inputs)
    time_bucket = period_number("ts", slot_minutes * 60).alias("period")
    return (
        attention_transitions(evaluate_states(to_slot_records(union_logs(logs))))
        .groupBy("name", day_of(), time_bucket)
        .count()
        .join(current_registrations(logs["registered"], "location"), "name", "left")
        .groupBy("location", "day", "period")
        .agg(F.expr("sum(count) AS load"))
        .groupBy("location", "day")
        .agg(
            F.expr("sum(load) AS calls"),
            F.expr("max(load) AS peak"),
            F.expr(f"count_if(load > {manageable}) AS overloaded_slots"),
        )
    )


def orphan_alarms(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find alarms that are active or overridden but not registered.

    ``likely_name`` is a registered name that matches after trimming and case/Unicode normalization.
    """
    logs = read_logs(spark, inputs)
    orphans = (
        ALARM_JOIN.summarize(to_slot_records(union_logs(logs)))
        .select(
            "name",
            *flag_columns(alarm_flags(), ["registered", "active"]),
            F.expr(f"{LIVE_OVERRIDE_COUNT} AS live_overrides"),
        )
        .where("NOT registered AND (active OR live_overrides > 0)")
    )
    name_lookup = (
        current_registrations(logs["registered"])
        .groupBy(normalize_name("name").alias("folded"))
        .agg(F.min("name").alias("likely_name"))
    )
    return (
        orphans.withColumn("folded", normalize_name("name"))
        .join(name_lookup, "folded", "left")
        .select("name", "active", "live_overrides", "likely_name")
    )
