"""Override audits: impact, duration and policy compliance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.criteria import resolve_state, subtract_flags
from bellwright.functions.slots import (
    ACTIVE,
    DELETED,
    ONESHOT,
    OVERRIDE_SLOTS,
    SHELVED,
    SLOTS,
    alarm_flags,
    record_flags,
    slot_override_type,
)
from bellwright.operators.alarm_log import (
    LOG_KEYS,
    union_logs,
    to_slot_records,
    filter_valid_records,
)
from bellwright.operators.alarm_state import ALARM_JOIN
from bellwright.operators.changelog import live_records
from bellwright.operators.changelog_join import ARRIVAL_ORDER
from bellwright.operators.percentiles import exact_percentiles
from bellwright.operators.registrations import current_registrations
from bellwright.operators.spans import collapse_spans, spans, liveness_timeline
from bellwright.operators.timeline import Timeline, key_total, last_before, running_sum
from bellwright.sources.inputs import Inputs, read_logs, read_table
from bellwright.workspace import stage

_WAS_ACTIVE = f"if(slot = {ACTIVE}, live, NULL)"
_IS_ONSET = f"slot = {ACTIVE} AND live AND was_active IS NOT TRUE"
_IS_CLEAR = f"slot = {ACTIVE} AND NOT live AND was_active"


def override_removal_impact(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """For each live override, compute the state that its alarm would have without it."""
    summary = ALARM_JOIN.summarize(_read_activations_and_overrides(spark, inputs))
    stack_args = ", ".join(f"{slot}, {SLOTS[slot]}_now" for slot in OVERRIDE_SLOTS)
    return (
        summary.selectExpr(
            "*", f"stack({len(OVERRIDE_SLOTS)}, {stack_args}) AS (slot, setting)"
        )
        .where(f"setting > {DELETED}")
        .select(
            "name",
            slot_override_type(),
            resolve_state(alarm_flags()).alias("state"),
            resolve_state(subtract_flags(alarm_flags(), record_flags())).alias(
                "state_without"
            ),
        )
        .selectExpr("*", "state <> state_without AS deciding")
    )


def override_policy_violations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find live overrides that the alarm's registration forbids or whose payload type is wrong."""
    overridden = filter_valid_records(read_table(spark, inputs, "overridden_alarms"))
    # Replace the payload with its validation result to avoid shuffling its comments.
    payload_matches_expr = (
        "if(value IS NULL, NULL, value.msg.kind <=> concat(override_type, 'Alarm'))"
    )
    live_overrides = live_records(
        overridden.withColumn("value", F.expr(payload_matches_expr)),
        LOG_KEYS["overridden"],
    )
    registrations = current_registrations(
        read_table(spark, inputs, "registered_alarms"),
        "filterable",
        "latching",
        "maskedby",
    ).selectExpr("name", "filterable", "latching", "maskedby IS NOT NULL AS maskable")
    violation_rules = {
        "not_filterable": "override_type = 'Filtered' AND NOT filterable",
        "not_latching": "override_type = 'Latched' AND NOT latching",
        "no_mask_parent": "override_type = 'Masked' AND NOT maskable",
        "payload_mismatch": "NOT value",
    }
    violation_exprs = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in violation_rules.items()
    )
    return (
        live_overrides.join(registrations, "name", "left")
        .selectExpr(
            "name",
            "override_type",
            f"explode(array({violation_exprs})) AS violation",
            "seq",
        )
        .where("violation IS NOT NULL")
    )


def spent_oneshot_shelves(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find one-shot shelves that remained in effect after their alarm cleared.

    Such a shelve is not removed automatically, so it keeps suppressing activations. It is
    reported if it is ``still_live`` or if it suppressed any ``later_onsets``.
    """
    records = _read_activations_and_overrides(
        spark, inputs, "source = 'active' OR override_type = 'Shelved'"
    )
    timeline = Timeline.of(records, ["name"], ARRIVAL_ORDER).running_distinct(
        was_active=last_before(_WAS_ACTIVE, by="seq"),
        shelve_seq=last_before(f"if(slot = {SHELVED}, seq, NULL)", by="seq"),
        shelve_setting=last_before(f"if(slot = {SHELVED}, setting, NULL)", by="seq"),
    )
    shelves = (
        timeline.rows.where(f"shelve_setting = {ONESHOT}")
        .groupBy("name", "shelve_seq")
        .agg(
            F.expr(f"min(if({_IS_CLEAR}, seq, NULL)) AS spent_seq"),
            F.expr(f"min(if({_IS_ONSET}, seq, NULL)) AS first_onset"),
            F.expr(f"count_if({_IS_ONSET}) AS onsets"),
            F.expr(f"every(slot = {ACTIVE}) AS still_live"),
        )
    )
    # Onsets and clears alternate, so at most one onset comes before the first clear.
    later_onsets_expr = "onsets - if(first_onset < spent_seq, 1, 0) AS later_onsets"
    return shelves.selectExpr(
        "shelve_seq AS seq", "name", "spent_seq", later_onsets_expr, "still_live"
    ).where("spent_seq IS NOT NULL AND (still_live OR later_onsets > 0)")


def override_spans(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List every period in which an override was in effect, and count the onsets during it.

    The count is a difference of running totals, which avoids a range join of spans with onsets.
    """
    timeline = Timeline.of(
        _read_activations_and_overrides(spark, inputs), ["name"], ARRIVAL_ORDER
    )
    last_deletes = {
        f"deleted_{slot}": last_before(
            f"if(slot = {slot} AND NOT live, seq, NULL)", by="seq"
        )
        for slot in OVERRIDE_SLOTS
    }
    timeline = timeline.running_distinct(
        was_active=last_before(_WAS_ACTIVE, by="seq"), **last_deletes
    )
    with_onset_counts = timeline.running(
        onsets_so_far=running_sum(f"if({_IS_ONSET}, 1, 0)"),
        all_onsets=key_total(f"if({_IS_ONSET}, 1, 0)"),
    )
    last_delete_cases = " ".join(
        f"WHEN {slot} THEN deleted_{slot}" for slot in OVERRIDE_SLOTS
    )
    overrides = with_onset_counts.rows.where(f"slot <> {ACTIVE}").selectExpr(
        "*", f"CASE slot {last_delete_cases} END AS last_delete"
    )
    onset_count = F.expr(
        "min(if(live, all_onsets, onsets_so_far)) - min(onsets_so_far) AS onsets"
    )
    return collapse_spans(overrides, ["name", "slot"], onset_count).select(
        "start_seq",
        "name",
        slot_override_type(),
        "started",
        "end_seq",
        "ended",
        F.col("updates").alias("replacements"),
        "onsets",
    )


def latch_acknowledge_times(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute exact percentiles of the time to acknowledge latched alarms, by priority."""
    overridden = read_table(spark, inputs, "overridden_alarms")
    priorities = current_registrations(
        read_table(spark, inputs, "registered_alarms"), "priority"
    )
    latches = spans(
        liveness_timeline(overridden.where("override_type = 'Latched'")),
        details=priorities,
    )
    duration_counts = stage(
        latches.groupBy(F.struct("priority").alias("rating"), "duration_us").count()
    )
    totals = duration_counts.groupBy("rating").agg(
        F.expr("sum(if(duration_us IS NULL, 0, count)) AS acknowledged"),
        F.expr("sum(if(duration_us IS NULL, count, 0)) AS waiting"),
    )
    percentiles = exact_percentiles(
        duration_counts, "rating", "duration_us", p50_us=50, p90_us=90, max_us=100
    )
    return totals.join(percentiles, "rating", "left").selectExpr(
        "rating.priority", "* EXCEPT (rating)"
    )


def stale_conditions(
    spark: SparkSession, inputs: Inputs, min_hours: int = 24
) -> DataFrame:
    """Find activations and overrides that have been continuously live for at least ``min_hours``.

    Their age is measured against the latest timestamp in the two logs.
    """
    log = union_logs(read_logs(spark, inputs, ["active", "overridden"]))
    records = to_slot_records(log).selectExpr("*", f"setting > {DELETED} AS live")
    open_spans = spans(Timeline.of(records, ["name", "slot"], ["seq"])).where(
        "end_seq IS NULL"
    )
    return (
        open_spans.select(
            "*", slot_override_type(), log.selectExpr("max(ts)").scalar().alias("now")
        )
        .selectExpr(
            "name",
            "coalesce(override_type, 'Active') AS condition_type",
            "started AS since",
            "(now - started) div INTERVAL 1 HOUR AS age_hours",
        )
        .where(F.col("age_hours") >= min_hours)
    )


def _read_activations_and_overrides(
    spark: SparkSession, inputs: Inputs, wanted: str = "true"
) -> DataFrame:
    """Read activations and overrides matching ``wanted`` as slot records with a ``live`` flag."""
    log = union_logs(read_logs(spark, inputs, ["active", "overridden"])).where(wanted)
    return to_slot_records(log).selectExpr("*", f"setting > {DELETED} AS live")
