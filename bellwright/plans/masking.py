"""Jobs on the masking hierarchy, in which a registration's ``maskedby`` references its parent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.operators.chains import (
    descendant_counts,
    find_farthest_mark,
    find_cycles,
    find_last_flagged,
)
from bellwright.operators.changelog import compact
from bellwright.operators.forerunners import PrecursorThresholds, find_best_precursors
from bellwright.operators.registrations import current_registrations
from bellwright.operators.spans import (
    span_boundaries,
    onsets,
    to_liveness_records,
    liveness_timeline,
)
from bellwright.operators.timeline import Timeline, last_before
from bellwright.sources.inputs import Inputs, read_table
from bellwright.workspace import stage


def mask_hierarchy(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each registered alarm's root and depth in the masking hierarchy.

    The ``outcome`` is ``rooted``, ``dangling`` if the topmost alarm references an unregistered
    mask, or ``cycle`` if the chain leads into a cycle.
    """
    nodes = _read_mask_edges(spark, inputs).selectExpr(
        "*", "struct(name, parent IS NULL AS rooted) AS mark"
    )
    return find_farthest_mark(nodes).selectExpr(
        "name",
        "CASE WHEN endless THEN 'cycle' WHEN mark.rooted THEN 'rooted' ELSE 'dangling' END "
        "AS outcome",
        "mark.name AS top_alarm",
        "CAST(distance AS INT) AS depth",
    )


def mask_root_causes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each active alarm's likely root cause: the highest active alarm in its mask chain."""
    nodes = _alarms(spark, inputs)
    return (
        find_last_flagged(nodes)
        .join(nodes.where("flagged"), "name", "left_semi")
        .selectExpr("name", "found AS root_cause", "CAST(distance AS INT) AS distance")
    )


def mask_reach(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each mask's direct children, descendants and active descendants."""
    nodes = _alarms(spark, inputs)
    child_counts = (
        nodes.where("parent <> name")
        .groupBy(F.expr("parent AS name"))
        .agg(F.expr("count(*) AS children"))
    )
    return child_counts.join(descendant_counts(nodes), "name").selectExpr(
        "name",
        "children",
        "descendants",
        "flagged_descendants AS active_descendants",
        "CAST(max_distance AS INT) AS max_distance",
    )


def mask_effectiveness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each masked alarm's onsets and how many occurred while its mask was active.

    A mask with a low ratio of ``covered`` to ``onsets`` suppresses little and should be reviewed.
    """
    edges = stage(_read_mask_edges(spark, inputs).where("parent IS NOT NULL"))
    transitions = (
        span_boundaries(liveness_timeline(read_table(spark, inputs, "active_alarms")))
        .lookup(edges)
        .rows
    )
    # As-of join using one timeline per mask: its own onsets and clears, and its children's onsets.
    events = transitions.selectExpr(
        "seq",
        """stack(2, name, NULL, live,
                    if(live, parent, NULL), name, NULL) AS (mask, child, is_on)""",
    )
    timeline = Timeline.of(
        stage(events.where("mask IS NOT NULL")), ["mask"], ["seq", "is_on"]
    )
    onset_counts = (
        timeline.running(was_on=last_before("is_on", by="seq"))
        .rows.where("child IS NOT NULL")
        .groupBy(F.expr("child AS name"))
        .agg(F.expr("count(*) AS onsets"), F.expr("count_if(was_on) AS covered"))
    )
    return (
        edges.join(onset_counts, "name", "left")
        .fillna(0)
        .withColumnRenamed("parent", "maskedby")
    )


def mask_suggestions(
    spark: SparkSession,
    inputs: Inputs,
    min_leads: int = 3,
    min_lead_share: float = 0.8,
    min_lift: float = 10.0,
    max_lag_seconds: int = 30,
) -> DataFrame:
    """Suggest a mask for alarms that have none, using the alarm that consistently precedes them.

    A candidate must be on the same screen and precede, by up to ``max_lag_seconds``, at least
    ``min_leads`` of the alarm's onsets and ``min_lead_share`` of those it co-occurs with. The pair
    must also co-occur ``min_lift`` times as often as expected by chance, or a chattering alarm
    would mask everything. Candidates are ranked by most ``leads``, with ties broken by shortest
    lag to favour direct causes over indirect ones. ``confidence`` is the fraction of the alarm's
    onsets that the mask explains.

    All suggestions can be applied together: if they would form a cycle, among themselves or with
    existing edges, the lowest-confidence suggestion in the cycle is dropped.
    """
    registrations = stage(
        current_registrations(
            read_table(spark, inputs, "registered_alarms"), "screenpath", "maskedby"
        )
    )
    alarm_onsets = onsets(read_table(spark, inputs, "active_alarms"))
    thresholds = PrecursorThresholds(
        max_lag_seconds, min_leads, min_lead_share, min_lift
    )
    suggestions = stage(find_best_precursors(alarm_onsets, registrations, thresholds))

    edges = registrations.join(suggestions, "name", "left").selectExpr(
        "name", "coalesce(maskedby, forerunner) AS parent"
    )
    rejected_suggestions = (
        find_cycles(edges)
        .join(suggestions, "name")
        .groupBy("leader")
        .agg(F.expr("min(struct(confidence, leads, name)).name AS name"))
    )
    return suggestions.join(rejected_suggestions, "name", "left_anti").selectExpr(
        "name",
        "forerunner AS maskedby",
        "screenpath",
        "leads",
        "confidence",
        "lift",
        "mean_lag_s",
    )


def _read_mask_edges(spark: SparkSession, inputs: Inputs) -> DataFrame:
    registered = read_table(spark, inputs, "registered_alarms")
    return current_registrations(registered, "maskedby").withColumnRenamed(
        "maskedby", "parent"
    )


def _alarms(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every alarm that has a mask, is a mask or is active; active alarms are ``flagged``."""
    linked_nodes = (
        _read_mask_edges(spark, inputs)
        .where("parent IS NOT NULL")
        .selectExpr(
            "stack(2, name, parent, parent, NULL) AS (name, parent)", "false AS live"
        )
    )
    latest_liveness = compact(
        to_liveness_records(read_table(spark, inputs, "active_alarms")), ["name"]
    )
    return stage(
        linked_nodes.unionByName(
            latest_liveness.where("live").selectExpr("name", "NULL AS parent", "live")
        )
        .groupBy("name")
        .agg(F.expr("max(parent) AS parent"), F.expr("any(live) AS flagged"))
    )
