"""Flood detection and co-occurrence analysis for alarm onsets on the same operator screen.

The operators take onsets (``name, seq, ts``) and a catalogue with one row per alarm that holds its
``screenpath``. Onsets are pre-aggregated to one row per alarm and period before the catalogue
join, so a chattering alarm contributes at most one row per period to the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwright.functions.times import period_number, period_start
from bellwright.operators.components import connected_components
from bellwright.operators.hot_keys import SEGMENT
from bellwright.operators.overlaps import find_overlapping_pairs
from bellwright.operators.timeline import Timeline, skew_lookup_join
from bellwright.workspace import stage


def flood_members(
    onsets: DataFrame, catalogue: DataFrame, slot_seconds: int, min_onsets: int
) -> DataFrame:
    """Return the ``onsets`` count, ``first`` onset and flood bounds per alarm and flooded slot.

    A flood is a run of consecutive slots in each of which a screen has at least ``min_onsets``.
    """
    alarm_slot_counts = stage(
        onsets.groupBy("name", period_number("ts", slot_seconds).alias("slot"))
        .agg(F.expr("count(*) AS onsets"), F.expr("min(struct(ts, seq)) AS first"))
        .join(catalogue.where("screenpath IS NOT NULL"), "name")
    )
    # Gaps and islands: slot minus row number is constant within a run of consecutive slots.
    run_window = "OVER (PARTITION BY screenpath, run)"
    flooded_slots = (
        alarm_slot_counts.groupBy("screenpath", "slot")
        .agg(F.expr("sum(onsets) AS total"))
        .where(F.col("total") >= min_onsets)
        .selectExpr(
            "*",
            "slot - row_number() OVER (PARTITION BY screenpath ORDER BY slot) AS run",
        )
        .select(
            "screenpath",
            "slot",
            period_start(f"min(slot) {run_window}", slot_seconds).alias("flood_start"),
            period_start(f"max(slot) {run_window} + 1", slot_seconds).alias(
                "flood_end"
            ),
        )
    )
    members = (
        Timeline.of(alarm_slot_counts, ["screenpath", "slot"], ["name"])
        .lookup(flooded_slots)
        .rows
    )
    return members.where("flood_start IS NOT NULL").drop(SEGMENT)


def onset_minutes(onsets: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the distinct onset minutes of each alarm that is assigned to a screen."""
    minutes = onsets.select("name", period_number("ts", 60).alias("minute")).distinct()
    return stage(minutes.join(catalogue.where("screenpath IS NOT NULL"), "name"))


def coactivations(minutes: DataFrame, min_shared_minutes: int) -> DataFrame:
    """Return same-screen pairs ``name_a < name_b`` that share at least ``min_shared_minutes``.

    ``together`` counts the shared `onset_minutes`. The structs ``a`` and ``b`` hold each alarm's
    catalogue fields and its number of ``minutes``.
    """
    members = minutes.selectExpr("name", "struct(minute, screenpath) AS element")
    alarm_columns = minutes.drop("minute").columns
    alarms = stage(minutes.groupBy(*alarm_columns).agg(F.expr("count(*) AS minutes")))
    return _with_both(find_overlapping_pairs(members, min_shared_minutes), alarms)


def similar_groups(
    minutes: DataFrame, min_shared_minutes: int, min_similarity: float
) -> DataFrame:
    """Return each linked alarm's ``group_name``, ``group_size`` and number of ``links``.

    Alarms are linked if they are `coactivations` whose minutes have a Jaccard index of at least
    ``min_similarity``. Alarms with identical minutes are deduplicated into one weighted
    representative, so a screen whose alarms always trip together generates no pairs.
    """
    alarms = stage(
        minutes.groupBy("name", "screenpath")
        .agg(F.sort_array(F.collect_list("minute")).alias("times"))
        .where(F.size("times") >= min_shared_minutes)
        .selectExpr(
            "*", "unhex(sha2(concat(string(times), screenpath), 256)) AS likeness"
        )
    )
    representatives = stage(
        alarms.groupBy("likeness").agg(
            F.expr("min(name) AS name"),
            F.expr("count(*) AS weight"),
            F.expr("first(screenpath) AS screenpath"),
            F.expr("first(times) AS times"),
        )
    )
    members = representatives.selectExpr("*", "explode(times) AS minute").selectExpr(
        "name",
        "struct(minute, screenpath) AS element",
        f"floor(size(times) * {min_similarity}) AS needs",
    )
    nodes = representatives.selectExpr(
        "likeness", "name", "weight", "size(times) AS minutes"
    )
    edges = stage(
        _with_both(
            find_overlapping_pairs(members, min_shared_minutes), nodes.drop("likeness")
        )
        .where(
            F.expr("together / (a.minutes + b.minutes - together)") >= min_similarity
        )
        .selectExpr("name_a", "name_b", "a.weight AS weight_a", "b.weight AS weight_b")
    )
    neighbour_weights = (
        edges.selectExpr(
            "stack(2, name_a, weight_b, name_b, weight_a) AS (name, weight)"
        )
        .groupBy("name")
        .agg(F.expr("sum(weight) AS beyond"))
    )
    assignments = stage(
        nodes.join(neighbour_weights, "name", "left")
        .join(connected_components(edges), "name", "left")
        .selectExpr(
            "likeness",
            "weight",
            "coalesce(least, name) AS group_name",
            f"coalesce(beyond, 0) + if({min_similarity} <= 1, weight - 1, 0) AS links",
        )
        .where("links > 0")
    )
    group_sizes = assignments.groupBy("group_name").agg(
        F.expr("sum(weight) AS group_size")
    )
    assignments = skew_lookup_join(
        assignments, group_sizes, "group_name", along="likeness"
    )
    return (
        skew_lookup_join(
            alarms.select("name", "likeness"), assignments, "likeness", along="name"
        )
        .where("links IS NOT NULL")
        .select("name", "group_name", "group_size", "links")
    )


def _with_both(pairs: DataFrame, alarms: DataFrame) -> DataFrame:
    """Join each pair to the rows of its two alarms, added as the structs ``a`` and ``b``."""
    for side in "ab":
        side_alarms = alarms.selectExpr(f"name AS name_{side}", f"struct(*) AS {side}")
        pairs = pairs.join(side_alarms, f"name_{side}")
    return pairs
