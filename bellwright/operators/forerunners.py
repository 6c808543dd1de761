"""Precursor detection: for each alarm, find the alarm on the same screen that best predicts it.

Comparing all alarms with nearby onsets is quadratic when a large screen floods. Each onset is
therefore first matched with the immediately preceding one, which prunes the search:

- An alarm with too few onsets that follow another onset has no precursor.
- If the immediately preceding alarm is always the same, no other can lead more often or with a
  shorter lag. Only that pair is scored.

Only the alarms that remain unresolved are compared with all alarms that have nearby onsets.

The search shuffles the onsets several times, so it keeps rows compact: alarms and screens use
numeric IDs, and ``times`` holds millisecond offsets from the start of the ``slot``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.functions.times import micros
from bellwright.operators.changelog import compact
from bellwright.operators.overlaps import join_group_sizes, salted_element_join
from bellwright.operators.timeline import Timeline, last_before, skew_lookup_join
from bellwright.workspace import stage, stage_and_count


@dataclass(frozen=True)
class PrecursorThresholds:
    """Thresholds that an alarm must meet to qualify as a precursor of another.

    A candidate ``leads`` an onset if it has its own onset up to ``max_lag_seconds`` earlier, and is
    ``together`` with it if it has one within that lag on either side. Times have millisecond
    precision. ``lift`` is the ratio of observed co-occurrences to those expected if the alarms
    were independent.
    """

    max_lag_seconds: int
    min_leads: int
    min_lead_share: float
    min_lift: float

    @property
    def max_lag_ms(self) -> int:
        return 1000 * self.max_lag_seconds

    @property
    def enough_leads(self) -> str:
        return f"leads >= {max(self.min_leads, 1)}"

    @property
    def convincing(self) -> str:
        return f"leads >= {self.min_lead_share} * together AND lift >= {self.min_lift}"


def find_best_precursors(
    onsets: DataFrame, catalogue: DataFrame, thresholds: PrecursorThresholds
) -> DataFrame:
    """For each unmasked alarm, return the qualifying ``forerunner`` with the most ``leads``.

    Ties are broken by the shorter ``mean_lag_s``, then by the greater name. ``confidence`` is the
    fraction of the alarm's onsets that the precursor leads. The catalogue provides ``screenpath``
    and ``maskedby``, keyed by name.
    """
    alarms = _index_alarms(catalogue)
    slots = stage(
        onsets.select("name", micros("ts").alias("time"))
        .groupBy("name", F.expr(f"time div {1000 * thresholds.max_lag_ms} AS slot"))
        .agg(F.expr(f"collect_set(time div 1000 % {thresholds.max_lag_ms}) AS times"))
        .join(alarms, "name")
        .selectExpr(
            "number AS alarm",
            "screen",
            "unmasked",
            "slot",
            "times",
            "sum(size(times)) OVER (PARTITION BY name) AS onsets",
        )
    )
    slot_span = F.lit(
        slots.selectExpr("double(max(slot) - min(slot) + 1)").first()[0]
    ).cast("double")
    best_pairs = _select_best_candidates(
        slots.where(F.col("onsets") >= thresholds.min_leads), slot_span, thresholds
    )
    return (
        best_pairs.join(
            alarms.selectExpr("number AS host", "name AS forerunner"), "host"
        )
        .join(alarms.selectExpr("number AS alarm", "name", "screenpath"), "alarm")
        .select(
            "name",
            "forerunner",
            "screenpath",
            *best_pairs.drop("alarm", "host").columns,
        )
    )


def _index_alarms(catalogue: DataFrame) -> DataFrame:
    """Assign each alarm on a screen an ID in name order (``number``) and a ``screen`` ID."""
    alarms = stage(
        catalogue.where("screenpath IS NOT NULL")
        .selectExpr("name", "screenpath", "maskedby IS NULL AS unmasked")
        .orderBy("name")
        .withColumn("number", F.monotonically_increasing_id())
    )
    screens = alarms.groupBy("screenpath").agg(F.min("number").alias("screen"))
    return stage(alarms.join(screens, "screenpath"))


def _select_best_candidates(
    slots: DataFrame, slot_span: Column, thresholds: PrecursorThresholds
) -> DataFrame:
    """Return each ``alarm``'s best precursor as ``host``, with the pair's metrics."""
    followers = stage(
        slots.join(_candidate_followers(slots, thresholds), "alarm").drop("unmasked")
    )
    nearest_pairs = followers.where("nearest IS NOT NULL").selectExpr(
        "alarm", "onsets", "times", "struct(nearest AS owner, slot) AS element"
    )
    nearest_pairs = skew_lookup_join(
        nearest_pairs,
        _join_nearby_onsets(slots, "alarm", nearest_pairs, thresholds),
        "element",
        along="alarm",
    )
    resolved = stage(_score_pairs(nearest_pairs, slot_span, thresholds))
    unresolved, (unresolved_count,) = stage_and_count(
        followers.join(resolved, "alarm", "left_anti").selectExpr(
            "alarm", "onsets", "times", "struct(screen AS owner, slot) AS element"
        ),
        "true",
    )
    if not unresolved_count:
        return resolved
    nearby = stage(_join_nearby_onsets(slots, "screen", unresolved, thresholds))
    group_sizes = stage(
        nearby.groupBy("element").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    all_pairs = salted_element_join(
        join_group_sizes(unresolved, group_sizes, "alarm"),
        join_group_sizes(nearby, group_sizes, "host"),
    )
    candidates = _score_pairs(all_pairs, slot_span, thresholds)
    return resolved.union(
        compact(candidates, ["alarm"], "struct(leads, -mean_lag_s, host)")
    )


def _join_nearby_onsets(
    slots: DataFrame,
    key_column: str,
    targets: DataFrame,
    thresholds: PrecursorThresholds,
) -> DataFrame:
    """For each target ``element``, return each nearby alarm (``host``) and its onsets (``others``).

    An element combines a slot with a ``key_column`` value, either an alarm or a screen. The slot
    length equals the maximum lag, so an onset only has to be compared with three slots. Only slots
    near a target are replicated, with their times shifted to offsets from the target slot's start.
    """
    required_slots = (
        targets.selectExpr("element.*", "explode(sequence(-1, 1)) AS step")
        .groupBy(F.expr("struct(owner, slot + step AS slot) AS element"))
        .agg(F.expr("bit_or(shiftleft(1, step + 1)) AS steps"))
    )
    candidate_slots = slots.selectExpr(
        f"struct({key_column} AS owner, slot) AS element",
        "alarm AS host",
        "onsets",
        "times",
    )
    shifted_times = f"transform(times, time -> time + step * {thresholds.max_lag_ms}L)"
    return (
        skew_lookup_join(candidate_slots, required_slots, "element", along="host")
        .where("steps IS NOT NULL")
        .selectExpr("*", "explode(sequence(-1, 1)) AS step")
        .where("bit_get(steps, step + 1) = 1")
        .groupBy(
            F.expr("struct(element.owner, element.slot - step AS slot) AS element"),
            "host",
            F.expr("onsets AS host_onsets"),
        )
        .agg(F.expr(f"flatten(collect_list({shifted_times})) AS others"))
    )


def _candidate_followers(
    slots: DataFrame, thresholds: PrecursorThresholds
) -> DataFrame:
    """Return the unmasked alarms that may have a precursor.

    ``nearest`` is the immediately preceding alarm if it is always the same one, otherwise null.
    """
    onsets = slots.selectExpr("*", "explode(times) AS within").selectExpr(
        "screen",
        "alarm",
        "unmasked",
        f"slot * {thresholds.max_lag_ms} + within AS time",
    )
    # An instant row sorts after the onsets with the same timestamp, so they only match earlier ones.
    instants = onsets.groupBy("screen", "time").agg(F.max("alarm").alias("alarm"))
    unmasked = onsets.where("unmasked").select(*instants.columns)
    events = unmasked.selectExpr("*", "false AS is_instant").union(
        instants.selectExpr("*", "true")
    )
    return (
        Timeline.of(stage(events), ["screen"], ["time", "is_instant", "alarm"])
        .running(
            previous=last_before("if(is_instant, struct(time, alarm), NULL)", by="time")
        )
        .rows.where(
            f"NOT is_instant AND time - previous.time <= {thresholds.max_lag_ms}"
        )
        .groupBy("alarm")
        .agg(
            F.expr("count(*) AS leads"),
            F.expr("min(previous.alarm) AS least"),
            F.expr("max(previous.alarm) AS greatest"),
        )
        .where(thresholds.enough_leads)
        .selectExpr("alarm", "if(least = greatest, least, NULL) AS nearest")
    )


def _score_pairs(
    pairs: DataFrame, slot_span: Column, thresholds: PrecursorThresholds
) -> DataFrame:
    """Score ``alarm, host`` pairs from their per-slot rows and keep those meeting the thresholds."""
    max_lag_ms = thresholds.max_lag_ms
    gaps = "transform(times, time -> time - array_max(filter(others, other -> other < time)))"
    return (
        pairs.where("alarm <> host")
        .selectExpr(
            "*",
            f"filter({gaps}, gap -> gap <= {max_lag_ms}) AS lags",
            f"filter(times, time -> exists(others, other -> abs(other - time) <= {max_lag_ms})) AS met",
        )
        .groupBy("alarm", "onsets", "host", "host_onsets")
        .agg(
            F.expr("sum(size(met)) AS together"),
            F.expr("sum(size(lags)) AS leads"),
            F.expr("sum(aggregate(lags, 0L, (total, gap) -> total + gap)) AS lagged"),
        )
        .where(thresholds.enough_leads)
        .withColumn("span", slot_span)
        .selectExpr(
            "alarm",
            "host",
            "together",
            "leads",
            "leads / onsets AS confidence",
            "together * span / 2 / onsets / host_onsets AS lift",
            "lagged / leads / 1000 AS mean_lag_s",
        )
        .where(thresholds.convincing)
    )
