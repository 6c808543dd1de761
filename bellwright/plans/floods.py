"""Alarm co-occurrence analysis: floods on an operator screen, and coactivated alarms."""

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.operators.coincidence import (
    coactivations,
    flood_members,
    onset_minutes,
    similar_groups,
)
from bellwright.operators.registrations import current_registrations
from bellwright.operators.spans import onsets
from bellwright.sources.inputs import Inputs, read_table
from bellwright.workspace import checkpoint


def alarm_floods(
    spark: SparkSession, inputs: Inputs, slot_minutes: int = 10, min_onsets: int = 10
) -> DataFrame:
    """Find the periods in which a screen had at least ``min_onsets`` onsets in every time bucket.

    ``first_alarm`` is the earliest alarm in a flood and the primary root cause candidate.
    """
    members = _read_flood_members(spark, inputs, slot_minutes, min_onsets)
    per_alarm = members.groupBy("screenpath", "flood_start", "flood_end", "name").agg(
        F.expr("sum(onsets) AS onsets"), F.expr("min(first) AS first")
    )
    return per_alarm.groupBy("screenpath", "flood_start", "flood_end").agg(
        F.expr("sum(onsets) AS onsets"),
        F.expr("count(*) AS alarms"),
        F.expr("min_by(name, first) AS first_alarm"),
    )


def flood_sequence_patterns(
    spark: SparkSession,
    inputs: Inputs,
    slot_minutes: int = 10,
    min_onsets: int = 10,
    one_in: int = 50,
) -> DataFrame:
    """Mine sequential patterns of categories' first onsets in floods to show fault propagation.

    A pattern such as ``Power>Cooling`` may have gaps. It is reported if it occurs in at least two
    floods and has a support of at least ``1 / one_in``.
    """
    members = _read_flood_members(spark, inputs, slot_minutes, min_onsets, "category")
    first_occurrence_expr = (
        "if(category IS NULL, NULL, struct(first, array(category) AS items))"
    )
    sequences = checkpoint(
        members.groupBy("screenpath", "flood_start", "category")
        .agg(F.expr("min(first) AS first"))
        .groupBy("screenpath", "flood_start")
        .agg(
            F.expr(
                f"sort_array(collect_list({first_occurrence_expr})).items AS sequence"
            )
        )
        .select("sequence")
    )
    flood_count, max_length = sequences.selectExpr(
        "count(*)", "max(size(sequence))"
    ).first()
    min_floods = max(2, math.ceil(flood_count / one_in))
    # PrefixSpan rounds minSupport * count up; subtract 0.5 to allow for floating-point error.
    prefix_span = PrefixSpan(
        minSupport=min(1.0, (min_floods - 0.5) / max(flood_count, 1)),
        maxPatternLength=max_length or 1,
    )
    return (
        prefix_span.findFrequentSequentialPatterns(sequences)
        .selectExpr(
            "array_join(flatten(sequence), '>') AS pattern",
            "size(sequence) AS length",
            "freq AS floods",
        )
        .where(f"length >= 2 AND floods >= {min_floods}")
    )


def coactivation_pairs(
    spark: SparkSession, inputs: Inputs, min_together: int = 3
) -> DataFrame:
    """Find same-screen alarm pairs whose onsets co-occur in at least ``min_together`` minutes.

    ``similarity`` is the Jaccard index of their onset minutes. Similar pairs that are not
    ``already_masked`` are candidates for masking.
    """
    registrations = current_registrations(
        read_table(spark, inputs, "registered_alarms"), "screenpath", "maskedby"
    )
    alarm_minutes = onset_minutes(
        onsets(read_table(spark, inputs, "active_alarms")), registrations
    )
    return coactivations(alarm_minutes, min_together).selectExpr(
        "name_a",
        "name_b",
        "a.screenpath",
        "together",
        "together / (a.minutes + b.minutes - together) AS similarity",
        "a.maskedby <=> name_b OR b.maskedby <=> name_a AS already_masked",
    )


def coactivation_groups(
    spark: SparkSession,
    inputs: Inputs,
    min_together: int = 3,
    min_similarity: float = 0.25,
) -> DataFrame:
    """Group alarms for review into the connected components of similar `coactivation_pairs`."""
    registrations = current_registrations(
        read_table(spark, inputs, "registered_alarms"), "screenpath"
    )
    alarm_minutes = onset_minutes(
        onsets(read_table(spark, inputs, "active_alarms")), registrations
    )
    return similar_groups(alarm_minutes, min_together, min_similarity)


def _read_flood_members(
    spark: SparkSession,
    inputs: Inputs,
    slot_minutes: int,
    min_onsets: int,
    *fields: str,
) -> DataFrame:
    registered = read_table(spark, inputs, "registered_alarms")
    return flood_members(
        onsets(read_table(spark, inputs, "active_alarms")),
        current_registrations(registered, "screenpath", *fields),
        slot_minutes * 60,
        min_onsets,
    )
