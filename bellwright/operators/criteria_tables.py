"""Intermediate stages of the alarm state computation, as tables of ``name`` and flags.

`alarm_state.current_states` computes the final result in one aggregation. These operators are for
consumers of the intermediate results, and for criteria that are stored as separate tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwright.functions.criteria import (
    flag_columns,
    struct_flags,
    merge_flags,
    subtract_flags,
)
from bellwright.functions.slots import (
    DELETED,
    alarm_flags,
    record_flags,
    slot_override_type,
)
from bellwright.model import OVERRIDE_FLAGS
from bellwright.operators.alarm_state import ALARM_JOIN, LIVE_OVERRIDE_COUNT
from bellwright.operators.changelog import compact, outer_join


def live_criteria(records: DataFrame) -> DataFrame:
    """Return one row per live slot, with its ``override_type`` and only its own flag set."""
    latest = compact(records.select("name", "slot", "seq", "setting"), ["name", "slot"])
    return latest.where(f"setting > {DELETED}").select(
        "name", slot_override_type(), *flag_columns(record_flags())
    )


def current_override_flags(overrides: DataFrame) -> DataFrame:
    """Return the flags and ``live_overrides`` count of every alarm that ever had an override."""
    return (
        ALARM_JOIN.summarize(overrides)
        .where("overridden_now")
        .select(
            "name",
            *flag_columns(alarm_flags()),
            F.expr(f"{LIVE_OVERRIDE_COUNT} AS live_overrides"),
        )
    )


def override_flag_history(overrides: DataFrame) -> DataFrame:
    """Return the changelog of `current_override_flags`.

    Each record subtracts the flag it replaces and adds its own, with one row per step.
    """
    steps_expr = f"""explode(array(if(setting_before > {DELETED}, 'subtract', NULL),
                              if(setting > {DELETED}, 'add', NULL))) AS step"""
    flags = merge_flags(
        subtract_flags(alarm_flags("before"), record_flags("setting_before")),
        record_flags("if(step = 'add', setting, NULL)"),
    )
    return (
        ALARM_JOIN.replay(overrides, order=["seq"])
        .rows.selectExpr("*", steps_expr)
        .where("step IS NOT NULL")
        .select(
            "seq",
            "step",
            "name",
            slot_override_type(),
            *flag_columns(flags, OVERRIDE_FLAGS),
        )
    )


def merge_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """Outer-join two tables of criteria values and set every flag that either side sets.

    ``value_name`` is the right value's name, falling back to the left one's. ``in_left`` and
    ``in_right`` indicate which sides contain the alarm.
    """
    return outer_join(l=left, r=right).select(
        "name",
        F.expr("coalesce(r.name, l.name) AS value_name"),
        *flag_columns(merge_flags(struct_flags("l"), struct_flags("r"))),
        F.expr("l IS NOT NULL AS in_left"),
        F.expr("r IS NOT NULL AS in_right"),
    )


def subtract_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """Clear each left value's fields, including its name, that the matching right value sets."""
    joined = left.selectExpr("name", "value AS l").join(
        right.selectExpr("name", "value AS r"), "name", "left"
    )
    return joined.select(
        "name",
        F.expr("if(r.name IS NULL, l.name, NULL) AS value_name"),
        *flag_columns(subtract_flags(struct_flags("l"), struct_flags("r"))),
    )
