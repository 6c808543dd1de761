"""Jobs that expose the intermediate stages from logs to state, and that process stored criteria."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.criteria import (
    criteria_line,
    flag_columns,
    struct_flags,
    set_name_from_key,
    resolve_state,
)
from bellwright.functions.slots import DELETED, alarm_flags, alarm_present, record_flags
from bellwright.model import FLAGS, OVERRIDE_FLAGS, SOURCES
from bellwright.operators.alarm_log import union_logs, to_slot_records
from bellwright.operators.alarm_state import ALARM_JOIN, current_states
from bellwright.operators.changelog import live_records
from bellwright.operators.criteria_tables import (
    live_criteria,
    merge_tables,
    override_flag_history,
    current_override_flags,
    subtract_tables,
)
from bellwright.sources.inputs import Inputs, read_logs, read_table


def registered_criteria(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Map each live registration to criteria with only ``registered`` set."""
    return live_criteria(_read_slot_records(spark, inputs, "registered")).drop(
        "override_type"
    )


def active_criteria(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Map each live activation to criteria with only ``active`` set."""
    return live_criteria(_read_slot_records(spark, inputs, "active")).drop(
        "override_type"
    )


def override_criteria(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Map each live override to criteria with the flag of its type set."""
    return live_criteria(_read_slot_records(spark, inputs, "overridden"))


def shelved_criteria(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify every Shelved override record as one-shot, continuous or neither."""
    shelved_log = union_logs(read_logs(spark, inputs, ["overridden"])).where(
        "override_type = 'Shelved'"
    )
    mode_cols = flag_columns(record_flags(), ["oneshot_shelved", "continuous_shelved"])
    deleted_col = F.expr(f"setting = {DELETED} AS deleted")
    return (
        to_slot_records(shelved_log)
        .select("seq", "name", deleted_col, *mode_cols)
        .distinct()
    )


def aggregate_overrides(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate live overrides into one row of flags per alarm, retained after all are deleted."""
    flags = current_override_flags(_read_slot_records(spark, inputs, "overridden"))
    return flags.select("name", *OVERRIDE_FLAGS, "live_overrides")


def retract_overrides(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each alarm's override flags after every retraction and addition."""
    return override_flag_history(_read_slot_records(spark, inputs, "overridden"))


def join_registered_active(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the full outer join of the registration and activation criteria."""
    return current_states(
        _read_slot_records(spark, inputs, "registered", "active")
    ).select("name", *FLAGS)


def join_overrides(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Outer join override flags to `join_registered_active`; ``sides`` is the join indicator."""
    flags = alarm_flags()
    sides_expr = f"""CASE WHEN overridden_now IS NULL THEN 'base'
                     WHEN {flags["registered"]} OR {flags["active"]} THEN 'both'
                     ELSE 'override' END AS sides"""
    joined = ALARM_JOIN.summarize(_read_slot_records(spark, inputs, *SOURCES)).where(
        alarm_present()
    )
    return joined.select("name", F.expr(sides_expr), *flag_columns(flags))


def compute_state(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve every record of the criteria log to its state, which is null for a tombstone."""
    state = resolve_state(struct_flags("value"), present="value IS NOT NULL")
    return (
        read_table(spark, inputs, "criteria_log")
        .select("seq", state.alias("state"))
        .distinct()
    )


def format_criteria(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Render every value of the criteria log, with its state, as one line of text."""
    records = read_table(spark, inputs, "criteria_log").where("value IS NOT NULL")
    line = criteria_line("value.name", struct_flags("value"))
    return records.select("seq", line.alias("line")).distinct()


def key_into_value(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Copy each criteria record's key into its value, so that the value is self-contained."""
    records = read_table(spark, inputs, "criteria_log").where("value IS NOT NULL")
    enriched = records.where("name IS NOT NULL").withColumn(
        "value", set_name_from_key("value", "name")
    )
    return enriched.select(
        "seq", F.expr("value.name AS value_name"), *flag_columns(struct_flags("value"))
    ).distinct()


def merge_criteria(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge the left and right tables of the criteria log with a logical OR on each flag."""
    return merge_tables(*_read_criteria_sides(spark, inputs)).drop(
        "in_left", "in_right"
    )


def subtract_criteria(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Clear each flag in the left table of the criteria log that is set in the right table."""
    return subtract_tables(*_read_criteria_sides(spark, inputs))


def _read_slot_records(spark: SparkSession, inputs: Inputs, *sources: str) -> DataFrame:
    return to_slot_records(union_logs(read_logs(spark, inputs, sources)))


def _read_criteria_sides(spark: SparkSession, inputs: Inputs) -> list[DataFrame]:
    log = read_table(spark, inputs, "criteria_log").where("name IS NOT NULL")
    return [live_records(log.where(f"side = '{side}'")) for side in ("left", "right")]
