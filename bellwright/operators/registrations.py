"""Derive the alarm catalogue and its field-level changes from the registration log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwright.operators.alarm_log import IS_DEREGISTERED, filter_valid_records
from bellwright.operators.changelog import compact
from bellwright.operators.timeline import Timeline, last_before
from bellwright.schemas import REGISTRATION_FIELDS

# Maps each registration field to the path of its scalar value.
FIELD_PATHS = {
    name: "producer.kind" if name == "producer" else name
    for name in REGISTRATION_FIELDS
}


def current_registrations(registration_log: DataFrame, *fields: str) -> DataFrame:
    """Return ``name`` and the given payload fields of every live registration.

    Fields are projected before the shuffle, so large text fields are shuffled only if requested.
    """
    projected = filter_valid_records(registration_log).selectExpr(
        "name",
        "seq",
        f"{IS_DEREGISTERED} AS deleted",
        *(f"value.{name}" for name in fields),
    )
    return compact(projected, ["name"]).where("NOT deleted").select("name", *fields)


def field_changes(registration_log: DataFrame) -> DataFrame:
    """Return one row per field that differs between a registration and the live one it replaces."""
    timeline = Timeline.of(filter_valid_records(registration_log), ["name"], ["seq"])
    # Wrap the value in a struct so that `last_before` does not skip tombstones as nulls.
    with_previous = timeline.running_distinct(
        previous=last_before("struct(value)")
    ).rows
    comparisons = ", ".join(
        f"""struct('{name}' AS field,
                   CAST(previous.value.{path} AS STRING) AS old_value,
                   CAST(value.{path} AS STRING) AS new_value)"""
        for name, path in FIELD_PATHS.items()
    )
    return (
        with_previous.where("value IS NOT NULL AND previous.value IS NOT NULL")
        .select("seq", "ts", "name", F.expr(f"inline(array({comparisons}))"))
        .where("old_value IS DISTINCT FROM new_value")
        .select("seq", "field", "ts", "name", "old_value", "new_value")
    )
