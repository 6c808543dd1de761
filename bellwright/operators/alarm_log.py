"""Union the three alarm logs and validate their records."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from bellwright.functions.slots import slot_number, slot_setting
from bellwright.model import OVERRIDE_TYPES, RejectedRecordError

# Primary key columns of each log's table.
LOG_KEYS = {
    "registered": ("name",),
    "active": ("name",),
    "overridden": ("name", "override_type"),
}

QUARANTINE_SCHEMA = (
    "source STRING, seq BIGINT, ts TIMESTAMP_NTZ, name STRING, override_type STRING, "
    "deleted BOOLEAN, payload STRING, reason STRING"
)

IS_KNOWN_TYPE = f"override_type IN {tuple(OVERRIDE_TYPES)}"
IS_VALID_RECORD = f"name IS NOT NULL AND (source <> 'overridden' OR {IS_KNOWN_TYPE})"

# A null check on a struct makes the scan read all its fields, including long strings, unless the
# query references a specific field. Reference a small one to enable nested column pruning.
IS_DEREGISTERED = "(value IS NULL AND value.latching IS NOT TRUE)"

_IS_INVALID_TYPE = (
    f"source = 'overridden' AND (override_type IS NULL OR NOT {IS_KNOWN_TYPE})"
)
_IS_REJECTED = f"name IS NULL OR ({_IS_INVALID_TYPE})"
_INVALID_TYPE_REASON = "if(override_type IS NULL, 'null_type', 'unknown_type')"


def shelve_mode(kind: str, oneshot: str) -> str:
    """Build SQL that returns ``oneshot`` for a Shelved key with a ShelvedAlarm payload, else null."""
    return f"if(override_type = 'Shelved' AND {kind} = 'ShelvedAlarm', {oneshot}, NULL)"


def union_logs(
    logs: Mapping[str, DataFrame],
    registration: Sequence[str] = (),
    for_quarantine: bool = False,
) -> DataFrame:
    """Union typed logs, keyed by source, without dropping records. Also supports streaming input.

    The output columns are ``source, seq, ts, name, override_type, deleted, oneshot``. If
    ``registration`` lists payload fields, registration records include those fields and their
    ``seq`` in a ``registration`` struct, whose fields are all null for a tombstone.
    ``for_quarantine`` adds the full ``payload`` of invalid records as JSON.
    """
    normalized_logs = []
    for source, log in logs.items():
        log = log.selectExpr("*", f"'{source}' AS source")
        if source == "overridden":
            oneshot = shelve_mode("value.msg.kind", "value.msg.oneshot")
        else:
            oneshot = "CAST(NULL AS BOOLEAN)"
            log = log.selectExpr("*", "CAST(NULL AS STRING) AS override_type")
        is_deleted = IS_DEREGISTERED if source == "registered" else "value IS NULL"
        derived_cols = [f"{is_deleted} AS deleted", f"{oneshot} AS oneshot"]
        if registration and source == "registered":
            fields = ", ".join(f"value.{name} AS {name}" for name in registration)
            derived_cols.append(
                f"struct(if(value IS NULL, NULL, seq) AS seq, {fields}) AS registration"
            )
        if for_quarantine:
            derived_cols.append(f"if({_IS_REJECTED}, to_json(value), NULL) AS payload")
        normalized_logs.append(
            log.selectExpr(
                "source", "seq", "ts", "name", "override_type", *derived_cols
            )
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), normalized_logs
    )


def filter_valid_records(log: DataFrame) -> DataFrame:
    """Filter a typed log to records with a non-null name and, for overrides, a known type."""
    named_records = log.where("name IS NOT NULL")
    return (
        named_records.where(IS_KNOWN_TYPE)
        if "override_type" in log.columns
        else named_records
    )


def to_slot_records(log: DataFrame) -> DataFrame:
    """Convert the valid records of a unioned log to ``slot`` and ``setting`` form."""
    return (
        log.where(IS_VALID_RECORD)
        .select("*", slot_number(), slot_setting())
        .drop("source", "override_type", "deleted", "oneshot", "payload")
    )


def rejected_records(log: DataFrame) -> DataFrame:
    """Return the distinct records `to_slot_records` drops from a unioned log, with a ``reason``."""
    return (
        log.where(_IS_REJECTED)
        .drop("oneshot")
        .selectExpr(
            "*", f"if(name IS NULL, 'null_name', {_INVALID_TYPE_REASON}) AS reason"
        )
        .distinct()
    )


def invalid_type_overrides(log: DataFrame) -> DataFrame:
    """Return the overrides in a unioned log whose type is null or unknown, with a ``reason``."""
    return (
        log.where(_IS_INVALID_TYPE)
        .drop("oneshot")
        .selectExpr("*", f"{_INVALID_TYPE_REASON} AS reason")
    )


def require_known_types(log: DataFrame) -> None:
    """Raise if a unioned log has a null or unknown override type, reporting one invalid record."""
    invalid_record = invalid_type_overrides(log).first()
    if invalid_record:
        raise RejectedRecordError(
            f"unknown override type {invalid_record.override_type!r} "
            f"for alarm {invalid_record.name!r} at seq {invalid_record.seq}"
        )
