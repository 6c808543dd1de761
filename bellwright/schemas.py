"""Input table schemas, as mappings of column name to Spark SQL type."""

from collections.abc import Mapping

from bellwright.model import FLAGS


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def _to_struct_ddl(fields: Mapping[str, str]) -> str:
    return f"STRUCT<{to_ddl(fields)}>"


REGISTRATION_FIELDS = {
    "class": "STRING",
    "priority": "STRING",
    "category": "STRING",
    "location": "STRING",
    "producer": "STRUCT<kind STRING>",
    "rationale": "STRING",
    "correctiveaction": "STRING",
    "filterable": "BOOLEAN",
    "latching": "BOOLEAN",
    "maskedby": "STRING",
    "pointofcontactusername": "STRING",
    "screenpath": "STRING",
}
ACTIVATION_FIELDS = {"msg": "STRUCT<kind STRING>"}
OVERRIDE_FIELDS = {"msg": "STRUCT<kind STRING, comments STRING, oneshot BOOLEAN>"}
CRITERIA_FIELDS = {"name": "STRING", **dict.fromkeys(FLAGS, "BOOLEAN")}

# `seq` is the arrival order, `ts` is the producer timestamp, and a null `value` is a tombstone.
_RECORD_FIELDS = {"seq": "BIGINT", "ts": "TIMESTAMP_NTZ", "name": "STRING"}

TABLE_SCHEMAS = {
    "registered_alarms": {
        **_RECORD_FIELDS,
        "value": _to_struct_ddl(REGISTRATION_FIELDS),
    },
    "active_alarms": {**_RECORD_FIELDS, "value": _to_struct_ddl(ACTIVATION_FIELDS)},
    "overridden_alarms": {
        **_RECORD_FIELDS,
        "override_type": "STRING",
        "value": _to_struct_ddl(OVERRIDE_FIELDS),
    },
    "published_states": {**_RECORD_FIELDS, "value": "STRUCT<type STRING>"},
    "criteria_log": {
        **_RECORD_FIELDS,
        "side": "STRING",
        "value": _to_struct_ddl(CRITERIA_FIELDS),
    },
    "alarm_notes": {**_RECORD_FIELDS, "topic": "STRING", "value": "STRING"},
    "json_records": {
        "seq": "BIGINT",
        "ts": "TIMESTAMP_NTZ",
        "source": "STRING",
        "key_text": "STRING",
        "value_text": "STRING",
    },
    "wire_records": {
        "log_offset": "BIGINT",
        "ts": "TIMESTAMP_NTZ",
        "source": "STRING",
        "shard": "INT",
        "key_bytes": "BINARY",
        "value_bytes": "BINARY",
    },
    "wire_schemas": {
        "schema_id": "STRING",
        "subject": "STRING",
        "schema_version": "INT",
        "definition": "STRING",
    },
}
