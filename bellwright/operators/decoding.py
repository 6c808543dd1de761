"""Deserialization of Avro frames and JSON text into typed columns.

Both decoders add ``status``, ``name``, ``override_type`` and the `PAYLOAD` columns. The status is
the first match among ``bad_key``, ``bad_type``, ``tombstone``, ``bad_value`` and ``ok``. Only a
null raw value is a tombstone, so a corrupt record can never delete an alarm.
"""

from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from bellwright.functions import avro
from bellwright.functions.json_text import get_typed_field, parse_json_object
from bellwright.model import SOURCES, RejectedRecordError
from bellwright.operators.alarm_log import (
    IS_KNOWN_TYPE,
    LOG_KEYS,
    shelve_mode,
    to_slot_records,
)
from bellwright.schemas import REGISTRATION_FIELDS, to_ddl

# Pickle the Avro reader by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro)

_REGISTRATION_SCALARS = {
    name: sql_type
    for name, sql_type in REGISTRATION_FIELDS.items()
    if name != "producer"
}
PAYLOAD = {
    "kind": "STRING",
    "comments": "STRING",
    "oneshot": "BOOLEAN",
    **_REGISTRATION_SCALARS,
}

# JSON path of each payload column within the record value, by source.
_JSON_PATHS = {
    "registered": {
        "kind": "producer.kind",
        **{name: name for name in _REGISTRATION_SCALARS},
    },
    "active": {"kind": "msg.kind"},
    "overridden": {
        "kind": "msg.kind",
        "comments": "msg.comments",
        "oneshot": "msg.oneshot",
    },
}

# The payload columns on which an alarm's state depends.
STATE_PAYLOAD = ("kind", "oneshot")

IS_ACCEPTED = "status IN ('ok', 'tombstone')"


def decode_wire(
    records: DataFrame,
    registry: avro.Registry,
    payload_columns: Collection[str] = tuple(PAYLOAD),
) -> DataFrame:
    """Decode ``key_bytes`` and ``value_bytes``, each with the schema referenced in its header.

    Override keys are framed records; other keys are the name in UTF-8. Records are always fully
    validated, but only the requested ``payload_columns`` are returned.
    """
    key_schema = StructType.fromDDL("name STRING, type STRING")
    fields = [name for name in payload_columns if name != "kind"]
    payload_schema = StructType.fromDDL(
        to_ddl({name: PAYLOAD[name] for name in ["kind", *fields]})
    )
    payload_paths = {
        f"{parent}{name}": name for parent in ("", "msg.") for name in fields
    }
    decode_specs = {
        "key": (to_arrow_type(key_schema), {"name": "name", "type": "type"}),
        "value": (
            to_arrow_type(payload_schema),
            {"msg": "kind", "producer": "kind"} | payload_paths,
        ),
    }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = batch["source"].cast(pa.string())
            for part, (result_type, paths) in decode_specs.items():
                subjects = pc.binary_join_element_wise(sources, part, "-")
                frames = batch[f"{part}_bytes"]
                decoded = avro.decode_frames(
                    frames, subjects, registry, result_type, paths
                )
                batch = batch.append_column(f"_{part}", decoded)
            yield batch

    decoded_fields = [
        StructField("_key", key_schema),
        StructField("_value", payload_schema),
    ]
    decoded = records.mapInArrow(
        decode_batches, StructType([*records.schema, *decoded_fields])
    )
    plain_key = "try_validate_utf8(CAST(key_bytes AS STRING))"
    return _with_decode_status(decoded, records.columns, plain_key, "value_bytes")


def decode_json(records: DataFrame) -> DataFrame:
    """Decode ``key_text`` and ``value_text``. Fields of the wrong JSON type become null.

    Override keys are objects with ``name`` and ``type``; other keys are the plain name.
    """
    payload_exprs = []
    for name, sql_type in PAYLOAD.items():
        when_clauses = " ".join(
            f"WHEN '{source}' THEN {get_typed_field('_value', paths[name], sql_type)}"
            for source, paths in _JSON_PATHS.items()
            if name in paths
        )
        payload_exprs.append(f"CASE source {when_clauses} END AS {name}")
    key_exprs = [
        f"{get_typed_field('_key', name, 'STRING')} AS {name}"
        for name in ("name", "type")
    ]
    value_paths = [path for paths in _JSON_PATHS.values() for path in paths.values()]

    parsed_columns = {
        "_key": parse_json_object(
            "if(source = 'overridden', key_text, NULL)", ["name", "type"]
        ),
        "_value": parse_json_object("value_text", value_paths),
    }
    typed_columns = {
        "_key": F.expr(f"struct({', '.join(key_exprs)})"),
        "_value": F.expr(
            f"if(_value IS NULL, NULL, struct({', '.join(payload_exprs)}))"
        ),
    }
    decoded = records.withColumns(parsed_columns).withColumns(typed_columns)
    return _with_decode_status(decoded, records.columns, "key_text", "value_text")


def _with_decode_status(
    decoded: DataFrame, input_columns: list[str], plain_key: str, raw_value: str
) -> DataFrame:
    """Derive the status from the structs ``_key`` and ``_value``, each null if undecodable."""
    with_keys = decoded.selectExpr(
        "*",
        f"""CASE WHEN source = 'overridden' THEN _key.name
                 WHEN source IN {SOURCES} THEN {plain_key} END AS name""",
        "if(source = 'overridden' AND _key.name IS NOT NULL, _key.type, NULL) AS override_type",
    )
    with_status = with_keys.selectExpr(
        "*",
        f"""CASE WHEN name IS NULL THEN 'bad_key'
                 WHEN source = 'overridden' AND ({IS_KNOWN_TYPE}) IS NOT TRUE THEN 'bad_type'
                 WHEN {raw_value} IS NULL THEN 'tombstone'
                 WHEN _value IS NULL THEN 'bad_value'
                 ELSE 'ok' END AS status""",
    )
    fields = decoded.schema["_value"].dataType.names
    payload_exprs = [
        f"if(status = 'ok', _value.{name}, NULL) AS {name}" for name in fields
    ]
    return with_status.selectExpr(
        *input_columns, "status", "name", "override_type", *payload_exprs
    )


def undecodable(decoded: DataFrame) -> DataFrame:
    """Return the rejected records in raw form, with the status as their ``reason``."""
    return (
        decoded.where(f"NOT {IS_ACCEPTED}")
        .drop(*PAYLOAD)
        .withColumnRenamed("status", "reason")
    )


def require_decodable(decoded: DataFrame) -> None:
    """Raise `RejectedRecordError` with an example record if any record was rejected."""
    rejected_record = undecodable(decoded).drop("value_bytes", "value_text").first()
    if rejected_record:
        raise RejectedRecordError(f"undecodable record: {rejected_record.asDict()}")


def decoded_slot_records(decoded: DataFrame, *order_exprs: str) -> DataFrame:
    """Convert accepted records to slot records with the given ordering columns or expressions."""
    log = decoded.where(IS_ACCEPTED).selectExpr(
        *order_exprs,
        "source",
        "name",
        "override_type",
        "status = 'tombstone' AS deleted",
        f"{shelve_mode('kind', 'oneshot')} AS oneshot",
    )
    return to_slot_records(log)


def wire_slot_records(decoded: DataFrame) -> DataFrame:
    """Convert decoded binary records to slot records, sequenced per key by offset, then shard."""
    return decoded_slot_records(decoded, "struct(log_offset, shard) AS seq", "ts")


def typed_logs(decoded: DataFrame) -> dict[str, DataFrame]:
    """Split the accepted records into the three typed logs. Requires ``seq`` and ``ts``."""
    registration_fields = ", ".join(
        "struct(kind) AS producer" if name == "producer" else name
        for name in REGISTRATION_FIELDS
    )
    value_exprs = {
        "registered": f"struct({registration_fields})",
        "active": "struct(struct(kind) AS msg)",
        "overridden": "struct(struct(kind, comments, oneshot) AS msg)",
    }
    return {
        source: decoded.where(f"source = '{source}' AND {IS_ACCEPTED}").selectExpr(
            "seq",
            "ts",
            *LOG_KEYS[source],
            f"if(status = 'ok', {value_expr}, NULL) AS value",
        )
        for source, value_expr in value_exprs.items()
    }
