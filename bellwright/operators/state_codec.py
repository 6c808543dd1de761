"""Serialize and deserialize state records: a UTF-8 name as the key and a framed Avro value."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from bellwright.functions import avro
from bellwright.model import STATE_SUBJECT, STATES
from bellwright.operators.state_log import state_value

cloudpickle.register_pickle_by_value(avro)


class StateSchemaError(ValueError):
    """Raised when the registry has no schema compatible with the states being published."""


@dataclass(frozen=True)
class StateSchema:
    """The registry ID and ordered enum symbols of a state record schema."""

    schema_id: str = "0000000F"
    states: tuple[str, ...] = STATES

    @classmethod
    def newest(cls, registry: avro.Registry) -> "StateSchema":
        schema_ids = [
            schema_id
            for schema_id, (subject, _) in registry.items()
            if subject == STATE_SUBJECT
        ]
        if not schema_ids:
            raise StateSchemaError(f"the registry has no schema for {STATE_SUBJECT}")
        match registry[schema_ids[-1]][1]:
            case {"fields": [{"name": "type", "type": {"symbols": states}}]} if (
                len(states) <= 64
            ):
                return cls(schema_ids[-1], tuple(states))
        raise StateSchemaError(
            f"schema {schema_ids[-1]} must have one field, the small enum type"
        )

    def as_registry(self) -> avro.Registry:
        enum_schema = {
            "type": "enum",
            "name": "StateType",
            "symbols": list(self.states),
        }
        record_schema = {
            "type": "record",
            "name": "State",
            "fields": [{"name": "type", "type": enum_schema}],
        }
        return {self.schema_id: (STATE_SUBJECT, record_schema)}

    def require_states_of(self, log: DataFrame) -> None:
        """Raise `StateSchemaError` if the state log contains a state missing from this schema."""
        if (
            unsupported_row := log.where(~log.value["type"].isin(*self.states))
            .select("value.type")
            .first()
        ):
            raise StateSchemaError(
                f"schema {self.schema_id} lacks the state {unsupported_row[0]}"
            )


def with_state_schema(registry: avro.Registry) -> avro.Registry:
    """Return the registry, with the default state schema added if it has no state schema."""
    if any(subject == STATE_SUBJECT for subject, _ in registry.values()):
        return registry
    return {**StateSchema().as_registry(), **registry}


def encode_states(log: DataFrame, schema: StateSchema = StateSchema()) -> DataFrame:
    """Serialize a state log's ``name`` and ``value`` to binary ``key`` and ``value`` columns.

    Records reported by `unencodable_records` are dropped. Avro zigzag-encodes enum indexes, so a
    small index is written as a single byte holding twice its value.
    """
    header = bytes.fromhex(f"00{schema.schema_id}").hex()
    when_clauses = " ".join(
        f"WHEN '{state}' THEN X'{header}{2 * index:02x}'"
        for index, state in enumerate(schema.states)
    )
    passthrough_columns = [
        column for column in log.columns if column not in ("name", "value")
    ]
    is_encodable = log.value.isNull() | log.value["type"].isin(*schema.states)
    return log.where(log["name"].isNotNull() & is_encodable).selectExpr(
        *passthrough_columns,
        "CAST(name AS BINARY) AS key",
        f"CASE value.type {when_clauses} END AS value",
    )


def unencodable_records(log: DataFrame) -> DataFrame:
    """Return the state log records that cannot be serialized, with a ``reason`` column."""
    reason = f"""CASE WHEN name IS NULL THEN 'null_name'
                      WHEN value IS NOT NULL AND value.type IS NULL THEN 'null_state'
                      WHEN value.type NOT IN {STATES} THEN 'unknown_state' END AS reason"""
    return log.selectExpr("*", reason).where("reason IS NOT NULL")


def decode_states(
    records: DataFrame, registry: avro.Registry
) -> tuple[DataFrame, DataFrame]:
    """Deserialize the output of `encode_states`, using the schema ID in each value's header.

    Returns the valid records as a state log, and the invalid ones in raw form with a ``reason``.
    """
    state_type = pa.struct({"type": pa.string()})

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subjects = pa.repeat(STATE_SUBJECT, len(batch))
            states = avro.decode_frames(
                batch["value"], subjects, registry, state_type, {"type": "type"}
            )
            yield batch.append_column("state", states.field("type"))

    decoded = (
        records.mapInArrow(decode_batches, f"{records.schema.toDDL()}, state STRING")
        .selectExpr("*", "try_validate_utf8(CAST(key AS STRING)) AS name")
        .selectExpr(
            "*",
            """CASE WHEN name IS NULL THEN 'bad_key'
                    WHEN value IS NOT NULL AND state IS NULL THEN 'bad_value' END AS reason""",
        )
    )
    passthrough_columns = [
        column for column in records.columns if column not in ("key", "value")
    ]
    valid_records = decoded.where("reason IS NULL").select(
        *passthrough_columns, "name", state_value()
    )
    return valid_records, decoded.where("reason IS NOT NULL").select(
        *records.columns, "reason"
    )
