"""Jobs that process serialized logs: Avro wire-format messages or JSON text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.slots import slot_source
from bellwright.model import LOG_TABLES
from bellwright.operators.alarm_state import (
    current_states,
    with_effective_ts,
    evaluate_interleaved_states,
)
from bellwright.operators.changelog import compact
from bellwright.operators.decoding import (
    STATE_PAYLOAD,
    decode_json,
    decode_wire,
    decoded_slot_records,
    require_decodable,
    typed_logs,
    undecodable,
    wire_slot_records,
)
from bellwright.sources.inputs import Inputs, read_table
from bellwright.sources.outputs import Output
from bellwright.sources.registry import load_registry
from bellwright.workspace import stage


def decode_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Decode binary records of any schema version into typed columns and a decode status."""
    records = read_table(spark, inputs, "wire_records").select(
        "source", "shard", "log_offset", "key_bytes", "value_bytes"
    )
    registry = load_registry(read_table(spark, inputs, "wire_schemas"))
    return decode_wire(records.distinct(), registry).drop("key_bytes", "value_bytes")


def decode_json_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Decode JSON records into typed columns and a decode status."""
    records = read_table(spark, inputs, "json_records").select(
        "source", "seq", "key_text", "value_text"
    )
    return decode_json(records.distinct()).drop("key_text", "value_text")


def json_state_load(
    spark: SparkSession, inputs: Inputs, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load JSON records into the three typed logs and the ``quarantine`` and ``states`` tables.

    Invalid records are never applied as upserts or deletes. ``rejected`` counts them per alarm to
    flag states that may be stale. With ``strict``, any invalid record fails the run.
    """
    decoded = stage(decode_json(read_table(spark, inputs, "json_records").distinct()))
    if strict:
        require_decodable(decoded)
    quarantine = undecodable(decoded)
    states = (
        current_states(decoded_slot_records(decoded, "seq"))
        .join(quarantine.groupBy("name").count(), "name", "left")
        .selectExpr(
            "name", "registered", "active", "state", "coalesce(count, 0) AS rejected"
        )
    )
    logs = {LOG_TABLES[source]: log for source, log in typed_logs(decoded).items()}
    return Output(spark, output).replace_all(
        states=states, quarantine=quarantine, **logs
    )["states"]


def wire_state_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rebuild each alarm's state history from binary logs whose offsets are not comparable.

    The logs are merged by ``effective_ts``, the running maximum timestamp per record key.
    """
    registry = load_registry(read_table(spark, inputs, "wire_schemas"))
    decoded = decode_wire(
        read_table(spark, inputs, "wire_records"), registry, STATE_PAYLOAD
    )
    timestamped_records = stage(with_effective_ts(stage(wire_slot_records(decoded))))
    return evaluate_interleaved_states(timestamped_records).select(
        "name", "step", slot_source(), "seq.log_offset", "effective_ts", "state"
    )


def schema_version_usage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the records per value schema, before and after log compaction.

    A schema version can be retired once its post-compaction count, ``surviving``, is zero.
    """
    records = read_table(spark, inputs, "wire_records").selectExpr(
        "* EXCEPT (value_bytes)",
        """if(length(value_bytes) >= 5 AND substring(value_bytes, 1, 1) = X'00',
              hex(substring(value_bytes, 2, 4)), NULL) AS schema_id""",
    )
    usage = (
        records.where("schema_id IS NOT NULL")
        .groupBy("source", "schema_id")
        .agg(
            F.expr("count(DISTINCT shard, log_offset) AS records"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
    )
    keyed_records = records.where("key_bytes IS NOT NULL")
    latest_records = compact(
        keyed_records, ["source", "key_bytes"], "struct(log_offset, shard)"
    )
    return (
        usage.join(
            latest_records.groupBy("source", "schema_id").count(),
            ["source", "schema_id"],
            "left",
        )
        .join(read_table(spark, inputs, "wire_schemas"), "schema_id", "left")
        .selectExpr(
            "source",
            "schema_id",
            "subject",
            "schema_version",
            "records",
            "coalesce(count, 0) AS surviving",
            "first_ts",
            "last_ts",
        )
    )
