"""End-to-end streaming alarm state job that reads serialized records and writes serialized states."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.avro import Registry
from bellwright.model import STATES
from bellwright.operators.alarm_state import (
    ALARM_JOIN,
    with_effective_ts,
    evaluate_interleaved_states,
    state_changes,
)
from bellwright.operators.changelog import live_records
from bellwright.operators.decoding import (
    STATE_PAYLOAD,
    decode_wire,
    require_decodable,
    undecodable,
    wire_slot_records,
)
from bellwright.operators.state_codec import (
    StateSchema,
    decode_states,
    encode_states,
    with_state_schema,
)
from bellwright.operators.state_log import state_value
from bellwright.schemas import TABLE_SCHEMAS, to_ddl
from bellwright.sources import kafka
from bellwright.sources.inputs import Inputs, read_table
from bellwright.sources.outputs import AppendLog
from bellwright.sources.registry import load_registry
from bellwright.streaming.job import MAX_BATCH_BYTES
from bellwright.streaming.remembering import StatefulChangelogJob
from bellwright.workspace import cached


@dataclass
class WireStateStream(StatefulChangelogJob):
    """Append a binary record to ``state_log`` for each alarm whose state changes in a micro-batch.

    Records may arrive out of order; the highest offset per key wins. With ``every_record``, a state
    is emitted for every applied record, and ``step`` orders an alarm's states within a batch.

    Undecodable records go to ``quarantine`` and fail a ``strict`` job unless their key is null.
    States are encoded with the latest state schema in the registry. New value schemas are picked up
    in the next batch; a new key schema fails the job, which then only needs a restart. With
    ``kafka_servers``, input is read from Kafka and output is also published to Kafka.
    """

    strict: bool = False
    every_record: bool = False
    kafka_servers: str | None = None

    followed = ("wire_records",)
    join = ALARM_JOIN

    def open(self) -> None:
        if self.kafka_servers:
            self.followed = ()
        self.log = AppendLog(
            self.folder / "state_log", "step BIGINT, key BINARY, value BINARY"
        )
        self.quarantine = AppendLog(
            self.folder / "quarantine",
            f"{to_ddl(TABLE_SCHEMAS['wire_records'])}, reason STRING, name STRING, override_type STRING",
        )

    def arrivals(self) -> DataFrame:
        if self.kafka_servers:
            return kafka.stream_topics(
                self.spark, self.kafka_servers, self.max_batch_bytes
            )
        return self.stream("wire_records")

    def records(self, input_df: DataFrame) -> DataFrame:
        """Decode only the keys in the streaming query, to look up each alarm's state."""
        self._registry_at_start = self._load_registry()
        keys = input_df.withColumn("value_bytes", F.lit(None).cast("binary"))
        return wire_slot_records(
            decode_wire(keys, self._registry_at_start, STATE_PAYLOAD)
        )

    def answer(
        self, input_df: DataFrame, previous_state: DataFrame, batch: int
    ) -> None:
        registry = self._load_registry()
        schema = StateSchema.newest(registry)
        for schema_id, (subject, _) in registry.items():
            if subject.endswith("-key") and schema_id not in self._registry_at_start:
                raise RuntimeError(
                    f"restart the job to take in the new key schema {schema_id}"
                )
        with cached(decode_wire(input_df, registry, STATE_PAYLOAD)) as decoded:
            if self.strict:
                require_decodable(decoded.where("key_bytes IS NOT NULL"))
            rejected = undecodable(decoded).distinct()
            self.quarantine.append_new(batch, rejected, "log_offset", "source", "shard")
            records = wire_slot_records(decoded)
            updates = self.remember(records, batch)
            if self.every_record:
                with cached(with_effective_ts(records)) as timestamped:
                    self._publish(
                        evaluate_interleaved_states(timestamped, start=previous_state),
                        schema,
                        batch,
                    )
            else:
                changes = state_changes(self.join.advance(previous_state, updates))
                states = changes.selectExpr("name", "new_state AS state", "1L AS step")
                self._publish(states, schema, batch)

    def result(self) -> DataFrame:
        """Return the latest published state for each alarm, as seen by a consumer of the log."""
        latest = live_records(self.log.read(), ["key"], "struct(batch, step)")
        latest = latest.withColumn("value_hex", F.hex("value"))
        decoded, _ = decode_states(latest, self._load_registry())
        return decoded.selectExpr("name", "value.type AS state", "value_hex")

    def _load_registry(self) -> Registry:
        return with_state_schema(
            load_registry(read_table(self.spark, self.inputs, "wire_schemas"))
        )

    def _publish(self, states: DataFrame, schema: StateSchema, batch: int) -> None:
        records = states.select("step", "name", state_value())
        if set(STATES) - set(schema.states):
            schema.require_states_of(records)
        self.log.append(batch, encode_states(records, schema))
        if self.kafka_servers:
            kafka.publish(self.log.read_batch(batch), self.kafka_servers)


def wire_state_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    strict: bool = False,
) -> DataFrame:
    """Run `WireStateStream` on all available binary records and return the published states."""
    return WireStateStream.run(
        spark, inputs, output, max_batch_bytes=max_batch_bytes, strict=strict
    )
