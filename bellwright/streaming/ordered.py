"""Streaming jobs that apply changes in order and emit output records per change.

The logs are expected to be delivered together in ``seq`` order. Duplicate records are ignored. If
one log lags, its records are applied on arrival and the final states are still correct.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.slots import slot_source
from bellwright.functions.times import moment
from bellwright.operators.alarm_log import (
    QUARANTINE_SCHEMA,
    union_logs,
    rejected_records,
    require_known_types,
    to_slot_records,
)
from bellwright.operators.alarm_state import (
    ALARM_JOIN,
    REGISTERED_ALARM_JOIN,
    attention_transitions,
    evaluate_states,
)
from bellwright.operators.notes import NOTE_JOIN, joined_notes, note_records
from bellwright.operators.state_log import (
    STATE_LOG_SCHEMA,
    flatten_states,
    to_state_records,
)
from bellwright.sources.inputs import Inputs, read_logs
from bellwright.sources.outputs import AppendLog, Output, run_concurrently
from bellwright.streaming.job import MAX_BATCH_BYTES
from bellwright.streaming.remembering import StatefulChangelogJob

_SNAPSHOT_BATCH = -1


@dataclass
class StateStream(StatefulChangelogJob):
    """Append one record per applied change to ``state_log``; invalid records go to ``quarantine``.

    With ``strict``, an unknown override type fails the job before the batch writes any output.
    Records before ``first_seq`` are skipped and must be covered by a snapshot.
    """

    strict: bool = False
    first_seq: int | None = None

    join = ALARM_JOIN
    needs_order = True

    def open(self) -> None:
        self.log = AppendLog(self.folder / "state_log", STATE_LOG_SCHEMA)
        self.quarantine = AppendLog(self.folder / "quarantine", QUARANTINE_SCHEMA)

    def load_snapshot(self, records: DataFrame) -> None:
        """Seed state from historical slot records before the first start, emitting no output."""
        self.remember(records, _SNAPSHOT_BATCH)

    def arrivals(self) -> DataFrame:
        log = union_logs(self.stream_logs(), for_quarantine=True)
        return (
            log if self.first_seq is None else log.where(F.col("seq") >= self.first_seq)
        )

    def records(self, input_df: DataFrame) -> DataFrame:
        return to_slot_records(input_df)

    def answer(
        self, input_df: DataFrame, previous_state: DataFrame, batch: int
    ) -> None:
        if self.strict:
            require_known_types(input_df)
        records = self.records(input_df)
        run_concurrently(
            self.spark,
            lambda: self.log.append(
                batch, to_state_records(evaluate_states(records, start=previous_state))
            ),
            lambda: self.quarantine.append_new(
                batch, rejected_records(input_df), "seq", "source"
            ),
            lambda: self.remember(records, batch),
        )

    def result(self) -> DataFrame:
        return flatten_states(self.log.read())


class AnnunciationStream(StatefulChangelogJob):
    """Append to ``notifications`` whenever an alarm starts to require operator attention."""

    join = REGISTERED_ALARM_JOIN
    needs_order = True

    def open(self) -> None:
        self.notifications = AppendLog(
            self.folder / "notifications",
            "source STRING, seq BIGINT, ts TIMESTAMP_NTZ, name STRING, state STRING, "
            "priority STRING, pointofcontactusername STRING",
        )

    def arrivals(self) -> DataFrame:
        routing_columns = ["priority", "pointofcontactusername"]
        return to_slot_records(
            union_logs(self.stream_logs(), registration=routing_columns)
        )

    def answer(
        self, input_df: DataFrame, previous_state: DataFrame, batch: int
    ) -> None:
        notifications = attention_transitions(
            evaluate_states(input_df, self.join, start=previous_state)
        ).select(
            slot_source(),
            "seq",
            "ts",
            "name",
            "state",
            "registration_now.priority",
            "registration_now.pointofcontactusername",
        )
        self.notifications.append(batch, notifications)
        self.remember(input_df, batch)

    def result(self) -> DataFrame:
        return self.notifications.read().drop("batch")


class JoinedNotesStream(StatefulChangelogJob):
    """Append an alarm's concatenated notes to ``joined_notes`` whenever one of them changes."""

    followed = ("alarm_notes",)
    join = NOTE_JOIN
    needs_order = True

    def open(self) -> None:
        self.log = AppendLog(
            self.folder / "joined_notes", "seq BIGINT, name STRING, joined STRING"
        )

    def arrivals(self) -> DataFrame:
        return note_records(self.stream("alarm_notes"))

    def answer(
        self, input_df: DataFrame, previous_state: DataFrame, batch: int
    ) -> None:
        changes = self.join.replay(input_df, order=["seq"], start=previous_state).rows
        self.log.append(batch, changes.select("seq", "name", joined_notes()))
        self.remember(input_df, batch)

    def result(self) -> DataFrame:
        return self.log.read().drop("batch")


def state_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    restart: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run `StateStream` on new records from the three logs and return the state log."""
    return StateStream.run(
        spark,
        inputs,
        output,
        max_batch_bytes=max_batch_bytes,
        restart=restart,
        strict=strict,
    )


def bootstrap_state_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    since: str = "2026-03-23 00:00:00",
) -> DataFrame:
    """Bootstrap `StateStream` from a batch-built snapshot to avoid republishing history.

    Streaming starts at the lowest ``seq`` whose timestamp is at or after ``since``.
    """
    records = to_slot_records(union_logs(read_logs(spark, inputs)))
    (first_seq,) = (
        records.where(F.col("ts") >= moment(since)).selectExpr("min(seq)").first()
    )
    output_path = Output(spark, output).folder.path
    job = StateStream(
        spark, inputs, output_path, max_batch_bytes=max_batch_bytes, first_seq=first_seq
    )
    if first_seq is not None:
        job.load_snapshot(records.where(F.col("seq") < first_seq))
        job.catch_up()
    return job.result()


def annunciation_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run `AnnunciationStream` on new records from the three logs and return the notifications."""
    return AnnunciationStream.run(
        spark, inputs, output, max_batch_bytes=max_batch_bytes
    )


def outer_join_chain_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run `JoinedNotesStream` on new note records and return the joined notes log."""
    return JoinedNotesStream.run(spark, inputs, output, max_batch_bytes=max_batch_bytes)
