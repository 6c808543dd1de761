"""Streaming jobs that maintain current-state tables. Input may be out of order or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.slots import alarm_state
from bellwright.model import OVERRIDE_FLAGS
from bellwright.operators.alarm_log import union_logs, to_slot_records
from bellwright.operators.alarm_state import ALARM_JOIN, REGISTERED_ALARM_JOIN
from bellwright.operators.criteria_tables import current_override_flags
from bellwright.schemas import to_ddl
from bellwright.sources.inputs import Inputs
from bellwright.sources.keyed_table import KeyedTable
from bellwright.streaming.job import MAX_BATCH_BYTES, StreamJob
from bellwright.streaming.remembering import StatefulChangelogJob


class StateTableStream(StreamJob):
    """Maintain ``states``, the current state of every existing alarm.

    This runs the batch aggregation as a streaming query: each task pre-aggregates, the state store
    holds one row per alarm, and a micro-batch updates only the alarms that it has records for.
    """

    def open(self) -> None:
        schema = "name STRING, state STRING, last_seq BIGINT"
        self.states = KeyedTable(self.folder / "states", ["name"], schema)

    def source(self) -> DataFrame:
        return (
            to_slot_records(union_logs(self.stream_logs()))
            .groupBy("name")
            .agg(*ALARM_JOIN.last_values(), F.expr("max(seq) AS last_seq"))
            .select("name", alarm_state().alias("state"), "last_seq")
        )

    def process(self, rows: DataFrame, batch: int) -> None:
        self.states.upsert(batch, rows, delete_if="state IS NULL")

    def result(self) -> DataFrame:
        return self.states.read()


class OverrideFlagsStream(StreamJob):
    """Maintain ``flags``, the override flags of every alarm that has ever had an override."""

    followed = ("overridden_alarms",)

    def open(self) -> None:
        schema = to_ddl({"name": "STRING", **dict.fromkeys(OVERRIDE_FLAGS, "BOOLEAN")})
        self.flags = KeyedTable(self.folder / "flags", ["name"], schema)

    def source(self) -> DataFrame:
        overrides = to_slot_records(union_logs(self.stream_logs()))
        return current_override_flags(overrides).select("name", *OVERRIDE_FLAGS)

    def process(self, rows: DataFrame, batch: int) -> None:
        self.flags.upsert(batch, rows)

    def result(self) -> DataFrame:
        return self.flags.read()


class StateCountsStream(StatefulChangelogJob):
    """Maintain ``board``, the number of alarms per location and state.

    Each alarm in a batch decrements its previous group's count and increments its current group's.
    """

    join = REGISTERED_ALARM_JOIN

    def open(self) -> None:
        schema = "location STRING, state STRING, alarms BIGINT"
        self.board = KeyedTable(self.folder / "board", ["location", "state"], schema)

    def arrivals(self) -> DataFrame:
        return to_slot_records(
            union_logs(self.stream_logs(), registration=["location"])
        ).drop("ts")

    def answer(
        self, input_df: DataFrame, previous_state: DataFrame, batch: int
    ) -> None:
        alarms = self.join.advance(previous_state, self.remember(input_df, batch))
        delta_structs = [
            F.struct(
                F.col(f"registration_{suffix}.location"),
                alarm_state(suffix).alias("state"),
                F.lit(sign).alias("sign"),
            )
            for suffix, sign in (("before", -1), ("now", 1))
        ]
        deltas = (
            alarms.select(F.inline(F.array(*delta_structs)))
            .where("state IS NOT NULL")
            .groupBy("location", "state")
            .agg(F.expr("sum(sign) AS alarms"))
        )
        self.board.add(batch, deltas, "alarms")

    def result(self) -> DataFrame:
        return self.board.read()


def state_table_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run `StateTableStream` on new records from the three logs and return the state table."""
    return StateTableStream.run(spark, inputs, output, max_batch_bytes=max_batch_bytes)


def override_flags_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run `OverrideFlagsStream` on new override records and return the flags table."""
    return OverrideFlagsStream.run(
        spark, inputs, output, max_batch_bytes=max_batch_bytes
    )


def state_counts_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run `StateCountsStream` on new records from the three logs and return the alarm counts."""
    return StateCountsStream.run(spark, inputs, output, max_batch_bytes=max_batch_bytes)
