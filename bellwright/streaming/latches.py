"""Streaming job that escalates unacknowledged latched alarms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.times import moment
from bellwright.operators.changelog_join import ChangelogJoin
from bellwright.operators.spans import spans
from bellwright.operators.timeline import Timeline
from bellwright.sources.inputs import Inputs
from bellwright.sources.keyed_table import KeyedTable
from bellwright.sources.outputs import SnapshotStore
from bellwright.streaming.job import MAX_BATCH_BYTES
from bellwright.streaming.remembering import StatefulChangelogJob
from bellwright.workspace import cached


@dataclass
class OverdueLatchStream(StatefulChangelogJob):
    """Maintain ``escalations``, the latches that were not acknowledged within ``grace_minutes``.

    The override log must arrive in ``seq`` order. Its maximum ``ts`` is the current event time, so
    a latch can escalate without a new record for its alarm. An acknowledgement then updates the
    escalation, or deletes it if the record arrived late but its timestamp met the deadline.

    The state store holds each alarm's latest latch. ``pending`` holds only the open latches that
    are not yet overdue, plus a row with a null name that stores the current event time.
    """

    grace_minutes: int = 30

    followed = ("overridden_alarms",)
    join = ChangelogJoin(sides=("latch",), live="{}.end_seq IS NULL")
    needs_order = True

    def open(self) -> None:
        self.pending = SnapshotStore(
            self.folder / "pending",
            "name STRING, start_seq BIGINT, started TIMESTAMP_NTZ",
        )
        self.escalations = KeyedTable(
            self.folder / "escalations",
            ["seq"],
            "seq BIGINT, name STRING, deadline TIMESTAMP_NTZ, acknowledged_ts TIMESTAMP_NTZ",
        )

    def arrivals(self) -> DataFrame:
        """Stream all overrides. Non-latch records get a null name and only advance event time."""
        return self.stream("overridden_alarms").selectExpr(
            "if(override_type = 'Latched', name, NULL) AS name",
            "seq",
            "ts",
            "value IS NOT NULL AS live",
        )

    def records(self, input_df: DataFrame) -> DataFrame:
        """Map each latch record to a placeholder latch, used only to look up its alarm's state."""
        return _to_slot_records(
            input_df.where("name IS NOT NULL").selectExpr(
                "name", "seq AS start_seq", "ts AS started", "seq AS end_seq"
            )
        )

    def answer(
        self, input_df: DataFrame, previous_state: DataFrame, batch: int
    ) -> None:
        pending = self.pending.before(batch)
        event_time_df = pending.where("name IS NULL").selectExpr(
            "started AS ts", "started AS before"
        )
        timestamps = input_df.select("ts").unionByName(
            event_time_df, allowMissingColumns=True
        )
        previous_ts, current_ts = map(
            moment, timestamps.selectExpr("max(before)", "max(ts)").first()
        )
        deadline = F.expr(f"started + INTERVAL '{self.grace_minutes}' MINUTE")

        records = input_df.where("name IS NOT NULL")
        batch_keys = records.select("name").distinct()
        latch_state = previous_state.where("latch_now IS NOT NULL").join(
            batch_keys, "name"
        )
        with cached(
            _build_latches(records, latch_state.select("name", "latch_now.*"))
        ) as latches:
            unchanged_pending = pending.where("name IS NOT NULL").join(
                batch_keys, "name", "left_anti"
            )
            candidates = latches.unionByName(
                unchanged_pending.withColumn("resumed", F.lit(True)),
                allowMissingColumns=True,
            ).withColumn("overdue", F.coalesce("ended", current_ts) > deadline)
            already_escalated = F.col("resumed") & (previous_ts > deadline)
            updates = candidates.where(
                F.when(already_escalated, candidates.ended.isNotNull()).otherwise(
                    candidates.overdue
                )
            )
            updates = updates.withColumn("deadline", deadline).selectExpr(
                "start_seq AS seq",
                "name",
                "deadline",
                "ended AS acknowledged_ts",
                "overdue",
            )
            self.escalations.upsert(batch, updates, delete_if="NOT overdue")
            still_pending = candidates.where("ended IS NULL AND NOT overdue").select(
                pending.columns
            )
            event_time_df = self.spark.range(1, numPartitions=1).select(
                current_ts.alias("started")
            )
            self.pending.write(
                batch,
                still_pending.unionByName(event_time_df, allowMissingColumns=True),
            )
            self.remember(_to_slot_records(latches), batch)

    def result(self) -> DataFrame:
        return self.escalations.read()


def _to_slot_records(latches: DataFrame) -> DataFrame:
    return latches.selectExpr(
        "name",
        "0 AS slot",
        "coalesce(end_seq, start_seq) AS seq",
        "struct(start_seq, started, end_seq) AS setting",
    )


def _build_latches(records: DataFrame, previous_latches: DataFrame) -> DataFrame:
    """Build latch spans from new records and previously open latches (flagged ``resumed``)."""
    start_records = previous_latches.where("end_seq IS NULL").selectExpr(
        "name", "start_seq AS seq", "started AS ts", "true AS live"
    )
    timeline = (
        Timeline.of(records.unionByName(start_records), ["name"], ["seq"])
        .lookup(
            previous_latches.selectExpr(
                "name", "start_seq AS last_start", "end_seq AS last_end"
            )
        )
        .where("(seq < last_start OR seq <= last_end) IS NOT TRUE")
    )
    return spans(timeline, F.expr("any(seq <=> last_start) AS resumed"))


def overdue_latch_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run `OverdueLatchStream` on new override records and return the escalations."""
    return OverdueLatchStream.run(
        spark, inputs, output, max_batch_bytes=max_batch_bytes
    )
