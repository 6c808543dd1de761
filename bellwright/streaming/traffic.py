"""Streaming metrics for activation traffic.

Producer clocks can lag by weeks and every record must be counted, so there is no event-time
watermark. Late records update the result tables, and the state store handles deduplication. To
bound that state, set ``forget_after``, the watermark delay passed to `deduplicate_stream`.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.slots import ACTIVE, DELETED
from bellwright.operators.alarm_log import union_logs, to_slot_records
from bellwright.operators.changelog_join import ChangelogJoin
from bellwright.operators.rates import preaggregate_bursts, merge_bursts
from bellwright.operators.spans import to_liveness_records
from bellwright.sources.inputs import Inputs
from bellwright.sources.keyed_table import KeyedTable
from bellwright.sources.outputs import AppendLog
from bellwright.streaming.job import MAX_BATCH_BYTES, StreamJob, deduplicate_stream
from bellwright.streaming.remembering import StatefulChangelogJob
from bellwright.workspace import cached


@dataclass
class ActivationRateStream(StatefulChangelogJob):
    """Maintain ``rates``, the number of activation messages per location and sliding window.

    All of an alarm's messages are attributed to its currently registered location. ``counts``
    holds message counts per alarm and slide interval. Its earlier batches are read only to
    reassign those counts when an alarm changes location.
    """

    window: str = "60 minutes"
    slide: str = "15 minutes"
    forget_after: str | None = None

    followed = ("registered_alarms", "active_alarms")
    join = ChangelogJoin(
        sides=(),
        live="true",
        tracked={
            "registration": "registration",
            "heard": f"if(slot = {ACTIVE}, true, NULL)",
        },
    )

    def open(self) -> None:
        schema = "location STRING, window_start TIMESTAMP_NTZ, messages BIGINT"
        self.rates = KeyedTable(
            self.folder / "rates", ["location", "window_start"], schema
        )
        self.counts = AppendLog(
            self.folder / "counts", "name STRING, slide TIMESTAMP_NTZ, count BIGINT"
        )

    def arrivals(self) -> DataFrame:
        records = to_slot_records(
            union_logs(self.stream_logs(), registration=["location"])
        )
        return records.where(f"slot <> {ACTIVE} OR setting > {DELETED}")

    def to_answer(self, input_df: DataFrame) -> DataFrame:
        return deduplicate_stream(input_df, ["slot", "seq"], self.forget_after)

    def answer(
        self, input_df: DataFrame, previous_state: DataFrame, batch: int
    ) -> None:
        messages = input_df.where(f"slot = {ACTIVE}")
        slide_start = F.window("ts", self.slide).start.alias("slide")
        self.counts.append(batch, messages.groupBy("name", slide_start).count())
        with cached(
            self.join.advance(previous_state, self.remember(input_df, batch))
        ) as alarms:
            old_location = "registration_before.location"
            new_location = "registration_now.location"
            counts = self.counts.read_batch(batch).join(alarms, "name")
            counts = counts.selectExpr("slide", new_location, "count")
            relocated_alarms = alarms.where(
                f"heard_before AND {old_location} IS DISTINCT FROM {new_location}"
            )
            if not relocated_alarms.isEmpty():
                historical_counts = (
                    self.counts.read()
                    .where(F.col("batch") < batch)
                    .join(relocated_alarms, "name")
                )
                counts = counts.union(
                    historical_counts.selectExpr(
                        "slide",
                        f"stack(2, {old_location}, -count, {new_location}, count)",
                    )
                )
            deltas = (
                counts.groupBy("location", F.window("slide", self.window, self.slide))
                .agg(F.expr("sum(count) AS messages"))
                .selectExpr("location", "window.start AS window_start", "messages")
            )
            self.rates.add(batch, deltas, "messages")

    def result(self) -> DataFrame:
        return self.rates.read()


@dataclass
class ActivationBurstsStream(StreamJob):
    """Maintain ``bursts`` by sessionizing each alarm's records with gaps of up to ``gap_seconds``.

    Bursts with fewer than ``min_records`` records are excluded from the result but still stored,
    because a late record may extend or merge them.
    """

    gap_seconds: int = 60
    min_records: int = 6
    forget_after: str | None = None

    followed = ("active_alarms",)

    def open(self) -> None:
        self.bursts = KeyedTable(
            self.folder / "bursts",
            ["name", "burst_start"],
            "name STRING, burst_start TIMESTAMP_NTZ, burst_end TIMESTAMP_NTZ, "
            "records BIGINT, tombstones BIGINT, last_day DATE",
        )

    def source(self) -> DataFrame:
        records = to_liveness_records(self.stream("active_alarms"))
        return deduplicate_stream(records, ["seq"], self.forget_after)

    def process(self, rows: DataFrame, batch: int) -> None:
        gap = f"INTERVAL '{self.gap_seconds}' SECOND"
        with cached(preaggregate_bursts(rows, self.gap_seconds)) as partial_bursts:
            time_bounds = partial_bursts.groupBy("name").agg(
                F.expr(f"min(burst_start) - {gap} AS earliest"),
                F.expr(f"max(burst_end) + {gap} AS latest"),
            )
            # Pass the batch's lower bound as a date literal so the scan can skip older files.
            (min_date,) = time_bounds.selectExpr("date(min(earliest))").first()
            overlap_condition = f"""last_day >= DATE '{min_date or date.max}'
                           AND burst_end >= earliest AND burst_start <= latest"""
            existing_bursts = self.bursts.find(
                time_bounds, batch, overlap_condition
            ).drop("last_day")
            merged = merge_bursts(existing_bursts, partial_bursts, self.gap_seconds)
            updates = merged.selectExpr("*", "date(burst_end) AS last_day")
            self.bursts.upsert(batch, updates, delete_if="superseded")

    def result(self) -> DataFrame:
        return (
            self.bursts.read()
            .where(F.col("records") >= self.min_records)
            .drop("last_day")
        )


def activation_rate_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run `ActivationRateStream` on new activation records and return the windowed counts."""
    return ActivationRateStream.run(
        spark, inputs, output, max_batch_bytes=max_batch_bytes
    )


def activation_bursts_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run `ActivationBurstsStream` on new activation records and return the bursts."""
    return ActivationBurstsStream.run(
        spark, inputs, output, max_batch_bytes=max_batch_bytes
    )
