"""Base class for streaming jobs that need each key's state from before the current micro-batch.

A streaming aggregation suits this state well: partial aggregation before the shuffle avoids hot
keys, it runs in the JVM, and a batch touches only its own keys. However, it emits the state
*after* a batch, so state updates are delayed by one batch:

- a batch passes only its keys to the aggregation, which looks up their state without changing it;
- the job writes the batch's summary to the ``handover`` folder, and the aggregation reads it in
  the next batch.

Per-record processing within a batch is left to the batch operators, which split hot keys. Grouped
state in Python would send all of a chattering alarm's records to a single task.
"""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bellwright.folders import Folder, WrittenFolder
from bellwright.operators.changelog_join import ChangelogJoin
from bellwright.sources.inputs import FILE_STREAM_OPTIONS, table_path
from bellwright.streaming.job import StreamJob, stop_between_batches
from bellwright.streaming.sizing import read_with_small_splits
from bellwright.streaming.steps import StepCheckpoint, step_index_expr
from bellwright.workspace import checkpoint, stage


class StatefulChangelogJob(StreamJob):
    """A streaming job whose state is the `ChangelogJoin` summary of all previous records."""

    join: ClassVar[ChangelogJoin]
    # A summary-only batch must not write another summary, or it would trigger batches forever.
    is_news = "_state IS NULL"

    def __post_init__(self) -> None:
        super().__post_init__()
        self._handover = self.folder / "handover"
        self._handed_over: dict[int, WrittenFolder] = {}
        self._sees_new_files = True
        self._steps = StepCheckpoint(self.folder / "steps")

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the input stream."""

    def records(self, input_df: DataFrame) -> DataFrame:
        """Convert input rows to the schema that the join expects."""
        return input_df

    def to_answer(self, input_df: DataFrame) -> DataFrame:
        """Return the subset of the input stream to pass to `answer`."""
        return input_df

    @abstractmethod
    def answer(
        self, input_df: DataFrame, previous_state: DataFrame, batch: int
    ) -> None:
        """Write a batch's output given its keys' ``previous_state``, and call `remember`."""

    def remember(self, records: DataFrame, batch: int) -> DataFrame:
        """Write a batch's summary for the state aggregation to consume, and return it."""
        summary = self.join.summarize(records)
        folder = self._handover / f"batch{batch}"
        if not folder.exists():
            self._handed_over[batch] = self._handover.commit(f"batch{batch}", summary)
        return records.sparkSession.read.schema(summary.schema).parquet(folder.path)

    def start(self, every: str | None = "0 seconds") -> StreamingQuery:
        # An availableNow query lists its source folders only at startup. Summaries written during
        # the run must then be merged explicitly, which is cheap only for a few batches.
        self._sees_new_files = bool(every)
        self._handed_over = {}
        self._handover.create()
        return super().start(every)

    def catch_up(self) -> None:
        if not self._may_take_many_batches():
            return super().catch_up()
        query = self.start()
        try:
            query.processAllAvailable()
        finally:
            stop_between_batches(query)

    def source(self) -> DataFrame:
        input_df = self.arrivals()
        records = self.records(input_df)
        schema = self.join.summarize(records).schema
        path = self._handover.path
        summaries = read_with_small_splits(
            self.spark,
            lambda session: session.readStream.schema(schema)
            .options(**FILE_STREAM_OPTIONS)
            .parquet(path),
        )
        state = self.join.merge(summaries, records.select("name")).selectExpr(
            "struct(*) AS _state"
        )
        return self.to_answer(input_df).unionByName(state, allowMissingColumns=True)

    def process(self, rows: DataFrame, batch: int) -> None:
        input_df = rows.where(self.is_news).drop("_state")
        self.answer(
            input_df, self._earlier(rows, batch), self._steps.first_number(batch)
        )

    def _take(self, rows: DataFrame, batch: int) -> None:
        if self._is_backlog() or self._steps.is_cut(batch):
            self._take_in_steps(rows, batch)
        else:
            self._steps.keep_whole(batch)
            super()._take(rows, batch)

    def _take_in_steps(self, rows: DataFrame, batch: int) -> None:
        split_points = self._steps.cuts(
            batch, rows.where(self.is_news), self.max_batch_bytes
        )
        step = F.when(F.expr(self.is_news), step_index_expr(split_points)).otherwise(-1)
        rows = stage(rows.withColumn("step", step), partition_by=["step"])
        with self._adaptively(
            rows.sparkSession, rows.count() // (len(split_points) + 1)
        ):
            previous_state = self._earlier(rows.where("step = -1"), batch)
            for step in range(len(split_points) + 1):
                step_id = self._steps.first_number(batch) + step
                if not self._steps.is_done(step_id):
                    input_df = rows.where(f"step = {step}").drop("_state", "step")
                    self.answer(input_df, previous_state, step_id)
                    self._steps.mark_done(step_id)
                if step < len(split_points):
                    summary = rows.sparkSession.read.parquet(
                        f"{self._handover.path}/batch{step_id}"
                    )
                    previous_state = checkpoint(
                        self.join.merge(previous_state, summary)
                    )

    def _earlier(self, rows: DataFrame, batch: int) -> DataFrame:
        previous_state = rows.where("_state IS NOT NULL").select("_state.*")
        if self._sees_new_files:
            # Retain the previous batch's summaries, since a replay of this batch reads them again.
            min_retained_id = self._steps.first_number(batch - 1)
            for consumed_id in [
                step_id for step_id in self._handed_over if step_id < min_retained_id
            ]:
                self._handed_over.pop(consumed_id).remove()
        elif self._handed_over:
            unread_paths = [folder.path for folder in self._handed_over.values()]
            previous_state = self.join.merge(
                previous_state, rows.sparkSession.read.parquet(*unread_paths)
            )
        return previous_state

    def _is_backlog(self) -> bool:
        """Return whether an ordered job's new input exceeds ``max_batch_bytes``."""
        max_bytes = self.needs_order and self.max_batch_bytes
        return (
            bool(max_bytes)
            and sum(monitor.growth() for monitor in self._files.values()) > max_bytes
        )

    def _may_take_many_batches(self) -> bool:
        max_bytes = not self.needs_order and self.max_batch_bytes
        folders = (
            Folder(self.spark, table_path(self.inputs, table))
            for table in self.followed
        )
        return bool(max_bytes) and any(folder.size() > max_bytes for folder in folders)
