"""Base class and helpers for streaming jobs: storage paths, query startup and recovery."""

import threading
from abc import ABC, abstractmethod
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bellwright.folders import Folder
from bellwright.model import LOG_TABLES
from bellwright.session import changed_settings
from bellwright.sources.inputs import SourceFileMonitor, Inputs, stream_table
from bellwright.sources.outputs import Output
from bellwright.streaming.sizing import (
    get_batch_settings,
    read_with_small_splits,
    get_state_store_settings,
)
from bellwright.workspace import cached, is_single_machine, temporary_staging

MAX_BATCH_BYTES = 8 * 1024**3

_STREAM_DEFAULTS = {
    # Late records are never dropped, so state is large and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each state store has its own off-heap write buffer, and a large input needs many stores.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    # Let AQE coalesce a small cached batch into fewer tasks and files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # An isolated class loader would recompile all generated code on every query start.
    "spark.sql.artifact.isolation.enabled": "false",
}
_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"
_query_start_lock = threading.Lock()


@dataclass
class StreamJob(ABC):
    """A job that streams from input folders and keeps the tables under ``output`` up to date.

    ``restart`` is the checkpoint location, by default a folder of that name under ``output``. A job
    created with the same paths resumes where the previous run stopped or failed.
    ``max_batch_bytes`` limits how much input is processed at once; the rest is deferred.
    """

    spark: SparkSession
    inputs: Inputs
    output: str
    restart: str | None = None
    max_batch_bytes: int | None = MAX_BATCH_BYTES

    # The input tables that are read as streams.
    followed: ClassVar[tuple[str, ...]] = tuple(LOG_TABLES.values())
    # Whether the job relies on its records arriving in order.
    needs_order: ClassVar[bool] = False
    # SQL predicate that identifies new input. A batch with no matching rows is skipped.
    is_news: ClassVar[str] = "true"

    def __post_init__(self) -> None:
        self.folder = Folder(self.spark, self.output)
        self._files: dict[str, SourceFileMonitor] = {}
        self.open()

    @classmethod
    def run(
        cls, spark: SparkSession, inputs: Inputs, output: str | None, **options
    ) -> DataFrame:
        """Process all input not yet applied to ``output`` and return the job's result."""
        job = cls(spark, inputs, Output(spark, output).folder.path, **options)
        job.catch_up()
        return job.result()

    @abstractmethod
    def open(self) -> None:
        """Initialize the job's sinks under ``self.folder``."""

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to process in micro-batches."""

    @abstractmethod
    def process(self, rows: DataFrame, batch: int) -> None:
        """Process one micro-batch and write its results.

        After a failure, Spark replays the same rows with the same batch ID. Every sink commits
        each batch ID only once, which gives exactly-once semantics.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, every: str | None = "0 seconds") -> StreamingQuery:
        """Start the query with the given trigger interval, or with ``availableNow`` if None."""
        checkpoint_dir = (
            Folder(self.spark, self.restart)
            if self.restart
            else self.folder / "restart"
        )
        started_marker = self.folder / "_started"
        if started_marker.exists() and not checkpoint_dir.exists():
            raise ValueError(
                f"{self.output} belongs to a stream whose restart folder is elsewhere"
            )
        checkpoint_dir.create()
        started_marker.create()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _query_start_lock, changed_settings(
            self.spark, _get_stream_defaults(self.spark)
        ):
            writer = (
                self.source()
                .writeStream.outputMode("update")
                .foreachBatch(self._on_batch)
            )
            input_bytes = sum(monitor.folder.size() for monitor in self._files.values())
            with changed_settings(
                self.spark, get_state_store_settings(self.spark, input_bytes)
            ):
                return writer.trigger(**trigger).start(
                    checkpointLocation=checkpoint_dir.path
                )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(every=None).awaitTermination()

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream, validating its files now and new files before each batch."""
        self._files[table] = SourceFileMonitor(self.spark, self.inputs, table)
        self._files[table].check()
        max_bytes = None if self.needs_order else self.max_batch_bytes
        return read_with_small_splits(
            self.spark,
            lambda session: stream_table(session, self.inputs, table, max_bytes),
        )

    def stream_logs(self) -> dict[str, DataFrame]:
        """Return a stream for each alarm log in ``followed``, keyed by source."""
        log_tables = {
            source: table
            for source, table in LOG_TABLES.items()
            if table in self.followed
        }
        return {source: self.stream(table) for source, table in log_tables.items()}

    def _on_batch(self, rows: DataFrame, batch: int) -> None:
        for monitor in self._files.values():
            monitor.check()
        with temporary_staging():
            self._take(rows, batch)

    def _take(self, rows: DataFrame, batch: int) -> None:
        with cached(rows):
            # count() materializes the whole batch, which the state store needs in order to commit.
            # On replay, a sink that has already committed the batch would not evaluate its rows.
            if new_row_count := rows.where(self.is_news).count():
                with self._adaptively(rows.sparkSession, new_row_count):
                    self.process(rows, batch)

    def _adaptively(
        self, session: SparkSession, row_count: int
    ) -> AbstractContextManager:
        """Restore and tune AQE for batch processing; Spark disables it for stateful streams."""
        aqe_settings = {_AQE_ENABLED_SETTING: self.spark.conf.get(_AQE_ENABLED_SETTING)}
        return changed_settings(
            session, aqe_settings | get_batch_settings(session, row_count)
        )


def stop_between_batches(query: StreamingQuery) -> None:
    """Stop the query after the current batch finishes, so a restart does not replay that batch."""
    last_timestamp = _get_last_progress_timestamp(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and _get_last_progress_timestamp(query) == last_timestamp
    ):
        query.awaitTermination(0.05)
    query.stop()


def _get_last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress and progress.timestamp


def deduplicate_stream(
    stream_df: DataFrame, key_columns: list[str], watermark_delay: str | None
) -> DataFrame:
    """Deduplicate a stream on ``key_columns``.

    To detect arbitrarily late duplicates, the state store must retain every key. If duplicates are
    known to arrive within a fixed period, a ``watermark_delay`` such as ``"7 days"`` bounds the
    state with a watermark on arrival time.
    """
    if watermark_delay is None:
        return stream_df.dropDuplicates(key_columns)
    watermarked_df = stream_df.selectExpr("*", "now() AS _arrived").withWatermark(
        "_arrived", watermark_delay
    )
    return watermarked_df.dropDuplicatesWithinWatermark(key_columns).drop("_arrived")


def _get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for settings that are unset in the session. Queries copy them at startup."""
    defaults = dict(_STREAM_DEFAULTS)
    if is_single_machine(spark):
        # Each shuffle partition opens its own state store, and these are never coalesced.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
