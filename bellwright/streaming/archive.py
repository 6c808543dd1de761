"""Archive the full history of logs that the broker compacts."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.times import day_of
from bellwright.model import LOG_TABLES
from bellwright.schemas import TABLE_SCHEMAS, to_ddl
from bellwright.sources.inputs import Inputs
from bellwright.sources.outputs import AppendLog
from bellwright.streaming.job import MAX_BATCH_BYTES, StreamJob, deduplicate_stream

# A record's payload is in the column named after its source.
ARCHIVE_COLUMNS = {
    "seq": "BIGINT",
    "ts": "TIMESTAMP_NTZ",
    "name": "STRING",
    "override_type": "STRING",
    "deleted": "BOOLEAN",
    **{source: TABLE_SCHEMAS[table]["value"] for source, table in LOG_TABLES.items()},
    "source": "STRING",
    "day": "DATE",
}


@dataclass
class ArchiveStream(StreamJob):
    """Deduplicate the three logs and write full records to ``archive``, partitioned by source and day.

    For ``forget_after``, see `deduplicate_stream`.
    """

    forget_after: str | None = None

    def open(self) -> None:
        self.archive = AppendLog(self.folder / "archive", to_ddl(ARCHIVE_COLUMNS))

    def source(self) -> DataFrame:
        log_dfs = [
            self.stream(table)
            .selectExpr("*", "value IS NULL AS deleted", f"'{source}' AS source")
            .select("*", day_of())
            .withColumnRenamed("value", source)
            for source, table in LOG_TABLES.items()
        ]
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), log_dfs
        )
        return deduplicate_stream(combined_df, ["source", "seq"], self.forget_after)

    def process(self, rows: DataFrame, batch: int) -> None:
        # Rebalance to avoid small files while still splitting skewed partitions.
        self.archive.append(
            batch, rows.hint("rebalance", "source", "day"), ["source", "day"]
        )

    def records(self) -> DataFrame:
        return self.archive.read().drop("batch")

    def restored(self, source: str) -> DataFrame:
        """Return one source's deduplicated log in its original schema."""
        log_df = (
            self.records()
            .where(F.col("source") == source)
            .withColumnRenamed(source, "value")
        )
        return log_df.select(*TABLE_SCHEMAS[LOG_TABLES[source]])

    def result(self) -> DataFrame:
        """Return the record count, tombstone count and ``seq`` range for each source and day."""
        return (
            self.records()
            .groupBy("source", "day")
            .agg(
                F.expr("count(*) AS records"),
                F.expr("count_if(deleted) AS tombstones"),
                F.expr("min(seq) AS min_seq"),
                F.expr("max(seq) AS max_seq"),
            )
        )


def changelog_archive_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run `ArchiveStream` on all available records and return statistics per source and day."""
    return ArchiveStream.run(spark, inputs, output, max_batch_bytes=max_batch_bytes)
