"""Batch and streaming readers for the input tables."""

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from bellwright.folders import Folder
from bellwright.model import LOG_TABLES, SOURCES
from bellwright.schemas import TABLE_SCHEMAS, to_ddl
from bellwright.sources.footers import require_columns

# Input locations: a directory containing `<table>.parquet`, or a mapping of table name to path.
Inputs = str | Mapping[str, str]

# By default a stream skips files over a week older than the latest file, such as restored ones.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def table_path(inputs: Inputs, table: str) -> str:
    if isinstance(inputs, Mapping):
        if table not in inputs:
            raise ValueError(f"no location was given for the table {table}")
        return inputs[table]
    return f"{inputs}/{table}.parquet"


def override_table_paths(inputs: Inputs, paths: Mapping[str, str]) -> Inputs:
    """Return a copy of ``inputs`` with the given table paths overridden."""
    if not isinstance(inputs, Mapping):
        inputs = {table: table_path(inputs, table) for table in TABLE_SCHEMAS}
    return {**inputs, **paths}


def read_table(
    spark: SparkSession, inputs: Inputs, table: str, **optional_columns: str
) -> DataFrame:
    """Read a table with its declared schema, plus ``optional_columns`` that are null if absent."""
    columns = {**TABLE_SCHEMAS[table], **optional_columns}
    path = table_path(inputs, table)
    df = spark.read.schema(to_ddl(columns)).parquet(path)
    _validate_columns_cached(
        spark,
        table,
        tuple(sorted(df.inputFiles())),
        Folder(spark, path).last_modified(),
    )
    return df.selectExpr(*columns)


def read_state_log(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read ``published_states``, which may be an append log written by one of this library's jobs."""
    return read_table(
        spark, inputs, "published_states", source="STRING", batch="BIGINT"
    )


def read_logs(
    spark: SparkSession, inputs: Inputs, sources: Sequence[str] = SOURCES
) -> dict[str, DataFrame]:
    """Read the alarm logs into a dict keyed by source."""
    return {source: read_table(spark, inputs, LOG_TABLES[source]) for source in sources}


def read_binary_state_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a serialized state log as ``log_offset``, ``step``, and binary ``key`` and ``value``.

    Records within a key are ordered by ``log_offset`` and ``step``. The offset may also be stored
    as ``seq``, or as ``batch`` in a log written by a stream. ``step`` defaults to 0 if absent.
    """
    log_df = spark.read.parquet(path)
    offset_column = next(
        (name for name in ("seq", "batch") if name in log_df.columns), "log_offset"
    )
    step_expr = "step" if "step" in log_df.columns else "0L"
    required_columns = {
        "step" if offset_column == "batch" else offset_column: "BIGINT",
        "key": "BINARY",
        "value": "BINARY",
    }
    require_columns(spark, "the state log", required_columns, log_df.inputFiles())
    return log_df.selectExpr(
        f"bigint({offset_column}) AS log_offset", f"{step_expr} AS step", "key", "value"
    )


def stream_table(
    spark: SparkSession, inputs: Inputs, table: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table in place from its earliest file, including subdirectories."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).options(
        **FILE_STREAM_OPTIONS
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(table_path(inputs, table))


class SourceFileMonitor:
    """Validates new files in a streaming source table and tracks the table's size."""

    def __init__(self, spark: SparkSession, inputs: Inputs, table: str):
        self.table = table
        self.folder = Folder(spark, table_path(inputs, table))
        self._checked: set[str] = set()
        self._size = 0

    def check(self) -> None:
        """Raise if a file added since the last call is missing a column."""
        spark = self.folder.spark
        columns = TABLE_SCHEMAS[self.table]
        reader = spark.read.schema(to_ddl(columns)).options(**FILE_STREAM_OPTIONS)
        files = set(reader.parquet(self.folder.path).inputFiles())
        require_columns(spark, self.table, columns, sorted(files - self._checked))
        self._checked = files

    def growth(self) -> int:
        """Return the increase in table size since the last call, in bytes."""
        previous_size, self._size = self._size, self.folder.size()
        return max(0, self._size - previous_size)


@lru_cache(maxsize=64)
def _validate_columns_cached(
    spark: SparkSession, table: str, files: tuple[str, ...], last_modified: int
) -> None:
    """Validate a table's columns. Cached to avoid rerunning a Spark job on an unchanged table."""
    require_columns(spark, table, TABLE_SCHEMAS[table], files)
