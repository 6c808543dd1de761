"""Validate that every file in a table contains all declared columns.

Columns missing from a Parquet file are read as null, so a log without ``value`` would be read as
all tombstones. Schema merging would hide the missing column, so each file's footer is checked.
"""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from bellwright.schemas import to_ddl

# Check up to this many files from the driver to avoid the cost of starting Python workers.
_MAX_DRIVER_CHECK_FILES = 4


class MissingColumnError(ValueError):
    """Raised when an input table is missing a column of its declared schema."""


def require_columns(
    spark: SparkSession, table: str, columns: dict[str, str], files: Sequence[str]
) -> None:
    """Raise `MissingColumnError` for the first file missing a required column or nested field."""
    required_fields = list(_field_paths(StructType.fromDDL(to_ddl(columns))))
    for file in (
        files
        if len(files) <= _MAX_DRIVER_CHECK_FILES
        else _find_suspect_files(spark, files, set(required_fields))
    ):
        actual_fields = set(_field_paths(spark.read.parquet(_uri_to_glob(file)).schema))
        if missing := [
            field for field in required_fields if field not in actual_fields
        ]:
            raise MissingColumnError(f"{table} at {file} lacks: {', '.join(missing)}")


def _find_suspect_files(
    spark: SparkSession, files: Sequence[str], required_fields: set[str]
) -> Iterator[str]:
    """Scan footers on the executors for files that are missing fields or unreadable by PyArrow."""

    def is_suspect(file: str) -> bool:
        try:
            leaves = [
                column.path.lower().split(".")
                for column in pq.read_metadata(file).schema
            ]
        except (OSError, pa.ArrowException):
            return True
        actual_fields = {
            ".".join(leaf[: depth + 1]) for leaf in leaves for depth in range(len(leaf))
        }
        return not required_fields <= actual_fields

    def filter_suspect_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter([is_suspect(file) for file in batch["file"].to_pylist()])

    files_df = spark.createDataFrame(pa.table({"file": files}))
    suspect_df = files_df.mapInArrow(filter_suspect_files, files_df.schema)
    return (row.file for row in suspect_df.collect())


def _uri_to_glob(uri: str) -> str:
    """Convert a URI to an escaped glob, since Spark lists files as URIs but reads them as globs."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def _field_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        path = prefix + field.name.lower()
        yield path
        if isinstance(field.dataType, StructType):
            yield from _field_paths(field.dataType, f"{path}.")
