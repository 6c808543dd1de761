"""Staging tables with size statistics, which are used to select a join strategy."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from bellwright.folders import WrittenFolder
from bellwright.llm.grouping import skew_join
from bellwright.session import changed_settings
from bellwright.workspace import write_staged

BROADCAST_BYTES_SETTING = "spark.bellwright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Upstream shuffle files are no longer needed once a table is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Staged:
    """A DataFrame materialized to shared storage, so it survives executor loss.

    In-memory sizes are collected during the write. They affect only query plans, never results.
    """

    rows: DataFrame
    count: int
    column_bytes: dict[str, int]
    folder: WrittenFolder

    @classmethod
    def of(cls, df: DataFrame) -> "Staged":
        observation = Observation()
        size_exprs = [
            F.expr(
                f"coalesce(sum({_byte_size_expr(f'`{field.name}`', field.dataType)}), 0) AS n{index}"
            )
            for index, field in enumerate(df.schema)
        ]
        with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            folder = write_staged(
                df.observe(observation, F.count("*").alias("rows"), *size_exprs)
            )
        count, *column_bytes = observation.get.values()
        staged_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
        return cls(staged_df, count, dict(zip(df.columns, column_bytes)), folder)

    def joined_to(
        self, df: DataFrame, key: str, how: str = "inner", spread_by: str | None = None
    ) -> DataFrame:
        """Join ``df`` (left) to this table (right), broadcasting this table if it is small enough.

        Otherwise ``df`` is shuffled. Inner joins prefilter it if the join keys alone can be
        broadcast. For skewed keys, pass a column to salt by as ``spread_by``.
        """
        if self._fits(*self.column_bytes):
            return df.join(F.broadcast(self.rows), key, how)
        if how == "inner":
            df = self.narrowing(df, key)
        if spread_by:
            return skew_join(df, self.rows, key, spread_by, how)
        return df.join(self.rows.hint("merge"), key, how)

    def narrowing(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter ``df`` with a semi join to reduce shuffling, if the keys can be broadcast."""
        if not self._fits(key):
            return df
        return df.join(F.broadcast(self.rows.select(key)), key, "left_semi")

    def without(self, df: DataFrame, key: str) -> DataFrame:
        """Anti join ``df`` against this table on ``key``, preserving column order."""
        packed = df.select(key, F.struct("*").alias("row"))
        return self.joined_to(packed, key, "left_anti").select("row.*")

    def _fits(self, *columns: str) -> bool:
        threshold = self.rows.sparkSession.conf.get(BROADCAST_BYTES_SETTING, None)
        size_bytes = 8 * self.count + sum(self.column_bytes[name] for name in columns)
        return size_bytes <= int(threshold or DEFAULT_BROADCAST_BYTES)


class Scratch:
    """Context manager that stages temporary tables and deletes them on exit."""

    def __enter__(self) -> "Scratch":
        self._tables: list[Staged] = []
        return self

    def stage(self, df: DataFrame) -> Staged:
        self._tables.append(Staged.of(df))
        return self._tables[-1]

    def __exit__(self, *exc_info: object) -> None:
        for table in self._tables:
            table.folder.remove()


def _byte_size_expr(value_expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size within a row, in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _byte_size_expr(f"{value_expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(data_type, ArrayType):
        item_size = _byte_size_expr("item", data_type.elementType)
        if "item" not in item_size:
            return f"24L + greatest(size({value_expr}), 0) * ({item_size})"
        return f"coalesce(aggregate({value_expr}, 24L, (total, item) -> total + {item_size}), 8L)"
    return "8L"
