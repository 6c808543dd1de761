"""A Parquet table that supports upserts and deletes in numbered batches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bellwright.folders import Folder, WrittenFolder
from bellwright.operators.changelog import compact
from bellwright.sources.outputs import create_empty_df
from bellwright.workspace import cached

# Number of same-level parts that are compacted into one part at the next level.
MERGE_WIDTH = 8

# Lookup keys are broadcast up to this estimated size; above it, both join sides are shuffled.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_ROW = 48

# Up to this many lookup keys are pushed down to the scan so it can skip non-matching pages.
_MAX_PUSHED_KEYS = 200


class _Part(NamedTuple):
    """A directory of changes from batches ``first`` to ``last``, compacted ``level`` times."""

    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        return f"batches_{self.first}_{self.last}_{self.level}"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a changelog.

    Each batch atomically commits a part containing only its changed rows, and writing the same
    batch again is a no-op. Reads return the latest row per key. Parts are compacted as they
    accumulate, so a reader opens O(log batches) of them. Requires a single writer at a time and
    increasing batch IDs.
    """

    def __init__(self, folder: Folder, key: Sequence[str], schema: StructType | str):
        self.folder = folder
        self.key = list(key)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: dict[_Part, WrittenFolder] = {}

    def last_batch(self) -> int | None:
        return max((part.last for part in self._parts()), default=None)

    def has_batch(self, batch: int) -> bool:
        last_batch = self.last_batch()
        return last_batch is not None and batch <= last_batch

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot ``before`` a batch for deterministic replay."""
        parts = self._parts(before)
        return self._newest(self._scan(parts), parts)

    def find(
        self, keys_df: DataFrame, before: int, condition: str = "true"
    ) -> DataFrame:
        """Return the rows of `read` that match ``keys_df`` on their shared key columns.

        ``keys_df`` must include the first key column and is evaluated several times. Small key
        sets are broadcast to avoid shuffling the table; very small ones are also pushed down to
        the scan. ``condition`` is an extra join predicate and must be monotonic: once true for a
        key, it must be true for all later rows of that key.
        """
        parts = self._parts(before)
        if not parts:
            return self.read(before)
        rows = self._scan(parts)
        leading_key = F.col(self.key[0])
        key_values = [
            value for (value,) in keys_df.select(leading_key).take(_MAX_PUSHED_KEYS + 1)
        ]
        if can_push_down := len(key_values) <= _MAX_PUSHED_KEYS:
            rows = rows.where(
                leading_key.isin(set(key_values) - {None}) | leading_key.isNull()
            )
        join_keys = [column for column in keys_df.columns if column in self.key]
        keys_df = keys_df.withColumnsRenamed(
            {column: f"_{column}" for column in join_keys}
        )
        key_condition = " AND ".join(f"{column} <=> _{column}" for column in join_keys)
        join_condition = F.expr(f"{key_condition} AND ({condition})")
        keys_df = (
            F.broadcast(keys_df) if can_push_down else _broadcast_if_small(keys_df)
        )
        return self._newest(rows.join(keys_df, join_condition, "left_semi"), parts)

    def upsert(
        self, batch: int, rows: DataFrame, delete_if: str = "false"
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by key. Rows matching ``delete_if`` delete their key.

        Returns the rows as written, including any columns that are not in the table schema.
        """
        part = _Part(batch, batch, 0)
        last_batch = self.last_batch()
        if last_batch is not None and batch < last_batch:
            raise ValueError(
                f"{self.folder.path} is at batch {last_batch} and cannot go back to {batch}"
            )
        if batch != last_batch:
            self._remove_merged()
            metadata_exprs = [
                f"{batch}L AS _batch",
                f"({delete_if}) IS TRUE AS _deleted",
            ]
            self._write(part, rows.selectExpr("*", *metadata_exprs))
            # Exclude the latest batch from compaction because it may still be replayed.
            self._merge(before=batch)
        return self.folder.spark.read.schema(rows.schema).parquet(
            f"{self.folder.path}/{part.name}"
        )

    def add(self, batch: int, deltas_df: DataFrame, counter_column: str) -> None:
        """Add ``deltas_df`` to each key's ``counter_column``, deleting keys whose total is 0."""
        with cached(deltas_df):
            stored_df = self.find(deltas_df.select(*self.key), before=batch)
            combined_df = deltas_df.unionByName(stored_df)
            totals_df = combined_df.groupBy(*self.key).agg(
                F.sum(counter_column).alias(counter_column)
            )
            self.upsert(batch, totals_df, delete_if=f"{counter_column} = 0")

    def _parts(self, before: int | None = None) -> list[_Part]:
        """List the active parts, oldest first, excluding those superseded by compaction."""
        all_parts = [
            _Part(*map(int, name.split("_")[1:]))
            for name in self.folder.names("batches_")
        ]
        parts = []
        for part in sorted(all_parts, key=lambda part: (part.first, -part.last)):
            if (before is None or part.last < before) and (
                not parts or part.last > parts[-1].last
            ):
                parts.append(part)
        return parts

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_batch", "long")
            .add("_deleted", "boolean")
        )
        if not parts:
            return create_empty_df(self.folder.spark, schema)
        paths = [f"{self.folder.path}/{part.name}" for part in parts]
        return self.folder.spark.read.schema(schema).parquet(*paths)

    def _newest(self, rows: DataFrame, parts: Sequence[_Part]) -> DataFrame:
        if len(parts) > 1:
            rows = compact(rows, self.key, "_batch")
        return rows.where("NOT _deleted").selectExpr(*self.schema.names)

    def _write(self, part: _Part, rows: DataFrame) -> None:
        self._written[part] = self.folder.commit(
            part.name, rows.sortWithinPartitions(self.key[0])
        )

    def _merge(self, before: int) -> None:
        while len(parts := self._parts(before)) >= MERGE_WIDTH:
            latest_parts = parts[-MERGE_WIDTH:]
            if latest_parts[0].level > latest_parts[-1].level:
                return
            rows = compact(self._scan(latest_parts), self.key, "_batch")
            if latest_parts == parts:
                rows = rows.where("NOT _deleted")
            self._write(
                _Part(
                    latest_parts[0].first,
                    latest_parts[-1].last,
                    latest_parts[-1].level + 1,
                ),
                rows,
            )

    def _remove_merged(self) -> None:
        """Delete parts written by this instance that an earlier batch has compacted."""
        for part in self._written.keys() - set(self._parts()):
            self._written.pop(part).remove()


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    (estimated_bytes,) = rows.selectExpr(
        f"sum(octet_length(string(struct(*))) + {_BYTES_PER_ROW})"
    ).first()
    return F.broadcast(rows) if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES else rows
