"""A distributed count-min sketch for finding candidate duplicate keys.

The sketch grows with the number of keys, so it is never collected on one node. Counters saturate at
two and are stored in blocks of 64. Each block holds a slice of every sketch row, so one lookup
retrieves all of a key's counters. Partial sketches are built per partition and merged by shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bellwright.llm.arrays import unique_counts, run_offsets
from bellwright.llm.grouping import skew_join
from bellwright.llm.staging import Staged

_SHARD_COUNTERS = 1 << 22

# Each partition flushes its counts after this many Arrow batches to bound memory use.
_BATCHES_PER_SKETCH = 100


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch. ``full`` holds a bitmask of the saturated counters in each ``block``."""

    key: str
    blocks: int
    depth: int
    full: DataFrame

    @classmethod
    def of(
        cls, table: Staged, key: str, counters_per_key: float, depth: int = 3
    ) -> "CountMin":
        num_blocks = max(1, math.ceil(table.count * counters_per_key / 64))
        counter_exprs = ", ".join(
            f"{_block_index(key, num_blocks)} * 64 + {offset}"
            for offset in _counter_offsets(key, depth)
        )
        row_masks = [
            ((1 << 64 // depth) - 1) << row * (64 // depth) for row in range(depth)
        ]
        merged_df = (
            table.rows.selectExpr(f"array({counter_exprs}) AS counters")
            .mapInArrow(
                _build_partition_sketches,
                "shard BIGINT, counters BINARY, counts BINARY",
            )
            .groupBy("shard")
            .applyInArrow(_merge_shard_sketches, "block BIGINT, full BIGINT")
        )
        # Prune blocks in which a sketch row has no saturated counter: no estimate can reach two.
        for mask in np.array(row_masks, np.uint64).view(np.int64):
            merged_df = merged_df.where(f"(full & {mask}L) <> 0")
        return cls(key, num_blocks, depth, merged_df)

    def repeated(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Return rows whose key has an estimated count of at least two, with no false negatives."""
        mask = " | ".join(
            f"shiftleft(1L, {offset})"
            for offset in _counter_offsets(self.key, self.depth)
        )
        with_block_df = df.selectExpr(
            "*", f"{_block_index(self.key, self.blocks)} AS block"
        )
        joined_df = skew_join(with_block_df, self.full, "block", spread_by)
        return joined_df.where(f"(~full & ({mask})) = 0").drop("block", "full")


def _block_index(key: str, num_blocks: int) -> str:
    return f"pmod(xxhash64({key}), {num_blocks})"


def _counter_offsets(key: str, depth: int) -> list[str]:
    """Return one SQL expression per sketch row for a key's counter offset within its block."""
    width = 64 // depth
    return [
        f"int({row * width} + pmod(xxhash64({key}, {row}), {width}))"
        for row in range(depth)
    ]


def _build_partition_sketches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's non-zero counters as sparse partial sketches, split by shard."""
    for batch_group in batched(batches, _BATCHES_PER_SKETCH):
        indexes, counts = unique_counts(
            np.concatenate([batch["counters"].flatten() for batch in batch_group])
        )
        shards, indexes = np.divmod(indexes, _SHARD_COUNTERS)
        indexes, counts = indexes.astype(np.int32), np.minimum(counts, 2).astype(
            np.uint8
        )
        offsets = run_offsets(shards)
        yield pa.record_batch(
            {
                "shard": shards[offsets[:-1]],
                "counters": [
                    indexes[start:end].tobytes() for start, end in pairwise(offsets)
                ],
                "counts": [
                    counts[start:end].tobytes() for start, end in pairwise(offsets)
                ],
            }
        )


def _merge_shard_sketches(
    key: tuple[pa.Scalar, ...], sketches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_SHARD_COUNTERS, np.uint8)
    for batch in sketches:
        for indexes, counts in zip(
            batch["counters"].to_pylist(), batch["counts"].to_pylist()
        ):
            indexes = np.frombuffer(indexes, np.int32)
            totals[indexes] = np.minimum(
                totals[indexes] + np.frombuffer(counts, np.uint8), 2
            )
    bitmasks = np.packbits(totals == 2, bitorder="little").view("<i8")
    blocks = np.flatnonzero(bitmasks)
    yield pa.record_batch(
        {"block": key[0].as_py() * len(bitmasks) + blocks, "full": bitmasks[blocks]}
    )
