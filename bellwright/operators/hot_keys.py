"""Skew handling: split hot keys that would overload a task into segments of consecutive rows.

Split points are chosen from a sample, like range partition boundaries. They only determine which
task processes each row: results are the same with any split points, or with none.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from bellwright.functions.barrier import pushdown_barrier
from bellwright.workspace import cached, checkpoint

# The segment column: 0 for an unsplit key, and 1, 2, ... for the segments of a split key.
SEGMENT = "_segment"

SEGMENT_ROWS_SETTING = "spark.bellwright.segmentRows"
DEFAULT_SEGMENT_ROWS = 50_000

# Beyond these limits the segments grow instead, which bounds the broadcast at any data size.
MAX_CUTS = 100_000
MAX_CUT_BYTES = 32 * 1024 * 1024

# Sampled positions per segment. More samples give more evenly sized segments.
_MARKS_PER_SEGMENT = 16


def position_of(order: Sequence[str]) -> str:
    """Return a SQL expression that combines the ordering columns into a single sort key."""
    return order[0] if len(order) == 1 else f"struct({', '.join(order)})"


@dataclass(frozen=True)
class SplitPoints:
    """The sorted positions at which each hot key starts a new segment, indexed by key hash."""

    table: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    most_per_key: int

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's segment using a binary search that is unrolled into generated code."""
        position = position_of(self.order)
        with_splits = self._attach(rows).withColumn("_passed", F.lit(0))
        for power in reversed(range(self.most_per_key.bit_length())):
            step = 2**power
            split_point = f"try_element_at(_cuts, _passed + {step})"
            with_splits = with_splits.withColumn(
                "_passed",
                F.expr(f"_passed + if({position} >= {split_point}, {step}, 0)"),
            )
        segment = F.expr(f"if(_cuts IS NULL, 0, _passed + 1) AS {SEGMENT}")
        return with_splits.select("*", pushdown_barrier(segment)).drop(
            "_hash", "_cuts", "_passed"
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row of a table with the same key columns once per segment of its key."""
        segments = "if(_cuts IS NULL, array(0), sequence(1, size(_cuts) + 1))"
        return self._attach(lookup).selectExpr(
            "* EXCEPT (_hash, _cuts)", f"explode({segments}) AS {SEGMENT}"
        )

    def _attach(self, rows: DataFrame) -> DataFrame:
        hashed = rows.withColumn("_hash", F.xxhash64(*self.key))
        return hashed.join(F.broadcast(self.table), "_hash", "left")


def find_split_points(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> SplitPoints | None:
    """Return split points for keys that would fill half a shuffle partition, or None if none do."""
    conf = rows.sparkSession.conf
    min_segment_rows = int(conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))
    num_partitions = int(
        conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    positions = rows.selectExpr(
        f"xxhash64({', '.join(key)}) AS _hash", f"{position_of(order)} AS position"
    )
    stride = min(_MARKS_PER_SEGMENT, min_segment_rows)
    with cached(positions.sample(stride / min_segment_rows, seed=1)) as samples:
        total_samples, max_key_samples, max_position_bytes = _sample_stats(samples)
        max_splits = max(1, min(MAX_CUTS, MAX_CUT_BYTES // (max_position_bytes + 1)))
        downsample_factor = max(1.0, 2 * total_samples / (stride * max_splits))
        skew_threshold = max(
            2 * stride * downsample_factor, total_samples / (2 * num_partitions)
        )
        if max_key_samples < skew_threshold:
            return None
        table = _build_split_table(
            samples.sample(1 / downsample_factor, seed=2),
            stride,
            skew_threshold / downsample_factor / 2,
            max_splits,
        )
        max_splits_per_key = math.ceil(
            2 * max_key_samples / (stride * downsample_factor)
        )
        return SplitPoints(
            checkpoint(table), tuple(key), tuple(order), max_splits_per_key
        )


def _sample_stats(samples: DataFrame) -> Row:
    """Return the total sample count, maximum count per key and maximum position size in bytes."""
    key_stats = samples.groupBy("_hash").agg(
        F.expr("count(*) AS marks"),
        F.expr("max(octet_length(string(position))) AS width"),
    )
    return (
        key_stats.selectExpr("sum(marks)", "max(marks)", "max(width)").fillna(0).first()
    )


def _build_split_table(
    samples: DataFrame, stride: int, min_samples: float, max_splits: int
) -> DataFrame:
    """Use every ``stride``-th sample as a split point for keys with at least ``min_samples``.

    The total sample is small, so a window per key is safe.
    """
    key_window = Window.partitionBy("_hash")
    return (
        samples.withColumn("mark", F.row_number().over(key_window.orderBy("position")))
        .withColumn("marks", F.count("*").over(key_window))
        .where(f"marks >= {min_samples} AND mark % {stride} = 0")
        .limit(max_splits)
        .groupBy("_hash")
        .agg(F.sort_array(F.collect_set("position")).alias("_cuts"))
    )
