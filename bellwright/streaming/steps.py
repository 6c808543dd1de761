"""Backlog processing in bounded steps, for jobs that require ordered records.

A file stream can limit its batch size only by whole files, which would reorder records. Ordered
jobs therefore read all new files at once and split an oversized batch into ``seq`` ranges. Each
step is written to the job's sinks under its own ID and is committed before the next one starts.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.folders import Folder, WrittenFolder

# Approximate size of one record in a Parquet file.
_RECORD_BYTES = 16


class StepCheckpoint:
    """Persist batch split points and completed steps so that a replay resumes where it stopped."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._last_whole: WrittenFolder | None = None

    def keep_whole(self, batch: int) -> None:
        """Mark a batch as started unsplit, so that a replay does not split it."""
        marker = WrittenFolder(self._folder.spark, f"{self._folder.path}/whole_{batch}")
        if not marker.exists():
            marker.create()
            if self._last_whole:
                self._last_whole.remove()
            self._last_whole = marker

    def is_cut(self, batch: int) -> bool:
        return batch in self._cut_counts()

    def first_number(self, batch: int) -> int:
        """Return the ID of a batch's first step: the batch ID plus all earlier split counts."""
        return batch + sum(
            split_count
            for batch_id, split_count in self._cut_counts().items()
            if batch_id < batch
        )

    def cuts(self, batch: int, records: DataFrame, max_bytes: int) -> list[int]:
        """Load or compute the split points: the maximum ``seq`` of every step except the last."""
        if split_count := self._cut_counts().get(batch):
            splits_folder = self._folder / f"cuts_{batch}_{split_count}"
            return splits_folder.spark.read.parquet(splits_folder.path).first().cuts
        row_count = records.count()
        step_count = min(row_count, math.ceil(row_count * _RECORD_BYTES / max_bytes))
        if step_count < 2 or (self._folder / f"whole_{batch}").exists():
            self.keep_whole(batch)
            return []
        percentiles = [step / step_count for step in range(1, step_count)]
        split_points = F.percentile_approx(
            "seq", percentiles, max(10_000, 4 * step_count)
        )
        self._folder.commit(
            f"cuts_{batch}_{step_count - 1}", records.select(split_points.alias("cuts"))
        )
        return self.cuts(batch, records, max_bytes)

    def is_done(self, step_id: int) -> bool:
        return (self._folder / f"done/{step_id}").exists()

    def mark_done(self, step_id: int) -> None:
        (self._folder / f"done/{step_id}").create()

    def _cut_counts(self) -> dict[int, int]:
        return dict(
            map(int, name.split("_")[1:]) for name in self._folder.names("cuts_")
        )


def step_index_expr(split_points: list[int]) -> Column:
    """Build a binary search expression that maps a record's ``seq`` to its step index."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if(seq <= {split_points[mid]}L, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return F.expr(build_search_sql(0, len(split_points)))
