"""Full outer join of multiple tables, computed from their changelogs in a single shuffle.

Joining N tables pairwise requires compacting N logs and shuffling again after every join. Instead,
the logs are unioned into one DataFrame with these columns:

- ``name``: the join key;
- ``slot``: the index of the join side that the record belongs to;
- ``seq``: the record's sequence number within that side;
- ``setting``: the side's new value, with a non-null sentinel for deletes.

Each side is then pivoted into a column using a conditional aggregate or a window function.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.operators.timeline import Timeline, last_before

ARRIVAL_ORDER = ("seq", "slot")


@dataclass(frozen=True)
class ChangelogJoin:
    """Specification of a changelog join.

    ``live`` is a SQL predicate template that checks whether a side has a row, with ``{}`` as the
    placeholder for its setting. ``tracked`` maps names to additional per-record expressions whose
    last non-null value is retained per key. Sides and tracked values are collectively called
    *cells*, and appear as the columns ``<cell>_now``, ``<cell>_before`` and ``<cell>_seq``.
    """

    sides: tuple[str, ...]
    live: str
    tracked: Mapping[str, str] = field(default_factory=dict)

    def tracking(self, **tracked: str) -> "ChangelogJoin":
        return replace(self, tracked={**self.tracked, **tracked})

    @property
    def cells(self) -> dict[str, str]:
        """SQL for the value a record writes to each cell; null if it does not update the cell."""
        side_exprs = {
            side: f"if(slot = {slot}, setting, NULL)"
            for slot, side in enumerate(self.sides)
        }
        return {**side_exprs, **self.tracked}

    def last_values(self, order: str = "seq", suffix: str = "now") -> list[Column]:
        """Build aggregates for each cell's latest value by ``order``, named ``<cell>_<suffix>``."""
        return [
            F.expr(
                f"max_by({value}, if({value} IS NULL, NULL, {order})) AS {cell}_{suffix}"
            )
            for cell, value in self.cells.items()
        ]

    def summarize(self, records: DataFrame, *group_cols: Column | str) -> DataFrame:
        """Return each cell's latest value and its ``seq``, grouped by key and ``group_cols``.

        The summary holds all the state needed to resume processing. A deleted side retains its
        ``seq`` so that a stale record cannot undo the delete.
        """
        max_seq_exprs = [
            F.expr(f"max(if({value} IS NULL, NULL, seq)) AS {cell}_seq")
            for cell, value in self.cells.items()
        ]
        return records.groupBy("name", *group_cols).agg(
            *self.last_values(), *max_seq_exprs
        )

    def merge(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Merge two summaries, keeping each cell's latest value. Missing columns count as null."""
        combined = left.unionByName(right, allowMissingColumns=True)
        return combined.groupBy("name").agg(
            *(
                F.expr(f"max_by({cell}_now, {cell}_seq) AS {cell}_now")
                for cell in self.cells
            ),
            *(F.expr(f"max({cell}_seq) AS {cell}_seq") for cell in self.cells),
        )

    def advance(self, previous: DataFrame, updates: DataFrame) -> DataFrame:
        """Like `merge`, but return only the keys in ``updates`` and add ``<cell>_before`` columns."""
        columns = []
        for cell in self.cells:
            is_newer = f"new.{cell}_seq > old.{cell}_seq OR old.{cell}_seq IS NULL"
            columns += [
                f"old.{cell}_now AS {cell}_before",
                f"if({is_newer}, new.{cell}_now, old.{cell}_now) AS {cell}_now",
                f"if({is_newer}, new.{cell}_seq, old.{cell}_seq) AS {cell}_seq",
            ]
        new = updates.selectExpr("name", "struct(*) AS new")
        old = previous.selectExpr("name", "struct(*) AS old")
        return new.join(old, "name", "left").selectExpr("name", *columns)

    def replay(
        self,
        records: DataFrame,
        order: Sequence[str] = ARRIVAL_ORDER,
        start: DataFrame | None = None,
    ) -> Timeline:
        """Return one row per applied record, with each cell's value before and after it.

        Duplicates and deletes of nonexistent rows are skipped. ``setting_before`` is the value the
        record replaces. If a ``start`` summary is given, the replay resumes from it and ignores
        records that it already covers.
        """
        timeline = Timeline.of(records, ["name"], order)
        if start is not None:
            timeline = timeline.lookup(start).where(
                f"(seq <= {self._own('seq')}) IS NOT TRUE"
            )
        order_col = "seq" if order == ARRIVAL_ORDER else None
        timeline = timeline.running_distinct(
            **{
                f"{cell}_before": last_before(value, order_col)
                for cell, value in self.cells.items()
            }
        )
        if start is not None:
            # Fall back to the starting summary's value until a record updates the cell.
            timeline = timeline.with_columns(
                **{
                    f"{cell}_before": F.expr(f"coalesce({cell}_before, {cell}_now)")
                    for cell in self.cells
                }
            )
        current_values = {
            f"{cell}_now": F.expr(f"coalesce({value}, {cell}_before)")
            for cell, value in self.cells.items()
        }
        is_applied = (
            f"{self.live.format('setting')} OR {self.live.format('setting_before')}"
        )
        return timeline.with_columns(
            setting_before=F.expr(self._own("before")), **current_values
        ).where(is_applied)

    def _own(self, suffix: str) -> str:
        """Build a CASE expression that selects ``<side>_<suffix>`` for the record's slot."""
        when_clauses = " ".join(
            f"WHEN {slot} THEN {side}_{suffix}" for slot, side in enumerate(self.sides)
        )
        return f"CASE slot {when_clauses} END"
