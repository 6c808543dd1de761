"""Compute current alarm states and state history from slot records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwright.functions.barrier import pushdown_barrier
from bellwright.functions.criteria import flag_columns, requires_attention
from bellwright.functions.slots import (
    DELETED,
    FIRST_OVERRIDE,
    SLOTS,
    alarm_flags,
    alarm_present,
    alarm_state,
)
from bellwright.operators.changelog_join import ARRIVAL_ORDER, ChangelogJoin
from bellwright.operators.timeline import (
    Timeline,
    key_total,
    next_value,
    running_max,
    running_sum,
)

# Joins the nine slots on alarm name. `overridden` stays true after the last override is deleted.
ALARM_JOIN = ChangelogJoin(
    sides=SLOTS,
    live=f"{{}} > {DELETED}",
    tracked={
        "overridden": f"if(slot >= {FIRST_OVERRIDE} AND setting > {DELETED}, true, NULL)"
    },
)

# Variant for logs with registration fields, which also tracks their current values.
REGISTERED_ALARM_JOIN = ALARM_JOIN.tracking(registration="registration")

LIVE_OVERRIDE_COUNT = " + ".join(
    f"if({slot}_now > {DELETED}, 1L, 0L)" for slot in SLOTS[FIRST_OVERRIDE:]
)
_STATE_CHANGED = "state IS DISTINCT FROM state_before"


def current_states(records: DataFrame, retain_cleared: bool = True) -> DataFrame:
    """Compute the ten flags and the state of each present alarm in a single hash aggregation.

    An alarm that has ever had an override remains present, as Normal, after all its keys are
    deleted. Set ``retain_cleared`` to False to drop it.
    """
    summary = ALARM_JOIN.summarize(records).where(alarm_present())
    if not retain_cleared:
        summary = summary.where(
            " OR ".join(f"{slot}_now > {DELETED}" for slot in SLOTS)
        )
    return summary.select(
        "name", *flag_columns(alarm_flags()), alarm_state().alias("state")
    )


def evaluate_states(
    records: DataFrame,
    join: ChangelogJoin = ALARM_JOIN,
    order: Sequence[str] = ARRIVAL_ORDER,
    start: DataFrame | None = None,
) -> Timeline:
    """Return one row per applied record, with the alarm's ``state`` and ``state_before``.

    Each is null if the alarm is not present at that point.
    """
    return join.replay(records, order, start).with_columns(
        state=alarm_state(), state_before=alarm_state("before")
    )


def with_effective_ts(records: DataFrame) -> DataFrame:
    """Add an ``effective_ts`` sort key for merging logs that do not share a ``seq``.

    It is the running maximum of ``ts`` per key, which follows producer timestamps as closely as
    possible while preserving record order within each key.
    """
    timeline = Timeline.of(records, ["name", "slot"], ["seq"])
    timestamped = timeline.running_distinct(effective_ts=running_max("ts")).rows
    return timestamped.select("name", "setting", "effective_ts", "slot", "seq")


def evaluate_interleaved_states(
    records: DataFrame, start: DataFrame | None = None
) -> DataFrame:
    """Run `evaluate_states` on `with_effective_ts` output, adding a per-alarm ``step`` number."""
    history = evaluate_states(
        records, order=["effective_ts", "slot", "seq"], start=start
    )
    return history.running(step=running_sum("1")).rows


def transitions(history: Timeline) -> DataFrame:
    """Return the `evaluate_states` rows where the alarm's state changed."""
    states = pushdown_barrier("state", "state_before")
    return history.rows.select(F.expr("* EXCEPT (state, state_before)"), states).where(
        _STATE_CHANGED
    )


def attention_transitions(history: Timeline) -> DataFrame:
    """Return the `evaluate_states` rows where an alarm starts to require operator attention."""
    return transitions(history).where(
        requires_attention("state") & ~requires_attention("state_before")
    )


def state_changes(updates: DataFrame) -> DataFrame:
    """Convert `ChangelogJoin.advance` output to state inserts, updates and deletes."""
    states = updates.select(
        "name",
        pushdown_barrier(
            alarm_state("before").alias("old_state"), alarm_state().alias("new_state")
        ),
    )
    change_type = """CASE WHEN old_state IS NULL THEN 'insert'
                     WHEN new_state IS NULL THEN 'delete' ELSE 'update' END AS change"""
    return states.where("old_state IS DISTINCT FROM new_state").selectExpr(
        "name", change_type, "old_state", "new_state"
    )


def state_periods(history: Timeline) -> DataFrame:
    """Collapse `evaluate_states` rows into periods of constant non-null state, numbered per alarm.

    Boundaries use the alarm's running maximum ``ts``, so late records never move time backwards
    and an alarm's periods never overlap. ``valid_to`` is null for the current period.
    """
    projected = history.select("ts", "state", F.expr(f"{_STATE_CHANGED} AS changed"))
    return reduce(DataFrame.union, map(_build_periods, projected.parts()))


def _build_periods(history: Timeline) -> DataFrame:
    """Build each period from its first row and the next period's first row, avoiding a groupBy."""
    period_starts = history.running(
        valid_from=running_max("ts"),
        interval_no=running_sum("if(state IS NOT NULL AND changed, 1, 0)"),
        place=running_sum("1"),
        places=key_total("1"),
    ).where("changed OR place = 1")
    periods = period_starts.running(
        valid_to=next_value("valid_from"), next_place=next_value("place")
    ).rows
    return periods.where("state IS NOT NULL").selectExpr(
        "name",
        "interval_no",
        "state",
        "valid_from",
        "valid_to",
        "coalesce(next_place, places + 1) - place AS records",
    )
