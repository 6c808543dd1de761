"""Core jobs that compute each alarm's current state, point-in-time state and state history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.criteria import flag_columns
from bellwright.functions.slots import (
    DELETED,
    alarm_flags,
    alarm_state,
    slot_override_type,
    slot_source,
)
from bellwright.functions.times import day_of, moment
from bellwright.operators.alarm_log import (
    union_logs,
    rejected_records,
    require_known_types,
    to_slot_records,
)
from bellwright.operators.alarm_state import ALARM_JOIN, current_states, evaluate_states
from bellwright.operators.registrations import current_registrations
from bellwright.operators.state_log import flatten_states, to_state_records
from bellwright.sources.inputs import Inputs, read_logs
from bellwright.sources.outputs import Output


def effective_state(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    strict: bool = False,
    retain_cleared: bool = True,
) -> DataFrame:
    """Compute the flags and effective state of every alarm and write them to ``states``.

    Records with a missing name or unknown override type go to ``quarantine``. With ``strict``,
    an unknown type fails the run before anything is written.
    """
    log = union_logs(read_logs(spark, inputs), for_quarantine=True)
    if strict:
        require_known_types(log)
    stored_tables = Output(spark, output).replace_all(
        states=current_states(to_slot_records(log), retain_cleared),
        quarantine=rejected_records(log),
    )
    return stored_tables["states"]


def state_history(
    spark: SparkSession, inputs: Inputs, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Replay the logs from the start and write ``state_log``, one record per applied change.

    Every upsert emits a record, even if the state is unchanged; a tombstone emits one only if its key
    was live. An alarm that is no longer present gets a tombstone. Invalid records go to ``quarantine``.
    """
    log = union_logs(read_logs(spark, inputs), for_quarantine=True)
    if strict:
        require_known_types(log)
    stored_tables = Output(spark, output).replace_all(
        state_log=to_state_records(evaluate_states(to_slot_records(log))),
        quarantine=rejected_records(log),
    )
    return flatten_states(stored_tables["state_log"])


def state_audit(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write each applied record and its resulting flags and state to ``audit``, partitioned by day."""
    history = evaluate_states(to_slot_records(union_logs(read_logs(spark, inputs))))
    audit = history.rows.select(
        slot_source(),
        "seq",
        "ts",
        "name",
        slot_override_type(),
        F.expr(f"setting = {DELETED} AS deleted"),
        *flag_columns(alarm_flags()),
        "state",
        day_of(),
    )
    # Rebalance to avoid every task writing a small file to every day partition.
    rebalanced_audit = audit.hint("rebalance", "day")
    return (
        Output(spark, output)
        .replace("audit", rebalanced_audit, partition_by=["day"])
        .drop("day")
    )


def state_as_of(
    spark: SparkSession, inputs: Inputs, as_of: str = "2026-03-16 12:00:00"
) -> DataFrame:
    """Return each alarm's state, priority and location from records with ``ts <= as_of``."""
    logs = {
        source: log.where(F.col("ts") <= moment(as_of))
        for source, log in read_logs(spark, inputs).items()
    }
    states = current_states(to_slot_records(union_logs(logs))).select("name", "state")
    registrations = current_registrations(logs["registered"], "priority", "location")
    return states.join(registrations, "name", "left")


def event_time_disagreements(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find alarms whose state differs between arrival order and event-time order.

    For example, a clear that arrives before its activation leaves the alarm stuck active.
    """
    latest_values = (
        to_slot_records(union_logs(read_logs(spark, inputs)))
        .groupBy("name", "slot", "setting")
        .agg(F.expr("max(seq) AS seq"), F.expr("max(struct(ts, seq)) AS dated"))
        .groupBy("name")
        .agg(*ALARM_JOIN.last_values(), *ALARM_JOIN.last_values("dated", "by_time"))
    )
    return latest_values.select(
        "name",
        alarm_state().alias("arrival_state"),
        alarm_state("by_time").alias("event_time_state"),
    ).where("arrival_state IS DISTINCT FROM event_time_state")
