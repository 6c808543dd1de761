"""Point-in-time rollback of the changelogs using compensating records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.slots import alarm_state
from bellwright.functions.times import moment
from bellwright.model import LOG_TABLES
from bellwright.operators.alarm_log import (
    LOG_KEYS,
    union_logs,
    to_slot_records,
    filter_valid_records,
)
from bellwright.operators.alarm_state import ALARM_JOIN
from bellwright.sources.inputs import Inputs, read_logs
from bellwright.sources.outputs import Output
from bellwright.workspace import stage

_UNDONE_SOURCES = ("registered", "overridden")


def rollback_changelogs(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    restore_to: str = "2026-03-27 00:00:00",
) -> DataFrame:
    """Write compensating records that roll registrations and overrides back to ``restore_to``.

    Records are written to ``registered_alarms`` and ``overridden_alarms`` under ``output`` and
    sequenced after all existing records so they can be appended. The input logs are not modified.
    Each record is reported as ``restore``, ``remove`` or ``revert``, with the alarm's state before
    and after the full rollback. Activations reflect real plant conditions and are not rolled back.
    """
    logs = read_logs(spark, inputs)
    log = union_logs(logs)
    changed_keys = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            _find_changed_keys(logs[source], source, restore_to)
            for source in _UNDONE_SOURCES
        ),
    )
    next_seq = log.selectExpr("max(seq) + 1").scalar()
    rollback_records = stage(
        changed_keys.withColumn(
            "seq", next_seq + F.monotonically_increasing_id()
        ).withColumn("ts", F.expr("convert_timezone('UTC', localtimestamp())"))
    )
    rollback_logs = {
        source: rollback_records.where(F.col("source") == source).selectExpr(
            "seq", "ts", *LOG_KEYS[source], f"{source} AS value"
        )
        for source in _UNDONE_SOURCES
    }
    Output(spark, output).replace_all(
        **{LOG_TABLES[source]: df for source, df in rollback_logs.items()}
    )

    rollback_summary = ALARM_JOIN.summarize(to_slot_records(union_logs(rollback_logs)))
    states = ALARM_JOIN.advance(
        ALARM_JOIN.summarize(to_slot_records(log)), rollback_summary
    ).select(
        "name",
        alarm_state("before").alias("old_state"),
        alarm_state().alias("new_state"),
    )
    return rollback_records.join(states, "name").select(
        "source",
        "name",
        "override_type",
        "action",
        "target_seq",
        "old_state",
        "new_state",
    )


def _find_changed_keys(log: DataFrame, source: str, restore_to: str) -> DataFrame:
    """Return keys changed since ``restore_to``, with the old value in a column named after the source."""
    key_cols = list(LOG_KEYS[source])
    at_or_before_cutoff = F.col("ts") <= moment(restore_to)
    historical_seq = F.when(at_or_before_cutoff, F.col("seq"))
    return (
        filter_valid_records(log)
        .groupBy(*key_cols)
        .agg(
            F.max_by("value", "seq").alias("current"),
            F.max_by("value", historical_seq).alias("target"),
            F.max(historical_seq).alias("seq"),
        )
        .where("current IS DISTINCT FROM target")
        .selectExpr(
            f"'{source}' AS source",
            *key_cols,
            """CASE WHEN current IS NULL THEN 'restore'
                    WHEN target IS NULL THEN 'remove' ELSE 'revert' END AS action""",
            "if(target IS NULL, NULL, seq) AS target_seq",
            f"target AS {source}",
        )
    )
