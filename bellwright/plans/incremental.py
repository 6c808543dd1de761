"""Incremental updates to a stored state table, using periodic batch loads instead of a stream."""

from pyspark.sql import DataFrame, SparkSession

from bellwright.functions.times import week_of
from bellwright.operators.alarm_log import union_logs, to_slot_records
from bellwright.operators.alarm_state import ALARM_JOIN
from bellwright.sources.inputs import Inputs, read_logs
from bellwright.sources.outputs import Output
from bellwright.sources.state_table import StateTable, fingerprint
from bellwright.workspace import stage


def incremental_state_merge(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Merge the logs into a stored state table in weekly batches and return each week's changes.

    A week already loaded into ``output`` is skipped, unless late-arriving records have changed it,
    in which case it is reloaded. Changes from all runs are returned in the order they were applied.
    """
    records = to_slot_records(union_logs(read_logs(spark, inputs)))
    weekly_summaries = stage(
        ALARM_JOIN.summarize(records, week_of().alias("week")), partition_by=["week"]
    )
    table = StateTable(Output(spark, output).folder)
    for week, week_fingerprint in sorted(
        weekly_summaries.groupBy("week").agg(fingerprint(weekly_summaries)).collect()
    ):
        if not table.has_taken(str(week), week_fingerprint):
            table.load(
                str(week),
                week_fingerprint,
                weekly_summaries.where(f"week = DATE '{week}'").drop("week"),
            )
    changes = table.changes.read().orderBy("batch", "name")
    return changes.selectExpr("date(label) AS week_start", "* EXCEPT (label, batch)")
