"""Compute the intervals during which each key of a changelog is live.

A *span* opens with a value for a key that is not live and closes with the key's next tombstone.
In the activation log, the opening record is an *onset* and the span an *episode*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.functions.times import elapsed_micros
from bellwright.operators.alarm_log import filter_valid_records
from bellwright.operators.timeline import Timeline, last_before


def to_liveness_records(log: DataFrame) -> DataFrame:
    """Project a typed log's valid records to ``name, seq, ts`` and a non-tombstone flag ``live``."""
    return filter_valid_records(log).selectExpr(
        "name", "seq", "ts", "value IS NOT NULL AS live"
    )


def liveness_timeline(log: DataFrame) -> Timeline:
    """Build a timeline from `to_liveness_records`, keyed by ``name`` and ordered by ``seq``."""
    return Timeline.of(to_liveness_records(log), ["name"], ["seq"])


def span_boundaries(timeline: Timeline) -> Timeline:
    """Keep the records that open or close a span. The two alternate within each key."""
    return timeline.running_distinct(was_live=last_before("live")).where(
        "live <> (was_live IS TRUE)"
    )


def onsets(activation_log: DataFrame) -> DataFrame:
    """Return ``name, seq, ts`` for every transition of an alarm from inactive to active."""
    return (
        span_boundaries(liveness_timeline(activation_log))
        .rows.where("live")
        .select("name", "seq", "ts")
    )


def spans(
    timeline: Timeline, *aggregates: Column, details: DataFrame | None = None
) -> DataFrame:
    """Return one row per span (see `collapse_spans`), left-joined to ``details`` by key if given."""
    timeline = timeline.running_distinct(last_delete=last_before("if(live, NULL, seq)"))
    if details is None:
        return collapse_spans(timeline.rows, timeline.key, *aggregates)
    return collapse_spans(timeline.lookup(details).rows, details.columns, *aggregates)


def collapse_spans(
    records: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group deduplicated records into spans by ``last_delete``, the key's previous tombstone.

    Returns ``start_seq, started, end_seq, ended, duration_us`` and ``updates``, the number of
    values after the opening record. The end and duration columns are null for open spans.
    """
    return (
        records.groupBy(*key_columns, "last_delete")
        .agg(
            F.expr("min(seq) AS start_seq"),
            F.expr("min_by(ts, seq) AS started"),
            F.expr("max(if(live, NULL, seq)) AS end_seq"),
            F.expr("max(if(live, NULL, ts)) AS ended"),
            F.expr("count_if(live) - 1 AS updates"),
            *aggregates,
        )
        .where("updates >= 0")
        .withColumn("duration_us", elapsed_micros("started", "ended"))
        .drop("last_delete")
    )
