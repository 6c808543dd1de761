"""Jobs that read, compact and validate the changelogs and build their snapshot tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.functions.slots import alarm_state, slot_number
from bellwright.functions.times import day_of
from bellwright.model import LOG_TABLES
from bellwright.operators.alarm_log import (
    LOG_KEYS,
    IS_VALID_RECORD,
    union_logs,
    invalid_type_overrides,
    require_known_types,
    to_slot_records,
    filter_valid_records,
)
from bellwright.operators.alarm_state import ALARM_JOIN
from bellwright.operators.changelog import compact, live_records
from bellwright.operators.notes import (
    NOTE_JOIN,
    joined_notes,
    live_topics,
    note_records,
)
from bellwright.operators.registrations import FIELD_PATHS, field_changes
from bellwright.operators.timeline import Timeline, last_before, running_max
from bellwright.sources.inputs import Inputs, read_logs, read_table
from bellwright.sources.outputs import Output


def changelog_scan(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Union the three logs, keeping tombstones, duplicates and invalid records."""
    return union_logs(read_logs(spark, inputs))


def registered_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the alarm catalogue: the latest registration of each alarm, unless it was deleted."""
    registration_log = filter_valid_records(
        read_table(spark, inputs, "registered_alarms")
    )
    fields = [
        f"value.{path} AS {path.replace('.', '_')}" for path in FIELD_PATHS.values()
    ]
    return live_records(registration_log).selectExpr("name", "seq", "ts", *fields)


def active_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the currently active alarms, including unregistered ones."""
    activation_log = filter_valid_records(read_table(spark, inputs, "active_alarms"))
    # An alarm has few distinct values, and grouping by strings is far faster than aggregating them.
    latest_per_value = compact(activation_log, ["name", "value"])
    return live_records(latest_per_value).select("name", "seq", "ts", "value.msg.kind")


def override_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the overrides currently in effect, at most one per alarm and type."""
    override_log = filter_valid_records(read_table(spark, inputs, "overridden_alarms"))
    live_overrides = live_records(override_log, LOG_KEYS["overridden"])
    return live_overrides.select("name", "override_type", "seq", "ts", "value.msg.*")


def outer_join_chain(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Concatenate each alarm's live notes in topic order, omitting alarms that have none."""
    summary = NOTE_JOIN.summarize(
        note_records(read_table(spark, inputs, "alarm_notes"))
    )
    return summary.select("name", joined_notes(), live_topics()).where("topics <> ''")


def compact_changelog(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Compact each log to the latest record per key to speed up replay.

    The three logs are written with their original names and schemas. Tombstones are retained, as
    are overrides of unknown types, which a later release may support. Returns the retained records.
    """
    compacted = {
        source: compact(log.where("name IS NOT NULL"), LOG_KEYS[source])
        for source, log in read_logs(spark, inputs).items()
    }
    return union_logs(_write_changelogs(Output(spark, output), compacted)).drop(
        "oneshot"
    )


def rebuild_after_purge(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the logs with only their live records, and recompute alarm states from that output.

    Alarms with no remaining records are dropped, even those that past overrides had kept Normal.
    ``kept`` and ``purged`` are record counts for each remaining alarm.
    """
    logs = read_logs(spark, inputs)
    live_logs = {
        source: live_records(filter_valid_records(log), LOG_KEYS[source])
        for source, log in logs.items()
    }
    retained = to_slot_records(
        union_logs(_write_changelogs(Output(spark, output), live_logs))
    )
    states = retained.groupBy("name").agg(
        *ALARM_JOIN.last_values(), F.expr("count(*) AS kept")
    )
    original_by_alarm = to_slot_records(union_logs(logs)).groupBy("name")
    return states.join(
        original_by_alarm.agg(F.expr("count(DISTINCT seq, slot) AS records")), "name"
    ).select(
        "name", alarm_state().alias("state"), "kept", F.expr("records - kept AS purged")
    )


def validate_override_types(
    spark: SparkSession, inputs: Inputs, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write overrides of a null or unknown type to ``quarantine``; if ``strict``, fail on any."""
    log = union_logs(read_logs(spark, inputs, ["overridden"]), for_quarantine=True)
    quarantined = Output(spark, output).replace(
        "quarantine", invalid_type_overrides(log).distinct()
    )
    if strict:
        require_known_types(quarantined)
    return quarantined.select("seq", "name", "override_type", "deleted", "reason")


def changelog_health(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile each log by day: duplicates, invalid keys, change types and late records.

    A record is late if an earlier arrival for the same key has a later timestamp.
    """
    log = union_logs(read_logs(spark, inputs))
    # Invalid records share one placeholder key per source, solely so that they are deduplicated.
    keyed = log.select(
        "source",
        "seq",
        "ts",
        F.expr("NOT deleted AS live"),
        F.expr(f"if({IS_VALID_RECORD}, name, source) AS name"),
        F.when(F.expr(IS_VALID_RECORD), slot_number()).otherwise(-1).alias("slot"),
    )
    timeline = Timeline.of(keyed, ["name", "slot"], ["seq"]).running_distinct(
        was_live=last_before("live"), latest_ts=running_max("ts")
    )
    metric_predicates = {
        "inserts": "live AND was_live IS NOT TRUE",
        "replacements": "live AND was_live",
        "deletes": "NOT live AND was_live",
        "noop_deletes": "NOT live AND was_live IS NOT TRUE",
        "late": "ts < latest_ts",
    }
    daily_metrics = timeline.rows.groupBy("source", day_of()).agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(slot < 0) AS unusable"),
        *(
            F.expr(f"count_if(slot >= 0 AND {predicate}) AS {name}")
            for name, predicate in metric_predicates.items()
        ),
    )
    raw_counts = log.groupBy("source", day_of()).agg(F.expr("count(*) AS rows_read"))
    return raw_counts.join(daily_metrics, ["source", "day"]).selectExpr(
        "source",
        "day",
        "rows_read",
        "rows_read - records AS repeats",
        "unusable",
        *metric_predicates,
    )


def watermark_losses(
    spark: SparkSession,
    inputs: Inputs,
    delays: Sequence[int] = (0, 60, 3600, 86400, 604800),
) -> DataFrame:
    """Count the records per log that each candidate watermark delay (in seconds) could drop.

    A record is ``lost`` if it lags the maximum event time seen so far in its log by more than the
    delay. Consumers that must bound their state can use this to choose a watermark delay.
    """
    log = union_logs(read_logs(spark, inputs)).select("source", "seq", "ts")
    records = (
        Timeline.of(log, ["source"], ["seq"])
        .running_distinct(latest=running_max("ts"))
        .rows
    )
    delay_metrics = ", ".join(
        f"""struct({delay} AS delay_s, count(*) AS records,
                   count_if(latest - ts > INTERVAL '{delay}' SECOND) AS lost)"""
        for delay in delays
    )
    per_source = records.groupBy("source").agg(
        F.expr(f"array({delay_metrics}) AS outcomes")
    )
    return per_source.selectExpr("source", "inline(outcomes)")


def registration_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List every update to a live registration, one row per field, with the old and new value."""
    return field_changes(read_table(spark, inputs, "registered_alarms"))


def _write_changelogs(
    output: Output, logs: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    written_tables = output.replace_all(
        **{LOG_TABLES[source]: log for source, log in logs.items()}
    )
    return {source: written_tables[LOG_TABLES[source]] for source in logs}
