"""Jobs that append to, list, reconcile and serialize the published state log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.operators.alarm_log import union_logs, to_slot_records
from bellwright.operators.alarm_state import current_states, evaluate_states
from bellwright.operators.changelog import outer_join
from bellwright.operators.state_codec import (
    StateSchema,
    decode_states,
    encode_states,
    unencodable_records,
)
from bellwright.operators.state_log import (
    APPEND_ORDER,
    STATE_LOG_SCHEMA,
    format_state_lines,
    to_state_records,
    state_value,
    unpublished_records,
    replay_state_log,
)
from bellwright.sources import kafka
from bellwright.sources.inputs import Inputs, read_logs, read_state_log, read_table
from bellwright.sources.outputs import AppendLog, Output
from bellwright.workspace import stage


def state_sink(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Append the computed history to the published log and return each alarm's latest state.

    ``state_log`` is seeded from ``published_states``. Each run appends only unpublished records.
    ``origin`` is ``old`` if an alarm's latest record was seeded and ``new`` if it was appended.
    """
    log = AppendLog(Output(spark, output).folder / "state_log", STATE_LOG_SCHEMA)
    seed_records = (
        read_table(spark, inputs, "published_states")
        .where("name IS NOT NULL")
        .distinct()
    )
    log.append(0, seed_records.selectExpr("CAST(NULL AS STRING) AS source", "*"))

    records = to_state_records(
        evaluate_states(to_slot_records(union_logs(read_logs(spark, inputs))))
    )
    last_batch = log.batches()[-1]
    if last_batch == 0:
        log.append(1, records)
    else:
        log.append_any(
            last_batch + 1, stage(unpublished_records(stage(records), log.read()))
        )

    latest_records = (
        log.read()
        .groupBy("name")
        .agg(
            F.expr(f"max_by(value, {APPEND_ORDER}) AS value"),
            F.expr("if(max(batch) = 0, 'old', 'new') AS origin"),
            F.expr("count(*) AS records"),
        )
    )
    return latest_records.where("value IS NOT NULL").selectExpr(
        "name", "value.type AS state", "origin", "records"
    )


def list_states(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    kafka_servers: str | None = None,
    state_schema_id: str = StateSchema.schema_id,
) -> DataFrame:
    """Replay the published log and write each alarm's state as a ``name=value`` text line.

    If ``kafka_servers`` is set, read from the Kafka state topic and skip undecodable records.
    """
    if kafka_servers:
        registry = StateSchema(state_schema_id).as_registry()
        log, _ = decode_states(kafka.read_state_topic(spark, kafka_servers), registry)
        states = replay_state_log(log, order="seq")
    else:
        states = replay_state_log(read_state_log(spark, inputs))
    writer = Output(spark, output)
    stored_states = writer.replace("states", format_state_lines(states))
    writer.replace(
        "lines", stored_states.selectExpr("line AS value"), file_format="text"
    )
    return stored_states


def reconcile_published_states(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Compare published and computed states and write corrective records to ``repairs``.

    Each mismatch is classified as ``missing``, ``obsolete`` or ``differs``. Its repair record holds
    the computed state or a tombstone, with a sequence number past the end of the published log.
    """
    published_log = read_state_log(spark, inputs)
    computed_states = current_states(
        to_slot_records(union_logs(read_logs(spark, inputs)))
    )
    joined_states = outer_join(
        published=replay_state_log(published_log),
        computed=computed_states.selectExpr("name", "state AS value"),
    )
    findings = joined_states.selectExpr(
        "name",
        """CASE WHEN published IS NULL THEN 'missing'
                WHEN computed IS NULL THEN 'obsolete'
                WHEN published.type IS DISTINCT FROM computed THEN 'differs' END AS finding""",
        "published.type AS published_state",
        "computed AS computed_state",
    )
    writer = Output(spark, output)
    stored_findings = writer.replace("findings", findings.where("finding IS NOT NULL"))
    next_seq = published_log.selectExpr("coalesce(max(seq) + 1, 0)").scalar()
    repairs = stored_findings.select(
        (next_seq + F.monotonically_increasing_id()).alias("seq"),
        F.expr("convert_timezone('UTC', localtimestamp()) AS ts"),
        "name",
        state_value("computed_state"),
    )
    writer.replace("repairs", repairs)
    return stored_findings


def encode_records(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    state_schema_id: str = StateSchema.schema_id,
) -> DataFrame:
    """Serialize the published log to binary ``records`` and return them hex-encoded.

    Records with a missing name or unknown state go to ``quarantine`` and never become tombstones.
    """
    log = read_table(spark, inputs, "published_states")
    stored_tables = Output(spark, output).replace_all(
        records=encode_states(log, StateSchema(state_schema_id)).distinct(),
        quarantine=unencodable_records(log).distinct(),
    )
    return stored_tables["records"].selectExpr(
        "seq", "hex(key) AS key_hex", "hex(value) AS value_hex"
    )
