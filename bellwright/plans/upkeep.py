"""Maintenance jobs for existing outputs: serialized state logs, quarantine tables and histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwright.folders import Folder
from bellwright.functions.avro import Registry
from bellwright.functions.slots import SLOTS, alarm_state
from bellwright.model import LOG_TABLES
from bellwright.operators.alarm_log import union_logs, to_slot_records
from bellwright.operators.alarm_state import ALARM_JOIN, evaluate_states
from bellwright.operators.changelog import live_records
from bellwright.operators.decoding import (
    STATE_PAYLOAD,
    decode_wire,
    undecodable,
    wire_slot_records,
)
from bellwright.operators.state_codec import (
    StateSchema,
    decode_states,
    encode_states,
    with_state_schema,
)
from bellwright.operators.state_log import (
    flatten_states,
    format_state_lines,
    to_state_records,
    state_value,
)
from bellwright.schemas import TABLE_SCHEMAS
from bellwright.sources.inputs import (
    Inputs,
    read_binary_state_log,
    read_logs,
    read_table,
    table_path,
)
from bellwright.sources.outputs import Output
from bellwright.sources.registry import load_registry
from bellwright.sources.state_table import StateTable, fingerprint
from bellwright.workspace import stage


def list_wire_states(
    spark: SparkSession, inputs: Inputs, state_log: str, output: str | None = None
) -> DataFrame:
    """Replay a binary ``state_log`` and write each alarm's state as a ``name=value`` text line.

    Accepts logs written by `encode_records` or `wire_state_stream`. Values are decoded with the
    schemas in ``wire_schemas``. Invalid records are skipped and written to ``quarantine``.
    """
    registry = with_state_schema(_read_registry(spark, inputs))
    log_df, invalid_df = decode_states(
        read_binary_state_log(spark, state_log), registry
    )
    states_df = format_state_lines(
        live_records(log_df, order="struct(log_offset, step)").drop("step")
    )
    store = Output(spark, output)
    stored_df = store.replace_all(states=states_df, quarantine=invalid_df.distinct())[
        "states"
    ]
    store.replace("lines", stored_df.selectExpr("line AS value"), file_format="text")
    return stored_df.select("name", "log_offset", "state", "line")


def migrate_state_log(
    spark: SparkSession, inputs: Inputs, state_log: str, output: str | None = None
) -> DataFrame:
    """Re-encode a binary ``state_log`` into ``records`` with the registry's latest state schema.

    Undecodable records go to ``quarantine``. Fails without writing anything if the registry has
    no state schema, or if the log contains a state that the schema does not define.
    """
    registry = _read_registry(spark, inputs)
    schema = StateSchema.newest(registry)
    log_df, invalid_df = decode_states(
        read_binary_state_log(spark, state_log), registry
    )
    log_df = stage(log_df.distinct())
    schema.require_states_of(log_df)
    records = encode_states(log_df.withColumn("state", log_df.value["type"]), schema)
    Output(spark, output).replace_all(
        records=records.drop("state"), quarantine=invalid_df.distinct()
    )
    return records.selectExpr(
        "log_offset AS seq", "hex(key) AS key_hex", "state", "hex(value) AS value_hex"
    )


def load_wire_states(spark: SparkSession, inputs: Inputs, output: str) -> DataFrame:
    """Merge ``wire_records`` into stored ``states``; undecodable records go to ``quarantine``."""
    store = Output(spark, output)
    records = read_table(spark, inputs, "wire_records")
    if store.has("quarantine"):
        records = records.unionByName(store.read("quarantine").select(records.columns))
    _load_wire_records(store, records, _read_registry(spark, inputs), "records")
    return StateTable(store.folder).states.read()


def redrive_quarantine(spark: SparkSession, inputs: Inputs, output: str) -> DataFrame:
    """Reprocess the `load_wire_states` quarantine with the current registry and update the states.

    Only records that still fail to decode stay quarantined. Per alarm, ``recovered`` counts the
    records loaded, and ``superseded`` counts how many of those have a newer record for their key.
    """
    store = Output(spark, output)
    quarantined_df = store.read("quarantine").select(*TABLE_SCHEMAS["wire_records"])
    recovered_df, alarms_df = _load_wire_records(
        store, quarantined_df, _read_registry(spark, inputs), "recovery"
    )
    latest_seq_columns = ", ".join(f"{slot}_seq" for slot in SLOTS)
    return (
        recovered_df.groupBy("name", "slot")
        .agg(F.expr("count(*) AS records"), F.expr("max(seq) AS seq"))
        .join(alarms_df, "name")
        .groupBy(
            "name",
            alarm_state("before").alias("old_state"),
            alarm_state().alias("new_state"),
        )
        .agg(
            F.expr("sum(records) AS recovered"),
            F.expr(
                f"sum(records) - count_if(seq = array({latest_seq_columns})[slot]) AS superseded"
            ),
        )
        .select("name", "recovered", "superseded", "old_state", "new_state")
    )


def restate_history(
    spark: SparkSession, inputs: Inputs, recovered: str, output: str
) -> DataFrame:
    """Backfill missed records into the ``state_log`` that `state_history` wrote to ``output``.

    ``recovered`` is a directory of missed records from any of the three logs; they may or may not
    also be in ``inputs``. They are persisted so that a later backfill does not undo this one. Only
    the affected alarms are replayed. The ``corrections`` are written first, then a new version of
    the history. If there are no corrections, neither table changes.
    """
    store = Output(spark, output)
    history_df = store.read("state_log")
    paths = {
        source: table_path(recovered, table) for source, table in LOG_TABLES.items()
    }
    sources = [source for source, path in paths.items() if Folder(spark, path).exists()]
    if not sources:
        raise FileNotFoundError(f"{recovered} holds none of the three logs")
    backfill_df = to_slot_records(union_logs(read_logs(spark, recovered, sources)))
    names_df = stage(backfill_df.select("name").distinct())
    if store.has("recovered"):
        backfill_df = backfill_df.unionByName(store.read("recovered"))
    backfill_df = store.replace("recovered", backfill_df.distinct())

    records = to_slot_records(union_logs(read_logs(spark, inputs))).unionByName(
        backfill_df
    )
    replayed_df = to_state_records(
        evaluate_states(stage(records.join(names_df, "name", "left_semi")))
    )
    corrections_df = stage(
        _diff_history(history_df.join(names_df, "name", "left_semi"), replayed_df)
    )
    if not corrections_df.isEmpty():
        store.replace("corrections", corrections_df)
        upserts_df = corrections_df.where("change <> 'delete'").select(
            "*", state_value("new_state")
        )
        unchanged_df = history_df.join(corrections_df, ["source", "seq"], "left_anti")
        store.replace(
            "state_log", upserts_df.select(history_df.columns).unionByName(unchanged_df)
        )
    return corrections_df


def _read_registry(spark: SparkSession, inputs: Inputs) -> Registry:
    return load_registry(read_table(spark, inputs, "wire_schemas"))


def _load_wire_records(
    store: Output, records: DataFrame, registry: Registry, label: str
) -> tuple[DataFrame, DataFrame]:
    """Load valid records and return them and their alarms' slots; the rest replace the quarantine."""
    decoded_df = stage(decode_wire(records, registry, STATE_PAYLOAD))
    valid_df = wire_slot_records(decoded_df)
    summary_df = stage(ALARM_JOIN.summarize(valid_df))
    (load_fingerprint,) = summary_df.agg(fingerprint(summary_df)).first()
    alarms_df = StateTable(store.folder).load(label, load_fingerprint, summary_df)
    store.replace("quarantine", undecodable(decoded_df).distinct())
    return valid_df, alarms_df


def _diff_history(stored_df: DataFrame, replayed_df: DataFrame) -> DataFrame:
    old_df, new_df = (
        flatten_states(log_df).selectExpr(
            "source", "seq", f"struct(ts, name, state) AS {side}"
        )
        for log_df, side in ((stored_df, "old"), (replayed_df, "new"))
    )
    return (
        old_df.join(new_df, ["source", "seq"], "full")
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "source",
            "seq",
            "coalesce(new.ts, old.ts) AS ts",
            "coalesce(new.name, old.name) AS name",
            """CASE WHEN old IS NULL THEN 'insert'
                    WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change""",
            "old.state AS old_state",
            "new.state AS new_state",
        )
    )
