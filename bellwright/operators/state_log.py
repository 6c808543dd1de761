"""The state log that consumers read: records keyed by alarm name whose value is ``{type}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.functions.slots import slot_source
from bellwright.model import SOURCES
from bellwright.operators.changelog import compact, live_records
from bellwright.operators.timeline import Timeline
from bellwright.schemas import TABLE_SCHEMAS, to_ddl

# In a published record, `source` and `seq` identify the input log and record that triggered it.
STATE_LOG_SCHEMA = to_ddl({"source": "STRING", **TABLE_SCHEMAS["published_states"]})

# Sort keys for an alarm's records: within one batch, and across batches.
RECORD_ORDER = f"struct(seq, array_position(array{SOURCES}, source))"
APPEND_ORDER = f"struct(batch, {RECORD_ORDER})"


def state_value(state_expr: str = "state") -> Column:
    """Wrap a state in a record's ``value`` struct. A null state becomes a tombstone."""
    return F.expr(
        f"if({state_expr} IS NULL, NULL, struct({state_expr} AS type)) AS value"
    )


def to_state_records(history: Timeline) -> DataFrame:
    """Convert evaluated states to state log records."""
    return history.rows.select(slot_source(), "seq", "ts", "name", state_value())


def flatten_states(log: DataFrame) -> DataFrame:
    """Flatten the state log's ``value.type`` into a top-level ``state`` column."""
    return log.selectExpr("source", "seq", "ts", "name", "value.type AS state")


def replay_state_log(log: DataFrame, order: str = APPEND_ORDER) -> DataFrame:
    """Return the ``name, value`` snapshot that a consumer holds after replaying a state log."""
    return live_records(log.where("name IS NOT NULL"), order=order).select(
        "name", "value"
    )


def format_state_lines(states: DataFrame) -> DataFrame:
    """`visible_states` with a ``line`` such as ``N1={"type": "Normal"}``."""
    state_json = """coalesce(concat('"', value.type, '"'), 'null')"""
    line = f"""concat(name, '={{"type": ', {state_json}, '}}')"""
    return states.selectExpr(
        "* EXCEPT (value)", "value.type AS state", f"{line} AS line"
    )


def unpublished_records(records: DataFrame, log: DataFrame) -> DataFrame:
    """Return the state records to append to ``log`` so that it contains all of ``records``.

    If late-arriving input has changed the middle of a published history, the alarm's latest record
    is republished, so that consumers end up with the correct state.
    """

    def add_record_key(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_record", F.expr("struct(seq, source, value.type AS state)")
        )

    published = add_record_key(log.where("source IS NOT NULL"))
    missing = (
        add_record_key(records).join(published, "_record", "left_anti").drop("_record")
    )
    latest_records = compact(records, ["name"], RECORD_ORDER)
    to_republish = (
        add_record_key(latest_records)
        .join(missing.select("name").distinct(), "name", "left_semi")
        .join(published, "_record", "left_semi")
        .drop("_record")
    )
    return missing.unionByName(to_republish)
