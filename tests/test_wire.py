"""Tests for binary record decoding against a reference decoder, and for downstream jobs."""

import json
import struct
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from bellwright.model import STATES
from bellwright.operators.decoding import PAYLOAD
from bellwright.operators.state_codec import StateSchema, decode_states, encode_states
from bellwright.plans.publishing import list_states
from bellwright.plans.serialized import decode_records, wire_state_history
from bellwright.schemas import TABLE_SCHEMAS
from bellwright.sources import kafka
from bellwright.sources.inputs import stream_table
from bellwright.sources.kafka import to_wire_records
from bellwright.streaming.wire import WireStateStream, wire_state_stream
from tests.avro_by_hand import (
    REGISTRY,
    OVERRIDE_TYPES,
    encode,
    enum,
    encode_frame,
    record,
    registry_rows,
    decode_frame,
)
from tests.one_by_one import ReferenceStateModel
from tests.support import START, collect_multiset, run_sql, write_tables

RESULT_TYPE = pa.struct(
    {"priority": pa.string(), "rationale": pa.string(), "latching": pa.bool_()}
)


@st.composite
def registration_frames(draw):
    """Generate registration frames, many intentionally truncated or with one byte replaced."""
    value = {
        "priority": draw(st.sampled_from([None, "P1", "P3"])),
        "rationale": draw(st.none() | st.text(max_size=200)),
        "maskedby": draw(st.none() | st.text(max_size=3)),
        "latching": draw(st.none() | st.booleans()),
    }
    data = bytearray(
        encode_frame(draw(st.sampled_from(["00000001", "000001FF"])), value)
    )
    if draw(st.booleans()):
        data[draw(st.integers(0, len(data) - 1))] = draw(st.integers(0, 255))
    return bytes(data[: draw(st.none() | st.integers(0, len(data)))])


def reference_decode(site: str) -> list[dict]:
    registry = {
        row["schema_id"]: (row["subject"], json.loads(row["definition"]))
        for row in run_sql(site, "FROM wire_schemas").to_pylist()
    }
    rows = run_sql(site, "SELECT DISTINCT * FROM wire_records").to_pylist()
    for row in rows:
        source, raw_key = row["source"], row["key_bytes"]
        key = {}
        if source == "overridden":
            key = decode_frame(raw_key, "overridden-key", registry) or {}
        elif source in ("registered", "active") and raw_key is not None:
            name = raw_key.decode(errors="ignore")
            key = {"name": name} if name.encode() == raw_key else {}
        value = decode_frame(row["value_bytes"], f"{source}-value", registry)
        if not key:
            status = "bad_key"
        elif source == "overridden" and key["type"] not in OVERRIDE_TYPES:
            status = "bad_type"
        elif row["value_bytes"] is None:
            status = "tombstone"
        else:
            status = "ok" if value else "bad_value"
        fields = {}
        if status == "ok":
            fields = {
                **value,
                "kind": None,
                **(value.get("msg") or value.get("producer") or {}),
            }
        row.update(status=status, name=key.get("name"), override_type=key.get("type"))
        row.update({column: fields.get(column) for column in PAYLOAD})
    return rows


def reference_history(site: str) -> list[tuple]:
    rows = [
        row for row in reference_decode(site) if row["status"] in ("ok", "tombstone")
    ]
    max_ts_by_key = {}
    for row in sorted(rows, key=lambda row: (row["log_offset"], row["shard"])):
        key = (row["source"], row["name"], row["override_type"])
        row["at"] = max_ts_by_key[key] = max(
            max_ts_by_key.get(key, row["ts"]), row["ts"]
        )
    rank = {"registered": 1, "active": 2, "overridden": 3}
    rows.sort(
        key=lambda r: (
            r["at"],
            rank[r["source"]],
            r["override_type"],
            r["log_offset"],
            r["shard"],
        )
    )
    model = ReferenceStateModel()
    step_counts = Counter()
    history = []
    for row in rows:
        name, source = row["name"], row["source"]
        oneshot = row["oneshot"] if row["kind"] == "ShelvedAlarm" else None
        if model.apply(
            name, row["override_type"] or source, row["status"] != "ok", oneshot
        ):
            step_counts[name] += 1
            source_event = (source, row["log_offset"], row["at"])
            history.append((name, step_counts[name], *source_event, model.state(name)))
    return history


@pytest.fixture(params=["awkward_site", "sample_site"])
def site(request):
    return request.getfixturevalue(request.param)


def test_decoded_records_match_reference(spark, site):
    decoded_df = decode_records(spark, site)
    columns = decoded_df.columns
    expected = reference_decode(site)
    assert len({row["status"] for row in expected}) == 5
    assert collect_multiset(decoded_df) == Counter(
        tuple(row[name] for name in columns) for row in expected
    )


def test_wire_state_history_matches_reference(spark, site, tiny_segments):
    assert collect_multiset(wire_state_history(spark, site)) == Counter(
        reference_history(site)
    )


def test_stream_result_matches_latest_states_in_history(spark, site):
    latest_states = {row[0]: row[-1] for row in reference_history(site)}
    expected = Counter(
        (name, state, f"000000000F{2 * STATES.index(state):02X}")
        for name, state in latest_states.items()
        if state
    )
    assert collect_multiset(wire_state_stream(spark, site)) == expected


def test_stream_can_emit_state_for_every_record(
    spark, awkward_site, tmp_path, tiny_segments
):
    history = reference_history(awkward_site)
    single_batch_job = WireStateStream(
        spark, awkward_site, str(tmp_path / "a"), every_record=True
    )
    single_batch_job.catch_up()
    states_df, _ = decode_states(
        single_batch_job.log.read(), StateSchema().as_registry()
    )
    states_df = states_df.select("name", "step", "value.type")
    assert collect_multiset(states_df) == Counter(
        (name, step, state) for name, step, *_, state in history
    )

    # Batching may interleave the logs differently, but the applied records and final states match.
    site = write_tables(tmp_path / "in", wire_schemas=registry_rows())
    for operator in ("<=", ">"):
        batch_sql = (
            f"FROM wire_records QUALIFY log_offset {operator} avg(log_offset) OVER ()"
        )
        write_tables(site, wire_records=run_sql(awkward_site, batch_sql).to_pylist())
        incremental_df = WireStateStream.run(
            spark, site, str(tmp_path), every_record=True
        )
    assert collect_multiset(incremental_df) == collect_multiset(
        single_batch_job.result()
    )
    assert spark.read.parquet(str(tmp_path / "state_log")).count() == len(history)


def test_lagging_source_and_shard_cause_no_data_loss(spark, awkward_site, tmp_path):
    site = write_tables(tmp_path / "in", wire_schemas=registry_rows())
    for is_lagging in (False, True):
        batch_sql = f"FROM wire_records WHERE (source = 'active' OR shard % 2 = 1) = {is_lagging}"
        write_tables(site, wire_records=run_sql(awkward_site, batch_sql).to_pylist())
        incremental_df = wire_state_stream(spark, site, str(tmp_path / "out"))
    assert collect_multiset(incremental_df) == collect_multiset(
        wire_state_stream(spark, awkward_site)
    )


def make_wire_record(offset: int, value: bytes | None, name: bytes = b"pump") -> dict:
    metadata = {"log_offset": offset, "shard": 0, "ts": START}
    return {**metadata, "source": "active", "key_bytes": name, "value_bytes": value}


def test_stream_publishes_changes_and_quarantines_corrupt_records(spark, tmp_path):
    activation_frame = encode_frame("00000002", {"msg": None})
    new_registry = {"00000099": ("active-value", record("Activation"))}
    site = write_tables(tmp_path / "in", wire_schemas=registry_rows())
    deliveries = [
        {
            "wire_records": [
                make_wire_record(5, activation_frame),
                make_wire_record(6, None, b"never seen"),
            ]
        },
        {"wire_records": [make_wire_record(7, b""), make_wire_record(4, None)]},
        {"wire_records": [make_wire_record(8, None), make_wire_record(7, b"")]},
        {
            "wire_records": [make_wire_record(9, b"\0\0\0\0\x99")],
            "wire_schemas": registry_rows(new_registry),
        },
    ]
    job = WireStateStream(spark, site, str(tmp_path / "out"))
    for tables in deliveries:
        write_tables(site, **tables)
        job.catch_up()
    active_state_frame = bytes.fromhex("000000000F00")
    assert collect_multiset(job.log.read().drop("step")) == Counter(
        [
            (b"pump", active_state_frame, 0),
            (b"pump", None, 2),
            (b"pump", active_state_frame, 3),
        ]
    )
    quarantine_df = job.quarantine.read().select("log_offset", "value_bytes", "reason")
    assert collect_multiset(quarantine_df) == Counter([(7, b"", "bad_value")])


def test_new_key_schema_requires_restart_without_data_loss(spark, tmp_path):
    old_registry = {key: entry for key, entry in REGISTRY.items() if key != "F0000003"}
    site = write_tables(
        tmp_path / "in", wire_schemas=registry_rows(old_registry), wire_records=[]
    )
    job = WireStateStream(spark, site, str(tmp_path / "out"))
    query = job.start()
    key = encode_frame("F0000003", {"name": "pump", "type": "Latched"})
    latch_record = {
        **make_wire_record(1, encode_frame("00000004", {"msg": None}), key),
        "source": "overridden",
    }
    new_schemas = registry_rows({"F0000003": REGISTRY["F0000003"]})
    write_tables(site, wire_schemas=new_schemas, wire_records=[latch_record])
    with pytest.raises(StreamingQueryException, match="new key schema F0000003"):
        query.awaitTermination(300)
    job.catch_up()
    assert job.result().first().state == "NormalLatched"


def test_strict_stream_fails_on_corrupt_record(spark, awkward_site):
    with pytest.raises(StreamingQueryException, match="undecodable record"):
        wire_state_stream(spark, awkward_site, strict=True)


def test_strict_stream_quarantines_null_key_without_failing(spark, tmp_path):
    records = [
        make_wire_record(1, encode_frame("00000002", {"msg": None})),
        make_wire_record(2, None, name=None),
    ]
    site = write_tables(
        tmp_path / "in", wire_schemas=registry_rows(), wire_records=records
    )
    assert (
        wire_state_stream(spark, site, str(tmp_path / "out"), strict=True).count() == 1
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / "quarantine")).first().log_offset == 2
    )


def test_state_encoding_round_trips(spark):
    rows = [(f"é{state}", (state,)) for state in STATES] + [("", None)]
    log_df = spark.createDataFrame(rows, "name STRING, value STRUCT<type STRING>")
    encoded_df = encode_states(log_df)
    assert collect_multiset(
        decode_states(encoded_df, StateSchema().as_registry())[0]
    ) == collect_multiset(log_df)
    registry = {
        "0000000F": ("state-value", record("State", type=enum("Type", sorted(STATES))))
    }
    for key, value in encoded_df.where("value IS NOT NULL").collect():
        assert (
            "é" + decode_frame(value, "state-value", registry)["type"] == key.decode()
        )


def test_kafka_messages_map_to_wire_records(spark):
    messages_df = spark.sql(
        """SELECT X'70' AS key, CAST(NULL AS BINARY) AS value, topic, 3 AS partition, 9L AS offset,
                  TIMESTAMP '2026-03-08 02:30:00.250Z' AS timestamp
           FROM VALUES ('active-alarms'), ('unrelated') AS topics(topic)"""
    )
    records_df = to_wire_records(messages_df)
    assert {name: dtype.upper() for name, dtype in records_df.dtypes} == TABLE_SCHEMAS[
        "wire_records"
    ]
    sent_ts = datetime(2026, 3, 8, 2, 30, 0, 250_000)
    assert collect_multiset(records_df) == Counter(
        (9, sent_ts, source, 3, b"p", None) for source in ("active", None)
    )


def test_states_are_published_to_and_listed_from_kafka(spark, tmp_path, monkeypatch):
    """Stub the Kafka connector with a file source and a list; the broker address is a dummy."""
    site = write_tables(
        tmp_path / "in",
        wire_schemas=registry_rows(),
        wire_records=[make_wire_record(1, encode_frame("00000002", {"msg": None}))],
    )
    source_df = stream_table(spark, site, "wire_records")
    published_messages = []
    monkeypatch.setattr(kafka, "stream_topics", lambda *_: source_df)
    monkeypatch.setattr(
        kafka, "publish", lambda df, _: published_messages.extend(df.collect())
    )
    inputs = {"wire_schemas": f"{site}/wire_schemas.parquet"}
    WireStateStream(
        spark, inputs, str(tmp_path / "out"), kafka_servers="broker:9092"
    ).catch_up()

    rows = [
        (offset, msg.key, msg.value) for offset, msg in enumerate(published_messages)
    ]
    topic_df = spark.createDataFrame(rows, "seq BIGINT, key BINARY, value BINARY")
    monkeypatch.setattr(kafka, "read_state_topic", lambda *_: topic_df)
    (state_row,) = list_states(spark, {}, kafka_servers="broker:9092").collect()
    assert state_row.line == 'pump={"type": "Active"}'
