"""Tests for listing, migrating and repairing job outputs, and for changelog rollback."""

from collections import Counter
from datetime import timedelta

import pytest

from bellwright.cli import main
from bellwright.model import LOG_TABLES, STATES
from bellwright.operators.state_codec import StateSchema, StateSchemaError
from bellwright.plans import upkeep
from bellwright.plans.publishing import encode_records
from bellwright.plans.rollback import rollback_changelogs
from bellwright.plans.states import state_history
from bellwright.sources.outputs import Output
from bellwright.sources.state_table import StateTable
from bellwright.streaming.wire import wire_state_stream
from tests.avro_by_hand import encode_frame, record, registry_rows
from tests.support import (
    START,
    collect_multiset,
    run_sql,
    build_logs_from_scripts,
    write_tables,
)
from tests.test_wire import make_wire_record

USUAL = StateSchema().as_registry()
REVERSED = StateSchema("00010203", STATES[::-1]).as_registry()
ACTIVATION_FRAME = encode_frame("00000002", {"msg": None})


def test_stream_publishes_with_latest_schema_and_log_can_be_listed(spark, tmp_path):
    old_schema, new_schema = registry_rows(USUAL | REVERSED)
    site = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    records = [
        make_wire_record(1, ACTIVATION_FRAME),
        make_wire_record(2, ACTIVATION_FRAME, b"gone"),
    ]
    write_tables(
        site, wire_schemas=[*registry_rows(), old_schema], wire_records=records
    )
    wire_state_stream(spark, site, output_dir)
    records = [
        make_wire_record(3, ACTIVATION_FRAME, b"fan"),
        make_wire_record(4, None, b"gone"),
    ]
    write_tables(site, wire_schemas=[new_schema], wire_records=records)
    assert collect_multiset(wire_state_stream(spark, site, output_dir)) == Counter(
        [("pump", "Active", "000000000F00"), ("fan", "Active", "00000102031A")]
    )
    args = [
        "--input",
        site,
        "--state-log",
        f"{output_dir}/state_log",
        "--output",
        str(tmp_path),
    ]
    main(["maintain", "list_wire_states", *args])
    lines = spark.read.text(Output(spark, str(tmp_path)).path("lines")).collect()
    assert sorted(lines) == [('fan={"type": "Active"}',), ('pump={"type": "Active"}',)]


def test_corrupt_records_do_not_update_or_delete_listed_state(spark, tmp_path):
    normal_frame = bytes.fromhex("000000000F0C")
    # All records except the first are intentionally corrupt.
    rows = [
        (b"", normal_frame),
        (b"", normal_frame[:5]),
        (b"", b"\0\0\0\0\2\0"),
        (None, normal_frame),
        (b"\xff", None),
    ]
    log_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "log_offset INT, key BINARY, value BINARY",
    )
    log_df.write.parquet(str(tmp_path / "log"))
    site = write_tables(
        tmp_path / "in", wire_schemas=registry_rows() + registry_rows(USUAL)
    )
    states_df = upkeep.list_wire_states(
        spark, site, str(tmp_path / "log"), str(tmp_path)
    )
    assert states_df.collect() == [("", 0, "Normal", '={"type": "Normal"}')]
    quarantine_df = (
        Output(spark, str(tmp_path)).read("quarantine").orderBy("log_offset")
    )
    assert quarantine_df.select("key", "value").collect() == rows[1:]


def test_migration_preserves_states_and_is_idempotent(spark, awkward_site, tmp_path):
    output = Output(spark, str(tmp_path / "out"))
    site = write_tables(tmp_path / "in", wire_schemas=registry_rows(USUAL | REVERSED))
    row_count = encode_records(spark, awkward_site, output.folder.path).count()
    original_path = output.path("records")
    first_result, second_result = (
        collect_multiset(
            upkeep.migrate_state_log(
                spark, site, output.path("records"), output.folder.path
            )
        )
        for _ in range(2)
    )
    assert first_result == second_result and first_result.total() == row_count
    assert {value for *_, state, value in first_result if state == "Normal"} == {
        "00000102030E"
    }
    before_df, after_df = (
        upkeep.list_wire_states(spark, site, log)
        for log in (original_path, output.path("records"))
    )
    assert collect_multiset(before_df) == collect_multiset(after_df)

    for name, registry in {
        "none": {},
        "narrow": USUAL | StateSchema("00000010", STATES[:1]).as_registry(),
    }.items():
        site = write_tables(tmp_path / name, wire_schemas=registry_rows(registry))
        with pytest.raises(StateSchemaError):
            upkeep.migrate_state_log(
                spark, site, original_path, str(tmp_path / "never")
            )
    assert not (tmp_path / "never").exists()


def test_redrive_repairs_states_without_overwriting_newer_records(spark, tmp_path):
    unknown_frame = b"\0\0\0\0\x99"
    new_registry = {"00000099": ("active-value", record("Activation"))}
    records = [
        make_wire_record(1, unknown_frame),
        make_wire_record(2, unknown_frame),
        make_wire_record(2, unknown_frame),
    ]
    records += [
        make_wire_record(3, unknown_frame, b"fan"),
        make_wire_record(4, None, b"fan"),
        make_wire_record(5, b""),
    ]
    site = write_tables(
        tmp_path / "in", wire_schemas=registry_rows(), wire_records=records
    )
    output = Output(spark, str(tmp_path / "out"))
    assert upkeep.load_wire_states(spark, site, output.folder.path).isEmpty()
    registry_dir = write_tables(
        tmp_path / "registry", wire_schemas=registry_rows(new_registry)
    )
    assert collect_multiset(
        upkeep.redrive_quarantine(spark, registry_dir, output.folder.path)
    ) == Counter([("pump", 2, 1, None, "Active"), ("fan", 1, 1, None, None)])
    assert upkeep.redrive_quarantine(spark, registry_dir, output.folder.path).isEmpty()
    assert StateTable(output.folder).states.read().collect() == [("pump", "Active")]
    assert output.read("quarantine").select("log_offset").collect() == [(5,)]


def test_incremental_restatements_match_full_recompute(
    spark, awkward_site, tmp_path, monkeypatch
):
    def write_subset(condition: str) -> str:
        rows_by_table = {
            table: run_sql(
                awkward_site, f"FROM {table} WHERE hash(seq) % 9 {condition}"
            ).to_pylist()
            for table in LOG_TABLES.values()
        }
        return write_tables(
            tmp_path / condition.replace(">", "over").replace("=", "is"),
            **rows_by_table,
        )

    def fail_on_state_log(versioned_output, table, df):
        if table == "state_log":
            raise OSError("made-up outage")
        return original_replace(versioned_output, table, df)

    received_dir = write_subset("> 1")
    first_dir = write_subset("= 0")
    second_dir = write_subset("= 1")
    output = Output(spark, str(tmp_path / "out"))
    full_output = Output(spark)
    original_replace = Output.replace
    state_history(spark, received_dir, output.folder.path)
    partial_history = collect_multiset(output.read("state_log"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Output, "replace", fail_on_state_log)
        upkeep.restate_history(spark, received_dir, first_dir, output.folder.path)
    assert collect_multiset(output.read("state_log")) == partial_history
    for missed_dir, change_type_count in (
        (first_dir, 3),
        (second_dir, 3),
        (first_dir, 0),
    ):
        corrections_df = upkeep.restate_history(
            spark, received_dir, missed_dir, output.folder.path
        )
        assert corrections_df.select("change").distinct().count() == change_type_count
    state_history(spark, awkward_site, full_output.folder.path)
    assert collect_multiset(output.read("state_log")) == collect_multiset(
        full_output.read("state_log")
    )


def test_rollback_is_noop_after_compensating_records_are_appended(spark, tmp_path):
    site = write_tables(
        tmp_path / "in",
        **build_logs_from_scripts({"a": "+R +Latched", "b": "+R", "c": "+R"}),
    )
    later_scripts = {"a": "-Latched +A", "b": "+R:Yard", "c": "-R +R", "d": "+Disabled"}
    write_tables(site, **build_logs_from_scripts(later_scripts, first_seq=10))
    output = Output(spark, str(tmp_path / "out"))
    restore_to = str(START + timedelta(seconds=4))
    assert collect_multiset(
        rollback_changelogs(spark, site, output.folder.path, restore_to)
    ) == Counter(
        [
            ("overridden", "a", "Latched", "restore", 2, "Active", "Latched"),
            ("registered", "b", None, "revert", 3, "Normal", "Normal"),
            ("overridden", "d", "Disabled", "remove", None, "NormalDisabled", "Normal"),
        ]
    )
    tables = ("registered_alarms", "overridden_alarms")
    rollback_records = {
        table: output.read(table).toArrow().to_pylist() for table in tables
    }
    seqs = {row["seq"] for rows in rollback_records.values() for row in rows}
    assert len(seqs) == 3 and min(seqs) > 15
    assert rollback_changelogs(
        spark, write_tables(site, **rollback_records), None, restore_to
    ).isEmpty()
