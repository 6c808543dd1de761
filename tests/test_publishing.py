"""Test appending to, listing and repairing the published log, as well as incremental loads."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from bellwright.plans.incremental import incremental_state_merge
from bellwright.plans.publishing import (
    encode_records,
    list_states,
    reconcile_published_states,
    state_sink,
)
from bellwright.plans.states import effective_state, state_as_of
from bellwright.sources.inputs import read_table, override_table_paths
from bellwright.sources.outputs import AppendLog, Output
from bellwright.sources.state_table import StateTable
from tests.support import START, collect_multiset, build_logs_from_scripts, write_tables


def published(*records):
    return [
        {"seq": seq, "ts": START, "name": name, "value": value}
        for seq, name, value in records
    ]


def test_publishing_is_idempotent(spark, awkward_site, tmp_path):
    first_run = collect_multiset(state_sink(spark, awkward_site, str(tmp_path)))
    assert collect_multiset(state_sink(spark, awkward_site, str(tmp_path))) == first_run
    assert {path.name for path in (tmp_path / "state_log").iterdir()} == {
        "batch=0",
        "batch=1",
    }


def test_late_record_does_not_leave_consumers_with_stale_state(spark, tmp_path):
    logs = build_logs_from_scripts({"pump": "+R +R +A"})
    late_record = logs["registered_alarms"].pop()
    stale_states = published((99, "pump", {"type": "Masked"}))
    site = write_tables(tmp_path / "in", **logs, published_states=stale_states)
    output = str(tmp_path / "out")
    assert collect_multiset(state_sink(spark, site, output)) == Counter(
        [("pump", "Active", "new", 3)]
    )
    write_tables(site, registered_alarms=[late_record])
    assert collect_multiset(state_sink(spark, site, output)) == Counter(
        [("pump", "Active", "new", 5)]
    )


def test_state_listing_is_written_as_text(spark, tmp_path):
    log = published(
        (1, "a=b", {"type": "Active"}),
        (2, "a=b", {"type": "Normal"}),
        (3, "blank", {"type": None}),
        (4, "gone", {"type": "Active"}),
        (5, "gone", None),
    )
    list_states(
        spark,
        write_tables(tmp_path / "in", published_states=log),
        str(tmp_path / "out"),
    )
    files = Path(Output(spark, str(tmp_path / "out")).path("lines")).glob("*.txt")
    lines = sorted(line for file in files for line in file.read_text().splitlines())
    assert lines == ['a=b={"type": "Normal"}', 'blank={"type": null}']


def test_reconciliation_finds_no_discrepancies_after_repairs(
    spark, awkward_site, tmp_path
):
    findings = reconcile_published_states(spark, awkward_site, str(tmp_path))
    assert {row.finding for row in findings.collect()} == {
        "missing",
        "obsolete",
        "differs",
    }
    repaired = str(tmp_path / "repaired")
    log = read_table(spark, awkward_site, "published_states")
    log.unionByName(Output(spark, str(tmp_path)).read("repairs")).write.parquet(
        repaired
    )
    inputs = override_table_paths(awkward_site, {"published_states": repaired})
    assert reconcile_published_states(spark, inputs).isEmpty()


def test_every_record_is_encoded_or_quarantined(spark, awkward_site, tmp_path):
    encoded = encode_records(spark, awkward_site, str(tmp_path))
    quarantine = Output(spark, str(tmp_path)).read("quarantine")
    log = read_table(spark, awkward_site, "published_states")
    assert collect_multiset(
        encoded.select("seq").union(quarantine.select("seq"))
    ) == collect_multiset(log.select("seq").distinct())
    reasons = {row.reason for row in quarantine.collect()}
    assert reasons == {"null_name", "null_state", "unknown_state"}


def test_interrupted_merge_preserves_committed_state_and_can_be_rerun(
    spark, awkward_site, tmp_path, monkeypatch
):
    original_append = AppendLog.append

    def fail_in_second_batch(log, batch_id, df):
        original_append(log, batch_id, df)
        if len(log.batches()) == 2:
            raise OSError("made-up outage")

    table = StateTable(Output(spark, str(tmp_path)).folder)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(AppendLog, "append", fail_in_second_batch)
        incremental_state_merge(spark, awkward_site, str(tmp_path))
    first_week = state_as_of(spark, awkward_site, as_of="2026-03-08 23:59:59.999999")
    assert collect_multiset(table.states.read()) == collect_multiset(
        first_week.select("name", "state")
    )

    changes = collect_multiset(
        incremental_state_merge(spark, awkward_site, str(tmp_path))
    )
    assert (
        collect_multiset(incremental_state_merge(spark, awkward_site, str(tmp_path)))
        == changes
    )
    final_states = collect_multiset(
        effective_state(spark, awkward_site).select("name", "state")
    )
    assert collect_multiset(table.states.read()) == final_states
    replayed = {
        name: state for _, name, _, _, state in sorted(changes, key=lambda row: row[0])
    }
    assert Counter(item for item in replayed.items() if item[1]) == final_states


def test_merge_applies_late_records_after_future_dated_record(spark, tmp_path):
    logs = build_logs_from_scripts({"pump": "+R +A", "hasty": "+A"})
    logs["active_alarms"][-1]["ts"] += timedelta(days=3000)
    site = write_tables(tmp_path / "in", **logs)
    output = str(tmp_path / "out")
    first_run = incremental_state_merge(spark, site, output).collect()
    write_tables(
        site, **build_logs_from_scripts({"pump": "-A", "fan": "+R"}, first_seq=9)
    )
    second_run = incremental_state_merge(spark, site, output).collect()
    assert second_run[:2] == first_run
    assert [row[1:] for row in second_run[2:]] == [
        ("fan", "insert", None, "Normal"),
        ("pump", "update", "Active", "Normal"),
    ]
    assert incremental_state_merge(spark, site, output).collect() == second_run
    states = StateTable(Output(spark, output).folder).states.read()
    assert collect_multiset(states) == collect_multiset(
        effective_state(spark, site).select("name", "state")
    )
