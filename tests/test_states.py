"""Test the state rules on scripted alarm lifecycles, and the outputs the state jobs write."""

from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import pytest

from bellwright.functions.criteria import resolve_state
from bellwright.model import FLAGS, STATES, RejectedRecordError
from bellwright.plans.changelogs import (
    changelog_scan,
    compact_changelog,
    rebuild_after_purge,
    registered_table,
    validate_override_types,
)
from bellwright.plans.criteria import join_overrides
from bellwright.plans.serialized import json_state_load
from bellwright.plans.states import (
    effective_state,
    state_as_of,
    state_audit,
    state_history,
)
from bellwright.sources.footers import MissingColumnError
from bellwright.sources.inputs import read_table, override_table_paths
from bellwright.sources.outputs import Output
from bellwright.streaming.ordered import state_stream
from tests.support import collect_multiset, build_logs_from_scripts, write_tables

EXPECTED_STATES_BY_SCRIPT = {
    "+R +A +Latched +Disabled -Disabled": "Normal Active Latched Disabled Latched",
    "+R +Disabled": "Normal NormalDisabled",
    "+A": "Active",
    "+Disabled": "NormalDisabled",
    "+R +A +Latched -A -Latched": "Normal Active Latched NormalLatched Normal",
    "+A +OffDelayed -A": "Active Active OffDelayed",
    "+Latched +OnDelayed +A": "NormalLatched NormalLatched OnDelayed",
    "+A +Masked +Filtered -A -Filtered": "Active Masked Filtered NormalFiltered Normal",
    "+A +Shelved:oneshot -A +A": "Active OneShotShelved Normal OneShotShelved",
    "+A +Shelved:other": "Active Active",
    "+Disabled -Disabled": "NormalDisabled Normal",
    "+R -R": "Normal None",
    "+A +Shelved:oneshot +Shelved -A": (
        "Active OneShotShelved ContinuousShelved NormalContinuousShelved"
    ),
    "+R +R -A -Masked": "Normal Normal",
    "+R +Snoozed -R": "Normal None",
}
LOGS = ("registered_alarms", "active_alarms", "overridden_alarms")


@pytest.fixture(scope="module")
def scripted_site(tmp_path_factory):
    """A site with one alarm per script, using the script as the alarm name."""
    logs = build_logs_from_scripts(
        {script: script for script in EXPECTED_STATES_BY_SCRIPT}
    )
    return write_tables(tmp_path_factory.mktemp("lives"), **logs)


@pytest.mark.parametrize("job", [state_history, state_stream])
def test_each_applied_record_emits_one_state(spark, scripted_site, job):
    histories = defaultdict(list)
    for row in job(spark, scripted_site).orderBy("seq").collect():
        histories[row.name].append(str(row.state))
    assert {
        name: " ".join(states) for name, states in histories.items()
    } == EXPECTED_STATES_BY_SCRIPT


def test_effective_state_is_latest_state_in_history(spark, scripted_site):
    latest = {
        name: states.split()[-1] for name, states in EXPECTED_STATES_BY_SCRIPT.items()
    }
    expected = {name: state for name, state in latest.items() if state != "None"}
    assert (
        dict(effective_state(spark, scripted_site).select("name", "state").collect())
        == expected
    )


def test_cleared_alarms_can_be_dropped(spark, scripted_site):
    with_cleared = collect_multiset(
        effective_state(spark, scripted_site).select("name")
    )
    without_cleared = collect_multiset(
        effective_state(spark, scripted_site, retain_cleared=False).select("name")
    )
    assert with_cleared - without_cleared == Counter([("+Disabled -Disabled",)])


def test_resolves_state_for_all_flag_combinations(spark):
    flags_df = spark.createDataFrame(
        list(product([False, True], repeat=10)), list(FLAGS)
    )
    counts = dict(flags_df.groupBy(resolve_state()).count().collect())
    assert counts == {
        **{"Disabled": 256, "Filtered": 128, "Masked": 64, "OneShotShelved": 32},
        **{"ContinuousShelved": 16, "OnDelayed": 8, "Latched": 4, "Active": 4},
        **{"NormalDisabled": 256, "NormalFiltered": 128, "NormalContinuousShelved": 64},
        **{"NormalLatched": 32, "OffDelayed": 16, "Normal": 16},
    }
    assert sorted(counts) == list(STATES)


def test_single_aggregation_matches_chained_joins(spark, awkward_site):
    states = effective_state(spark, awkward_site)
    assert collect_multiset(states.drop("state")) == collect_multiset(
        join_overrides(spark, awkward_site).drop("sides")
    )
    final_states = state_as_of(spark, awkward_site, as_of="2100-01-01")
    assert collect_multiset(final_states.select("name", "state")) == collect_multiset(
        states.select("name", "state")
    )


@pytest.mark.parametrize(
    "job, table", [(effective_state, "states"), (state_history, "state_log")]
)
def test_rerun_replaces_output_and_quarantine(spark, tmp_path, job, table):
    site = write_tables(
        tmp_path / "in", **build_logs_from_scripts({"pump": "+R +Snoozed", None: "+A"})
    )
    output = Output(spark, str(tmp_path / "out"))
    for _ in range(2):
        job(spark, site, output.folder.path)
    assert output.read(table).count() == 1
    assert collect_multiset(
        output.read("quarantine").select("seq", "reason", "payload")
    ) == Counter(
        [
            (2, "unknown_type", '{"msg":{"kind":"SnoozedAlarm","oneshot":false}}'),
            (3, "null_name", '{"msg":{"kind":"SimpleAlarming"}}'),
        ]
    )


@pytest.mark.parametrize(
    "job", [effective_state, state_history, validate_override_types]
)
def test_strict_mode_error_reports_unknown_type(spark, scripted_site, tmp_path, job):
    with pytest.raises(RejectedRecordError, match="Snoozed"):
        job(spark, scripted_site, strict=True)
    known_types_site = write_tables(
        tmp_path, **build_logs_from_scripts({"pump": "+Latched", None: "+A"})
    )
    job(spark, known_types_site, strict=True)


def test_missing_value_column_is_not_read_as_tombstones(spark, scripted_site, tmp_path):
    path = str(tmp_path / "narrow")
    read_table(spark, scripted_site, "active_alarms").drop("value").write.parquet(path)
    with pytest.raises(MissingColumnError, match="active_alarms .* lacks: value"):
        changelog_scan(
            spark, override_table_paths(scripted_site, {"active_alarms": path})
        )


@pytest.mark.parametrize("good_files", [1, 6])
def test_detects_nested_field_missing_from_one_file(
    spark, scripted_site, tmp_path, good_files
):
    path = str(tmp_path / "a log")
    active_df = read_table(spark, scripted_site, "active_alarms")
    inputs = override_table_paths(scripted_site, {"active_alarms": path})
    active_df.repartition(good_files).write.parquet(path)
    changelog_scan(spark, inputs)
    missing_field_df = active_df.selectExpr(
        "seq", "ts", "name", "struct(struct(1 AS level) AS msg) AS value"
    )
    missing_field_df.coalesce(1).write.parquet(str(tmp_path / "narrow"))
    next((tmp_path / "narrow").glob("*.parquet")).rename(
        tmp_path / "a log" / "z[1].parquet"
    )
    with pytest.raises(MissingColumnError, match="z.* lacks: value.msg.kind$"):
        changelog_scan(spark, inputs)


def test_audit_is_partitioned_by_day(spark, scripted_site, tmp_path):
    state_audit(spark, scripted_site, str(tmp_path))
    assert Path(Output(spark, str(tmp_path)).path("audit"), "day=2026-03-02").is_dir()


def test_compaction_preserves_table_state_and_is_idempotent(
    spark, awkward_site, tmp_path
):
    first_run = compact_changelog(spark, awkward_site, str(tmp_path))
    compacted = {table: Output(spark, str(tmp_path)).path(table) for table in LOGS}
    assert collect_multiset(compact_changelog(spark, compacted)) == collect_multiset(
        first_run
    )
    assert collect_multiset(registered_table(spark, compacted)) == collect_multiset(
        registered_table(spark, awkward_site)
    )
    for table, path in compacted.items():
        assert (
            spark.read.parquet(path)
            .exceptAll(read_table(spark, awkward_site, table))
            .isEmpty()
        )


def test_purging_drops_only_cleared_alarms(spark, scripted_site):
    expected = effective_state(spark, scripted_site, retain_cleared=False).select(
        "name", "state"
    )
    assert collect_multiset(
        rebuild_after_purge(spark, scripted_site).select("name", "state")
    ) == collect_multiset(expected)


def test_logs_loaded_from_json_are_valid_input_for_downstream_jobs(
    spark, awkward_site, tmp_path
):
    loaded = json_state_load(spark, awkward_site, str(tmp_path))
    output = Output(spark, str(tmp_path))
    states = effective_state(spark, {table: output.path(table) for table in LOGS})
    assert collect_multiset(states.select("name", "state")) == collect_multiset(
        loaded.select("name", "state")
    )
    stored_count = sum(output.read(table).count() for table in (*LOGS, "quarantine"))
    assert (
        stored_count
        == read_table(spark, awkward_site, "json_records").distinct().count()
    )
    with pytest.raises(RejectedRecordError, match="undecodable"):
        json_state_load(spark, awkward_site, strict=True)
