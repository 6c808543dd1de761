"""Test the physical plan properties that keep the jobs efficient on large, skewed logs."""

import io
import re
from contextlib import redirect_stdout

import pytest

from bellwright.cli import JOBS
from bellwright.operators import chains, timeline
from bellwright.operators.alarm_log import union_logs, to_slot_records
from bellwright.operators.alarm_state import (
    current_states,
    evaluate_states,
    state_periods,
)
from bellwright.operators.hot_keys import SEGMENT_ROWS_SETTING
from bellwright.session import changed_settings
from bellwright.sources.inputs import read_logs
from bellwright.workspace import stage
from tests.support import collect_multiset


def get_query_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def records(spark, awkward_site):
    return to_slot_records(
        union_logs(read_logs(spark, awkward_site), for_quarantine=True)
    )


def test_current_states_use_one_shuffle_with_partial_aggregation(records):
    plan = get_query_plan(current_states(records))
    assert plan.count("Exchange") == 1
    assert plan.count("HashAggregate") == 2
    assert "Sort" not in plan and "Join" not in plan


def test_scans_prune_columns_and_push_down_null_filter(records):
    plan = get_query_plan(current_states(records), "formatted")
    schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search("rationale|correctiveaction|comments|ts:", schemas)
    assert len(re.findall(r"PushedFilters: .*IsNotNull\(name\)", plan)) == 3


def test_without_hot_keys_all_windows_share_one_shuffle_and_sort(records):
    plan = get_query_plan(state_periods(evaluate_states(records)))
    assert plan.count("Exchange") == 1
    assert plan.count("Sort ") == 1


def test_state_periods_do_not_stage_slots_or_shuffle_by_interval(
    spark, records, monkeypatch
):
    expected = collect_multiset(state_periods(evaluate_states(records)))
    staged = []
    monkeypatch.setattr(timeline, "stage", lambda df: staged.append(df) or stage(df))
    with changed_settings(spark, {SEGMENT_ROWS_SETTING: "5"}):
        periods = state_periods(evaluate_states(records))
    assert staged and not any("active_now" in df.columns for df in staged)
    assert not re.search("hashpartitioning.*interval_no", get_query_plan(periods))
    assert collect_multiset(periods) == expected


def test_with_hot_keys_records_are_shuffled_by_segment(records, tiny_segments):
    plan = get_query_plan(evaluate_states(records).rows)
    (shuffle_keys,) = re.findall(r"hashpartitioning\((.*)\), REPARTITION_BY_COL", plan)
    assert "_segment" in shuffle_keys
    assert "SortAggregate" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "activation_anomalies",
        "daily_state_census",
        "decode_json_records",
        "onset_context",
        "override_spans",
        "stale_conditions",
        "time_in_state",
    ],
)
def test_reports_avoid_python_udfs_and_nested_loop_joins(spark, awkward_site, job):
    plan = get_query_plan(JOBS[job](spark, awkward_site))
    assert not re.search("Python|Pandas|Arrow|NestedLoop|Cartesian", plan)


def test_hot_parent_key_uses_skew_join_when_broadcast_is_disabled(spark):
    edges = spark.range(60_000, numPartitions=8).selectExpr(
        "string(id) AS name", "string(if(id % 3 = 0, 1, id div 2)) AS parent"
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with changed_settings(spark, large_input_conf):
        ancestors = chains._join_ancestors(stage(edges))
        ancestors.toArrow()
        assert get_query_plan(ancestors).count("skew=true") == 3


@pytest.mark.parametrize(
    "job",
    [
        "state_intervals",
        "time_in_state",
        "operator_alarm_list",
        "override_spans",
        "delay_tuning",
    ],
)
def test_chained_windows_on_segmented_keys_scan_each_log_at_most_twice(
    spark, awkward_site, tiny_segments, monkeypatch, job
):
    written, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written.append(df) or write(df))
    )
    for df in [JOBS[job](spark, awkward_site), *written]:
        scans = re.findall(
            r"Location: .*/(\w+_alarms)", get_query_plan(df, "formatted")
        )
        assert max(map(scans.count, scans), default=0) <= 2


@pytest.mark.parametrize("job", ["join_registered_active", "join_overrides"])
def test_log_joins_use_one_shuffle(spark, awkward_site, job):
    assert get_query_plan(JOBS[job](spark, awkward_site)).count("Exchange") == 1
