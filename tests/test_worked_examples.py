"""Tests that run jobs on small logs and compare against manually computed results."""

from datetime import timedelta

import pytest

from bellwright.cli import JOBS
from tests.support import FLAG_NAMES, START, build_logs_from_scripts, write_tables


def collect_job_results(spark, job_name: str, site: str, **options) -> set[tuple]:
    """Run a job and return its rows, replacing flag columns with the names of the set flags."""
    rows = [row.asDict() for row in JOBS[job_name](spark, site, **options).collect()]
    compact_rows = {
        (
            *(value for name, value in row.items() if name not in FLAG_NAMES),
            *(name for name in FLAG_NAMES if row.get(name, False) is not False),
        )
        for row in rows
    }
    assert len(compact_rows) == len(rows)
    return compact_rows


@pytest.fixture(scope="module")
def criteria_site(tmp_path_factory) -> str:
    records = [
        ("both", "left", {"name": "L", "active": True, "latched": True}),
        ("both", "right", {"name": "R", "latched": True, "masked": True}),
        ("left", "left", {"name": "L", "off_delayed": True}),
        ("left", "right", {"name": "R", "off_delayed": True, "active": True}),
        ("left", "right", None),
        ("right", "right", {"disabled": True, "active": False}),
    ]
    rows = [
        {"seq": seq, "ts": START, "name": name, "side": side, "value": value}
        for seq, (name, side, value) in enumerate(records, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("criteria"), criteria_log=rows + rows[:1]
    )


def test_merge_and_subtract_criteria(spark, criteria_site):
    assert collect_job_results(spark, "merge_criteria", criteria_site) == {
        ("both", "R", "active", "latched", "masked"),
        ("left", "L", "off_delayed"),
        ("right", None, "disabled"),
    }
    assert collect_job_results(spark, "subtract_criteria", criteria_site) == {
        ("both", None, "active"),
        ("left", "L", "off_delayed"),
    }


def test_format_criteria_and_key_into_value(spark, criteria_site):
    assert collect_job_results(spark, "format_criteria", criteria_site) == {
        (1, "[L,false,true,false,true,false,false,false,false,false,false,Latched]"),
        (
            2,
            "[R,false,false,false,true,false,false,false,true,false,false,NormalLatched]",
        ),
        (
            3,
            "[L,false,false,true,false,false,false,false,false,false,false,OffDelayed]",
        ),
        (4, "[R,false,true,true,false,false,false,false,false,false,false,Active]"),
        (
            6,
            "[null,false,false,false,false,false,false,false,false,false,true,NormalDisabled]",
        ),
    }
    assert collect_job_results(spark, "key_into_value", criteria_site) == {
        (1, "both", "active", "latched"),
        (2, "both", "latched", "masked"),
        (3, "left", "off_delayed"),
        (4, "left", "active", "off_delayed"),
        (6, "right", "disabled"),
    }


def test_retract_overrides_and_shelved_criteria(spark, tmp_path):
    script = (
        "-Masked +Latched +Shelved:oneshot +Shelved +Shelved:other -Shelved -Latched"
    )
    site = write_tables(tmp_path, **build_logs_from_scripts({"a": script}))
    assert collect_job_results(spark, "retract_overrides", site) == {
        (2, "add", "a", "Latched", "latched"),
        (3, "add", "a", "Shelved", "latched", "oneshot_shelved"),
        (4, "subtract", "a", "Shelved", "latched"),
        (4, "add", "a", "Shelved", "latched", "continuous_shelved"),
        (5, "subtract", "a", "Shelved", "latched"),
        (5, "add", "a", "Shelved", "latched"),
        (6, "subtract", "a", "Shelved", "latched"),
        (7, "subtract", "a", "Latched"),
    }
    assert collect_job_results(spark, "shelved_criteria", site) == {
        (3, "a", False, "oneshot_shelved"),
        (4, "a", False, "continuous_shelved"),
        (5, "a", False),
        (6, "a", True),
    }


def test_spent_oneshot_shelves(spark, tmp_path):
    scripts = {
        "forgotten": "+Shelved:oneshot +A -A",
        "abused": "+Shelved:oneshot +A -A +A +A -A +A -Shelved -A +A",
        "ended in time": "+Shelved:oneshot +A -A -Shelved +A",
        "unspent": "+Shelved:oneshot -A +A",
    }
    assert collect_job_results(
        spark,
        "spent_oneshot_shelves",
        write_tables(tmp_path, **build_logs_from_scripts(scripts)),
    ) == {
        (1, "forgotten", 3, 0, True),
        (4, "abused", 6, 2, False),
    }


def test_watermark_losses(spark, tmp_path):
    logs = build_logs_from_scripts({"a": "+A -A +A -A"})
    for record, offset_seconds in zip(logs["active_alarms"], (100, 40, 39, 100)):
        record["ts"] = START + timedelta(seconds=offset_seconds)
    assert collect_job_results(
        spark, "watermark_losses", write_tables(tmp_path, **logs), delays=(0, 60, 61)
    ) == {
        ("active", 0, 4, 2),
        ("active", 60, 4, 1),
        ("active", 61, 4, 0),
    }


def test_operator_load_excludes_alarms_suppressed_by_overrides(spark, tmp_path):
    scripts = {
        "a": "+R +A +Latched -A -Latched +A",
        "b": "+R +A",
        "hidden": "+R +Disabled +A",
    }
    logs = build_logs_from_scripts(scripts)
    logs["active_alarms"][3]["ts"] += timedelta(minutes=10)
    assert collect_job_results(
        spark, "operator_load", write_tables(tmp_path, **logs), manageable=1
    ) == {("Hall", START.date(), 3, 2, 1)}


def test_mask_effectiveness(spark, tmp_path):
    logs = build_logs_from_scripts({"pump": "+R +A -A", "idle": "+R", "power": "+A"})
    for record in logs["registered_alarms"]:
        record["value"]["maskedby"] = "power"
    site = write_tables(tmp_path, **logs)
    write_tables(
        site,
        **build_logs_from_scripts({"pump": "+A +A -A", "power": "-A"}, first_seq=10)
    )
    write_tables(site, **build_logs_from_scripts({"pump": "+A"}, first_seq=20))
    assert collect_job_results(spark, "mask_effectiveness", site) == {
        ("pump", "power", 3, 1),
        ("idle", "power", 0, 0),
    }
