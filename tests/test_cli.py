"""CLI tests, run in-process with the shared Spark session."""

import pytest

from bellwright.cli import JOBS, STREAMS, MAINTENANCE_JOBS, main
from bellwright.sources.outputs import Output
from tests.support import build_logs_from_scripts, write_tables


@pytest.fixture
def site(spark, tmp_path):
    return write_tables(
        tmp_path / "in", **build_logs_from_scripts({"pump": "+R +A +Disabled -A"})
    )


def test_job_writes_output_tables(spark, site, tmp_path, capsys):
    other_site = write_tables(
        tmp_path / "other", **build_logs_from_scripts({"pump": "+A"}, first_seq=9)
    )
    table_arg = f"active_alarms={other_site}/active_alarms.parquet"
    main(
        [
            "run",
            "effective_state",
            "--input",
            site,
            "--table",
            table_arg,
            "--output",
            str(tmp_path),
        ]
    )
    assert "Disabled" in capsys.readouterr().out
    assert Output(spark, str(tmp_path)).read("states").first().state == "Disabled"


def test_report_accepts_options_and_is_written_under_job_name(spark, site, tmp_path):
    main(
        [
            "run",
            "delay_tuning",
            "--input",
            site,
            "--output",
            str(tmp_path),
            "--delays",
            "2",
            "3",
        ]
    )
    report_df = Output(spark, str(tmp_path)).read("delay_tuning")
    assert dict(report_df.select("delay_s", "on_delay_spared").collect()) == {
        2: 0,
        3: 1,
    }


def test_follow_processes_backlog_and_resumes(spark, site, tmp_path):
    command = [
        "follow",
        "state_stream",
        "--input",
        site,
        "--output",
        str(tmp_path / "out"),
    ]
    main(command)
    write_tables(site, **build_logs_from_scripts({"pump": "-Disabled"}, first_seq=9))
    main(command)
    state_log_df = spark.read.parquet(str(tmp_path / "out" / "state_log")).orderBy(
        "batch", "seq"
    )
    states = [row.value.type for row in state_log_df.collect()]
    assert states == ["Normal", "Active", "Disabled", "NormalDisabled", "Normal"]


@pytest.mark.parametrize(
    "command, jobs",
    [("run", JOBS), ("follow", STREAMS), ("maintain", MAINTENANCE_JOBS)],
)
def test_every_job_has_help(command, jobs, capsys):
    for job in ["", *jobs]:
        with pytest.raises(SystemExit) as exc_info:
            main([command, *job.split(), "--help"])
        assert exc_info.value.code == 0
        assert job in capsys.readouterr().out


@pytest.mark.parametrize("arguments", [[], ["--table", "nonsense=/somewhere"]])
def test_rejects_missing_or_unknown_inputs(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", "effective_state", *arguments])
    assert exc_info.value.code == 2
