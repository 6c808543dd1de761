"""Tests for streaming jobs under worst-case supported delivery, restarts and batch replays."""

import os
import random
import time
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bellwright.cli import JOBS, STREAMS
from bellwright.operators.alarm_log import union_logs, to_slot_records
from bellwright.plans.publishing import list_states
from bellwright.sources.footers import MissingColumnError
from bellwright.sources.inputs import read_logs, read_table, override_table_paths
from bellwright.streaming import results_sql
from bellwright.streaming.archive import ArchiveStream
from bellwright.streaming.job import stop_between_batches
from bellwright.streaming.latches import OverdueLatchStream
from bellwright.streaming.ordered import JoinedNotesStream, StateStream, state_stream
from bellwright.streaming.traffic import ActivationBurstsStream, ActivationRateStream
from tests.support import (
    START,
    assert_same_table,
    collect_multiset,
    run_sql,
    build_logs_from_scripts,
    write_tables,
)

ORDERED_STREAMS = [
    "state_stream",
    "annunciation_stream",
    "outer_join_chain_stream",
    "overdue_latch_stream",
]
ORDER_INDEPENDENT_STREAMS = [
    name for name in STREAMS if name not in (*ORDERED_STREAMS, "wire_state_stream")
]


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = output_dir / "restart" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", ORDERED_STREAMS + ORDER_INDEPENDENT_STREAMS)
def test_result_is_unchanged_by_redelivery_restart_and_replay(
    spark, awkward_site, tmp_path, name
):
    rng, job_class = random.Random(2), STREAMS[name]
    records = [
        (table, row)
        for table in job_class.followed
        for row in run_sql(awkward_site, f"FROM {table}").to_pylist()
    ]
    bounds = sorted(row["seq"] for _, row in records)[
        len(records) // 4 :: len(records) // 3
    ][:2]
    deliveries = [{table: [] for table in job_class.followed} for _ in range(3)]
    for table, row in records:
        first_index = (
            sum(row["seq"] > bound for bound in bounds)
            if name in ORDERED_STREAMS
            else rng.randrange(3)
        )
        for index in range(first_index, 3):
            if index == first_index or rng.random() < 0.2:
                deliveries[index][table].append(row)

    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    stream_paths = {
        table: f"{input_dir}/{table}.parquet" for table in job_class.followed
    }
    inputs = override_table_paths(awkward_site, stream_paths)
    for index, tables in enumerate(deliveries):
        write_tables(input_dir, **tables)
        # Backdate each delivery a month before the previous one to mimic files from a backup.
        for file in input_dir.glob(f"*/part-{index}.parquet"):
            os.utime(file, (time.time() - index * 30 * 86_400,) * 2)
        result_df = JOBS[name](spark, inputs, str(output_dir))
        if index == 1:
            delete_last_commit(output_dir)
    expected = run_sql(awkward_site, getattr(results_sql, f"{name.upper()}_SQL"))
    assert_same_table(result_df.toArrow(), expected)


@pytest.mark.parametrize("name", ORDERED_STREAMS)
def test_backlog_is_processed_in_chunks_and_resumes_after_crash(
    spark, awkward_site, tmp_path, monkeypatch, name
):
    job_class, batch_sizes = STREAMS[name], []
    original_answer = job_class.answer

    def fail_on_second_call(job, batch_df, previous_state_df, batch_id):
        original_answer(job, batch_df, previous_state_df, batch_id)
        batch_sizes.append(batch_df.count())
        if len(batch_sizes) == 2:
            raise OSError("made-up outage")

    monkeypatch.setattr(job_class, "answer", fail_on_second_call)
    row_count = sum(
        read_table(spark, awkward_site, table).count() for table in job_class.followed
    )
    with pytest.raises(StreamingQueryException, match="outage"):
        JOBS[name](spark, awkward_site, str(tmp_path), max_batch_bytes=6 * row_count)
    result_df = JOBS[name](spark, awkward_site, str(tmp_path))
    assert len(batch_sizes) == 4 and max(batch_sizes) < 0.4 * row_count
    expected = run_sql(awkward_site, getattr(results_sql, f"{name.upper()}_SQL"))
    assert_same_table(result_df.toArrow(), expected)


def test_running_stream_processes_each_delivery(spark, tmp_path):
    site = write_tables(
        tmp_path / "in", **build_logs_from_scripts({"pump": "+R +A", None: "+A"})
    )
    job = StateStream(
        spark, site, str(tmp_path / "out"), restart=str(tmp_path / "position")
    )
    query = job.start()
    try:
        query.processAllAvailable()
        assert job.result().count() == 2
        write_tables(
            site, **build_logs_from_scripts({"pump": "+Latched +Snoozed"}, first_seq=10)
        )
        query.processAllAvailable()
        write_tables(site, **build_logs_from_scripts({"pump": "-A"}, first_seq=20))
        query.processAllAvailable()
    finally:
        stop_between_batches(query)
    assert len(list((tmp_path / "out" / "handover").iterdir())) <= 1
    write_tables(
        site, **build_logs_from_scripts({"pump": "+Latched +Snoozed"}, first_seq=10)
    )
    write_tables(site, **build_logs_from_scripts({"pump": "-R -Latched"}, first_seq=30))
    job.catch_up()
    states = [row.state for row in job.result().orderBy("seq").collect()]
    assert states == [
        "Normal",
        "Active",
        "Latched",
        "NormalLatched",
        "NormalLatched",
        "Normal",
    ]
    assert collect_multiset(job.quarantine.read().select("seq", "reason")) == Counter(
        [(3, "null_name"), (11, "unknown_type")]
    )
    with pytest.raises(ValueError, match="restart folder is elsewhere"):
        StateStream(spark, site, job.output).start()


def test_state_is_recovered_after_crash_before_state_write(
    spark, tmp_path, monkeypatch
):
    def simulate_outage(*_):
        raise OSError("made-up outage")

    site = write_tables(
        tmp_path / "in", **build_logs_from_scripts({"pump": "+Latched"})
    )
    job = StateStream(spark, site, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(StateStream, "remember", simulate_outage)
        job.catch_up()
    write_tables(site, **build_logs_from_scripts({"pump": "+A"}, first_seq=2))
    job.catch_up()
    assert collect_multiset(job.log.read().select("batch", "value.type")) == Counter(
        [(0, "NormalLatched"), (1, "Latched")]
    )


def test_unsplit_batch_is_not_split_on_replay(spark, tmp_path, monkeypatch):
    def simulate_outage(*_):
        raise OSError("made-up outage")

    site = write_tables(
        tmp_path / "in", **build_logs_from_scripts({"pump": "+R +A -A"})
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(StateStream, "remember", simulate_outage)
        state_stream(spark, site, str(tmp_path / "out"))
    assert (
        state_stream(spark, site, str(tmp_path / "out"), max_batch_bytes=1).count() == 3
    )


def test_batch_receives_state_only_for_recently_updated_keys(
    spark, tmp_path, monkeypatch
):
    keys_per_batch = []
    original_answer = StateStream.answer

    def capture_state_keys(job, batch_df, previous_state_df, batch_id):
        keys_per_batch.append({row.name for row in previous_state_df.collect()})
        original_answer(job, batch_df, previous_state_df, batch_id)

    monkeypatch.setattr(StateStream, "answer", capture_state_keys)
    for index, names in enumerate(["abcdef", "a", "b"]):
        logs = build_logs_from_scripts(dict.fromkeys(names, "+A"), first_seq=10 * index)
        site = write_tables(tmp_path / "in", **logs)
        StateStream(spark, site, str(tmp_path / "out")).catch_up()
    assert keys_per_batch[-1] == {"a", "b"}


def test_strict_stream_fails_before_publishing(spark, tmp_path):
    site = write_tables(
        tmp_path / "in", **build_logs_from_scripts({"pump": "+R +Snoozed"})
    )
    with pytest.raises(StreamingQueryException, match="Snoozed"):
        state_stream(spark, site, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out" / "state_log").exists()


def test_stream_skips_records_in_snapshot_and_applies_lagging_log(spark, tmp_path):
    logs = build_logs_from_scripts({"pump": "+R +A +Masked -Masked"})
    site = write_tables(tmp_path / "in", **{**logs, "active_alarms": []})
    job = StateStream(spark, site, str(tmp_path / "out"))
    job.load_snapshot(to_slot_records(union_logs(read_logs(spark, site))))
    write_tables(site, active_alarms=logs["active_alarms"])
    write_tables(site, **build_logs_from_scripts({"pump": "-A -R"}, first_seq=5))
    job.catch_up()
    assert collect_multiset(job.result().select("seq", "state")) == Counter(
        [(2, "Active"), (5, "Normal"), (6, "Normal")]
    )


def test_four_notes_are_joined_incrementally(spark, tmp_path):
    notes = [
        {
            "seq": seq,
            "ts": START,
            "name": "pump",
            "topic": topic,
            "value": topic.upper(),
        }
        for seq, topic in enumerate("abcd")
    ]
    site = write_tables(tmp_path / "in", alarm_notes=notes)
    job = JoinedNotesStream(spark, site, str(tmp_path / "out"))
    job.catch_up()
    joined = [row.joined for row in job.result().orderBy("seq").collect()]
    assert joined == ["A", "AB", "ABC", "ABCD"]


def test_escalations_fire_on_event_time_and_resolve_on_tombstone(spark, tmp_path):
    job = OverdueLatchStream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    seqs = iter(range(100))

    def process_records(*records):
        rows = [
            {
                "seq": next(seqs),
                "ts": START + timedelta(minutes=minute),
                "name": name,
                "override_type": "Latched",
                "value": {"msg": None} if is_latched else None,
            }
            for name, minute, is_latched in records
        ]
        write_tables(job.inputs, overridden_alarms=rows)
        job.catch_up()
        return dict(job.result().select("name", "acknowledged_ts").collect())

    assert (
        process_records(("slow", 0, True), ("delayed", 0, True), (None, 30, False))
        == {}
    )
    assert process_records((None, 31, False)) == {"slow": None, "delayed": None}
    assert job.pending.before(2).where("name IS NOT NULL").isEmpty()
    assert process_records(("slow", 45, False), ("delayed", 30, False)) == {
        "slow": START + timedelta(minutes=45)
    }


def test_archive_restores_all_distinct_records_of_each_log(
    spark, awkward_site, tmp_path
):
    job = ArchiveStream(spark, awkward_site, str(tmp_path))
    job.catch_up()
    for source in ("registered", "active", "overridden"):
        log_df = read_table(spark, awkward_site, f"{source}_alarms")
        assert collect_multiset(job.restored(source)) == collect_multiset(
            log_df.distinct()
        )


def test_removes_duplicates_with_bounded_state(spark, tmp_path):
    logs = build_logs_from_scripts({"pump": "+A -A"})
    site = write_tables(tmp_path / "in", **logs)
    job = ActivationBurstsStream(
        spark, site, str(tmp_path), min_records=1, forget_after="1 hour"
    )
    job.catch_up()
    write_tables(site, **logs)
    job.catch_up()
    assert collect_multiset(job.result().select("records", "tombstones")) == Counter(
        [(2, 1)]
    )


def test_chunked_backfill_can_be_resumed_and_listed(spark, tmp_path):
    logs = build_logs_from_scripts(
        {"one": "+R +Disabled", "two": "+R", "three": "+R -R"}
    )
    site = write_tables(tmp_path / "in", **logs)
    output_dir = tmp_path / "out"
    backfill_rows = collect_multiset(
        state_stream(spark, site, str(output_dir), max_batch_bytes=32)
    )
    assert len(list((output_dir / "state_log").iterdir())) == 3
    write_tables(site, **build_logs_from_scripts({"two": "+A"}, first_seq=9))
    new_row = ("active", 9, START + timedelta(seconds=9), "two", "Active")
    assert collect_multiset(
        state_stream(spark, site, str(output_dir))
    ) == backfill_rows + Counter([new_row])
    states_df = list_states(spark, {"published_states": str(output_dir / "state_log")})
    assert dict(states_df.drop("line").collect()) == {
        "one": "NormalDisabled",
        "two": "Active",
    }


def test_stream_rejects_files_missing_value_column(spark, awkward_site, tmp_path):
    notes_df = read_table(spark, awkward_site, "alarm_notes")
    notes_df.drop("value").write.parquet(str(tmp_path / "in" / "monday"))
    with pytest.raises(MissingColumnError, match="lacks: value"):
        JoinedNotesStream(
            spark, {"alarm_notes": str(tmp_path / "in")}, str(tmp_path)
        ).start()


@pytest.mark.parametrize("job_class", [StateStream, ArchiveStream])
def test_stream_started_on_empty_input_fails_on_missing_column(
    spark, tmp_path, job_class
):
    for table in job_class.followed:
        (tmp_path / "in" / f"{table}.parquet").mkdir(parents=True)
    job = job_class(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    query = job.start()
    write_tables(
        job.inputs,
        active_alarms=build_logs_from_scripts({"pump": "+A"})["active_alarms"],
    )
    query.processAllAvailable()
    staging_dir = write_tables(
        tmp_path / "later", **build_logs_from_scripts({"pump": "+A"}, first_seq=2)
    )
    invalid_table = pq.read_table(f"{staging_dir}/active_alarms.parquet").drop_columns(
        "value"
    )
    pq.write_table(invalid_table, tmp_path / "narrow")
    (tmp_path / "narrow").rename(
        tmp_path / "in" / "active_alarms.parquet" / "narrow.parquet"
    )
    with pytest.raises(
        StreamingQueryException, match="MissingColumnError.*narrow.* lacks: value"
    ):
        query.awaitTermination(300)
    with pytest.raises(MissingColumnError):
        job.catch_up()
    assert [folder.name for folder in (tmp_path / "out").glob("*/batch=*")] == [
        "batch=0"
    ]


def test_rates_are_reassigned_when_alarm_location_changes(spark, tmp_path):
    site = write_tables(
        tmp_path / "in", **build_logs_from_scripts({"pump": "+R:Hall +A", "fan": "+A"})
    )
    job = ActivationRateStream(
        spark, site, str(tmp_path), window="1 hour", slide="1 hour"
    )
    job.catch_up()
    write_tables(
        site, **build_logs_from_scripts({"pump": "+R:Yard +A +A"}, first_seq=5)
    )
    job.catch_up()
    assert collect_multiset(job.result()) == Counter(
        [(None, START, 1), ("Yard", START, 3)]
    )
    write_tables(
        site, **build_logs_from_scripts({"pump": "-R", "fan": "+R:Hall"}, first_seq=9)
    )
    job.catch_up()
    assert collect_multiset(job.result()) == Counter(
        [("Hall", START, 1), (None, START, 3)]
    )


def test_batch_size_limit_defers_files_without_data_loss(spark, tmp_path):
    for seq, script in enumerate(["+A", "-A", "+A"]):
        site = write_tables(
            tmp_path / "in", **build_logs_from_scripts({"pump": script}, first_seq=seq)
        )
    job = ActivationBurstsStream(
        spark, site, str(tmp_path), max_batch_bytes=1, min_records=1
    )
    job.catch_up()
    assert job.bursts.last_batch() == 2
    assert job.result().first().records == 3
    counts_df = JOBS["state_counts_stream"](
        spark, site, str(tmp_path / "other"), max_batch_bytes=1
    )
    assert len(list((tmp_path / "other" / "board").iterdir())) == 3
    assert collect_multiset(counts_df) == Counter([(None, "Active", 1)])
