"""Tests for the storage layer that provides atomic writes and exactly-once semantics."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from bellwright import workspace
from bellwright.folders import Folder
from bellwright.session import changed_settings
from bellwright.sources import keyed_table
from bellwright.sources.keyed_table import KeyedTable
from bellwright.sources.outputs import AppendLog, Output
from tests.support import collect_multiset


def make_key_value_df(spark, values: dict):
    stack_args = ", ".join(f"int({k}), int({v})" for k, v in values.items()).replace(
        "None", "NULL"
    )
    return spark.sql(f"SELECT stack({len(values)}, {stack_args}) AS (k, v)")


def make_keyed_table(spark, path) -> KeyedTable:
    return KeyedTable(Folder(spark, str(path)), ["k"], "k INT, v INT")


def test_keyed_table_matches_dict_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGE_WIDTH", 2)
    rng, table, expected = random.Random(1), make_keyed_table(spark, tmp_path), {}
    assert table.read().isEmpty()
    for batch_id in range(-1, 33, 3):
        changes = {
            key: rng.choice([None, batch_id])
            for key in rng.sample([None, *range(6)], 3)
        }
        previous = expected
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        table.upsert(batch_id, make_key_value_df(spark, changes), delete_if="v IS NULL")
        assert dict(table.read().collect()) == expected
        assert dict(table.read(before=batch_id).collect()) == previous
    assert len(list(tmp_path.iterdir())) <= 6


def test_compaction_does_not_delete_parts_from_previous_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGE_WIDTH", 2)
    make_keyed_table(spark, tmp_path).upsert(0, make_key_value_df(spark, {0: 0}))
    (existing_part,) = tmp_path.iterdir()
    table = make_keyed_table(spark, tmp_path)
    for batch_id in (1, 2, 3):
        table.upsert(batch_id, make_key_value_df(spark, {batch_id: batch_id}))
    assert existing_part.exists()
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3}


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_counter_updates_are_idempotent_per_batch(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_BYTES", broadcast_bytes)
    table = KeyedTable(Folder(spark, str(tmp_path)), ["k"], "k INT, v BIGINT")
    table.add(0, make_key_value_df(spark, {None: 1, 1: 2, 2: 3}), "v")
    for _ in range(2):
        table.add(1, make_key_value_df(spark, {None: 4, 1: -2}), "v")
    assert dict(table.read().collect()) == {None: 5, 2: 3}
    with pytest.raises(ValueError, match="cannot go back"):
        table.add(0, make_key_value_df(spark, {1: 1}), "v")


def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(
        0,
        spark.range(10**6, numPartitions=1).selectExpr(
            "int(id * 7 % 1e6) AS k", "1 AS v"
        ),
    )
    matched_df = table.find(
        make_key_value_df(spark, {5: 0, 600_000: 0}).select("k"), before=1
    )
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert dict(matched_df.collect()) == {5: 1, 600_000: 1}
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 50_000


def test_append_log_is_idempotent_and_readable_as_parquet(spark, tmp_path):
    log = AppendLog(Folder(spark, str(tmp_path / "log")), "k INT, v INT")
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.append(batch_id, make_key_value_df(spark, {7: batch_id}))
    assert collect_multiset(spark.read.parquet(log.folder.path)) == Counter(
        [(7, 0, 0), (7, 1, 1)]
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.replace("numbers", spark.range(3))
    failing_df = spark.range(100).selectExpr("if(id < 99, id, raise_error('no')) AS id")
    with pytest.raises(PySparkException):
        output.replace("numbers", failing_df)
    assert output.read("numbers").count() == 3


def test_staged_files_use_checkpoint_dir_and_can_be_removed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "_staged", [])
    with changed_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with changed_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            file = Path(urlparse(workspace.stage(spark.range(3)).inputFiles()[0]).path)
    assert file.is_relative_to(tmp_path) and file.exists()
    workspace.remove_staged()
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
