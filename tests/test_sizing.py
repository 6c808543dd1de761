"""Test that streams handle a larger backlog by increasing task count rather than task size."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bellwright.session import build_session, changed_settings
from bellwright.streaming.tables import StateCountsStream
from bellwright.streaming.traffic import activation_bursts_stream
from tests.support import collect_multiset, build_logs_from_scripts, write_tables

ALARMS_PER_FILE = 200
SCRIPT = "+R +A -A +A -A +A +A"
RECORDS_PER_FILE = ALARMS_PER_FILE * len(SCRIPT.split())

# Treat a few kilobytes as a large backlog, and let only input size increase the task count.
LARGE_INPUT_CONF = {
    "spark.bellwright.streamTaskBytes": "8k",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def write_backlog(site_dir, num_files: int) -> str:
    for file_idx in range(num_files):
        scripts = {f"pump{file_idx}-{i}": SCRIPT for i in range(ALARMS_PER_FILE)}
        write_tables(
            site_dir,
            **build_logs_from_scripts(scripts, first_seq=file_idx * RECORDS_PER_FILE),
        )
    return str(site_dir)


@pytest.mark.parametrize("files", [3, 9])
def test_bursts_per_task_stay_bounded_as_backlog_grows(spark, tmp_path, files):
    with changed_settings(spark, LARGE_INPUT_CONF):
        bursts = activation_bursts_stream(
            spark, write_backlog(tmp_path / "in", files), str(tmp_path)
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert collect_multiset(bursts.select("records", "tombstones")) == Counter(
        {(6, 2): files * ALARMS_PER_FILE}
    )
    task_sizes = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("bursts/*/*.parquet")
    ]
    assert max(task_sizes) <= 2 * ALARMS_PER_FILE
    assert len(list(tmp_path.glob("restart/state/0/[0-9]*"))) > files / 3


def test_backlog_is_scanned_in_small_splits_without_changing_session_conf(
    spark, tmp_path
):
    task_sizes = []
    split_sizes = {spark.conf.get("spark.sql.files.maxPartitionBytes")}

    class InstrumentedStream(StateCountsStream):
        def answer(self, batch_df, previous, batch):
            partition_counts = (
                batch_df.groupBy(F.spark_partition_id()).count().collect()
            )
            task_sizes.extend(row["count"] for row in partition_counts)
            split_sizes.add(spark.conf.get("spark.sql.files.maxPartitionBytes"))
            super().answer(batch_df, previous, batch)

    # Calling build_session on a running session leaves it with a setting that cannot be copied.
    build_session(settings={"spark.task.maxFailures": "4"})
    with changed_settings(spark, LARGE_INPUT_CONF):
        counts = InstrumentedStream.run(
            spark, write_backlog(tmp_path / "in", 4), str(tmp_path)
        )
    assert collect_multiset(counts) == Counter(
        [("Hall", "Active", 4 * ALARMS_PER_FILE)]
    )
    assert (
        sum(task_sizes) == 4 * RECORDS_PER_FILE and max(task_sizes) <= RECORDS_PER_FILE
    )
    assert len(split_sizes) == 1
