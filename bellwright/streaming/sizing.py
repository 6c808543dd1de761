"""Partition sizing that scales a stream's task count with its backlog and bounds task size.

Records are narrow and compress well, so in a task's sort buffers and hash tables they take tens of
times their on-disk size. Spark's usual 64 to 128 MB per task would expand to gigabytes in memory.
"""

import math
import re
import uuid
from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_SETTING = "spark.bellwright.streamTaskBytes"
DEFAULT_TASK_BYTES = 8 * 1024**2

_SHUFFLED_ROW_BYTES = 32
# State stores are disk-backed, but each has its own buffers, so use fewer stores than tasks.
_TASKS_PER_STORE = 4

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_ADVISORY_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def read_with_small_splits(
    spark: SparkSession, read_stream: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a file stream via ``read_stream`` with small input splits and bind it to ``spark``.

    Splits are recomputed for each batch using the settings of the session that opened the stream.
    The stream is therefore opened in a copy of the session, leaving the caller's scans unaffected.
    """
    reader_session = spark.newSession()
    inherited_conf = reader_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # The session builder may have added application-level settings that no session can set.
            with suppress(AnalysisException):
                reader_session.conf.set(key, value)
    reader_session.conf.set(
        _MAX_PARTITION_BYTES_SETTING,
        _cap_at_task_bytes(spark, _MAX_PARTITION_BYTES_SETTING),
    )
    view_name = f"stream_{uuid.uuid4().hex}"
    read_stream(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_state_store_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return settings that scale the state store count to the input. It is fixed at first start."""
    required_partitions = math.ceil(
        input_bytes / (_TASKS_PER_STORE * _get_task_bytes(spark))
    )
    return {
        _SHUFFLE_PARTITIONS_SETTING: str(
            max(required_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
        )
    }


def get_batch_settings(spark: SparkSession, row_count: int) -> dict[str, str]:
    """Return AQE settings with enough shuffle partitions for a batch, even with few state stores."""
    required_partitions = math.ceil(
        row_count * _SHUFFLED_ROW_BYTES / _get_task_bytes(spark)
    )
    configured_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ) or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    return {
        _INITIAL_PARTITIONS_SETTING: str(
            max(required_partitions, int(configured_partitions))
        ),
        _ADVISORY_PARTITION_BYTES_SETTING: _cap_at_task_bytes(
            spark, _ADVISORY_PARTITION_BYTES_SETTING
        ),
    }


def _get_task_bytes(spark: SparkSession) -> int:
    return _bytes(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def _cap_at_task_bytes(spark: SparkSession, setting: str) -> str:
    max_bytes = _get_task_bytes(spark)
    return str(min(max_bytes, _bytes(spark.conf.get(setting, None) or str(max_bytes))))


def _bytes(size: str) -> int:
    """Parse a Spark size string, such as ``1024``, ``16m`` or ``64MB``, into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
