"""Working space in the folder that the whole cluster shares, ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bellwright.folders import Folder, WrittenFolder

_staged: list[WrittenFolder] = []
_staged_in_block: ContextVar[list[WrittenFolder]] = ContextVar("staged_in_block")


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir() or ""
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        if not current_dir.startswith(Folder(spark, configured_dir).uri):
            context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="bellwright-"))
    return context.getCheckpointDir()


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate lineage with a checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> WrittenFolder:
    """Write a staging table, kept until it is removed directly or by staging cleanup."""
    folder = WrittenFolder(
        rows.sparkSession, new_staging_path(rows.sparkSession, "stage")
    )
    rows.write.partitionBy(*partition_by).parquet(folder.path)
    _staged_in_block.get(_staged).append(folder)
    return folder


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like `checkpoint`, but write Parquet so downstream plans get accurate size statistics."""
    folder = write_staged(rows, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def stage_and_count(rows: DataFrame, *conditions: str) -> tuple[DataFrame, list[int]]:
    """`stage` the rows and count those matching each condition in the same Spark job."""
    observation = Observation()
    counters = [
        F.expr(f"count_if({condition}) AS n{index}")
        for index, condition in enumerate(conditions)
    ]
    staged = stage(rows.observe(observation, *counters))
    return staged, list(observation.get.values())


@contextmanager
def temporary_staging() -> Iterator[None]:
    """On exit, remove the tables that this thread staged inside the ``with`` block."""
    folders = []
    token = _staged_in_block.set(folders)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        for folder in folders:
            folder.remove()


def remove_staged() -> None:
    """Remove the tables staged by this process, invalidating any DataFrames that read them."""
    while _staged:
        _staged.pop().remove()
