"""Output writers that prevent partial or duplicate data on reruns and batch replays."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bellwright.folders import Folder, WrittenFolder
from bellwright.workspace import new_staging_path


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    typed_null = F.lit(None).cast(schema).alias("row")
    return spark.range(1).select(typed_null).select("row.*").where("false")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class Output:
    """A batch job's output directory of versioned tables, each fully replaced on every run.

    Each run writes a new version (``<table>/v000001`` and so on), and readers use the latest. They
    never see a partial table, a failed run leaves the previous version current, and nothing is
    deleted. If no path is given, a new directory in the shared workspace is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_staging_path(spark, "output"))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Write ``rows`` as the table's next version and return the written data."""
        version = max(self._versions(table), default=0) + 1
        version_folder = (self.folder / table).commit(
            f"v{version:06d}", rows, partition_by, file_format
        )
        reader = self.spark.read.format(file_format).schema(rows.schema)
        return reader.load(version_folder.path).selectExpr(*rows.columns)

    def replace_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace several tables concurrently."""
        writes = [partial(self.replace, table, rows) for table, rows in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def has(self, table: str) -> bool:
        return bool(self._versions(table))

    def path(self, table: str) -> str:
        """Return the path of the table's current version."""
        versions = self._versions(table)
        if not versions:
            raise FileNotFoundError(f"{self.folder.path} holds no table {table}")
        return f"{self.folder.path}/{table}/v{max(versions):06d}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def _versions(self, table: str) -> list[int]:
        return [
            int(name.removeprefix("v")) for name in (self.folder / table).names("v")
        ]


class AppendLog:
    """An append-only Parquet log, partitioned by ``batch`` ID.

    Each batch is appended at most once, which gives a stream exactly-once output.
    """

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = f"{schema}, batch BIGINT"

    def append(
        self, batch: int, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        if not (self.folder / f"batch={batch}").exists():
            self.folder.commit(f"batch={batch}", rows, partition_by)

    def append_new(
        self, batch: int, rows: DataFrame, offset_column: str, *scope_columns: str
    ) -> None:
        """Append rows not already in the log, matching on ``offset_column`` and ``scope_columns``."""
        min_offset, max_offset = rows.select(
            F.min(offset_column), F.max(offset_column)
        ).first()
        if min_offset is None:
            return
        if self.folder.exists():
            existing_df = self.read().where(
                F.col(offset_column).between(min_offset, max_offset)
            )
            self.append_any(
                batch,
                rows.join(
                    existing_df, [offset_column, *scope_columns], "left_anti"
                ).select(rows.columns),
            )
        else:
            self.append(batch, rows)

    def append_any(self, batch: int, rows: DataFrame) -> None:
        """Append ``rows`` only if non-empty. Intended for logs where most batches are empty."""
        if not rows.isEmpty():
            self.append(batch, rows)

    def batches(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch=")) for name in self.folder.names("batch=")
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the log; later appends are not visible in the returned DataFrame."""
        spark = self.folder.spark
        if not self.folder.exists():
            return create_empty_df(spark, StructType.fromDDL(self.schema))
        return spark.read.schema(self.schema).parquet(self.folder.path)

    def read_batch(self, batch: int) -> DataFrame:
        """Read one batch without listing the other partitions."""
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(f"{self.folder.path}/batch={batch}")


class SnapshotStore:
    """A small table that each micro-batch rewrites in full for the next batch to read."""

    def __init__(self, folder: Folder, schema: str):
        self._log = AppendLog(folder, schema)
        self._written: list[WrittenFolder] = []

    def before(self, batch: int) -> DataFrame:
        previous_batches = [
            batch_id for batch_id in self._log.batches() if batch_id < batch
        ]
        rows = (
            self._log.read_batch(previous_batches[-1])
            if previous_batches
            else self._log.read().where("false")
        )
        return rows.drop("batch")

    def write(self, batch: int, rows: DataFrame) -> None:
        if batch not in self._log.batches():
            self._written.append(self._log.folder.commit(f"batch={batch}", rows))
        # Retain the previous snapshot, which is read again if this batch is replayed.
        while len(self._written) > 2:
            self._written.pop(0).remove()
