"""Directory operations and atomic writes on Hadoop-compatible file systems."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def last_modified(self) -> int:
        """Return the latest modification time of the path or its glob matches, or 0 if none."""
        matches = self._fs.globStatus(self._path) or []
        return max((match.getModificationTime() for match in matches), default=0)

    def size(self) -> int:
        """Return the recursive size in bytes of the path or its glob matches."""
        matches = self._fs.globStatus(self._path) or []
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        if not self.exists():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if name.startswith(prefix))

    def rename(self, target: "Folder") -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def commit(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> "WrittenFolder":
        """Atomically write ``df`` to the new subfolder ``name``.

        Files are written to a hidden staging folder that is then renamed. This requires a file
        system with atomic renames, as streaming checkpoints do.
        """
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        df.write.format(file_format).partitionBy(*partition_by).save(staging_dir.path)
        target_dir = WrittenFolder(self.spark, f"{self.path}/{name}")
        staging_dir.rename(target_dir)
        return target_dir


class WrittenFolder(Folder):
    """A folder written by the current run. A run may delete only these folders."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)
