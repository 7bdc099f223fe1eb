"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or local disk, depending on its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._as_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def names(self) -> list[str]:
        """List the names of the directory's entries."""
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create the file atomically, so that readers never see a partial write. It must not already exist."""
        temp_path = f"{self.path}.{uuid.uuid4().hex}.draft"
        with closing(self._system.create(self._as_path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.create_from(temp_path)

    def create_from(self, source_path: str) -> None:
        """Rename a fully written file or directory to this path, which must not already exist."""
        if self.exists() or not self._system.rename(
            self._as_path(source_path), self._path
        ):
            raise FileExistsError(self.path)


class TemporaryFolder(Location):
    """A randomly named temporary directory. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/hazemart-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
