"""File system operations that the DataFrame API does not expose, for any Hadoop-compatible storage."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def version(self) -> tuple[int, int]:
        """Return the file's size and modification time, used to detect whether it was replaced."""
        status = self._files.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def matching_names(self) -> list[str]:
        """Return the names of the files that match this path as a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path) or []
        ]

    def touch(self) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._path)

    def rename(self, target: "Location") -> None:
        """Rename this folder to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri()} to {target.uri()}.")

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted by ``remove`` or when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tallymill-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if self.exists():
            raise FileExistsError(self.uri())
        self.create_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
