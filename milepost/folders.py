"""Hadoop file system folder operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self, child: str = ".") -> None:
        """Create the folder, or a subfolder, if it does not exist."""
        self._files.mkdirs(self._to_path(self._path, child))

    def exists(self, child: str = ".") -> bool:
        """Return whether the folder, or an entry in it, exists."""
        return self._files.exists(self._to_path(self._path, child))

    def size(self, child: str) -> int:
        """Return the total size in bytes of all files under a subfolder."""
        return self._files.getContentSummary(
            self._to_path(self._path, child)
        ).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to the folder."""
        statuses = self._files.globStatus(self._to_path(self._path, pattern))
        if not statuses:
            return []
        # Fetching the list as one string over Py4J is much faster than one object per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        root = self._files.makeQualified(self._path).toString().rstrip("/")
        return f",{joined}".split(f",{root}/")[1:]

    def rename(self, child: str, target: str) -> None:
        """Move a subfolder to a new relative path; raise ``FileExistsError`` if that exists."""
        src = self._to_path(self._path, child)
        dst = self._to_path(self._path, target)
        if not self._files.exists(dst) and self._files.rename(src, dst):
            # If a concurrent writer created the target after the check, Hadoop moved src into it.
            nested = self._to_path(dst, src.getName())
            if not self._files.exists(nested):
                return
            self._files.rename(nested, src)
        error_type = FileExistsError if self._files.exists(dst) else OSError
        raise error_type(f"could not rename {child} to {target} in {self.path}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder, deleted by ``remove`` or when the Spark application exits.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
