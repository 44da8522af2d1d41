"""Basic file operations for any file system accessible to Spark."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        matches = self._system.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def first_match(self, pattern: str) -> str | None:
        matches = self._system.globStatus(self._path(pattern))
        return matches[0].getPath().toString() if matches else None

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the number of files under a folder and their total size in bytes."""
        if not self.exists(folder):
            return 0, 0
        summary = self._system.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file, overwriting the target if it exists."""
        fs = self._system
        self._hadoop.FileUtil.copy(
            fs, self._path(source), fs, self._path(target), False, fs.getConf()
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.rename(temp_path, path)

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder under `parent`."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(folder)
        return folder

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary folder that is deleted when the application exits."""
        folder = self.new_folder(parent, prefix)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def work_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a temporary folder that is deleted only if the block exits without an error."""
        folder = self.new_folder(parent, prefix)
        yield folder
        self._system.delete(self._path(folder), True)
