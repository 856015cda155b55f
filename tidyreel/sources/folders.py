"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A local or remote folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(path)
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(hadoop_path)

    @property
    def address(self) -> str:
        """The folder's fully qualified path, including the file system scheme."""
        return self._path.toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size_in_bytes(self) -> int:
        """Return the total size of all files in the folder and its subfolders."""
        return self._system.getContentSummary(self._path).getLength()

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._system.exists(self._make_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a small file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._make_path(self._path, f".draft-{uuid4().hex}")
        self._write(temp_path, text)
        if self.holds(name) or not self._system.rename(
            temp_path, self._make_path(self._path, name)
        ):
            raise FileExistsError(f"{name} already exists in {self._path}")

    def fill_empty_files(self, pattern: str, text: str) -> None:
        """Write ``text`` to every empty file that matches the glob ``pattern``."""
        for status in self._system.globStatus(self._make_path(self._path, pattern)):
            if not status.getLen():
                self._write(status.getPath(), text)

    def add_temporary_folder(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        temp_path = self._make_path(self._path, f"{prefix}-{uuid4().hex}")
        self._system.mkdirs(temp_path)
        self._system.deleteOnExit(temp_path)
        return temp_path.toString()

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new temporary subfolder, and delete it when the context exits."""
        temp_path = self._make_path(self._path, f"{prefix}-{uuid4().hex}")
        self._system.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._system.delete(temp_path, True)

    def _write(self, path, text: str) -> None:
        stream = self._system.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
