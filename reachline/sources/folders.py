"""File operations that the DataFrame API lacks, using Spark's configured Hadoop file system."""

from collections.abc import Collection, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's relative path, URI as reported by Spark, size and modification time."""

    name: str
    uri: str
    size: int
    modified_ms: int


class Folder:
    """A folder on a local, HDFS or object-store file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._files.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def list(self, name: str) -> list[str]:
        """List the entries directly under ``name``, or return an empty list if it is missing."""
        if not self.exists(name):
            return []
        return sorted(
            e.getPath().getName() for e in self._files.listStatus(self._entry(name))
        )

    def find(self, file_names: Collection[str]) -> Iterator[FileInfo]:
        """Recursively yield the files named in ``file_names``, listing one folder at a time.

        Unlike Spark's readers, this also searches folders whose names start with ``_`` or ``.``.
        """
        pending = [("", self._new_path(self.uri))]
        while pending:
            prefix, folder = pending.pop()
            for entry in self._files.listStatus(folder):
                path = entry.getPath()
                name = path.getName()
                if entry.isDirectory():
                    pending.append((f"{prefix}{name}/", path))
                elif name in file_names:
                    uri = self._entry(prefix + name).toUri().toString()
                    yield FileInfo(
                        prefix + name, uri, entry.getLen(), entry.getModificationTime()
                    )

    def make(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename an entry unless the destination exists, and return whether it was renamed."""
        if self.exists(new_name):
            return False
        return self._files.rename(self._entry(name), self._entry(new_name))

    def remove(self, name: str) -> None:
        self._files.delete(self._entry(name), True)

    def remove_on_exit(self, name: str) -> None:
        self._files.deleteOnExit(self._entry(name))

    def _entry(self, name: str):
        return self._new_path(self.path(name))
