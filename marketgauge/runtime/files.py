"""Basic file operations for any file system that Spark can write to.

Only a job's own scratch folder is ever deleted. Replaced output is left for the owner's retention policy.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

HIDDEN_PREFIXES = ("_", ".")


def make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid4().hex[:16]}"


class Folder:
    """A path on the cluster's file system; ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def mounted_path(self) -> str | None:
        """Return the absolute local path, or None for a non-local file system such as HDFS or an object store."""
        file_system, path = self._resolve()
        uri = file_system.makeQualified(path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    @contextmanager
    def scratch(self) -> Iterator[Folder]:
        """Create a temporary subfolder and delete it when the context exits."""
        folder = self / make_unique_name("scratch")
        folder.create()
        try:
            yield folder
        finally:
            file_system, path = folder._resolve()
            file_system.delete(path, True)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def first_data_file(self) -> str | None:
        """Return the name of the first non-hidden file found under this folder, if any, without a full listing."""
        file_system, path = self._resolve()
        files = file_system.listFiles(path, True) if file_system.exists(path) else None
        while files is not None and files.hasNext():
            if not (name := files.next().getPath().getName()).startswith(
                HIDDEN_PREFIXES
            ):
                return name
        return None

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        file_system, source = self._resolve()
        _, destination = target._resolve()
        if file_system.exists(destination):
            raise FileExistsError(target.path)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(source, destination):
            raise OSError(f"could not move {self} to {target}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small file in this folder via a temporary file and a rename, so readers never see a partial file."""
        temp_file = self / make_unique_name("_draft")
        file_system, path = temp_file._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_text(self, name: str) -> str:
        return (self / name).read_bytes().decode()

    def read_bytes(self) -> bytes:
        """Read the entire file at this path into memory. Intended for small files."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()
