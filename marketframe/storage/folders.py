"""File system operations that jobs need besides reading and writing DataFrames."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every machine."""
        return self._fs.makeQualified(self._new_path(self.path)).toUri().toASCIIString()

    def absolute(self) -> str:
        """Return the folder's absolute path as Spark formats it: with a scheme, but without percent-encoding."""
        return self._fs.makeQualified(self._new_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._new_path(self / name))

    def is_file(self, name: str) -> bool:
        """Return whether an existing entry is a file rather than a folder."""
        return self._fs.getFileStatus(self._new_path(self / name)).isFile()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._fs.listStatus(self._new_path(self / name))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._new_path(self / name)).getLength()

    def set_time(self, name: str, epoch_seconds: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._new_path(self / name), epoch_seconds * 1000, -1)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(
            self._new_path(self / name), self._new_path(self / new_name)
        ):
            raise OSError(f"could not rename {self / name} to {new_name}")

    def set_aside(self, name: str, new_name: str) -> None:
        """Archive an entry by moving it to the sibling folder `_<folder>-aside`."""
        archive_dir = (
            f"../_{self.absolute().rpartition('/')[2].replace('=', '-')}-aside"
        )
        self._fs.mkdirs(self._new_path(self / archive_dir))
        self.rename(name, f"{archive_dir}/{new_name}")

    def read_json(self, name: str) -> Any:
        """Load a small JSON file."""
        stream = self._fs.open(self._new_path(self / name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Create a small JSON file atomically, so readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._new_path(self / temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
