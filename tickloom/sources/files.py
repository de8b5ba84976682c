"""File operations needed to commit writes on any file system that Spark supports."""

import json
import time
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._reserved: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str) -> Any:
        return self._hadoop_path(self / name)

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified URI, on the file system that Spark resolves it to."""
        return self._files.makeQualified(self._at(name)).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._at(name))

    def make(self, name: str) -> None:
        """Create a directory if it does not exist."""
        self._files.mkdirs(self._at(name))

    def count(self, name: str) -> int:
        """Return the number of entries in a directory, or 0 if it does not exist."""
        return len(self._files.listStatus(self._at(name))) if self.exists(name) else 0

    def names(self, name: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._at(name)) if self.exists(name) else []
        return [entry.getPath().getName() for entry in entries]

    def reserve(self, parent: str, prefix: str = "") -> str:
        """Reserve and return a path under `parent` that is unique across runs."""
        name = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._reserved.add(name)
        return name

    def date_by_name(self, staging_path: str) -> None:
        """Set staged files' modification times in name order, since file streams read oldest first."""
        file_names = sorted(self.names(staging_path))
        base_mtime_ms = time.time_ns() // 1_000_000 - len(file_names)
        for index, name in enumerate(file_names):
            self._files.setTimes(
                self._at(f"{staging_path}/{name}"), base_mtime_ms + index, -1
            )

    def discard(self, name: str) -> None:
        """Recursively delete a path reserved by this instance."""
        if name not in self._reserved:
            raise ValueError(f"{self / name} was not made by this run")
        self._files.delete(self._at(name), True)
        self._reserved.remove(name)

    def commit(self, staging_path: str, name: str) -> None:
        """Rename a reserved staging path to its final `name`, which must not already exist."""
        target = self._at(name)
        self._files.mkdirs(target.getParent())
        if self.exists(name) or not self._files.rename(self._at(staging_path), target):
            raise FileExistsError(f"{self / name} was committed by another writer")
        self._reserved.remove(staging_path)

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file."""
        staging_path = self.reserve("_staging")
        stream = self._files.create(self._at(staging_path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.commit(staging_path, name)


class CommitLog:
    """A log of versioned JSON entries. Adding an entry commits the change it describes."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._seen = folder.count("versions")

    @property
    def count(self) -> int:
        """The number of commits, which is also the latest version."""
        # Probe for new versions: streams commit every batch, so a full listing would keep slowing down.
        while self._folder.exists(self._name(self._seen + 1)):
            self._seen += 1
        return self._seen

    def latest(self) -> Any:
        """Return the latest entry, or None if the log is empty."""
        version = self.count
        return self._folder.read_json(self._name(version)) if version else None

    def add(self, version: int, entry: Any) -> None:
        """Commit an entry. Fails if another writer has already committed this version."""
        self._folder.create_json(self._name(version), entry)

    @staticmethod
    def _name(version: int) -> str:
        return f"versions/{version:09d}.json"
