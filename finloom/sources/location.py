"""Path utilities for Hadoop-compatible file systems, and a JSON journal for job metadata."""

import copy
import json
import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from finloom.session import get_shared_dir


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class Location:
    """A file or folder path, for metadata operations only. Table data is always read and written by Spark tasks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    @classmethod
    def scratch(
        cls, spark: SparkSession, prefix: str, *, temporary: bool = False
    ) -> "Location":
        """Return a unique path in the session's shared folder. If ``temporary``, create it and delete it on exit."""
        scratch_dir = cls(spark, get_shared_dir(spark)).fresh_child(f"{prefix}-")
        if temporary:
            scratch_dir.make_folder()
            scratch_dir._files.deleteOnExit(scratch_dir._path)
        return scratch_dir

    def __truediv__(self, name: object) -> "Location":
        child = copy.copy(self)
        child.path = f"{self.path.rstrip('/')}/{name}"
        return child

    def __str__(self) -> str:
        return self.path

    @property
    def _path(self) -> JavaObject:
        return self._new_path(self.path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The percent-encoded URI, including the scheme."""
        return self._path.toUri().toASCIIString()

    @property
    def pattern(self) -> str:
        """The glob-escaped path, for use with Spark readers."""
        return escape_glob(self.path)

    def fresh_child(self, prefix: str = "") -> "Location":
        """Return a unique child path without creating it."""
        return self / f"{prefix}{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size_bytes(self) -> int:
        """Return the total size of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def publish_as(self, target: "Location") -> None:
        """Commit staged output by renaming it to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"Cannot publish {target}; is another job writing there?"
            )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class Journal:
    """An append-only log of numbered JSON files. Appends are atomic, but concurrent writers are not supported."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._known = 0

    def last(self, count: int) -> list[dict]:
        """Return up to ``count`` of the latest records, oldest first."""
        offsets = range(self._length())[-count:]
        return [json.loads(self._file(offset).read_text()) for offset in offsets]

    def records(self) -> list[dict]:
        return self.last(self._length())

    def latest(self) -> dict | None:
        return next(iter(self.last(1)), None)

    def append(self, record: dict) -> None:
        staging_file = self.folder.fresh_child("_draft-")
        staging_file.write_text(json.dumps(record))
        staging_file.publish_as(self._file(self._length()))

    def _file(self, offset: int) -> Location:
        return self.folder / f"{offset:012d}.json"

    def _length(self) -> int:
        """Count records by exponential search from the last known offset, to avoid listing a long history."""
        step = 1
        while step:
            if self._file(self._known + step - 1).exists():
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known
