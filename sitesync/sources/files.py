"""File utilities for any Hadoop-compatible file system that the session can access."""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from time import monotonic
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names of this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def files_matching(self, pattern: str) -> list[tuple[str, int, int]]:
        """Return the full path, modification time (ms) and size of files matching a relative glob."""
        matches = self._files.globStatus((self / pattern)._path) or []
        files = (entry for entry in matches if entry.isFile())
        return [
            (f.getPath().toString(), f.getModificationTime(), f.getLen()) for f in files
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    @contextmanager
    def temporary_child(self) -> Iterator[SharedPath]:
        """Create a uniquely named temporary subfolder, and delete only that subfolder on exit."""
        child = self / f"scratch-{uuid4().hex}"
        child.make_folder()
        try:
            yield child
        finally:
            child._remove()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._text)

    def _remove(self) -> None:
        self._files.delete(self._path, True)


class FolderManager:
    """Allocates unique folder names under ``root`` and deletes retired folders once they expire.

    The ``retention_seconds`` period lets active readers finish. Only folders allocated by this
    instance are deleted, so output from earlier runs is preserved.
    """

    def __init__(self, root: SharedPath, retention_seconds: float) -> None:
        self._root = root
        self._retention_seconds = retention_seconds
        self._in_use: set[str] = set()
        self._expiring: deque[tuple[float, str]] = deque()

    def new(self, prefix: str) -> str:
        name = prefix + uuid4().hex
        self._in_use.add(name)
        return name

    def retire(self, names: Iterable[str]) -> None:
        """Start the retention period for these folders, and delete any folders that have expired."""
        owned_names = self._in_use.intersection(names)
        self._in_use -= owned_names
        self._expiring.extend(
            (monotonic() + self._retention_seconds, name) for name in owned_names
        )
        while self._expiring and self._expiring[0][0] <= monotonic():
            _, name = self._expiring.popleft()
            (self._root / name)._remove()


def find_last_path_number(get_path: Callable[[int], SharedPath]) -> int:
    """Return the number of the last existing path, or 0 if there is none.

    Paths must be numbered consecutively from 1. Uses exponential search to avoid a directory listing.
    """

    def is_missing(number: int) -> bool:
        return not get_path(number).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)
