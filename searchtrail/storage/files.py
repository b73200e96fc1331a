"""File listing and small-file I/O on any file system Spark supports (HDFS, S3, local)."""

import re
import uuid
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import SparkSession

_OWNED_FOLDERS: set[str] = set()


@dataclass(frozen=True)
class StoredFile:
    """Metadata for a file under a root directory."""

    key: str
    """The path relative to the root directory."""
    path: str
    uri: str
    """The path as Spark reports it in ``_metadata.file_path``."""
    size: int


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers don't interpret it as a glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Files:
    """Hadoop file system wrapper. Methods take paths relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._jvm = spark, spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._fs.makeQualified(self._new_path(root)).toString().rstrip("/")

    def _path(self, key: str):
        return self._new_path(f"{self.root}/{key}")

    def exists(self, key: str = "") -> bool:
        return self._fs.exists(self._path(key))

    def names(self, key: str = "") -> list[str]:
        """List the names of a directory's direct children. Empty if it doesn't exist."""
        if not self.exists(key):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(key))
        )

    def walk(self, key: str = "") -> list[StoredFile]:
        """Recursively list the files in a directory. Empty if it doesn't exist."""
        files = []
        pending_dirs = [self._path(key)] if self.exists(key) else []
        while pending_dirs:
            for entry in self._fs.listStatus(pending_dirs.pop()):
                if entry.isDirectory():
                    pending_dirs.append(entry.getPath())
                    continue
                path = entry.getPath().toString()
                uri = self._new_path(path).toUri().toString()
                files.append(
                    StoredFile(path[len(self.root) + 1 :], path, uri, entry.getLen())
                )
        return sorted(files, key=lambda file: file.key)

    def size(self, key: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(key)).getLength()

    def make_folder(self, key: str = "") -> None:
        self._fs.mkdirs(self._path(key))

    def read_text(self, key: str) -> str:
        stream = self._fs.open(self._path(key))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, key: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_key = f"{key}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_key), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_key, key)

    def move(self, key: str, new_key: str) -> None:
        """Rename a file or directory, failing if the target exists."""
        target = self._path(new_key)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path(key), target):
            raise FileExistsError(f"Cannot create {self.root}/{new_key}")

    def new_folder(self, prefix: str) -> str:
        """Return a unique directory key owned by this process, without creating the directory."""
        key = f"{prefix}-{uuid.uuid4().hex[:12]}"
        _OWNED_FOLDERS.add(f"{self.root}/{key}")
        return key

    def remove_own(self, key: str) -> bool:
        """Delete a directory only if this process allocated it with ``new_folder``."""
        path = f"{self.root}/{key}"
        if path not in _OWNED_FOLDERS:
            return False
        _OWNED_FOLDERS.remove(path)
        return self._fs.delete(self._path(key), True)

    def temporary_folder(self, prefix: str, cleanup: ExitStack | None = None) -> str:
        """Create a unique temporary directory, deleted by ``cleanup`` or on application exit."""
        temp_dir = self._path(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        if cleanup is None:
            self._fs.deleteOnExit(temp_dir)
        else:
            cleanup.callback(self._fs.delete, temp_dir, True)
        return temp_dir.toString()
