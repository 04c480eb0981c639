"""File system utilities for any storage Spark is configured to use (HDFS, object store, local disk)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Folders created and retained by this run. Output cleanup never deletes anything outside them.
_owned_folders: set[str] = set()

# Name prefixes of the files that Spark and this library write to those folders.
_OUTPUT_FILE_PREFIXES = ("part-", "_SUCCESS", "_receipt.json")


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that resolves paths exactly as Spark's readers and writers do."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def absolute(self, location: str) -> str:
        """Return the fully qualified URI, so the catalog cannot resolve it relative to its own folder."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def size(self, location: str) -> int:
        """Return the total size of a file or folder in bytes."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def stamp(self, location: str) -> str:
        """Return a fingerprint of a file or folder, based on its size and modification time."""
        fs, path = self._resolve(location)
        return f"{self.size(location)} bytes at {fs.getFileStatus(path).getModificationTime()}"

    def matching(self, pattern: str) -> Iterator[str]:
        """Return the paths matching a glob pattern, in descending name order."""
        fs, path = self._resolve(pattern)
        statuses = fs.globStatus(path) or []
        return (
            statuses[index].getPath().toString()
            for index in reversed(range(len(statuses)))
        )

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, location: str, text: str) -> None:
        """Write a new file atomically by writing to a temporary path and renaming it."""
        fs, path = self._resolve(location)
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not write {location}")

    def make_folder_until_exit(self, location: str) -> None:
        """Create a folder that is deleted when the application exits."""
        fs, path = self._make_folder(location)
        fs.deleteOnExit(path)

    @contextmanager
    def new_folder(
        self, location: str, keep_if: Callable[[], bool] = lambda: False
    ) -> Iterator[None]:
        """Create a folder that must not already exist, and delete it on exit unless ``keep_if()`` is true."""
        fs, path = self._make_folder(location)
        try:
            yield
        finally:
            if keep_if():
                _owned_folders.add(self.absolute(location))
            else:
                fs.delete(path, True)

    def remove_own_output(self, location: str) -> bool:
        """Delete the output files in a folder that ``new_folder`` created in this run; return False for any other.

        Unrelated files are preserved, and the folder is deleted only if it ends up empty.
        """
        if self.absolute(location) not in _owned_folders:
            return False
        self._remove_written(*self._resolve(location))
        _owned_folders.discard(self.absolute(location))
        return True

    def _remove_written(self, fs, folder) -> None:
        for status in fs.listStatus(folder):
            path = status.getPath()
            if status.isDirectory() and "=" in path.getName():
                self._remove_written(fs, path)
            elif status.isFile() and path.getName().startswith(_OUTPUT_FILE_PREFIXES):
                fs.delete(path, False)
        if len(fs.listStatus(folder)) == 0:
            fs.delete(folder, False)

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path

    def _make_folder(self, location: str):
        fs, path = self._resolve(location)
        if fs.exists(path):
            raise FileExistsError(location)
        if not fs.mkdirs(path):
            raise OSError(f"could not create {location}")
        return fs, path
