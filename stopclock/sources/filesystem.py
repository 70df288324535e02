"""Helpers for directories and small control files on any Hadoop file system (HDFS, object store, local disk)."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Maps each data folder written by this process to the root of its write and that write's remaining data folders.
_written_folders_cache: dict[str, tuple[str, set[str]]] = {}


def to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    """Convert a path or URL to a Hadoop ``Path``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_file_system(spark: SparkSession, path: JavaObject) -> JavaObject:
    """Return the Hadoop ``FileSystem`` for a path, using the application's Hadoop configuration."""
    return path.getFileSystem(spark._jsc.hadoopConfiguration())


def get_size_and_mtime(spark: SparkSession, file_url: str) -> tuple[int, int]:
    """Return the size in bytes and modification time of a file, given its URL from ``DataFrame.inputFiles``."""
    path = to_hadoop_path(spark, unquote(file_url))
    status = get_file_system(spark, path).getFileStatus(path)
    return status.getLen(), status.getModificationTime()


def cache_written_folders(
    spark: SparkSession, write_root: str, folders: Iterable[str]
) -> None:
    """Record that this process created ``write_root``, with data in ``folders`` at or under it."""
    path = to_hadoop_path(spark, write_root)
    qualified_root = _normalize_path(
        get_file_system(spark, path).makeQualified(path).toString()
    )
    remaining = {qualified_root + folder.removeprefix(write_root) for folder in folders}
    _written_folders_cache.update(dict.fromkeys(remaining, (qualified_root, remaining)))


def remove_own_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a data folder (a fully qualified path) only if this process wrote it. Return whether it was deleted."""
    folder = _normalize_path(folder)
    if folder not in _written_folders_cache:
        return False
    write_root, remaining = _written_folders_cache[folder]
    path = to_hadoop_path(spark, write_root if remaining == {folder} else folder)
    get_file_system(spark, path).delete(path, True)
    remaining.remove(folder)
    del _written_folders_cache[folder]
    return True


def _normalize_path(path: str) -> str:
    return path.replace(":///", ":/", 1)


class Folder:
    """A directory accessed through the Hadoop ``FileSystem`` API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._files = get_file_system(spark, to_hadoop_path(spark, self.path))

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or directory with this name."""
        return self._files.exists(self._entry(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._entry(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"Another writer created {self.path}/{name} first.")

    def move(self, name: str, target: Folder, target_name: str) -> None:
        """Move a file within the same file system, atomically replacing any existing target file."""
        source_path = self._entry(name)
        target_path = target._entry(target_name)
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(source_path, target_path):
            # HDFS requires the OVERWRITE option to rename onto an existing file.
            jvm = self._spark._jvm
            rename_enum = getattr(
                self._spark._jvm, "org.apache.hadoop.fs.Options$Rename"
            )
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = getattr(jvm, "org.apache.hadoop.fs.FileContext")
            file_context.getFileContext(
                self._files.getUri(), self._files.getConf()
            ).rename(source_path, target_path, options)

    @contextmanager
    def drafting(self) -> Iterator[Folder]:
        """Yield a new hidden staging directory inside this folder and delete it on exit."""
        name = f"_drafts-{uuid.uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        try:
            yield Folder(self._spark, f"{self.path}/{name}/files")
        finally:
            self._files.delete(self._entry(name), True)

    def _entry(self, name: str) -> JavaObject:
        return to_hadoop_path(self._spark, f"{self.path}/{name}")
