"""Fault injection helpers for interrupting a job after a table's files are written but before they are committed."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from stopclock.sources.filesystem import Folder


@contextmanager
def stopped_before(folder_name: str, occurrence: int = 1) -> Iterator[None]:
    """Fail the n-th attempt to create a metadata file under ``folder_name`` and assert that the block raises."""
    original_create = Folder.create
    attempts = count(1)

    def failing_create(folder: Folder, name: str, content: str | bytes) -> None:
        if f"/{folder_name}/" in f"{folder.path}/" and next(attempts) == occurrence:
            raise InterruptedError("stopped by the test")
        original_create(folder, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create", failing_create)
        yield


def get_file_mtimes(root: str) -> dict[Path, int]:
    """Return the modification time of every file under ``root``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def corrupt_files(*files: Path) -> None:
    """Zero-fill files while preserving their size and timestamps, so that any job that reads them fails."""
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
