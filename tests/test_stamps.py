"""Tests for input file fingerprints."""

from __future__ import annotations

import os

import pytest

from stopclock.sources.stamps import fingerprint_files
from stopclock.sources.tables import InputTable


@pytest.mark.parametrize("n_files", [3, 1001])
def test_fingerprint_changes_when_file_is_modified_in_place(spark, tmp_path, n_files):
    def write_file(index: int, text: str, mtime: int) -> None:
        file = tmp_path / f"part {index}.txt"
        file.write_text(text)
        os.utime(file, (mtime, mtime))

    def compute_fingerprint() -> str:
        return fingerprint_files(InputTable(spark, "departures", [str(tmp_path)]))

    for index in range(n_files):
        write_file(index, "early", 1000)
    initial_fingerprint = compute_fingerprint()
    assert compute_fingerprint() == initial_fingerprint
    write_file(n_files - 1, "later", 2000)
    updated_fingerprint = compute_fingerprint()
    write_file(n_files - 1, "cancelled", 2000)
    assert len({initial_fingerprint, updated_fingerprint, compute_fingerprint()}) == 3
