"""Tests that expiry deletes superseded folders and retains anything a table, reader or writer may still need."""

from __future__ import annotations

import os
import shutil
import time
from datetime import timedelta
from pathlib import Path

import pytest

from stopclock.cli import main
from stopclock.plans import expiry
from stopclock.plans.expiry import (
    expire,
    build_storage_inventory,
    get_unreferenced_bytes,
)
from stopclock.plans.warehouse import Warehouse
from stopclock.sources.store import CSV, StoredTable
from tests.comparing import assert_same_rows
from tests.interrupting import get_file_mtimes, stopped_before
from tests.made_up import deliver

SCHEMA = {"part": "string", "note": "string"}
SPECIAL_CHARS_PARTITION = "a+b %2F/é"
AN_HOUR = timedelta(hours=1)
NO_GRACE = timedelta(0)


def write(table: StoredTable, note: str, *partitions: str | None) -> None:
    table.replace(
        table.spark.createDataFrame(
            [(partition, note) for partition in partitions], "part string, note string"
        )
    )


def backdate_files(*files: Path) -> None:
    for file in files:
        os.utime(file, (0, time.time() - 2 * AN_HOUR.total_seconds()))


@pytest.fixture
def notes(warehouse) -> StoredTable:
    table = warehouse.table("notes", SCHEMA, ["part"])
    write(table, "old", SPECIAL_CHARS_PARTITION, None, "quiet")
    return table


def test_grace_period_starts_when_superseded_and_protects_active_readers(
    warehouse, notes
):
    backdate_files(*get_file_mtimes(warehouse.root))
    old_version_df = notes.read()
    write(notes, "new", SPECIAL_CHARS_PARTITION, None)
    assert expire(warehouse, AN_HOUR).isEmpty()
    assert_same_rows(
        old_version_df,
        [(SPECIAL_CHARS_PARTITION, "old"), (None, "old"), ("quiet", "old")],
    )

    sizes = [
        file.stat().st_size
        for folder in notes.superseded_folders()
        for file in Path(folder).glob("part-*")
    ]
    assert get_unreferenced_bytes(warehouse) == sum(sizes)
    backdate_files(*Path(notes.root, "_versions").glob("*2.json"))
    assert_same_rows(
        expire(warehouse, AN_HOUR).select("size_bytes", "removed"),
        [(size, True) for size in sizes],
    )
    assert get_unreferenced_bytes(warehouse) == 0
    assert_same_rows(
        notes.read(),
        [(SPECIAL_CHARS_PARTITION, "new"), (None, "new"), ("quiet", "old")],
    )


def test_expiry_covers_all_tables_but_skips_inputs_and_uncommitted_writes(
    spark, warehouse, notes
):
    page_table = warehouse.table("frames/deep/page", SCHEMA, file_format=CSV)
    for note in ("old", "new"):
        page_table.overwrite(spark.createDataFrame([("x", note)], list(SCHEMA)))
    with stopped_before("notes"):
        write(notes, "unfinished", "quiet")
    deliver(f"{warehouse.root}/inputs", departures=[])
    (superseded_folder,) = page_table.superseded_folders()
    expected_files = {
        file
        for file in get_file_mtimes(warehouse.root)
        if not file.is_relative_to(superseded_folder)
    }

    main(["expire", "--root", warehouse.root, "--grace-hours", "0"])
    assert set(get_file_mtimes(warehouse.root)) == expected_files
    assert_same_rows(
        build_storage_inventory(warehouse).groupBy("state").count(),
        [("current", 4), ("unpublished", 1)],
    )


def test_folders_not_written_by_this_run_are_reported_but_not_deleted(
    spark, warehouse, notes, tmp_path
):
    write(notes, "new", "quiet")
    copied_warehouse = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "earlier"))
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(
        expire(copied_warehouse, NO_GRACE).select("file_count", "removed"), [(1, False)]
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_interrupted_expiry_completes_on_rerun(warehouse, notes):
    def remove_then_interrupt(*args) -> bool:
        original_remove(*args)
        raise InterruptedError

    write(notes, "new", SPECIAL_CHARS_PARTITION, None, "quiet")
    original_remove = expiry.remove_own_folder
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(expiry, "remove_own_folder", remove_then_interrupt)
        expire(warehouse, NO_GRACE)
    assert notes.read().filter("note = 'new'").count() == 3
    assert expire(warehouse, NO_GRACE).filter("removed").count() == 2
    assert len(list(Path(notes.root).glob("write=*"))) == 1


def test_empty_warehouse_has_nothing_to_expire(warehouse):
    assert expire(warehouse, NO_GRACE).isEmpty()
