"""Tests for versioned table storage and the shared checkpoint directory."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stopclock.sources.filesystem import Folder
from stopclock.sources.store import BZIP2_CSV, CSV, MAX_PIECES, PARQUET
from stopclock.workspace import materialize, get_shared_folder
from tests.comparing import assert_same_rows, settings
from tests.made_up import DESTINATIONS

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def notes(warehouse):
    return warehouse.table("notes", {"day": "date", "text": "string"}, ["day"])


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        structs = [
            F.struct(F.lit(day).cast("date"), F.lit(text).cast("string"))
            for day, text in pairs
        ]
        return spark.range(1).select(F.inline(F.array(*structs))).toDF("day", "text")

    return make_df


@pytest.mark.parametrize(
    "file_format", [PARQUET, CSV, BZIP2_CSV], ids=["parquet", "csv", "bzip2"]
)
def test_special_characters_round_trip(warehouse, rows, file_format):
    # Synthetic strings that a CSV round trip is known to corrupt.
    texts = [
        *DESTINATIONS,
        None,
        " ",
        "\t",
        "\r",
        "\n",
        '""',
        '\\"',
        "\x00",
        "a\x00b",
        "\ufeff",
        "\\N",
        "\U0001f68f",
    ]
    table = warehouse.table(
        "texts", {"text": "string", "day": "date"}, file_format=file_format
    )
    table.overwrite(rows(*((MONDAY, text) for text in texts), (None, None)))
    assert_same_rows(table.read(), [*((text, MONDAY) for text in texts), (None, None)])


def test_partition_values_support_arbitrary_strings(warehouse, rows):
    pairs = [
        (MONDAY, text)
        for text in ("007", "a/b", "x=1", "50% *", "{a,b}", "a+b c", "%2F", "", None)
    ]
    table = warehouse.table("texts", {"day": "date", "text": "string"}, ["text"])
    table.overwrite(rows(*pairs))
    assert_same_rows(table.read(), pairs)
    assert_same_rows(table.read([(text,) for _, text in pairs[1:]]), pairs[1:])


def test_replace_does_not_rewrite_other_partitions(notes, rows):
    notes.overwrite(rows((MONDAY, "old"), (TUESDAY, "old"), (None, "old")))
    monday_folders = notes.folders([(MONDAY,)])
    notes.replace(rows((TUESDAY, "new")), partitions=[(None,)])
    assert_same_rows(notes.read(), [(MONDAY, "old"), (TUESDAY, "new")])
    assert notes.folders([(MONDAY,)]) == monday_folders
    assert len(notes.superseded_folders()) == 2


def test_overwrite_from_same_table_preserves_snapshot_isolation(notes, rows):
    notes.append(rows((MONDAY, "a")))
    notes.append(rows((MONDAY, "b")))
    original_df = notes.read()
    notes.overwrite(original_df.withColumn("text", F.upper("text")))
    assert_same_rows(notes.read(), [(MONDAY, "A"), (MONDAY, "B")])
    assert_same_rows(original_df, [(MONDAY, "a"), (MONDAY, "b")])


def test_write_parallelism_scales_with_partition_size(spark, notes):
    day_expr = f"if(id % 1000 = 0, DATE '{MONDAY}', DATE '{TUESDAY}') AS day"
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k"}):
        notes.overwrite(
            spark.range(100_000, numPartitions=16).selectExpr(
                day_expr, "sha1(string(id)) AS text"
            )
        )
    assert (
        len(notes.read([(MONDAY,)]).inputFiles()) == 1
        and len(notes.read([(TUESDAY,)]).inputFiles()) >= 8
    )


def test_compaction_merges_appends_only_in_inactive_partitions(notes, rows):
    for index in range(MAX_PIECES + 1):
        notes.append(rows((None, str(index)), (TUESDAY, str(index))))
    original_df = notes.read()
    notes.consolidate(still_growing=[(TUESDAY,)])
    assert (len(notes.folders([(None,)])), len(notes.folders([(TUESDAY,)]))) == (
        1,
        MAX_PIECES + 1,
    )
    assert_same_rows(notes.read(), original_df)


def test_failed_write_leaves_table_unchanged(notes, rows):
    notes.overwrite(rows((MONDAY, "kept")))
    failing_col = F.when(
        F.col("day") == TUESDAY.isoformat(), F.raise_error("stopped")
    ).otherwise(F.col("text"))
    with pytest.raises(PySparkException, match="stopped"):
        notes.overwrite(
            rows((MONDAY, "lost"), (TUESDAY, "lost")).withColumn("text", failing_col)
        )
    assert_same_rows(notes.read(), [(MONDAY, "kept")])


def test_create_does_not_overwrite_existing_metadata_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create("version", "first")
    with pytest.raises(FileExistsError):
        folder.create("version", "second")
    assert folder.read("version") == "first"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_dir.as_uri()) for file in files)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_latest_version_resolves_without_listing_and_metadata_persists_until_updated(
    notes, rows, monkeypatch
):
    notes.overwrite(rows((MONDAY, "first")), kept="yes", count=0)
    for count in range(1, 7):
        notes.append(rows((MONDAY, "more")), count=count)
        with monkeypatch.context() as patch:
            patch.delattr(Folder, "matching")
            assert (notes.version().number, notes.version().facts) == (
                count + 1,
                {"kept": "yes", "count": count},
            )
