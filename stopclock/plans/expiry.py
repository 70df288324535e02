"""Find data files that a warehouse's tables no longer reference, and delete them once no reader can need them.

A reader uses the version that was current when it started. A folder therefore *expires* one grace period
after the version that superseded it was published, regardless of when it was written. Choose a grace period
longer than the longest-running job.

The library deletes only what the running application wrote itself, which keeps a streaming job's storage
usage stable. Expired folders from earlier runs are reported so that a storage administrator can delete them.
"""

from __future__ import annotations

import logging
import time
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.operators.layout import create_empty_df
from stopclock.plans.warehouse import Warehouse
from stopclock.sources.filesystem import Folder, remove_own_folder
from stopclock.workspace import materialize

log = logging.getLogger(__name__)

_FOLDER_KEY = ["table_path", "folder"]
_FOLDER_SCHEMA = {
    "table_path": "string",
    "folder": "string",
    "file_count": "bigint",
    "size_bytes": "bigint",
}
_VERSION_SCHEMA = {
    "table_path": "string",
    "number": "int",
    "folders": "array<string>",
    "published_at": "timestamp",
}
_DATA_FILE_PATTERN = "(?s)^(.*)/(write=.*)/[^/]+$"


def build_storage_inventory(warehouse: Warehouse) -> DataFrame:
    """Return one row per data folder of every table under the warehouse root, based on a storage listing.

    The columns are ``table_path``, ``folder``, ``file_count``, ``size_bytes``, ``state`` and
    ``superseded_at``. The state is ``current``, ``superseded``, or ``unpublished`` for a write that is
    in progress or was interrupted.
    """
    # Files are listed before versions are read, so a write that is published in between counts as current.
    folders_df = materialize(_list_data_folders(warehouse))
    versions_df = _versions(
        warehouse,
        [path for (path,) in folders_df.select("table_path").distinct().collect()],
    )
    references_df = versions_df.select(
        "table_path", "number", F.explode("folders").alias("folder")
    )
    last_references_df = references_df.groupBy(*_FOLDER_KEY).agg(
        F.max("number").alias("number")
    )
    next_versions_df = versions_df.selectExpr(
        "table_path", "number - 1 AS number", "published_at AS superseded_at"
    )
    state = (
        F.when(F.isnull("number"), "unpublished")
        .when(F.isnull("superseded_at"), "current")
        .otherwise("superseded")
    )
    inventory_df = folders_df.join(
        last_references_df.join(next_versions_df, ["table_path", "number"], "left"),
        _FOLDER_KEY,
        "left",
    )
    return inventory_df.select(*_FOLDER_SCHEMA, state.alias("state"), "superseded_at")


def get_unreferenced_bytes(warehouse: Warehouse) -> int:
    """Return the total size of the data files not referenced by any table's current version."""
    return (
        build_storage_inventory(warehouse)
        .filter("state <> 'current'")
        .agg(F.zeroifnull(F.sum("size_bytes")))
        .first()[0]
    )


def expire(warehouse: Warehouse, grace_period: timedelta) -> DataFrame:
    """Expire folders superseded at least ``grace_period`` ago, and return them with their sizes and a ``removed`` flag.

    Only folders written by this application are deleted. Current data, unpublished writes, version manifests and
    files outside stored tables are never touched, so an interrupted call is safe and the next one resumes the cleanup.
    """
    if grace_period < timedelta(0):
        raise ValueError("A grace period cannot be negative.")
    seconds_since_superseded = F.greatest(
        F.lit(time.time()) - F.col("superseded_at").cast("double"), F.lit(0)
    )
    superseded_df = build_storage_inventory(warehouse).filter("state = 'superseded'")
    expired_df = materialize(
        superseded_df.filter(
            seconds_since_superseded >= grace_period.total_seconds()
        ).drop("state")
    )
    freed_bytes = remaining_bytes = 0
    for table_path, folder, size_bytes in expired_df.select(
        *_FOLDER_KEY, "size_bytes"
    ).toLocalIterator():
        if remove_own_folder(warehouse.spark, f"{table_path}/{folder}"):
            freed_bytes += size_bytes
        else:
            remaining_bytes += size_bytes
    log.info(
        "Freed %d bytes under %s; %d expired bytes of earlier runs remain",
        freed_bytes,
        warehouse.root,
        remaining_bytes,
    )
    remaining_df = _list_data_folders(warehouse).select(
        *_FOLDER_KEY, F.lit(False).alias("removed")
    )
    return expired_df.join(remaining_df, _FOLDER_KEY, "left").fillna({"removed": True})


def _list_data_folders(warehouse: Warehouse) -> DataFrame:
    if not Folder(warehouse.spark, warehouse.root).has(""):
        return create_empty_df(warehouse.spark, _FOLDER_SCHEMA)
    files_df = warehouse.spark.read.load(
        warehouse.root, "binaryFile", recursiveFileLookup=True
    )
    key_cols = (
        F.regexp_extract(_decode_file_path(), _DATA_FILE_PATTERN, group).alias(name)
        for group, name in enumerate(_FOLDER_KEY, 1)
    )
    data_files_df = files_df.select(*key_cols, "_metadata.file_size").filter(
        "folder <> ''"
    )
    return data_files_df.groupBy(*_FOLDER_KEY).agg(
        F.count("*").alias("file_count"), F.sum("file_size").alias("size_bytes")
    )


def _versions(warehouse: Warehouse, table_paths: list[str]) -> DataFrame:
    manifest_globs = [
        f"{path}/_versions/*.json"
        for path in table_paths
        if Folder(warehouse.spark, path).has("_versions")
    ]
    if not manifest_globs:
        return create_empty_df(warehouse.spark, _VERSION_SCHEMA)
    manifests_df = warehouse.spark.read.json(
        manifest_globs,
        "number int, folders array<string>",
        multiLine=True,
        mode="FAILFAST",
    )
    table_path = F.regexp_replace(_decode_file_path(), "/_versions/[^/]+$", "")
    return manifests_df.select(
        table_path, "number", "folders", "_metadata.file_modification_time"
    ).toDF(*_VERSION_SCHEMA)


def _decode_file_path() -> Column:
    """Return the URL-decoded file path, preserving literal plus signs."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
