"""Publish the public download folder: one file per month, plus the stop file.

The export job compresses the months in parallel, so one task per changed month only has to concatenate
the part files. New files are written to a hidden staging folder, read back, and then renamed into place.
"""

from __future__ import annotations

import bz2
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.functions.csv_text import has_unclosed_quote
from stopclock.marts.stops import stop_details
from stopclock.operators.layout import create_values_df, union_by_name
from stopclock.plans.export import (
    DOWNLOAD_HEADER,
    DOWNLOAD_FILE_NAME_TEMPLATE,
    download_table,
    export_months,
    read_download_parts,
)
from stopclock.plans.live_history import History
from stopclock.plans.warehouse import Warehouse
from stopclock.session import small_tasks
from stopclock.sources.bzip2_parts import CONCATENATED_STREAM_OPTIONS
from stopclock.sources.csv_files import read_csv_files
from stopclock.sources.filesystem import Folder
from stopclock.sources.stamps import (
    find_changed_keys,
    fingerprint_values,
    fingerprint_files,
)
from stopclock.sources.store import CSV, StoredTable
from stopclock.sources.tables import InputTable
from stopclock.workspace import materialize

# File name and CSV header of the stop file.
STOP_FILE = "StopDetails.csv"
STOP_HEADER = ("OriginId", "Latitude_mean", "Longitude_mean", "Name")

# Non-public subfolder that holds the files of months that no longer have any rows.
WITHDRAWN_MARKER = "_withdrawn"

_PUBLISHED_FILES_SCHEMA = {
    "file_name": "string",
    "row_count": "bigint",
    "size_bytes": "bigint",
    "last_query_date": "string",
}

_SINGLE_FILE_OPTIONS = {"maxRecordsPerFile": "0"}


def published_files_table(warehouse: Warehouse, download_path: str) -> StoredTable:
    """Return the manifest of the files in a download folder, with their row counts and sizes."""
    return warehouse.table(
        f"downloads/published/{fingerprint_values(download_path.rstrip('/'))}",
        _PUBLISHED_FILES_SCHEMA,
        file_format=CSV,
    )


def publish_folder(
    history: History, stop_listings: InputTable, download_path: str
) -> DataFrame:
    """Update the folder at ``download_path`` and return the action taken and row count change for each file.

    Only stale or missing files are written, each atomically. The manifest is written last, so after
    an interruption the next run rewrites any file that the manifest does not record as up to date.
    """
    warehouse = history.warehouse
    folder = Folder(warehouse.spark, download_path)
    manifest = published_files_table(warehouse, download_path)
    export_months(history)
    month_fingerprints = download_table(warehouse).version().facts.get("months", {})
    file_fingerprints = {STOP_FILE: fingerprint_files(stop_listings)} | {
        DOWNLOAD_FILE_NAME_TEMPLATE % month: month_fingerprints[month]
        for month in month_fingerprints
    }
    missing_files = file_fingerprints.keys() - set(folder.matching("*"))
    stale_files = sorted(
        {
            *find_changed_keys(
                file_fingerprints, manifest.version().facts.get("editions", {})
            ),
            *missing_files,
        }
    )

    previous_df = manifest.read()
    if stale_files:
        with small_tasks(warehouse.spark), folder.drafting() as staging_folder:
            _stage_monthly_files(
                warehouse,
                staging_folder,
                [
                    month
                    for month in month_fingerprints
                    if DOWNLOAD_FILE_NAME_TEMPLATE % month in stale_files
                ],
            )
            if STOP_FILE in stale_files:
                _stage_stop_file(stop_listings.read(), staging_folder)
            stats_dfs = (
                [_compute_staged_file_stats(warehouse.spark, staging_folder)]
                if file_fingerprints.keys() & stale_files
                else []
            )
            for name in stale_files:
                if name in file_fingerprints:
                    staging_folder.move(name, folder, name)
                elif folder.has(name):
                    folder.move(
                        name, folder, f"{WITHDRAWN_MARKER}/{uuid.uuid4().hex}/{name}"
                    )
        manifest.overwrite(
            union_by_name(
                [previous_df.filter(~F.col("file_name").isin(stale_files)), *stats_dfs]
            ),
            editions=file_fingerprints,
        )
    return _build_change_report(previous_df, manifest.read(), stale_files)


def _stage_monthly_files(
    warehouse: Warehouse, staging_folder: Folder, months: Sequence[str]
) -> None:
    if not months:
        return
    compressed_header = F.lit(
        bz2.compress(f"{','.join(DOWNLOAD_HEADER.values())}\n".encode())
    )
    headers_df = create_values_df(warehouse.spark, "file_month", months).withColumn(
        "content", compressed_header
    )
    parts_df = union_by_name(
        [headers_df, read_download_parts(warehouse, months, "part-*")]
    ).repartition(len(months), "file_month")
    sorted_df = parts_df.sortWithinPartitions("file_month", "path").select(
        "file_month", F.col("content").cast("string")
    )
    sorted_df.write.options(
        **CONCATENATED_STREAM_OPTIONS, **_SINGLE_FILE_OPTIONS
    ).partitionBy("file_month").text(f"{staging_folder.path}/_months")
    for month in months:
        (part_file,) = staging_folder.matching(f"_months/file_month={month}/part-*")
        staging_folder.move(
            part_file, staging_folder, DOWNLOAD_FILE_NAME_TEMPLATE % month
        )


def _stage_stop_file(stop_listings_df: DataFrame, staging_folder: Folder) -> None:
    stops_df = stop_details(stop_listings_df).select(
        "origin_id", "latitude_mean", "longitude_mean", "stop_name"
    )
    sorted_df = (
        stops_df.repartition(1)
        .sortWithinPartitions("origin_id", "stop_name")
        .toDF(*STOP_HEADER)
    )
    sorted_df.write.options(**{**CSV.write_options, **_SINGLE_FILE_OPTIONS}).csv(
        f"{staging_folder.path}/_stops"
    )
    (part_file,) = staging_folder.matching("_stops/part-*")
    staging_folder.move(part_file, staging_folder, STOP_FILE)


def _compute_staged_file_stats(
    spark: SparkSession, staging_folder: Folder
) -> DataFrame:
    """Compute the manifest entries for the staged files in a single pass over their lines.

    If a file has no unclosed quotes, each line is one record. Only files with multiline records are reread as CSV.
    """
    first_field = F.substring_index("value", ",", 1)
    is_poll_time = (F.col("_metadata.file_name") != STOP_FILE) & ~first_field.isin(
        "", DOWNLOAD_HEADER["query_date"]
    )
    lines_df = spark.read.text(staging_folder.path, lineSep="\n").select(
        "_metadata.file_name",
        F.col("_metadata.file_size").alias("size_bytes"),
        F.when(is_poll_time, first_field).alias("query_date"),
        has_unclosed_quote(F.col("value")).alias("open_quote"),
    )
    last_query_date = F.max("query_date").alias("last_query_date")
    agg_exprs = (
        (F.count("*") - 1).alias("row_count"),
        last_query_date,
        F.bool_or("open_quote").alias("spans_lines"),
    )
    stats_df = materialize(lines_df.groupBy("file_name", "size_bytes").agg(*agg_exprs))
    single_line_df = stats_df.filter("NOT spans_lines").select(*_PUBLISHED_FILES_SCHEMA)
    multiline_df = stats_df.filter("spans_lines")
    if multiline_df.isEmpty():
        return single_line_df

    column_headers = {"query_date": [DOWNLOAD_HEADER["query_date"]]}
    counted_files = [row.file_name for row in single_line_df.collect()]
    records_df = read_csv_files(
        spark,
        staging_folder.path,
        column_headers,
        optional=column_headers,
        passing_over=counted_files,
    )
    by_file = records_df.groupBy(
        F.substring_index("file_path", "/", -1).alias("file_name")
    )
    recounted_df = by_file.agg(F.count("*").alias("row_count"), last_query_date)
    return single_line_df.unionByName(
        materialize(
            recounted_df.join(
                multiline_df.select("file_name", "size_bytes"), "file_name"
            )
        )
    )


def _build_change_report(
    previous_df: DataFrame, current_df: DataFrame, written_files: Sequence[str]
) -> DataFrame:
    action = (
        F.when(F.isnull("rows_before"), "added")
        .when(F.isnull("row_count"), "removed")
        .when(F.col("file_name").isin(*written_files), "rewritten")
        .otherwise("unchanged")
    )
    joined_df = previous_df.selectExpr("file_name", "row_count AS rows_before").join(
        current_df, "file_name", "full"
    )
    count_cols = (
        F.zeroifnull(name).alias(name) for name in ("rows_before", "row_count")
    )
    return joined_df.select(
        "file_name", action.alias("action"), *count_cols, "last_query_date"
    )
