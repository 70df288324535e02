"""The job that exports the history as monthly downloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.moments import local_timestamp
from stopclock.operators.layout import repartition_if_small
from stopclock.plans.live_history import History
from stopclock.plans.month_index import MonthIndex, month_label
from stopclock.plans.warehouse import Warehouse
from stopclock.session import small_tasks
from stopclock.sources.schemas import (
    DEPARTURE_KEY,
    DEPARTURES_SCHEMA,
    ESTIMATE_COLUMNS,
    HEADER_NAMES,
    make_uniform_schema,
)
from stopclock.sources.stamps import find_changed_keys, fingerprint_values
from stopclock.sources.store import CSV, StoredTable, make_concatenable_bzip2_format

# File name of a monthly download on the data page.
DOWNLOAD_FILE_NAME_TEMPLATE = "monthlyData_%s.csv.bz2"

DOWNLOAD_SCHEMA = {
    "file_month": "string",
    "query_date": "string",
    **{
        column: DEPARTURES_SCHEMA[column]
        for column in (*DEPARTURE_KEY, *ESTIMATE_COLUMNS)
    },
}
# Maps each column of a public file to its CSV header, following the feed's naming.
DOWNLOAD_HEADER = {
    "query_date": "QueryDate",
    **{name: HEADER_NAMES[name] for name in DOWNLOAD_SCHEMA if name in HEADER_NAMES},
}

_PART_SCHEMA = {
    "file_month": "string",
    "part_no": "int",
    "path": "string",
    "size_bytes": "bigint",
}
_DOWNLOAD_LIST_SCHEMA = {
    **make_uniform_schema("string", "file_month", "file_name"),
    **make_uniform_schema("bigint", "row_count", "size_bytes"),
    "size_label": "string",
}


def download_table(warehouse: Warehouse) -> StoredTable:
    """Return the downloads table. Each month's part files concatenate into one compressed CSV file."""
    file_format = make_concatenable_bzip2_format(list(DOWNLOAD_SCHEMA)[1:])
    return warehouse.table(
        "downloads/monthly", DOWNLOAD_SCHEMA, ["file_month"], file_format, regroup=False
    )


def download_part_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of each download's part files, in the order a server must send them."""
    return warehouse.table(
        "downloads/parts", _PART_SCHEMA, ["file_month"], CSV, sort_by=["part_no"]
    )


def download_list_table(warehouse: Warehouse) -> StoredTable:
    """Return the table behind the data page, with each download's file name, row count and size."""
    return warehouse.table(
        "downloads/list", _DOWNLOAD_LIST_SCHEMA, ["file_month"], CSV, regroup=False
    )


def to_download_rows(departures_df: DataFrame) -> DataFrame:
    """Convert history rows to the download format, assigning each row to the month of its local poll time."""
    string_cols = [
        column for column, sql_type in DEPARTURES_SCHEMA.items() if sql_type == "string"
    ]
    return (
        repartition_if_small(departures_df)
        .withColumns({column: F.nullif(column, F.lit("")) for column in string_cols})
        .withColumn(
            "query_date", local_timestamp(F.col("query_date_unix")).cast("string")
        )
        .withColumn("file_month", month_label("query_date"))
    )


def export_months(history: History, months: Sequence[str] | None = None) -> None:
    """Overwrite the downloads for ``months`` (``yyyy_MM``), by default those that changed since their last export.

    Only history partitions containing rows for these months are read, and a large history is not shuffled.
    """
    downloads = download_table(history.warehouse)
    month_index = MonthIndex.of(history)
    fingerprints = month_index.stamps()
    exported_fingerprints = downloads.version().facts.get("months", {})
    months = (
        find_changed_keys(fingerprints, exported_fingerprints)
        if months is None
        else months
    )
    if not months:
        return
    if fingerprints.keys() <= set(months):
        export_df = to_download_rows(history.read())
    else:
        export_df = to_download_rows(history.read(month_index.days_of(months))).filter(
            F.col("file_month").isin(*months)
        )
    retained_fingerprints = {
        month: fingerprint
        for month, fingerprint in exported_fingerprints.items()
        if month not in months
    }
    updated_fingerprints = {
        month: fingerprint
        for month, fingerprint in fingerprints.items()
        if month in months
    }
    with small_tasks(history.warehouse.spark):
        downloads.replace(
            export_df,
            [(month,) for month in months],
            months=retained_fingerprints | updated_fingerprints,
        )


def read_download_parts(
    warehouse: Warehouse, months: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Return ``file_month``, ``path``, ``size_bytes`` and ``content`` for the months' part files matching a glob."""
    folders = download_table(warehouse).folders([(month,) for month in months])
    return warehouse.spark.read.load(
        folders, "binaryFile", pathGlobFilter=pattern
    ).select(
        F.regexp_extract("path", "/file_month=([^/]*)/[^/]*$", 1).alias("file_month"),
        "path",
        F.col("length").alias("size_bytes"),
        "content",
    )


def refresh_download_list(warehouse: Warehouse) -> None:
    """Update the part list, row count and size of each download that has changed since the last refresh."""
    downloads = download_table(warehouse)
    list_table = download_list_table(warehouse)
    part_table = download_part_table(warehouse)
    write_fingerprints = {
        month: fingerprint_values(names)
        for (month,), names in downloads.version().writes_by_partition().items()
    }
    changed_months = find_changed_keys(
        write_fingerprints, list_table.version().facts.get("writes", {})
    )
    if not changed_months:
        return
    parts_df = read_download_parts(warehouse, changed_months)
    changed_partitions = [(month,) for month in changed_months]
    part_no = F.row_number().over(Window.partitionBy("file_month").orderBy("path"))
    part_table.replace(parts_df.withColumn("part_no", part_no), changed_partitions)

    sizes_df = parts_df.groupBy("file_month").agg(
        F.sum("size_bytes").alias("size_bytes")
    )
    counts_df = (
        downloads.read(changed_partitions)
        .groupBy("file_month")
        .agg(F.count("*").alias("row_count"))
    )
    label_cols = {
        "file_name": F.format_string(DOWNLOAD_FILE_NAME_TEMPLATE, "file_month"),
        "size_label": F.format_string(
            "%d MB", F.bround(F.col("size_bytes") / 1024**2).cast("long")
        ),
    }
    with small_tasks(warehouse.spark):
        list_table.replace(
            counts_df.join(sizes_df, "file_month").withColumns(label_cols),
            changed_partitions,
            writes=write_fingerprints,
        )
