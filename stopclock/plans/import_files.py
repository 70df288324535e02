"""Import raw files into the input tables, enforcing the constraints that downstream jobs rely on."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopclock.collection.snapshot_files import parse_snapshot_files
from stopclock.functions.evaluation import all_not_null
from stopclock.history.whitelist import invalid_stop_lists, parse_stop_list_files
from stopclock.operators.layout import create_empty_df, union_by_name
from stopclock.operators.lookup import LookupTable
from stopclock.operators.sequences import with_global_row_number
from stopclock.sources.filesystem import Folder
from stopclock.sources.raw_files import (
    read_collector_files,
    read_csv_table,
    read_response_log,
    read_stop_list_files,
)
from stopclock.sources.schemas import INPUT_SCHEMAS, NOT_NULL_COLUMNS, Schema, to_ddl
from stopclock.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = {
    "file_path": "string",
    "line_no": "bigint",
    "problem": "string",
    "raw_line": "string",
}

# Per table: the row ID column that records read order, and the column that must be unique.
_ROW_ID_COLUMNS = {"poll_snapshots": "snapshot_id", "daily_extracts": "extract_row_id"}
_UNIQUE_KEY_COLUMNS = {
    "snapshot_files": "file_path",
    "stop_list_files": "file_name",
    "tracked_services": "service_name",
    "line_names": "line",
}


def poll_snapshots_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse collector files into one row per line, setting ``problem`` on invalid lines."""
    parsed_df = parse_snapshot_files(read_collector_files(spark, path))
    return parsed_df.withColumn("problem", F.nullif("status", F.lit("ok")))


def stop_lists_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read whitelist files as text, identifying each by file name rather than full path."""
    return read_stop_list_files(spark, path).withColumn("file_path", F.col("file_name"))


def route_stops_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse whitelist files into route stops. Each stop list is one route, with a separate ID per file version."""
    files_df = read_stop_list_files(spark, path)
    versioned_df = files_df.withColumn(
        "file_name", F.concat_ws("#", "file_name", F.md5("file_text"))
    )
    stops_df = parse_stop_list_files(versioned_df).withColumn(
        "route_id", F.xxhash64("file_name", "service_name")
    )
    combined_df = union_by_name(
        [
            stops_df,
            invalid_stop_lists(versioned_df).withColumn("problem", F.lit("bad_json")),
        ]
    )
    return combined_df.withColumn(
        "file_path", F.regexp_replace("file_name", "#[^#]*$", "")
    )


# Raw file reader for each input table. Each returns the table's columns plus any applicable quarantine columns.
READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    **{table: partial(read_csv_table, table=table) for table in INPUT_SCHEMAS},
    "api_responses": read_response_log,
    "snapshot_files": read_collector_files,
    "poll_snapshots": poll_snapshots_from_files,
    "stop_list_files": stop_lists_from_files,
    "route_stops": route_stops_from_files,
}


def import_table(
    spark: SparkSession, table: str, source_path: str, data_dir: str
) -> None:
    """Append the raw files at ``source_path`` to an input table, where running streams also pick them up.

    Imports are idempotent: an extra ``source_file`` column identifies each row's file by name and
    content hash, and files already imported are skipped. Row IDs continue from the stored maximum,
    ordered by file path and line number. Rows that are malformed, lack a required value or duplicate
    a unique key are quarantined; see :func:`read_quarantined_rows`.
    """
    schema = INPUT_SCHEMAS[table]
    id_column = _ROW_ID_COLUMNS.get(table)
    existing_df = _read_stored_table(spark, data_dir, table, schema)
    quarantined_df = read_quarantined_rows(spark, data_dir, table)
    hash_columns = [
        column for column in schema if column not in (id_column, "landed_unix")
    ]
    df = _with_source_file(
        union_by_name(
            [
                READERS[table](spark, source_path),
                create_empty_df(spark, QUARANTINE_SCHEMA),
            ]
        ),
        hash_columns,
    )
    new_df = LookupTable.of_computed(
        existing_df.select("source_file").distinct(), ["source_file"]
    ).unmatched(df)
    df, counts = materialize_with_metrics(
        _flag_invalid_rows(new_df, table, existing_df),
        total=F.count("*"),
        bad=F.count("problem"),
    )

    if counts["bad"]:
        invalid_df = LookupTable.of_keys(quarantined_df, ["source_file"]).unmatched(
            df.filter("problem IS NOT NULL")
        )
        log.warning(
            "%d rows of %s are in quarantine, under %s/quarantine",
            counts["bad"],
            source_path,
            data_dir,
        )
        if not invalid_df.isEmpty():
            invalid_df.select(*QUARANTINE_SCHEMA, "source_file").write.parquet(
                f"{data_dir}/quarantine/{table}.parquet", "append"
            )
    if counts["total"] > counts["bad"] or not Folder(spark, data_dir).has(
        f"{table}.parquet"
    ):
        valid_df = df.filter("problem IS NULL")
        if id_column:
            max_id = existing_df.agg(F.coalesce(F.max(id_column), F.lit(-1))).first()[0]
            valid_df = with_global_row_number(
                valid_df.drop("raw_line"),
                ["file_path", "line_no"],
                id_column,
                max_id + 1,
            )
        valid_df.select(*schema, "source_file").write.parquet(
            f"{data_dir}/{table}.parquet", "append"
        )


def read_quarantined_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the rows quarantined by imports into ``table``, with their file, line number and rejection reason."""
    return _read_stored_table(spark, f"{data_dir}/quarantine", table, QUARANTINE_SCHEMA)


def _read_stored_table(
    spark: SparkSession, base_dir: str, table: str, schema: Schema
) -> DataFrame:
    schema = {**schema, "source_file": "string"}
    if not Folder(spark, base_dir).has(f"{table}.parquet"):
        return create_empty_df(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(f"{base_dir}/{table}.parquet")


def _with_source_file(df: DataFrame, hash_columns: list[str]) -> DataFrame:
    """Add a location-independent ``source_file`` ID (file name and content hash), and deduplicate files by it."""
    df = materialize(df)
    content_hash = F.sum(
        F.xxhash64("line_no", "raw_line", *hash_columns).cast("decimal(38)")
    )
    file_id = F.concat_ws(
        "#", F.substring_index("file_path", "/", -1), content_hash.cast("string")
    )
    file_ids_df = df.groupBy("file_path").agg(file_id.alias("source_file"))
    unique_files_df = file_ids_df.groupBy("source_file").agg(
        F.min("file_path").alias("file_path")
    )
    return LookupTable.of_computed(unique_files_df, ["file_path"]).join(df)


def _flag_invalid_rows(df: DataFrame, table: str, existing_df: DataFrame) -> DataFrame:
    """Set ``problem`` on rows with a null required column or a duplicate key, keeping any existing value."""
    required_columns = [
        column
        for column in NOT_NULL_COLUMNS[table]
        if column != _ROW_ID_COLUMNS.get(table)
    ]
    df = df.withColumn(
        "problem",
        F.coalesce(
            "problem", F.when(~all_not_null(*required_columns), "missing_value")
        ),
    )
    if table not in _UNIQUE_KEY_COLUMNS:
        return df
    row_num = F.row_number().over(
        Window.partitionBy(_UNIQUE_KEY_COLUMNS[table], "problem").orderBy(
            "file_path", "line_no"
        )
    )
    flagged_df = LookupTable.of_keys(existing_df, [_UNIQUE_KEY_COLUMNS[table]]).flagged(
        df, "taken"
    )
    return flagged_df.withColumn(
        "problem",
        F.coalesce("problem", F.when(F.col("taken") | (row_num > 1), "repeated_name")),
    )
