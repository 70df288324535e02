"""Readers that parse raw files from collectors and legacy systems into the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.functions.evaluation import evaluate_once
from stopclock.functions.json_text import read_json_exactly
from stopclock.sources.csv_files import read_csv_files
from stopclock.sources.schemas import HEADER_NAMES, INPUT_SCHEMAS, Schema, to_ddl

# Maps column names to the header names used in daily, history and stop files.
_CSV_HEADER_NAMES = {
    **HEADER_NAMES,
    "lines_query_group": "LinesQueryGroup",
    "stop_name": "Name",
    "latitude": "Latitude_mean",
    "longitude": "Longitude_mean",
}

# Columns that are missing from old files, unused by any job, or can be filled in on import.
_OPTIONAL_COLUMNS = (
    "is_cancelled",
    "sys_planned_departure_date",
    "sys_actual_departure_date",
    "transport_mode",
    "occupancy_status",
    "extract_row_id",
    "register_name",
)


def read_collector_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files in ``yyyy/MM/yyyyMMdd/<query group>/`` directories as ``snapshot_files``, plus ``landed_unix``.

    ``path`` is the archive root or the directory of a single month or day. Each file contains one
    poll from one collector, so it is read as a single row.
    """
    return spark.read.text(
        path, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    ).selectExpr(
        "substring_index(_metadata.file_path, '/', -5) AS file_path",
        "value AS file_text",
        "unix_seconds(_metadata.file_modification_time) AS landed_unix",
    )


def read_stop_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read whitelist files, each containing one JSON object, as ``stop_list_files``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_name AS file_name", "value AS file_text"
    )


def read_response_log(spark: SparkSession, path: str) -> DataFrame:
    """Read files of captured API responses and parse them with :func:`parse_response_lines`."""
    return parse_response_lines(spark.read.text(path))


def parse_response_lines(text_df: DataFrame) -> DataFrame:
    """Parse batch or streaming JSON Lines input into ``api_responses``, keeping the body as a string.

    Each row also has ``file_path``, ``raw_line`` and ``problem``, which is ``bad_json`` for malformed records.
    """
    record = read_json_exactly(
        F.col("raw_line"), f"struct<{to_ddl(INPUT_SCHEMAS['api_responses'])}>"
    )
    lines = text_df.filter("trim(value) <> ''").selectExpr(
        "_metadata.file_path", "value AS raw_line"
    )
    parsed = lines.withColumn("record", evaluate_once(record))
    return parsed.selectExpr(
        "file_path",
        "raw_line",
        "if(record IS NULL, 'bad_json', NULL) AS problem",
        "record.*",
    )


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read plain or compressed CSV files as input table ``table``, plus the extra columns of :func:`read_csv_files`.

    Columns are matched by their schema name or feed name. Only a few are optional, such as the cancellation
    flag that old files lack. Rows with an unparseable number get ``problem`` set to ``bad_number``.
    """
    schema = INPUT_SCHEMAS[table]
    header_aliases = {
        column: [column, _CSV_HEADER_NAMES.get(column, column)] for column in schema
    }
    df = read_csv_files(spark, path, header_aliases, _OPTIONAL_COLUMNS)
    if "register_name" in schema:
        df = df.withColumn(
            "register_name",
            F.coalesce("register_name", F.substring_index("file_path", "/", -1)),
        )
    return cast_numeric_columns(df, schema)


def cast_numeric_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast string columns to the numeric types in ``schema``, flagging failed casts as ``bad_number`` in ``problem``."""
    casts = {
        column: F.col(column).try_cast(sql_type)
        for column, sql_type in schema.items()
        if sql_type != "string"
    }
    cast_errors = (
        F.when(F.isnotnull(column) & cast_value.isNull(), "bad_number")
        for column, cast_value in casts.items()
    )
    return df.withColumns({"problem": F.coalesce("problem", *cast_errors), **casts})
