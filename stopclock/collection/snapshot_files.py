"""Parse collector CSV files into typed rows.

Columns are resolved from each file's own header, so files from before and after the feed added its
cancellation flag load into the same schema. Malformed lines are flagged and never fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.collection.folders import with_folder_columns
from stopclock.functions.csv_text import field_value, split_raw_fields, read_integer
from stopclock.functions.evaluation import evaluate_once
from stopclock.functions.numbers import floor_to
from stopclock.operators.layout import repartition_by_keys
from stopclock.sources.schemas import HEADER_NAMES, SNAPSHOT_SCHEMA

_LINE_METADATA_SCHEMA = {
    "file_path": "string",
    "line_no": "int",
    "folder_day": "string",
    "lines_query_group": "string",
}
VALID_LINES_SCHEMA = {**_LINE_METADATA_SCHEMA, **SNAPSHOT_SCHEMA}
MALFORMED_LINES_SCHEMA = {
    **_LINE_METADATA_SCHEMA,
    "status": "string",
    "raw_line": "string",
}

_NUMERIC_FIELD_INDEXES = [
    index
    for index, sql_type in enumerate(SNAPSHOT_SCHEMA.values())
    if sql_type == "bigint"
]
_LINES_PER_CHUNK = 1000


def parse_snapshot_files(files: DataFrame) -> DataFrame:
    """Return one row per non-empty line after the header, with each file's lines numbered from 1.

    ``status`` is ``bad_fields`` (an unclosed quote, or a field count that differs from the header's),
    ``bad_number`` or ``ok``. Snapshot columns are populated for ``ok`` lines, ``raw_line`` for the rest.
    Any extra columns in ``files`` are passed through.
    """
    is_valid = F.col("status") == "ok"
    lines = _validate_lines(_extract_data_lines(files)).withColumns(
        {
            "raw_line": F.when(~is_valid, F.col("line")),
            "values": F.when(is_valid, F.col("values")),
        }
    )
    extra_columns = [
        column for column in files.columns if column not in ("file_path", "file_text")
    ]
    cast_exprs = [
        f"CAST(values[{index}] AS {SNAPSHOT_SCHEMA[column]}) AS {column}"
        for index, column in enumerate(SNAPSHOT_SCHEMA)
    ]
    return lines.selectExpr(
        *_LINE_METADATA_SCHEMA, *extra_columns, "status", "raw_line", *cast_exprs
    )


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed_lines.filter("status = 'ok'").select(*VALID_LINES_SCHEMA)


def malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file path, line number and raw text."""
    return parsed_lines.filter("status <> 'ok'").select(*MALFORMED_LINES_SCHEMA)


def _extract_data_lines(files: DataFrame) -> DataFrame:
    """Return each ``line`` with its header's field count (``width``) and snapshot column indexes (``places``).

    Parsing a line costs far more than shuffling it, so lines are repartitioned in chunks. One huge
    file then gets the same parallelism as many small ones.
    """
    header_names = F.lit([HEADER_NAMES[column] for column in SNAPSHOT_SCHEMA])
    column_indexes = F.transform(
        header_names, lambda name: (F.array_position("header", name) - 1).cast("int")
    )
    lines = (
        with_folder_columns(files)
        .withColumn(
            "lines",
            evaluate_once(
                F.split(F.replace("file_text", F.lit("\r\n"), F.lit("\n")), "\n")
            ),
        )
        .withColumn(
            "header",
            evaluate_once(
                F.transform(split_raw_fields(F.get("lines", 0)), field_value)
            ),
        )
        .withColumns(
            {"width": F.array_size("header"), "places": evaluate_once(column_indexes)}
        )
        .select("*", F.posexplode("lines").alias("index", "line"))
        .filter("index > 0 AND line <> ''")
        .withColumn("line_no", F.col("index") + 1)
    )
    return repartition_by_keys(
        lines, "file_path", floor_to(F.col("line_no"), _LINES_PER_CHUNK)
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and ``values``, an array of the snapshot columns as strings."""
    values = F.transform("places", lambda index: field_value(F.get("fields", index)))
    numeric_values = F.array(
        *(F.get("values", index) for index in _NUMERIC_FIELD_INDEXES)
    )
    status = (
        F.when(F.col("values").isNull(), "bad_fields")
        .when(
            F.exists(
                numeric_values,
                lambda text: text.isNotNull() & read_integer(text).isNull(),
            ),
            "bad_number",
        )
        .otherwise("ok")
    )
    return (
        lines.withColumn("fields", evaluate_once(split_raw_fields(F.col("line"))))
        .withColumn(
            "values",
            evaluate_once(F.when(F.array_size("fields") == F.col("width"), values)),
        )
        .withColumn("status", evaluate_once(status))
    )
