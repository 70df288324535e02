"""Reader for external CSV files that uses each file's own header, keeps malformed records and infers no types.

Spark's CSV reader applies one header to all files, and can either split a large file across tasks or
support multiline fields, but not both. This reader loads files as text lines, which keeps them
splittable (including bzip2 files), and reassembles the rare multiline records afterwards.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopclock.functions.csv_text import (
    field_value,
    parse_fields,
    has_unclosed_quote,
    split_raw_fields,
)
from stopclock.functions.evaluation import evaluate_once
from stopclock.operators.lookup import LookupTable
from stopclock.sources.quote_scan import find_multiline_record_spans
from stopclock.workspace import materialize_with_metrics

_LINE_KEY = ["file_path", "line_no"]


def read_csv_files(
    spark: SparkSession,
    path: str,
    column_aliases: Mapping[str, Sequence[str]],
    optional: Collection[str] = (),
    passing_over: Collection[str] = (),
) -> DataFrame:
    """Read every record from the files at or under ``path``, with ``file_path``, ``line_no`` and ``raw_line``.

    ``column_aliases`` maps each column to its accepted header names. Columns are read as strings and
    empty fields become null. A record whose field count differs from its header's has ``problem`` set
    to ``bad_fields``. Quoted fields may contain any number of line breaks. Files named in
    ``passing_over`` are skipped. Any other file missing a non-optional column raises ``ValueError``.
    """
    lines, unclosed_quote_count = _read_numbered_lines(spark, path, passing_over)
    headers = _parse_headers(lines.filter("line_no = 1"), column_aliases, optional)
    records = headers.join(lines.filter("line_no > 1"))
    if unclosed_quote_count:
        records = _merge_multiline_records(records)

    text = F.when(F.col("ends_in_cr"), F.regexp_replace("line", r"\r\z", "")).otherwise(
        F.col("line")
    )
    parsed = records.withColumn("raw_line", evaluate_once(text)).filter(
        "raw_line <> ''"
    )
    parsed = parsed.withColumn("fields", parse_fields(F.col("raw_line")))
    parsed = parsed.withColumn(
        "fits", F.array_size("fields").eqNullSafe(F.col("width"))
    )
    # Keep the generated code per column small, because the JVM does not JIT-compile methods larger than 8 kB.
    field_count_matches = F.col("fits")
    parsed = parsed.withColumn("fields", F.when(field_count_matches, F.col("fields")))
    values = (
        F.nullif(F.get("fields", F.get("places", index)), F.lit(""))
        for index in range(len(column_aliases))
    )
    columns = (value.alias(column) for value, column in zip(values, column_aliases))
    return parsed.select(
        *_LINE_KEY,
        "raw_line",
        F.when(~field_count_matches, "bad_fields").alias("problem"),
        *columns,
    )


def _read_numbered_lines(
    spark: SparkSession, path: str, passing_over: Collection[str]
) -> tuple[DataFrame, int]:
    """Return all lines, numbered from 1 within each file, and the count of lines with an unclosed quote."""
    files = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    raw_lines = files.filter(
        ~F.col("_metadata.file_name").isin(*passing_over)
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS id",
        "value AS line",
    )
    lines, metrics = materialize_with_metrics(
        raw_lines, open_quotes=F.count_if(has_unclosed_quote(F.col("line")))
    )
    block_key = ["file_path", "file_block_start"]
    blocks = lines.groupBy(*block_key).agg(
        F.count("*").alias("lines"), F.max("id").alias("last_id")
    )
    offset = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - F.col("last_id")
    lines_with_offset = LookupTable.of_computed(
        blocks.select(*block_key, offset.alias("shift")), block_key
    ).join(lines)
    return (
        lines_with_offset.selectExpr("file_path", "id + shift AS line_no", "line"),
        metrics["open_quotes"],
    )


def _parse_headers(
    header_lines: DataFrame,
    column_aliases: Mapping[str, Sequence[str]],
    optional: Collection[str],
) -> LookupTable:
    """Return each file's field count (``width``) and the indexes of the requested columns (``places``, -1 if missing)."""

    def find_column_index(aliases: Sequence[str]) -> Column:
        positions = F.transform(
            F.lit(aliases), lambda name: F.array_position("header", name)
        )
        return (F.array_max(positions) - 1).cast("int")

    header = F.transform(
        split_raw_fields(F.regexp_replace("line", "^\N{BYTE ORDER MARK}|\r$", "")),
        field_value,
    )
    header_metadata = header_lines.withColumn(
        "header", evaluate_once(F.coalesce(header, F.array()))
    ).select(
        "file_path",
        F.col("line").endswith("\r").alias("ends_in_cr"),
        F.size("header").alias("width"),
        F.array(
            *(find_column_index(list(aliases)) for aliases in column_aliases.values())
        ).alias("places"),
    )
    headers = LookupTable.of_computed(header_metadata, ["file_path"])
    required = [
        (index, column)
        for index, column in enumerate(column_aliases)
        if column not in optional
    ]
    missing_columns = F.concat_ws(
        ", ",
        *(F.when(F.col("places")[index] < 0, column) for index, column in required),
    )
    if (
        invalid_file := headers.table.select(
            "file_path", missing_columns.alias("lacking")
        )
        .filter("lacking <> ''")
        .first()
    ):
        raise ValueError(
            f"{invalid_file.file_path} has no column for {invalid_file.lacking}."
        )
    return headers


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each well-formed multiline record into one row with its first line's number. Other lines are unchanged."""
    span_line_no = F.explode(F.sequence("first_no", "last_no")).alias("line_no")
    span_lookup = LookupTable.of_computed(
        find_multiline_record_spans(lines).select(
            "file_path", "first_no", span_line_no
        ),
        _LINE_KEY,
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    by_record = span_lookup.join(lines).groupBy(
        "file_path", "first_no", "ends_in_cr", "width", "places"
    )
    records = by_record.agg(text.alias("line")).withColumnRenamed("first_no", "line_no")
    return span_lookup.unmatched(lines).unionByName(records)
